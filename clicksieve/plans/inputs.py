"""Loaders for the cleaned archive tables that most plans use as input."""

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators.cleaning import valid_events, clean_reports, clean_requests
from clicksieve.sources.tables import read_table


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_events(read_table(spark, data_dir, "ad_events"))


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_requests(read_table(spark, data_dir, "banner_requests"))


def load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_reports(read_table(spark, data_dir, "bot_reports"))
