"""Batch and streaming reads of JSON Lines directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read all files under ``path`` as rows of ``file_name``, ``landed_at`` and ``line_text``.

    A streaming query reads each file only once, so files must be complete when they appear.
    """
    reader = spark.readStream if streaming else spark.read
    return reader.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_modification_time").alias("landed_at"),
        col("value").alias("line_text"),
    )


def lines_to_messages(lines_df: DataFrame) -> DataFrame:
    """Map event message lines to the topic record columns ``appended_at`` and ``msg_value``."""
    return lines_df.selectExpr("landed_at AS appended_at", "line_text AS msg_value")


def archive_messages(records_df: DataFrame, path: str) -> None:
    """Write non-null topic record values to a new directory of text files, one per line.

    Line breaks inside a value are replaced with tabs. JSON treats both as whitespace between
    tokens and as invalid inside strings, so each line parses the same as its original record.
    """
    non_null_df = records_df.filter(col("msg_value").isNotNull())
    non_null_df.select(regexp_replace("msg_value", r"[\r\n]", "\t")).write.text(path)
