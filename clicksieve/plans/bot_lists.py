"""Bot tables and ban history under the sliding (``renewed``) and fixed TTL policies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, try_add

from clicksieve import jobs
from clicksieve.operators import expiry
from clicksieve.plans.inputs import load_reports
from clicksieve.settings import TTL_S
from clicksieve.sources.tables import read_table
from clicksieve.storage.folders import new_output_path


def list_current_bots(
    spark: SparkSession, data_dir: str, as_of: int | None = None
) -> DataFrame:
    """Return both bot tables' unexpired rows at ``as_of`` (default: the latest write time)."""
    sliding_ttl_bots, fixed_ttl_bots = (
        read_table(spark, data_dir, f"bot_table_{policy}").withColumn(
            "bot_table", lit(policy)
        )
        for policy in ("renewed", "fixed")
    )
    all_bots = sliding_ttl_bots.unionByName(fixed_ttl_bots)
    as_of_s = all_bots.agg(F.max("written_s")).scalar() if as_of is None else as_of
    in_both = count("*").over(Window.partitionBy("ip")) == 2
    return expiry.filter_unexpired(all_bots, as_of_s).select(
        "bot_table", "ip", "seconds_left", in_both.alias("in_both")
    )


def bot_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reports into a copy of the sliding-TTL table and return each row's merge outcome."""
    table = jobs.SlidingTtlBotTable(spark, new_output_path(spark, "bots-renewed"))
    table.start_from(read_table(spark, data_dir, "bot_table_renewed"))
    merged = table.merge(load_reports(spark, data_dir))
    expires_s = try_add("written_s", lit(TTL_S))
    is_live = expires_s > merged.agg(F.max("written_s")).scalar()
    return merged.select(
        "ip",
        "written_s",
        expires_s.alias("expires_s"),
        "outcome",
        is_live.alias("is_live"),
    )


def bot_table_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge reports into a copy of the fixed-TTL table and count accepted and rejected inserts."""
    table = jobs.FixedTtlBotTable(spark, new_output_path(spark, "bots-fixed"))
    table.start_from(read_table(spark, data_dir, "bot_table_fixed"))
    expires_s = try_add("written_s", lit(TTL_S))
    return table.merge(load_reports(spark, data_dir)).select(
        "ip", "written_s", expires_s.alias("expires_s"), "accepted", "refused"
    )


def ban_periods_renewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP's ban periods under a sliding TTL, which every report resets."""
    return expiry.renewed_periods(load_reports(spark, data_dir))


def ban_periods_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP's ban periods under a fixed TTL, which later reports do not extend."""
    periods = expiry.fixed_periods(load_reports(spark, data_dir))
    return periods.select("ip", "from_s", "to_s", "period_no", "detections")


def active_bots_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, added and expired sliding-TTL entries at each minute boundary."""
    return expiry.build_list_size_timeline(load_reports(spark, data_dir))


def expiry_policy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which an IP is banned under the sliding TTL but not the fixed TTL."""
    return expiry.find_policy_gaps(load_reports(spark, data_dir))
