"""Operations on the half-open intervals ``[from_s, to_s)`` during which an ``ip`` is listed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, lit, sequence, when

from clicksieve.functions.times import floor_div
from clicksieve.operators.joins import lookup


def merge_intervals(intervals: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge each IP's overlapping or adjacent intervals and compute ``aggregates`` for each group.

    Callers pre-aggregate to about one interval per IP and minute, so the work per IP depends on
    the time span covered rather than on its traffic volume.
    """
    ip_window = Window.partitionBy("ip").orderBy("from_s", "to_s")
    max_previous_end = F.max("to_s").over(
        ip_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_period = coalesce(col("from_s") > max_previous_end, lit(True))
    period_id = count_if("opens").over(
        ip_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        intervals.withColumn("opens", is_new_period)
        .withColumn("period", period_id)
        .groupBy("ip", "period")
        .agg(F.min("from_s").alias("from_s"), F.max("to_s").alias("to_s"), *aggregates)
        .drop("period")
    )


def mark_covered(
    df: DataFrame,
    time_col: str,
    intervals: DataFrame,
    min_length: int,
    output_col: str = "is_bot",
) -> DataFrame:
    """Flag rows whose ``time_col`` falls in an interval for their ``ip``, without join fan-out.

    Intervals may overlap, and each must be at least ``min_length`` long. None fits strictly inside
    a time slot of that length, so together they cover a prefix and a suffix of the slot. Two bounds
    per IP and slot describe that coverage exactly, which turns the range join into an equi-join.
    """
    start, end = col("from_s"), col("to_s")
    slots = sequence(floor_div(start, min_length), floor_div(end - 1, min_length))
    covers_slot_start = (floor_div(start, min_length) < col("_slot")) | (
        start % min_length == 0
    )
    coverage = (
        intervals.select("ip", start, end, explode(slots).alias("_slot"))
        .groupBy("ip", "_slot")
        .agg(
            F.max(when(covers_slot_start, end)).alias("_head_end"),
            F.min(when(~covers_slot_start, start)).alias("_tail_start"),
        )
    )
    binned = df.withColumn("_slot", floor_div(col(time_col), min_length))
    is_covered = (col(time_col) < col("_head_end")) | (
        col(time_col) >= col("_tail_start")
    )
    return lookup(binned, coverage, ["ip", "_slot"], "left").select(
        *df.columns, coalesce(is_covered, lit(False)).alias(output_col)
    )
