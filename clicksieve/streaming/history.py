"""Read the subset of a job's stored history that a micro-batch needs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence

from clicksieve.functions.times import floor_div, saturating_add
from clicksieve.operators.joins import lookup
from clicksieve.storage.hourly import HourlyTable, get_hour_ranges


def read_history_in_range(
    table: HourlyTable,
    df: DataFrame,
    time_col: str,
    before_s: int,
    after_s: int,
    batch_id: int,
) -> DataFrame:
    """Return rows from earlier batches that match a row of ``df`` by IP and time range.

    The range runs from ``before_s`` before ``time_col`` to ``after_s`` after it. Only overlapping
    hourly partitions are read. The result may include some rows just outside the range.
    """
    if not table.hours():
        return table.read()
    slot_s = before_s + after_s + 1
    bounds = (
        floor_div(saturating_add(col(time_col), offset_s), slot_s)
        for offset_s in (-before_s, after_s)
    )
    join_keys = df.select("ip", explode(sequence(*bounds)).alias("slot")).distinct()
    history = table.read_spans(
        get_hour_ranges(df, time_col, before_s, after_s), before=batch_id
    )
    bucketed = history.withColumn("slot", floor_div(col(table.time), slot_s))
    return lookup(bucketed, join_keys, ["ip", "slot"], "left_semi").drop("slot")
