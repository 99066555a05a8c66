"""Skew-tolerant joins for data with hot keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    get,
    lit,
    sequence,
    sort_array,
    try_subtract,
    when,
)

from clicksieve.functions.columns import prevent_inlining
from clicksieve.functions.times import floor_div, saturating_add


def lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup ``table`` with few rows per key.

    Adaptive query execution splits a hot key across tasks, but only if both sides are shuffled for
    this join alone. A plain equi-join next to an aggregation on the same keys reuses that
    aggregation's partitioning, leaving the hot key in one task. Null-safe equality partitions by
    different expressions, so skew join handling still applies. A ``table`` that turns out to be
    small is still broadcast.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    )
    return df.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_binary_search_count(
    df: DataFrame,
    output_col: str,
    array_col: str,
    value_col: str,
    max_size: int,
    op: str = "<",
) -> DataFrame:
    """Add the count of elements in the sorted ``array_col`` satisfying ``element op value_col``.

    This is a binary search with one projection per step. Unlike a higher-order array function, it
    stays in whole-stage codegen, where joined rows share one array without copying it. A null
    array is treated as empty.
    """
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(max_size.bit_length())):
        step = 1 << bit
        increment = f"if(get({array_col}, {output_col} + {step - 1}) {op} {value_col}, {step}, 0)"
        df = df.withColumn(output_col, expr(f"{output_col} + {increment}"))
    return df.withColumn(output_col, prevent_inlining(col(output_col)))


def asof_join(
    left: DataFrame,
    left_on: str,
    right: DataFrame,
    right_on: str,
    keys: Sequence[str],
    tolerance_s: int,
) -> DataFrame:
    """As-of join: add the same key's latest ``right_on`` in ``[left_on - tolerance_s, left_on]``.

    The column is null if there is no match. The candidate timestamps for each time slot are
    collected into one sorted array of at most ``2 * tolerance_s + 1`` distinct seconds, so each
    left row joins to at most one row.
    """
    slot_s = tolerance_s + 1
    right_s = col(right_on)
    slots = sequence(
        floor_div(right_s, slot_s),
        floor_div(saturating_add(right_s, tolerance_s), slot_s),
    )
    candidates = (
        right.withColumn("_slot", explode(slots))
        .groupBy(*keys, "_slot")
        .agg(sort_array(collect_set(right_s)).alias("_marks"))
    )
    binned = left.withColumn("_slot", floor_div(col(left_on), slot_s))
    joined = lookup(binned, candidates, [*keys, "_slot"], "left")
    counted = with_binary_search_count(
        joined, "_passed", "_marks", left_on, 2 * slot_s, "<="
    )
    latest_s = get("_marks", col("_passed") - 1)
    is_within_tolerance = try_subtract(left_on, latest_s) <= tolerance_s
    return counted.select(
        *left.columns, when(is_within_tolerance, latest_s).alias(right_on)
    )
