"""Skew-resistant window operations (lag, running aggregates, row numbers).

A window partitioned by a key sorts all rows of that key in one task. Here, rows sampled by hash
serve as boundaries that split a key's rows into range buckets. Each bucket is sorted
independently, and state is carried across boundaries. Boundaries follow the data distribution, so
the load stays balanced even if a third of all rows share one IP and second. They only affect
partitioning: any choice of boundaries gives the same result.

The input is read more than once, so it should be cheap to read: a scan or a materialized table.
Ordering columns must not be null, and should be small, since the boundaries are broadcast.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lag,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from clicksieve.operators.joins import with_binary_search_count

ROWS_PER_PIECE = 50_000

MAX_CUTS = 2**17 - 1
"""Maximum number of boundaries, which bounds every broadcast here. Beyond it, buckets grow."""


def with_previous(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the ``order_cols`` of the key's preceding row.

    It is null for a key's first row. Duplicate rows are adjacent in the same bucket; if there may
    be very many, deduplicate them first.
    """
    # Upper bounds are inclusive, so the row preceding a bucket is its lower boundary.
    bucketed = _with_range_bucket(
        rows, _cuts(rows, keys, order_cols), keys, order_cols
    ).select(
        *rows.columns, "_piece", get("_cuts", col("_piece") - 1).alias("_cut_below")
    )
    bucket_window = Window.partitionBy(*keys, "_piece").orderBy(*order_cols)
    previous = coalesce(lag(struct(*order_cols)).over(bucket_window), "_cut_below")
    return bucketed.select(*rows.columns, previous.alias("previous"))


def with_sum_before(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the running sum of ``value`` over the key's preceding rows (0 for the first row)."""

    def add(left: Column, right: Column) -> Column:
        return coalesce(left, lit(0)) + coalesce(right, lit(0))

    return _with_running_aggregate(rows, keys, order_cols, value, name, F.sum, add)


def with_max_before(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the running maximum of ``value`` over the key's preceding rows (null for the first row)."""
    return _with_running_aggregate(rows, keys, order_cols, value, name, F.max, greatest)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per key, or a global one if ``keys`` is empty."""
    return with_sum_before(rows, keys, order_cols, lit(1), name).withColumn(
        name, col(name) + 1
    )


def get_top_k_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key, with their 1-based rank as ``place``.

    Spark also applies the limit on the map side, so a task receives at most ``k`` rows per key
    from each upstream task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    ranked = rows.withColumn("place", rank).filter(col("place") <= k)
    return ranked.withColumn("place", col("place").cast("long"))


def _with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    name: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    input_cols = rows.columns
    if not keys:
        # Always 0, but not a constant, so that the joins below remain equi-joins.
        rows = rows.withColumn("_all", pmod(xxhash64(*order_cols), lit(1)))
        keys = ["_all"]
    bucketed = _with_range_bucket(rows, _cuts(rows, keys, order_cols), keys, order_cols)
    frame = (Window.unboundedPreceding, -1)
    preceding_buckets = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(*frame)
    bucket_offsets = (
        bucketed.filter(col("_cuts").isNotNull())
        .groupBy(*keys, "_piece")
        .agg(aggregate(value).alias("_own"))
        .select(
            *keys,
            "_piece",
            aggregate(col("_own")).over(preceding_buckets).alias("_carried"),
        )
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_piece").orderBy(*order_cols).rowsBetween(*frame)
    )
    running_value = combine(col("_carried"), aggregate(value).over(preceding_rows))
    joined = bucketed.drop("_cuts").join(
        broadcast(bucket_offsets), [*keys, "_piece"], "left"
    )
    return joined.select(*input_cols, running_value.alias(name))


def _cuts(rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Sample up to ``MAX_CUTS`` boundaries in total, sorted per key. Some keys may get none."""
    row_hash = xxhash64(*keys, *order_cols)
    return (
        rows.filter(pmod(row_hash, lit(ROWS_PER_PIECE)) == 0)
        .select(*keys, *order_cols)
        .distinct()
        .orderBy(row_hash, *keys, *order_cols)
        .limit(MAX_CUTS)
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct(*order_cols))).alias("_cuts"))
    )


def _with_range_bucket(
    rows: DataFrame,
    boundaries: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    joined = rows.join(broadcast(boundaries), list(keys), "left").withColumn(
        "_at", struct(*order_cols)
    )
    return with_binary_search_count(joined, "_piece", "_cuts", "_at", MAX_CUTS)
