"""Helpers for adding result columns to DataFrames with arbitrary column names."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from clicksieve.storage.folders import materialize


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal, sent to the JVM as one JSON string and then constant-folded."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def columns_except(
    df: DataFrame, col_names: Iterable[str], inside: str = ""
) -> list[Column]:
    """Return the columns of ``df`` except ``col_names``, from the struct ``inside`` if given."""
    excluded = {name.lower() for name in col_names}
    prefix = f"{inside}." if inside else ""
    escaped_names = [
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    ]
    return [col(f"{prefix}`{name}`") for name in escaped_names]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns. Downstream filters don't re-evaluate the struct."""
    fields = inline(array(struct_col))
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def split_by_pattern(
    docs: DataFrame, pattern: str, label: str
) -> tuple[DataFrame, DataFrame]:
    """Split documents into matched and unmatched rows by searching their text for ``pattern``.

    Matched rows are materialized as ``row_no`` and a ``row`` struct. ``row_no`` is a surrogate key
    that distinguishes rows with null or duplicate ids, and materializing keeps it stable after
    executor loss. Unmatched rows pass through unchanged, so they are never shuffled.
    """
    is_match = text_or_empty().rlike(pattern)
    matched_df = docs.filter(is_match).select(
        monotonically_increasing_id().alias("row_no"), struct("*").alias("row")
    )
    return materialize(matched_df, label), docs.filter(~is_match)


def merge_splits(
    matched_df: DataFrame, unmatched_df: DataFrame, results_df: DataFrame, col_name: str
) -> DataFrame:
    """Recombine the outputs of :func:`split_by_pattern`.

    Adds the array column ``col_name`` from ``results_df``, defaulting to an empty array.
    """
    empty_array = array().cast(results_df.schema[col_name].dataType)
    joined_df = matched_df.join(results_df, "row_no", "left").select(
        *columns_except(unmatched_df, [col_name], inside="row"),
        coalesce(col_name, empty_array).alias(col_name),
    )
    return joined_df.union(
        unmatched_df.select(
            *columns_except(unmatched_df, [col_name]), empty_array.alias(col_name)
        )
    )
