"""Small general-purpose column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    explode,
    lit,
    sort_array,
    transform,
    xxhash64,
)


def sum_columns(*names: str) -> list[Column]:
    """Return the sum of each named column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def checksum(value: Column | str, seed: int = 0) -> Column:
    """Compute an order-independent checksum of a group by summing its values' 64-bit hashes."""
    return F.sum(xxhash64(lit(seed), value).cast("decimal(28)"))


def sort_and_join(numbers: Column) -> Column:
    """Format a numeric array as a comma-separated string in ascending order."""
    return array_join(sort_array(numbers).cast("array<string>"), ",")


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def prevent_inlining(value: Column) -> Column:
    """Return ``value`` unchanged, but prevent Spark from inlining it into downstream filters.

    Predicate pushdown copies a projected expression into the filter, which would repeat
    expensive work such as parsing. Spark doesn't push the filter below a generator.
    """
    return explode(array(value))
