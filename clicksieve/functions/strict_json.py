"""Strict decoding of flat JSON objects using only built-in expressions.

``from_json`` alone is too permissive for validation: it ignores trailing content after the first
value and coerces numbers to strings. Fields are specified as ``{name: "bigint" | "string"}``.
"""

import re
import secrets
from collections.abc import Mapping
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    substring_index,
    try_variant_get,
    when,
)

from clicksieve.functions.columns import prevent_inlining

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Values that can skip the parser: integers too short to overflow, and strings without escapes.
_FAST_PATH_VALUE_PATTERNS = {
    "bigint": r"-?(?:0|[1-9]\d{0,17})",
    "string": r'"[^"\\\x00-\x1f]*"',
}


def decode_object(df: DataFrame, json_col: str, fields: Mapping[str, str]) -> DataFrame:
    """Parse the JSON object in ``json_col``, adding a column per field and a ``fault`` column.

    ``fault`` is null for a valid object. Otherwise it is the first of ``empty``, ``not_object``,
    ``missing_field`` and ``wrong_type`` that applies, and the field values are undefined.

    Nearly all producers write the expected fields in the expected order. These records take a
    fast path that splits on quotes, several times faster than parsing. All other records fall
    back to the JSON parser.
    """
    value = col(json_col)
    use_fast_path = col("_is_plain")
    variant_schema = ", ".join(f"`{name}` variant" for name in fields)
    parsed_df = df.withColumn(
        "_is_plain", value.rlike(_build_fast_path_pattern(fields))
    ).withColumns(
        {
            "_is_object": when(~use_fast_path, _is_single_object(value)),
            "_members": when(
                ~use_fast_path, from_json(value, variant_schema, _STRICT_JSON_OPTIONS)
            ),
        }
    )
    decoded = when(use_fast_path, _decode_fast_path(value, fields)).otherwise(
        _decode_variants(value, col("_is_object"), col("_members"), fields)
    )
    return parsed_df.select(
        *df.columns, prevent_inlining(decoded).alias("_decoded")
    ).select(*df.columns, "_decoded.*")


def _build_fast_path_pattern(fields: Mapping[str, str]) -> str:
    field_patterns = (
        f'"{re.escape(name)}": ?{_FAST_PATH_VALUE_PATTERNS[dtype]}'
        for name, dtype in fields.items()
    )
    return r"\A\{" + ", ?".join(field_patterns) + r"\}\z"


def _decode_fast_path(value: Column, fields: Mapping[str, str]) -> Column:
    """Extract field values by counting quotes, which are always delimiters on the fast path."""
    quote_counts = list(
        accumulate(4 if dtype == "string" else 2 for dtype in fields.values())
    )

    def extract_after_quote(quote_no: int) -> Column:
        """Return the text between quote ``quote_no`` and the next, scanning from the nearer end."""
        if 2 * quote_no < quote_counts[-1]:
            return substring_index(substring_index(value, '"', quote_no + 1), '"', -1)
        return substring_index(
            substring_index(value, '"', quote_no - quote_counts[-1] - 1), '"', 1
        )

    values = []
    for (name, dtype), last_quote in zip(fields.items(), quote_counts):
        if dtype == "string":
            raw_value = extract_after_quote(last_quote - 1)
        else:
            delimiter = "}" if last_quote == quote_counts[-1] else ","
            raw_value = substring_index(
                substring_index(extract_after_quote(last_quote), delimiter, 1), ":", -1
            )
        values.append(raw_value.cast(dtype).alias(name))
    return struct(*values, lit(None).cast("string").alias("fault"))


def _is_single_object(value: Column) -> Column:
    """Check that ``value`` is a single JSON object by parsing ``[<value>, <sentinel>]``.

    The sentinel is the second element only if the input is exactly one value. Its key is random,
    so the input can't forge it. The object's own fields are left out of the schema because the
    parser ignores errors in the fields it reads.
    """
    sentinel = f"seal_{secrets.token_hex(8)}"
    wrapped = concat(lit("["), value, lit(f',{{"{sentinel}":true}}]'))
    parsed = from_json(
        wrapped, f"array<struct<{sentinel} boolean>>", _STRICT_JSON_OPTIONS
    )
    return value.rlike(r"\A[ \t\r\n]*+\{") & get(parsed, 1)[sentinel].isNotNull()


def _decode_variants(
    value: Column, is_object: Column, variants: Column, fields: Mapping[str, str]
) -> Column:
    """Validate and extract fields from ``variants``, which preserve each field's JSON type."""
    actual_types = {
        name: coalesce(schema_of_variant(variants[name]), lit("VOID"))
        for name in fields
    }
    error_code = (
        when(value.isNull() | value.rlike(r"\A[ \t\r\n]*+\z"), "empty")
        .when(~is_object, "not_object")
        .when(
            reduce(or_, (dtype == "VOID" for dtype in actual_types.values())),
            "missing_field",
        )
        .when(
            reduce(
                or_, (actual_types[name] != fields[name].upper() for name in fields)
            ),
            "wrong_type",
        )
    )
    values = [
        try_variant_get(variants[name], "$", fields[name]).alias(name)
        for name in fields
    ]
    return struct(*values, error_code.alias("fault"))
