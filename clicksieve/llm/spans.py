"""Native Spark expressions for finding and replacing text spans by offset.

A span's ``start`` (inclusive) and ``end`` (exclusive) are zero-based code point offsets. Spark
locates a code point by scanning from the start of the string, so this module avoids taking
substrings of the full text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from clicksieve.functions.columns import let

_BLOCK_SIZE = 256


def running_totals(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    ``aggregate`` copies its accumulator array at every step, so long arrays are summed in blocks.
    """

    def compute_prefix_sums(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        block_starts = sequence(lit(1), size(values) + 1, lit(_BLOCK_SIZE))
        return transform(
            block_starts, lambda start: F.slice(values, start, _BLOCK_SIZE)
        )

    def accumulate_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(compute_prefix_sums(block_totals, lit(0)), 1, size(blocks))
        return flatten(
            zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(
                    compute_prefix_sums(block, offset), 2, _BLOCK_SIZE
                ),
            )
        )

    return let(let(numbers, split_into_blocks), accumulate_blocks)


def find_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``(start, end, value)`` structs.

    ``pattern`` must not produce empty matches.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = running_totals(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value))
        )
        return zip_with(
            matches,
            when(size(matches) > 0, ends).otherwise(array()),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def replace_spans(text: Column, edits: Column) -> Column:
    """Apply ``(start, end, replacement)`` edits, which must be sorted and non-overlapping."""

    def rebuild_text(characters: Column, spans: Column) -> Column:
        def get_gap_before(span_index: Column, end: Column) -> Column:
            start = coalesce(get(spans, span_index - 1)["end"], lit(0))
            # Look up by index because a slice would first copy the entire character array.
            gap_chars = transform(
                sequence(start, end - 1), lambda i: get(characters, i)
            )
            return when(end > start, array_join(gap_chars, "")).otherwise("")

        segments = transform(
            spans, lambda s, i: concat(get_gap_before(i, s["start"]), s["replacement"])
        )
        return concat(
            array_join(segments, ""), get_gap_before(size(spans), size(characters))
        )

    def apply_edits(spans: Column) -> Column:
        edited_text = let(
            split(text, ""), lambda characters: rebuild_text(characters, spans)
        )
        return when(size(spans) > 0, edited_text).otherwise(text)

    return let(edits, apply_edits)
