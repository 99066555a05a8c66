"""TTL policies for expiring IPs from the bot list.

*Sliding* (renewed): every detection resets the IP's TTL to ``ttl_s`` seconds.
*Fixed*: a row expires ``ttl_s`` seconds after insertion, and detections until then are rejected.

Detections have the columns ``ip`` and ``detected_s``; a bot table has ``ip`` and ``written_s``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_subtract,
    when,
)

from clicksieve.functions.columns import let, bit_mask, sum_columns
from clicksieve.functions.times import MAX_TIME, ceil_to, floor_div, saturating_add
from clicksieve.operators.intervals import merge_intervals
from clicksieve.settings import MINUTE_S, TTL_S

BOT_TABLE_SCHEMA = "ip string, written_s bigint"


def build_listed_spans(detections: DataFrame, ttl_s: int = TTL_S) -> DataFrame:
    """Pre-aggregate detections to one row per IP and minute to reduce shuffle volume.

    Bit ``i`` of ``seconds`` is set if the IP was detected at ``from_s + i``. With a sliding TTL,
    these detections keep it listed during ``[from_s, to_s)``. Detections whose expiry time would
    overflow 64 bits are dropped.
    """
    detected_s = col("detected_s")
    bucket_s = min(MINUTE_S, ttl_s)
    offset_s = pmod(detected_s, lit(bucket_s))
    return (
        detections.filter(detected_s <= MAX_TIME - ttl_s)
        .groupBy("ip", floor_div(detected_s, bucket_s).alias("minute"))
        .agg(
            _shift_right(bit_or(bit_mask(offset_s)), F.min(offset_s)).alias("seconds"),
            F.min(detected_s).alias("from_s"),
            (F.max(detected_s) + ttl_s).alias("to_s"),
        )
        .drop("minute")
    )


def renewed_periods(detections: DataFrame, ttl_s: int = TTL_S) -> DataFrame:
    """Return each IP's listing periods under a sliding TTL, with the gap before each."""
    spans = build_listed_spans(detections, ttl_s).withColumn(
        "detections", bit_count("seconds")
    )
    previous_end = lag("to_s").over(Window.partitionBy("ip").orderBy("from_s"))
    periods = merge_intervals(spans, *sum_columns("detections"))
    return periods.withColumn("clean_before_s", try_subtract("from_s", previous_end))


def fixed_periods(
    detections: DataFrame, ttl_s: int = TTL_S, stored: DataFrame | None = None
) -> DataFrame:
    """Return each IP's listing periods under a fixed TTL, numbered from 1.

    ``detections`` counts a period's distinct detection seconds and ``last_s`` is the latest one;
    ``next_from_s`` is the start of the IP's next period. An existing row in the bot table
    ``stored`` becomes period 0, which also includes any detections that predate it.

    Whether a detection is accepted depends on the previously accepted one, which requires a fold.
    The state resets after a gap of ``ttl_s``, so detections are sessionized on those gaps and each
    session is folded independently, over at most 1,440 minute buckets a day regardless of traffic.
    """
    buckets = build_listed_spans(detections, ttl_s)
    if stored is not None:
        written_s = col("written_s")
        span_cols = {
            "seconds": lit(0),
            "from_s": written_s,
            "to_s": saturating_add(written_s, ttl_s),
        }
        buckets = buckets.unionByName(
            stored.withColumns(span_cols).select("ip", *span_cols)
        )
    is_detected = col("seconds") != 0
    session_order = Window.partitionBy("ip").orderBy(is_detected, "from_s")
    max_previous_end = F.max("to_s").over(
        session_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_buckets = sort_array(collect_list(struct(is_detected, "from_s", "seconds")))
    period_order = Window.partitionBy("ip").orderBy("from_s")
    return (
        buckets.withColumn("after_pause", col("from_s") >= max_previous_end)
        .withColumn("stretch", count_if("after_pause").over(session_order))
        .groupBy("ip", "stretch")
        .agg(session_buckets.alias("minutes"))
        .select("ip", inline(_fold_fixed_ttl_periods(col("minutes"), ttl_s)))
        .select(
            "ip",
            "from_s",
            count_if("is_new").over(period_order).alias("period_no"),
            "detections",
            "last_s",
            lead("from_s").over(period_order).alias("next_from_s"),
            saturating_add(col("from_s"), ttl_s).alias("to_s"),
        )
    )


def _fold_fixed_ttl_periods(buckets: Column, ttl_s: int) -> Column:
    """Fold one session's minute buckets into fixed-TTL periods.

    The accumulator holds the closed periods (``over``) and the current one (``open``).
    """

    def last_detection(start_s: Column, bitmap: Column) -> Column:
        return when(bitmap != 0, start_s + (length(F.bin(bitmap)) - 1))

    def open_period(start_s: Column, bitmap: Column) -> Column:
        trailing_zeros = when(
            bitmap != 0, bit_count(bitmap.bitwiseAND(-bitmap) - 1)
        ).otherwise(0)
        return struct(
            (start_s + trailing_zeros).alias("from_s"),
            bit_count(bitmap).cast("long").alias("detections"),
            last_detection(start_s, bitmap).alias("last_s"),
            (bitmap != 0).alias("is_new"),
        )

    def add_rejected(period: Column, start_s: Column, bitmap: Column) -> Column:
        updated = period.withField(
            "detections", period["detections"] + bit_count(bitmap)
        )
        return updated.withField(
            "last_s", coalesce(last_detection(start_s, bitmap), period["last_s"])
        )

    def merge_bucket(acc: Column, bucket: Column) -> Column:
        start_s = bucket["from_s"]
        bitmap = bucket["seconds"]

        def split_at(expiry_offset: Column) -> Column:
            remaining = _shift_right(bitmap, expiry_offset)
            period = add_rejected(
                acc["open"], start_s, bitmap.bitwiseAND(bit_mask(expiry_offset) - 1)
            )
            closed = array_append(acc["over"], period)
            next_period = open_period(start_s + expiry_offset, remaining)
            return when(remaining == 0, acc.withField("open", period)).otherwise(
                struct(closed.alias("over"), next_period.alias("open"))
            )

        expires_s = greatest(saturating_add(acc["open"]["from_s"], ttl_s), start_s)
        return let(
            least(expires_s, saturating_add(start_s, MINUTE_S)) - start_s, split_at
        )

    first_period = open_period(buckets[0]["from_s"], buckets[0]["seconds"])
    return aggregate(
        F.slice(buckets, 2, size(buckets)),
        struct(array_repeat(first_period, 0).alias("over"), first_period.alias("open")),
        merge_bucket,
        lambda acc: array_append(acc["over"], acc["open"]),
    )


def _shift_right(value: Column, n_bits: Column) -> Column:
    return call_function("shiftright", value, n_bits.cast("int"))


def find_policy_gaps(detections: DataFrame, ttl_s: int = TTL_S) -> DataFrame:
    """Return the intervals in which an IP is listed under a sliding TTL but not a fixed TTL.

    A gap starts when a fixed period ends. It lasts until the next period starts or the last
    rejected detection would have expired, whichever comes first.
    """
    gaps = fixed_periods(detections, ttl_s).select(
        "ip",
        col("to_s").alias("from_s"),
        least(col("last_s") + ttl_s, "next_from_s").alias("to_s"),
        "next_from_s",
    )
    return gaps.filter(col("from_s") < col("to_s")).select(
        "ip",
        "from_s",
        "to_s",
        (col("to_s") - col("from_s")).alias("gap_s"),
        col("to_s").eqNullSafe(col("next_from_s")).alias("relisted"),
    )


def merge_sliding_ttl(stored: DataFrame, detections: DataFrame) -> DataFrame:
    """Return the bot table with the detections upserted, and each row's ``outcome``."""
    latest = detections.groupBy("ip").agg(F.max("detected_s").alias("detected_s"))
    outcome = (
        when(col("written_s").isNull(), "inserted")
        .when(col("detected_s") > col("written_s"), "renewed")
        .otherwise("kept")
    )
    return stored.join(latest, "ip", "full").select(
        "ip",
        greatest("written_s", "detected_s").alias("written_s"),
        outcome.alias("outcome"),
    )


def merge_fixed_ttl(
    stored: DataFrame, detections: DataFrame, ttl_s: int = TTL_S
) -> DataFrame:
    """Return the bot table with detections inserted only where the IP has no unexpired row.

    ``accepted`` and ``refused`` count the distinct detection seconds inserted and rejected.
    """
    return (
        fixed_periods(detections, ttl_s, stored)
        .groupBy("ip")
        .agg(
            F.max("from_s").alias("written_s"),
            F.max("period_no").alias("accepted"),
            (F.sum("detections") - F.max("period_no")).alias("refused"),
        )
    )


def filter_unexpired(
    bot_table: DataFrame, as_of: Column | int, ttl_s: int = TTL_S
) -> DataFrame:
    """Return the bot table rows that are active at epoch second ``as_of``, with ``seconds_left``."""
    age = try_subtract(lit(as_of), col("written_s"))
    return bot_table.filter(age.between(0, ttl_s - 1)).withColumn(
        "seconds_left", ttl_s - age
    )


def build_list_size_timeline(
    detections: DataFrame, ttl_s: int = TTL_S, interval_s: int = MINUTE_S
) -> DataFrame:
    """Count the active, newly added and newly expired IPs at each multiple of ``interval_s``."""
    expiry_in_range = col("detected_s") <= MAX_TIME // interval_s * interval_s - ttl_s
    aligned_spans = build_listed_spans(
        detections.filter(expiry_in_range), ttl_s
    ).select(
        "ip",
        ceil_to(col("from_s"), interval_s).alias("from_s"),
        ceil_to(col("to_s"), interval_s).alias("to_s"),
    )
    start = col("from_s")
    end = col("to_s")
    as_of = col("as_of_s")
    return (
        merge_intervals(aligned_spans.filter(start < end))
        .withColumn(
            "as_of_s", explode(sequence(start, end, lit(interval_s).cast("long")))
        )
        .groupBy("as_of_s")
        .agg(
            count_if(as_of < end).alias("active"),
            count_if(as_of == start).alias("added"),
            count_if(as_of == end).alias("released"),
        )
    )
