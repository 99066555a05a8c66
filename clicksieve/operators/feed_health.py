"""Feed health checks: invalid and duplicate files, missing records, throughput and latency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    concat_ws,
    conv,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    try_subtract,
    unix_seconds,
    when,
)

from clicksieve.functions.columns import checksum, sum_or_zero
from clicksieve.functions.times import floor_div, floor_to, is_early, is_late
from clicksieve.operators.decoding import validate_partner_lines
from clicksieve.operators.joins import lookup
from clicksieve.operators.sequences import (
    with_row_number,
    with_max_before,
    with_previous,
)
from clicksieve.settings import DAY_S, MAX_DELAY_S, MINUTE_S, TRIGGER_S
from clicksieve.storage.folders import materialize, storing_only_its_result

CAPACITY_PER_MINUTE = 200_000

_OFFSETS_PER_BLOCK = 2**16
_DIGEST_DIGITS = 15


def compute_file_quality(lines: DataFrame, max_delay_s: int = MAX_DELAY_S) -> DataFrame:
    """Count the valid, invalid, duplicate, late and early lines in each delivered file."""
    event_s = when(col("fault").isNull(), col("event_s"))
    landed_at = col("landed_at")
    return (
        validate_partner_lines(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            count(event_s).alias("valid_lines"),
            count("fault").alias("invalid_lines"),
            (count("*") - count_distinct("line_text")).alias("repeated_lines"),
            count_if(is_late(event_s, landed_at, max_delay_s)).alias("late_lines"),
            count_if(is_early(event_s, landed_at)).alias("early_lines"),
            F.min(event_s).alias("first_s"),
            F.max(event_s).alias("last_s"),
        )
    )


@storing_only_its_result
def resent_files(lines: DataFrame) -> DataFrame:
    """Find files that have the same lines, in the same order, as a file that landed earlier.

    Files are compared by sums of line hashes. The sums can be distributed over any number of
    tasks, so no file has to be collected into a single task.
    """
    candidates = materialize(_find_candidate_duplicate_files(lines), "suspect-files")
    files = _fingerprint_files(lookup(lines, candidates, ["file_name"], "left_semi"))
    content_keys = ["n_lines", "fingerprint"]
    originals = files.groupBy(*content_keys).agg(
        F.min(struct("landed_at", "file_name"))["file_name"].alias("original_name")
    )
    return (
        lookup(files, originals, content_keys)
        .filter(col("file_name") != col("original_name"))
        .select("file_name", "original_name", "n_lines")
    )


def _find_candidate_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files that share an order-independent checksum, without shuffling their lines."""
    files = lines.groupBy("file_name").agg(checksum("line_text").alias("checksum"))
    duplicate_checksums = files.groupBy("checksum").count().filter(col("count") > 1)
    return lookup(files, duplicate_checksums, ["checksum"], "left_semi").select(
        "file_name"
    )


def _fingerprint_files(lines: DataFrame) -> DataFrame:
    """Fingerprint each file by summing 240 bits of the SHA-256 of each line and its position."""
    hash_input = concat_ws(":", "position", "line_text")
    numbered_lines = with_row_number(lines, ["file_name"], ["line_no"], "position")
    chunks = (
        substring("digest", 1 + n * _DIGEST_DIGITS, _DIGEST_DIGITS) for n in range(4)
    )
    chunk_sums = (
        F.sum(conv(chunk, 16, 10).cast("long").cast("decimal(28)")) for chunk in chunks
    )
    files = (
        numbered_lines.withColumn("digest", sha2(hash_input, 256))
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            concat_ws(":", *chunk_sums).alias("fingerprint"),
            F.min("landed_at").alias("landed_at"),
        )
    )
    return materialize(files, "file-fingerprints")


def find_offset_ranges(records: DataFrame) -> DataFrame:
    """Find each topic partition's contiguous offset ranges and the size of the gap after each.

    Ranges are first computed within blocks of offsets. Only those on a block boundary, at most two
    per block, are then merged across the topic partition.
    """
    offset = col("offset_no")
    first = col("first_offset")
    last = col("last_offset")
    row_number = F.row_number().over(
        Window.partitionBy("partition_no", "block").orderBy(offset)
    )
    block_ranges = (
        records.withColumn("block", floor_div(offset, _OFFSETS_PER_BLOCK))
        .withColumn("holes_before", pmod(offset, _OFFSETS_PER_BLOCK) - row_number)
        .groupBy("partition_no", "block", "holes_before")
        .agg(
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.max(unix_seconds("appended_at")).alias("last_appended_s"),
        )
    )
    is_interior = (pmod(first, _OFFSETS_PER_BLOCK) > 0) & (
        pmod(last, _OFFSETS_PER_BLOCK) < _OFFSETS_PER_BLOCK - 1
    )
    merge_window = Window.partitionBy("partition_no", "inside").orderBy(first)
    is_contiguous = try_subtract(first, lag(last).over(merge_window)).eqNullSafe(1)
    ranges = (
        block_ranges.withColumn("inside", when(is_interior, col("block")))
        .withColumn("opens", ~is_contiguous)
        .withColumn("range_no", count_if("opens").over(merge_window))
        .groupBy("partition_no", "inside", "range_no")
        .agg(
            F.min(first).alias("first_offset"),
            F.max(last).alias("last_offset"),
            F.max("last_appended_s").alias("last_appended_s"),
        )
        .withColumn("falling", bitwise_not(first))
    )
    ranges_with_next = with_previous(
        materialize(ranges, "offset-ranges"),
        ["partition_no"],
        ["falling", "first_offset"],
    )
    return ranges_with_next.select(
        "partition_no",
        first,
        last,
        (last - first + 1).alias("n_records"),
        try_subtract(col("previous.first_offset") - 1, last).alias("missing_after"),
        "last_appended_s",
    )


def compute_load_per_minute(
    arrivals: DataFrame, capacity: int = CAPACITY_PER_MINUTE
) -> DataFrame:
    """Compute event count, distinct IPs, peak rate and median lag per minute of ``received_at``."""
    received_s = unix_seconds("received_at")
    events = arrivals.select(
        floor_to(received_s, MINUTE_S).alias("minute_s"),
        received_s.alias("second"),
        "ip",
        try_subtract(received_s, "unix_time").alias("lag_s"),
    )
    volume = (
        events.groupBy("minute_s", "second")
        .count()
        .groupBy("minute_s")
        .agg(F.sum("count").alias("events"), F.max("count").alias("peak_per_second"))
    )
    ip_counts = events.groupBy("minute_s").agg(count_distinct("ip").alias("ips"))
    return (
        volume.join(ip_counts, "minute_s")
        .join(_compute_median_lag(events), "minute_s", "left")
        .select(
            "minute_s",
            "events",
            "ips",
            "peak_per_second",
            (col("events") / capacity).alias("capacity_used"),
            "median_lag_s",
        )
    )


def _compute_median_lag(events: DataFrame) -> DataFrame:
    """Compute the exact lower median of ``lag_s`` per minute from a histogram of the lags."""
    histogram = (
        events.filter(col("lag_s").isNotNull()).groupBy("minute_s", "lag_s").count()
    )
    running = Window.partitionBy("minute_s").orderBy("lag_s")
    full = running.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        histogram.withColumn(
            "upper", 2 * F.sum("count").over(running) >= F.sum("count").over(full)
        )
        .filter("upper")
        .groupBy("minute_s")
        .agg(F.min("lag_s").alias("median_lag_s"))
    )


def find_clock_faults(events: DataFrame, tolerance_s: int = MINUTE_S) -> DataFrame:
    """Find IPs with unreliable event timestamps and count each type of fault.

    Such events land in separate windows and bypass the detection rules. A timestamp is ``unset``
    if it is not positive, ``in_millis`` if it is within a day of the arrival time when read as
    milliseconds, and otherwise ``ahead`` if it is more than ``tolerance_s`` after the arrival time.
    """
    event_s = col("unix_time")
    received_s = unix_seconds("received_at")
    fault = (
        when(event_s <= 0, "unset")
        .when(F.abs(floor_div(event_s, 1000) - received_s) <= DAY_S, "in_millis")
        .when(event_s > received_s + tolerance_s, "ahead")
    )
    fault_kinds = ("unset", "in_millis", "ahead")
    return (
        events.withColumn("fault", fault)
        .groupBy("ip")
        .agg(
            count("*").alias("events"),
            *(count_if(col("fault") == kind).alias(kind) for kind in fault_kinds),
            (count("fault") / count("*")).alias("faulty_share"),
        )
        .filter(col("faulty_share") > 0)
    )


def estimate_watermark_drops(
    events: DataFrame, delays_s: Sequence[int], batch_s: int = TRIGGER_S
) -> DataFrame:
    """Estimate the late events a streaming job would drop, and IPs affected, per watermark delay.

    Simulates micro-batches of ``batch_s`` seconds of arrival time, comparing each with the maximum
    event time of the preceding batches. Future-dated events are excluded.
    """
    event_s = col("unix_time")
    batched = events.filter(~is_early(event_s, col("received_at"))).select(
        "ip", event_s, floor_div(unix_seconds("received_at"), batch_s).alias("batch")
    )
    max_times = materialize(
        batched.groupBy("batch").agg(F.max(event_s).alias("newest")), "batch-marks"
    )
    watermarks = with_max_before(max_times, [], ["batch"], col("newest"), "mark")
    drop_counts = (count_if(event_s < col("mark") - delay) for delay in delays_s)
    per_ip = (
        lookup(batched, watermarks, ["batch"])
        .groupBy(when(event_s < col("mark") - min(delays_s), col("ip")))
        .agg(count("*").alias("events"), array(*drop_counts).alias("lost"))
    )
    drop_stats = (
        struct(
            lit(delay).cast("long").alias("delay_s"),
            sum_or_zero("events").alias("events"),
            sum_or_zero(col("lost")[index]).alias("lost_events"),
            count_if(col("lost")[index] > 0).alias("lost_ips"),
        )
        for index, delay in enumerate(delays_s)
    )
    return per_ip.agg(array(*drop_stats).alias("losses")).select(inline("losses"))
