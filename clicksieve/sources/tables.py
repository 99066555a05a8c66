"""Archive table readers. Each table is a Parquet file or directory ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from clicksieve.storage.folders import Folder

SCHEMAS = {
    "ad_events": (
        "event_id bigint, unix_time bigint, category_id bigint, ip string, type_id string,"
        " received_at timestamp"
    ),
    "topic_records": (
        "partition_no bigint, offset_no bigint, appended_at timestamp, msg_key string,"
        " msg_value string"
    ),
    "partner_lines": "file_name string, line_no bigint, landed_at timestamp, line_text string",
    "banner_requests": (
        "request_id bigint, partner string, event_type string, ip string, event_time string,"
        " url string, received_at timestamp"
    ),
    "bot_reports": "report_id bigint, ip string, detected_s bigint",
    "bot_table_renewed": "ip string, written_s bigint",
    "bot_table_fixed": "ip string, written_s bigint",
    "ip_labels": "ip string, is_bot boolean, held_out boolean",
    "category_rates": "category_id bigint, sector string, click_micros bigint, view_micros bigint",
    "network_ranges": (
        "range_id bigint, first_addr bigint, last_addr bigint, network_name string,"
        " network_kind string"
    ),
    # The site log stores ts without a time zone; declaring it as timestamp reads it as UTC.
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string, props string",
}

BATCH_BYTES_PER_CORE = 512 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table in place, in micro-batches sized to the cluster. Order is not guaranteed."""
    if not Folder(spark, f"{data_dir}/{name}.parquet").exists():
        raise FileNotFoundError(f"no table {name} in {data_dir}")
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # readStream requires a literal path to be a directory; a glob also matches a single file.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{data_dir}/{{{name}}}.parquet"
    )
