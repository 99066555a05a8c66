"""Default Spark configuration for the jobs. Cluster and user settings always take precedence."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BATCH_DEFAULTS = {
    # Category sets are small, but by default a task falls back to sorting after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
}

LIVE_DEFAULTS = BATCH_DEFAULTS | {
    # State grows with the number of IPs, so keep it on disk and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would cost a lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

TASK_BYTES = 8 << 20
"""Compressed input bytes per sort or aggregation task. Events are tens of times larger decoded."""

TASK_ROWS = 500_000
"""Events per sort or aggregation task, regardless of compression ratio."""

SMALL_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": str(TASK_BYTES),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES),
}
"""Configuration for high-cardinality aggregations, with nearly one group per event."""

STATE_PARTITIONS = 32
"""Number of state store partitions when neither the job nor the session specifies one."""

_job_start_lock = threading.Lock()


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def live_defaults(
    spark: SparkSession, output_mode: str, state_partitions: int | None = None
) -> Iterator[None]:
    """Temporarily apply streaming defaults. A query keeps its own copy of them once started."""
    partitions_key = "spark.sql.shuffle.partitions"
    query_conf = {
        partitions_key: str(STATE_PARTITIONS),
        # In update mode a no-data micro-batch emits nothing; the next batch evicts the state.
        "spark.sql.streaming.noDataMicroBatches.enabled": str(
            output_mode != "update"
        ).lower(),
    }
    with _job_start_lock, defaults(spark, LIVE_DEFAULTS | query_conf):
        session_partitions = spark.conf.get(partitions_key)
        spark.conf.set(partitions_key, str(state_partitions or session_partitions))
        try:
            yield
        finally:
            spark.conf.set(partitions_key, session_partitions)
