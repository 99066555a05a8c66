"""Parquet tables with idempotent writes that are safe to retry after a crash.

Each write is committed to its own ``batch_id=N`` directory by an atomic rename. Readers never see
a partial write, and writing the same batch again leaves the table unchanged. Concurrent writers
are not supported.

See :meth:`Folder.retire` for how superseded directories are removed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from clicksieve.operators.joins import lookup
from clicksieve.storage.folders import Folder

_BATCH_PARTITION_PREFIX = "batch_id="

DataFrameFilter = Callable[[DataFrame], DataFrame]


def cast_to_schema(schema: StructType) -> list[Column]:
    return [col(field.name).cast(field.dataType) for field in schema]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).filter(lit(False))


class BatchLog:
    """An append-only table, also readable with ``spark.read.parquet(path)``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by

    def create(self) -> None:
        """Create the table if it does not exist."""
        self.folder.create()

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        batch_ids = self.folder.numbers(_BATCH_PARTITION_PREFIX)
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def batch_folder(self, batch_id: int) -> Folder:
        return self.folder / f"{_BATCH_PARTITION_PREFIX}{batch_id}"

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Write the rows as ``batch_id`` (default: the next ID) unless it is already committed."""
        if batch_id is None:
            batch_id = max(self.batches(), default=-1) + 1
        rows = rows.select(*cast_to_schema(self.schema))
        batch_dir = self.batch_folder(batch_id)
        if batch_dir.exists():
            # A replayed micro-batch must still be computed, or Spark would not commit its state.
            rows.write.format("noop").mode("append").save()
            return
        with self.folder.scratch("_staging") as staging:
            rows.write.partitionBy(*self.partition_by).parquet(f"{staging.path}/rows")
            staging.publish("rows", batch_dir)

    def retire(self, before: int) -> None:
        """Remove batches with IDs less than ``before`` from the table."""
        for batch_id in self.batches(before):
            self.folder.retire(f"{_BATCH_PARTITION_PREFIX}{batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with IDs less than ``before``."""
        return self.read_batches(self.batches(before)).drop("batch_id")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` column."""
        schema = StructType(list(self.schema)).add("batch_id", "long")
        if not batch_ids:
            return create_empty_df(self.spark, schema)
        paths = [
            f"{self.folder.path}/{_BATCH_PARTITION_PREFIX}{batch_id}"
            for batch_id in batch_ids
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*paths).select(*schema.names)


class SnapshotTable:
    """A versioned table where every write is a full snapshot.

    With ``kept_versions=1`` it is also readable with ``spark.read.parquet(path)``. The default
    retention lets a streaming job replay a batch and gives readers about five minutes to finish.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, kept_versions: int = 15
    ):
        self.versions = BatchLog(spark, path, schema)
        self.kept_versions = kept_versions

    def create(self) -> None:
        """Create the table if it does not exist."""
        self.versions.create()

    def batches(self) -> list[int]:
        return self.versions.batches()

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the current snapshot."""
        self.versions.append(rows, batch_id)
        self.versions.retire(before=min(self.batches()[-self.kept_versions :]))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the last one preceding batch ``before``."""
        return self.versions.read_batches(self.versions.batches(before)[-1:]).drop(
            "batch_id"
        )


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only the changed rows, so its cost scales with batch size, not table size.
    Reads deduplicate by key, keeping the row with the largest ``newest_by``. Changes are
    periodically compacted into a new base snapshot to keep reads fast. The base is partitioned by
    ``partition_by`` and retains only rows that match the predicate returned by ``keep``.
    """

    MERGE_EVERY = 20
    """Number of upserts between compaction checks."""

    MERGE_SHARE = 0.1
    """Minimum ratio of change size to base size that triggers compaction."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        newest_by: str = "batch_id",
        partition_by: Sequence[str] = (),
        keep: Callable[[], Column] = lambda: lit(True),
    ):
        self.bases = BatchLog(spark, f"{path}/bases", schema, partition_by)
        self.changes = BatchLog(spark, f"{path}/changes", schema)
        self.keys = list(keys)
        self.newest_by = newest_by
        self.keep = keep

    def create(self) -> None:
        """Create the table if it does not exist."""
        self.changes.create()

    def batches(self) -> list[int]:
        return self.changes.batches()

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Insert the rows, replacing any with the same key. Keys must be unique within ``rows``."""
        self.changes.append(rows, batch_id)
        base_ids, change_ids = self._needed()
        if change_ids and len(change_ids) % self.MERGE_EVERY == 0:
            base_bytes = sum(
                self.bases.batch_folder(batch).size() for batch in base_ids
            )
            change_bytes = sum(
                self.changes.batch_folder(batch).size() for batch in change_ids
            )
            if change_bytes >= self.MERGE_SHARE * base_bytes:
                # Sort by the last key, often a timestamp, so filtered reads skip most of the base.
                compacted_df = (
                    self.read().filter(self.keep()).sortWithinPartitions(self.keys[-1])
                )
                self.bases.append(compacted_df, change_ids[-1])
                # Keep the previous base: readers or a replay of this batch may still need it.
                for previous_base_id in base_ids:
                    self.bases.retire(before=previous_base_id)
                    self.changes.retire(before=previous_base_id + 1)

    def read(
        self, before: int | None = None, narrow: DataFrameFilter | None = None
    ) -> DataFrame:
        """Read the current table state, or the state preceding batch ``before``.

        ``narrow`` filters the stored rows before deduplication to reduce the shuffle. If it
        keeps one version of a key, it must keep all later versions.
        """
        base_ids, change_ids = self._needed(before)
        df = self.changes.read_batches(change_ids)
        if base_ids:
            df = df.unionByName(self.bases.read_batches(base_ids))
        if narrow:
            df = narrow(df)
        if len(base_ids) + len(change_ids) > 1:
            df = self._newest(df)
        return df.select(*self.changes.schema.names)

    def _needed(self, before: int | None = None) -> tuple[list[int], list[int]]:
        base_ids = self.bases.batches(before)[-1:]
        return base_ids, [
            i for i in self.changes.batches(before) if not base_ids or i > base_ids[0]
        ]

    def _newest(self, rows: DataFrame) -> DataFrame:
        value_cols = [
            name for name in self.changes.schema.names if name not in self.keys
        ]
        latest_values = (
            max_by(name, self.newest_by).alias(name) for name in value_cols
        )
        return rows.groupBy(*self.keys).agg(*latest_values)


class GroupedTable(KeyedTable):
    """A table with any number of rows per key. An upsert replaces all rows for a key."""

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest_df = rows.groupBy(*self.keys).agg(
            F.max(self.newest_by).alias(self.newest_by)
        )
        return lookup(rows, latest_df, [*self.keys, self.newest_by], "left_semi")
