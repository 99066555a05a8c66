"""A Parquet table partitioned by hour, for history where each batch reads only a few hours.

Each part is a directory ``hour_s=H/part=F_L_G`` with that hour's rows from batches ``F`` to ``L``,
rewritten ``G`` times. Parts are committed by an atomic rename, and a part's name alone determines
which parts it supersedes. Those are then removed, so ``spark.read.parquet(path)`` can also read the
table. After a crash between the two steps, this module's reads remain correct, and the next write
to the hour completes the cleanup. Concurrent writers are not supported.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, regexp_extract, sequence
from pyspark.sql.types import StructType

from clicksieve.functions.times import floor_div, floor_to, saturating_add
from clicksieve.settings import HOUR_S
from clicksieve.storage.folders import Folder
from clicksieve.storage.tables import cast_to_schema, create_empty_df

WRAP_HOURS = 1024
"""Client timestamps can fall in any hour, so hours this far apart share a partition. This bounds
the number of partitions a batch can touch and the metadata collected for them."""

MERGED_PARTS = 8
"""Number of parts with similar batch spans that triggers compaction of an hour."""

HourRanges = dict[int, tuple[int, int]]
"""Maps hour partitions to the inclusive range of epoch seconds needed from each."""


class _Part(NamedTuple):
    first: int
    last: int
    generation: int = 0

    def span(self) -> int:
        return self.last - self.first + 1

    def covers(self, other: "_Part") -> bool:
        contains_range = self.first <= other.first and other.last <= self.last
        return contains_range and self.generation > other.generation

    def name(self, hour: int) -> str:
        return f"hour_s={hour}/part={self.first}_{self.last}_{self.generation}"


def wrapped_hour(time: Column) -> Column:
    return pmod(floor_div(time, HOUR_S), lit(WRAP_HOURS)) * HOUR_S


def get_hour_ranges(
    rows: DataFrame, time: str, before_s: int = 0, after_s: int = 0
) -> HourRanges:
    """Return time bounds per wrapped hour that overlaps any ``[time - before_s, time + after_s]``."""
    start = saturating_add(col(time), -before_s)
    end = saturating_add(col(time), after_s)
    epoch_hour = explode(sequence(floor_div(start, HOUR_S), floor_div(end, HOUR_S)))
    hour = pmod("reached", lit(WRAP_HOURS)) * HOUR_S
    ranges_df = (
        rows.withColumn("reached", epoch_hour)
        .groupBy(hour)
        .agg(F.min(start), F.max(end))
    )
    return {hour_s: (start_s, end_s) for hour_s, start_s, end_s in ranges_df.collect()}


class HourlyTable:
    """A table partitioned by the hour of the epoch-seconds column ``time``.

    Disable ``wraps`` only for trusted timestamps.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, time: str, wraps: bool = True
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.time = time
        self.hour = wrapped_hour(col(time)) if wraps else floor_to(col(time), HOUR_S)

    def create(self) -> None:
        """Create the table if it does not exist."""
        self.folder.create()

    def hours(self) -> list[int]:
        return self.folder.numbers("hour_s=")

    def batches(self) -> list[int]:
        """Return the latest batch ID of each hour partition."""
        return [part.last for hour in self.hours() for part in self._parts(hour)[-1:]]

    def append(self, rows: DataFrame, batch_id: int, as_dealt: bool = False) -> None:
        """Append the rows, skipping hour partitions that already contain this batch.

        Rows are rebalanced into a few files, and earlier parts are compacted periodically.
        ``as_dealt`` skips both steps, so each task writes its own files.
        """
        if as_dealt:
            self._write(rows, batch_id, replaced=())
        else:
            self._merge(
                self._write(self._gathered(rows), batch_id, replaced=()), batch_id
            )

    def replace(self, rows: DataFrame, hours: Iterable[int], batch_id: int) -> None:
        """Like :meth:`append`, but overwrite the given hour partitions."""
        self._merge(self._write(self._gathered(rows), batch_id, set(hours)), batch_id)

    def rewrite(
        self, rows: DataFrame, hours: Iterable[int], rows_per_file: int
    ) -> None:
        """Rewrite the current rows of the given hour partitions into new files."""
        self._store_over(
            rows, {hour: self._parts(hour) for hour in hours}, rows_per_file
        )

    def amend(
        self, ranges: HourRanges, update: Callable[[DataFrame], DataFrame], before: int
    ) -> None:
        """Apply ``update`` to rows of earlier batches. It must add an ``is_changed`` flag column.

        Only ``ranges`` are checked for changes. Each hour is rewritten from its first changed part.
        """
        if not ranges:
            return
        changed_df = update(self._scan_spans(ranges, before)).filter("is_changed")
        first_batch = regexp_extract("file", r"/part=(\d+)_[^/]*/[^/]*$", 1).try_cast(
            "long"
        )
        stale_parts = {
            hour: [
                part
                for part in self._parts(hour)
                if first <= part.first and part.last < before
            ]
            for hour, first in changed_df.groupBy("hour_s")
            .agg(F.min(first_batch))
            .collect()
        }
        self._store_over(
            self._gathered(update(self._scan_parts(stale_parts))), stale_parts
        )

    def read(
        self, hours: Iterable[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read ``hours`` (default: all), optionally only parts that end before batch ``before``."""
        return self.scan(hours, before).select(*self.schema.names)

    def read_spans(self, ranges: HourRanges, before: int | None = None) -> DataFrame:
        """Read the rows in ``ranges``, using partition pruning and row group skipping."""
        return self._scan_spans(ranges, before).select(*self.schema.names)

    def scan(
        self, hours: Iterable[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but add ``hour_s``, ``file`` and ``place`` (row index in the file)."""
        parts_by_hour = {
            hour: [
                part
                for part in self._parts(hour)
                if before is None or part.last < before
            ]
            for hour in (
                self.hours() if hours is None else set(hours) & set(self.hours())
            )
        }
        return self._scan_parts(parts_by_hour)

    def tidy(self, hours: Iterable[int]) -> None:
        """Remove superseded parts from the given hour partitions."""
        for hour in hours:
            all_parts = self._stored(hour)
            for part in all_parts:
                if any(other.covers(part) for other in all_parts):
                    self.folder.retire(part.name(hour))

    def _stored(self, hour: int) -> list[_Part]:
        names = (self.folder / f"hour_s={hour}").names()
        return sorted(
            _Part(*map(int, name.removeprefix("part=").split("_"))) for name in names
        )

    def _parts(self, hour: int) -> list[_Part]:
        all_parts = self._stored(hour)
        return [
            part
            for part in all_parts
            if not any(other.covers(part) for other in all_parts)
        ]

    def _scan_spans(self, ranges: HourRanges, before: int | None) -> DataFrame:
        hours = [hour for hour in self.hours() if hour in ranges]
        filters = [
            f"{self.time} BETWEEN {ranges[hour][0]} AND {ranges[hour][1]}"
            for hour in hours
        ]
        return self.scan(hours, before).filter(" OR ".join(filters) or "false")

    def _scan_parts(self, by_hour: dict[int, list[_Part]]) -> DataFrame:
        paths = [
            f"{self.folder.path}/{p.name(h)}"
            for h, parts in by_hour.items()
            for p in parts
        ]
        if paths:
            df = self.spark.read.schema(self.schema).parquet(*paths)
            file_path = col("_metadata.file_path")
            row_index = col("_metadata.row_index")
        else:
            df = create_empty_df(self.spark, self.schema)
            file_path = lit("")
            row_index = lit(0)
        return df.withColumns(
            {"hour_s": self.hour, "file": file_path, "place": row_index}
        )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by hour, splitting skewed hours, and sort by time to enable data skipping."""
        hourly_df = rows.select(*cast_to_schema(self.schema)).withColumn(
            "hour_s", self.hour
        )
        return hourly_df.hint("rebalance", "hour_s").sortWithinPartitions(
            "hour_s", self.time
        )

    def _write(
        self, rows: DataFrame, batch_id: int, replaced: Iterable[int]
    ) -> list[int]:
        """Write a batch and return the affected hour partitions that already existed."""
        existing_hours = set(self.hours())
        with self.folder.scratch("_staging") as staging:
            hours = sorted({*self._stage(rows, staging), *replaced})
            for hour in hours:
                parts = self._parts(hour) if hour in existing_hours else []
                if all(part.last < batch_id for part in parts):
                    target = _Part(batch_id, batch_id)
                    target = (
                        _make_compacted_part([*parts, target])
                        if hour in replaced
                        else target
                    )
                    (staging / f"hour_s={hour}").create()
                    staging.publish(f"hour_s={hour}", self.folder / target.name(hour))
        return [hour for hour in hours if hour in existing_hours]

    def _merge(self, hours: list[int], batch_id: int) -> None:
        """Compact small parts from earlier batches. Each row is rewritten once per size tier."""
        parts_to_compact = {}
        for hour in hours:
            parts = [part for part in self._parts(hour) if part.last < batch_id]
            # Skip a part as long as it spans more batches than all later parts combined.
            while (
                len(parts) > 1
                and parts[0].span() > _make_compacted_part(parts[1:]).span()
            ):
                del parts[0]
            if len(parts) >= MERGED_PARTS:
                parts_to_compact[hour] = parts
        if parts_to_compact:
            self._store_over(
                self._gathered(self._scan_parts(parts_to_compact)), parts_to_compact
            )
        self.tidy(hours)

    def _store_over(
        self,
        rows: DataFrame,
        stale_parts: dict[int, list[_Part]],
        rows_per_file: int = 0,
    ) -> None:
        if not stale_parts:
            return
        with self.folder.scratch("_staging") as staging:
            self._stage(rows, staging, rows_per_file)
            for hour, parts in stale_parts.items():
                (staging / f"hour_s={hour}").create()
                staging.publish(
                    f"hour_s={hour}",
                    self.folder / _make_compacted_part(parts).name(hour),
                )
                self.tidy([hour])

    def _stage(
        self, rows: DataFrame, staging: Folder, rows_per_file: int = 0
    ) -> list[int]:
        hour = col("hour_s") if "hour_s" in rows.columns else self.hour.alias("hour_s")
        writer = rows.select(*cast_to_schema(self.schema), hour).write.partitionBy(
            "hour_s"
        )
        writer.option("maxRecordsPerFile", rows_per_file).mode("append").parquet(
            staging.path
        )
        return staging.numbers("hour_s=")


def _make_compacted_part(parts: list[_Part]) -> _Part:
    return _Part(
        parts[0].first, parts[-1].last, max(part.generation for part in parts) + 1
    )
