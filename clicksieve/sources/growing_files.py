"""Streaming source that tails append-only files.

Spark's file source reads each file once and ignores later appends. This source tracks a byte
offset per file and reads the appended data in parallel, split into byte ranges.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SPLIT_BYTES = 32 << 20

_LOOK_BACK_BYTES = 64 << 10


def tail_lines(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Stream lines from all files under ``path`` (a URI or an absolute path) as they grow.

    The columns are ``file_name``, ``byte_offset``, ``landed_at`` and ``line_text``. A line is read
    once its trailing newline is written. Files must be append-only, and names must not be reused.
    Every batch records the sizes of all files, so move completed files out periodically.
    """
    # Pickle this module by value so that executors don't need it installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(GrowingFilesDataSource)
    return spark.readStream.load(
        path, GrowingFilesDataSource.name(), split_bytes=split_bytes
    )


class GrowingFilesDataSource(DataSource):
    def schema(self) -> str:
        return "file_name string, byte_offset bigint, landed_at timestamp, line_text string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _GrowingFilesStreamReader(
            self.options["path"], int(self.options["split_bytes"])
        )


@dataclass
class _ByteRange:
    """A file split covering the lines whose trailing newline is in ``[start, end)``."""

    file_name: str
    start: int
    end: int
    modified_us: int


@dataclass
class _GrowingFilesStreamReader(DataSourceStreamReader):
    """Stream reader whose offsets map each file to its size and modification time."""

    path: str
    split_bytes: int

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        fs, root = FileSystem.from_uri(self.path)
        entries = fs.get_file_info(FileSelector(root, recursive=True))
        files = {entry.path.removeprefix(root).lstrip("/"): entry for entry in entries}
        return {
            name: [entry.size, entry.mtime_ns // 1000]
            for name, entry in sorted(files.items())
            if entry.is_file
            and not any(part.startswith((".", "_")) for part in name.split("/"))
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Split large appends and combine small ones into partitions of about ``split_bytes``."""
        ranges_by_partition = defaultdict(list)
        planned_bytes = 0
        for name, (size, modified_us) in end.items():
            previous_size, _ = start.get(name, (0, None))
            if size < previous_size:
                raise OSError(f"{name} has shrunk from {previous_size} to {size} bytes")
            for range_start in range(previous_size, size, self.split_bytes):
                range_end = min(range_start + self.split_bytes, size)
                byte_range = _ByteRange(name, range_start, range_end, modified_us)
                ranges_by_partition[planned_bytes // self.split_bytes].append(
                    byte_range
                )
                planned_bytes += range_end - range_start
        return [
            InputPartition(byte_ranges) for byte_ranges in ranges_by_partition.values()
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(self.path)
        for byte_range in partition.value:
            with fs.open_input_file(
                f"{root.rstrip('/')}/{byte_range.file_name}"
            ) as file:
                start = _find_line_start(file, byte_range.start)
                *lines, _partial_line = file.read_at(
                    byte_range.end - start, start
                ).split(b"\n")
            if lines:
                yield _to_record_batch(lines, start, byte_range)


def _to_record_batch(
    lines: list[bytes], start: int, byte_range: _ByteRange
) -> pa.RecordBatch:
    offsets = accumulate((len(line) + 1 for line in lines[:-1]), initial=start)
    landed_at = pa.scalar(byte_range.modified_us, pa.timestamp("us", "UTC"))
    return pa.record_batch(
        {
            "file_name": pa.repeat(byte_range.file_name, len(lines)),
            "byte_offset": pa.array(offsets, pa.int64()),
            "landed_at": pa.repeat(landed_at, len(lines)),
            "line_text": [
                line.removesuffix(b"\r").decode(errors="replace") for line in lines
            ],
        }
    )


def _find_line_start(file: pa.NativeFile, position: int) -> int:
    """Return the start offset of the line containing the byte at ``position``."""
    while position > 0:
        chunk_start = max(position - _LOOK_BACK_BYTES, 0)
        newline_index = file.read_at(position - chunk_start, chunk_start).rfind(b"\n")
        if newline_index >= 0:
            return chunk_start + newline_index + 1
        position = chunk_start
    return 0
