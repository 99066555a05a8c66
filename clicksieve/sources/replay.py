"""Replay archived rows to a streaming job in arrival order."""

from collections.abc import Iterator
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, unix_seconds

from clicksieve.functions.times import floor_div
from clicksieve.sources.files import read_lines
from clicksieve.storage.folders import get_shared_folder

DELIVERY_ROWS_PER_CORE = 20_000_000
MIN_ROWS_PER_FILE = 10_000


def deliveries(
    df: DataFrame,
    arrival_col: str,
    count: int | None = None,
    as_text: str | None = None,
) -> Iterator[tuple[DataFrame, bool]]:
    """Split ``df`` into equal time intervals by ``arrival_col`` and replay them one at a time.

    Each iteration moves the next interval's files into a landing directory, then yields a stream
    over that directory and whether this is the last interval. The job should process all available
    data before the next iteration. ``count`` is the number of intervals; by default it is derived
    from the rows per core, with a minimum of two. If ``as_text`` names a column, only that column
    is replayed, as text files. The landing directory is deleted at the end.
    """
    spark = df.sparkSession
    arrival_s = unix_seconds(arrival_col)
    n_rows, start, end = (
        df.agg(F.count("*"), F.min(arrival_s), F.max(arrival_s)).fillna(0).first()
    )
    rows_per_core = n_rows / spark.sparkContext.defaultParallelism
    count = count or max(2, ceil(rows_per_core / DELIVERY_ROWS_PER_CORE))
    # Interval k starts at start + floor(k * (end - start) / count).
    interval_index = floor_div((arrival_s - start + 1) * count - 1, max(end - start, 1))
    writer = (
        df.select(as_text or "*", least(interval_index, lit(count - 1)).alias("span"))
        .write.partitionBy("span")
        .option(
            "maxRecordsPerFile", max(ceil(rows_per_core / count), MIN_ROWS_PER_FILE)
        )
    )
    with get_shared_folder(spark).scratch("replay") as temp_dir:
        staging_dir = temp_dir / "waiting"
        landing_dir = (temp_dir / "drop").create()
        writer.save(staging_dir.path, format="text" if as_text else "parquet")
        if as_text:
            stream_df = read_lines(spark, landing_dir.path, streaming=True)
        else:
            reader = spark.readStream.schema(df.schema)
            stream_df = reader.parquet(landing_dir.path, recursiveFileLookup=True)
        for index in range(count):
            partition_dir = staging_dir / f"span={index}"
            if partition_dir.exists():
                partition_dir.move_to(landing_dir / str(index))
            yield stream_df, index == count - 1
