"""Helpers for building small test datasets and comparing results."""

import json
import random
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from clicksieve import Windowing
from clicksieve.operators.cleaning import with_counters
from clicksieve.sources.tables import SCHEMAS

NOON = 1_741_608_000
"""Unix timestamp in seconds, aligned to an hour boundary."""

FILES_PER_TABLE = 3

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def epoch_to_datetime(epoch_s: int, micros: int = 0) -> datetime:
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(
        seconds=epoch_s, microseconds=micros
    )


def make_message(
    ip: str, unix_time: int, category_id: int = 1, kind: str = "click"
) -> str:
    fields = {
        "unix_time": unix_time,
        "category_id": category_id,
        "ip": ip,
        "typeID": kind,
    }
    return json.dumps(fields)


def make_events(spark: SparkSession, events: Iterable[tuple]) -> DataFrame:
    """Build valid events with sequential IDs from ``(ip, unix_time, category_id, type_id)``."""
    schema = (
        "event_id long, ip string, unix_time long, category_id long, type_id string"
    )
    records = [(event_id, *event) for event_id, event in enumerate(events)]
    return with_counters(spark.createDataFrame(records, schema), "type_id")


def make_clicks(spark: SparkSession, clicks: Iterable[tuple]) -> DataFrame:
    """Build valid click requests from ``(ip, url, event_s)`` tuples."""
    schema = "ip string, url string, event_s long, clicks long"
    return spark.createDataFrame([(*click, 1) for click in clicks], schema)


def random_events(seed: int, count: int = 400, span_s: int = 4000) -> list[tuple]:
    """Generate tuples for :func:`make_events` before and after the epoch, skewed toward one IP."""
    rng = random.Random(seed)
    return [
        (rng.choice("aaabc"), rng.randrange(-span_s, span_s), rng.randrange(9), kind)
        for kind in rng.choices(["click", "view"], k=count)
    ]


def extreme_events() -> list[tuple]:
    """Return tuples for :func:`make_events` with timestamps at and near both int64 bounds."""
    offsets = (0, 1, 6, 7, 8, 59, 599, 600, 601, 700, 10**9)
    return [
        ("a", time, offset % 3, "view")
        for offset in offsets
        for time in (offset - 2**63, 2**63 - 1 - offset)
    ]


def fits_int64(*numbers: int) -> bool:
    return all(-(2**63) <= number < 2**63 for number in numbers)


def reference_window_totals(
    events: Iterable[tuple], windowing: Windowing
) -> list[tuple]:
    """Compute ``(ip, start, clicks, views, n_categories)`` per IP and window by brute force."""
    windows = defaultdict(list)
    for ip, time, category, kind in events:
        for start in range(
            time - time % windowing.slide, time - windowing.size, -windowing.slide
        ):
            windows[ip, start].append((category, kind == "click"))
    totals = []
    for key, window_events in sorted(windows.items()):
        categories, clicks = zip(*window_events)
        totals.append(
            (*key, sum(clicks), len(clicks) - sum(clicks), len(set(categories)))
        )
    return totals


def write_rows(path: Path, table: str, records: Sequence[tuple]) -> None:
    """Write records to a single Parquet file using an archive table's schema."""
    fields = [field.split() for field in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    path.parent.mkdir(exist_ok=True)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    pq.write_table(pa.Table.from_pylist(row_dicts, schema), path)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each archive table as multiple Parquet files. Omitted tables are written empty."""
    for name in SCHEMAS:
        for part in range(FILES_PER_TABLE):
            records = tables.get(name, [])[part::FILES_PER_TABLE]
            write_rows(data_dir / f"{name}.parquet" / f"{part}.parquet", name, records)
    return str(data_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_records(map(tuple, df.select(*columns or "*").collect()))


def sql_result(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL on the archive tables in DuckDB and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], _sort_records(
            cursor.fetchall()
        )


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return sql_result(sql, data_dir)[1]


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that columns and rows, including duplicates, match the SQL. Return the row count."""
    columns, expected = sql_result(sql, data_dir)
    actual = rows(result)
    assert result.columns == columns, f"columns {result.columns} instead of {columns}"
    for actual_row, expected_row in zip(actual, expected):
        approx_row = tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == approx_row, f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    return len(actual)


def run_selected_checks(request, check: Callable[..., int]) -> dict[Callable, Future]:
    """Call ``check(plan, sql)`` for each selected test that uses the requesting fixture.

    Checks run concurrently because small queries leave most cores idle. The returned futures are
    keyed by plan so that each test can retrieve its own result.
    """
    sql_by_plan = {
        item.callspec.params["plan"]: item.callspec.params["sql"]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            plan: pool.submit(check, plan, sql) for plan, sql in sql_by_plan.items()
        }


def _sort_records(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(record: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in record
        ]

    return sorted(records, key=sort_key)
