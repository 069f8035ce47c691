"""Builders for small test inputs. All log lines, addresses and user names are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.schemas import ACCESS_LINES_SCHEMA, LOG_TABLE_SCHEMA

NOON = datetime(2024, 3, 7, 12, tzinfo=UTC)
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def line(
    time: datetime | str = NOON,
    address: str = "10.0.0.1",
    request: str = "GET /a HTTP/1.1",
    status: int | str = 200,
    user: str = "-",
    size: int | str = 12,
    referrer: str = "-",
    agent: str = "WebView",
) -> str:
    """Format an access log line from the given fields."""
    if isinstance(time, datetime):
        time = f"{time:%d/%b}/{time.year:04}:{time:%H:%M:%S %z}"
    return f'{address} - {user} [{time}] "{request}" {status} {size} "{referrer}" "{agent}"'


def log_row(
    date: str = "2024-03-07",
    address: str | None = "10.0.0.1",
    path: str | None = "/a",
    device: str | None = "desktop",
    status: str | None = "200",
) -> tuple:
    """Build a log table row. The defaults match the result of cleaning ``line()``."""
    return (address, "GET", path, date, device, status)


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_parquet(path: Path, rows: Iterable[Sequence], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_files(base_dir: Path, files: Mapping[str, bytes | Sequence[str]]) -> str:
    """Write files, given as bytes or lines, under ``base_dir`` and return its path."""
    base_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        body = content if isinstance(content, bytes) else "\n".join(content).encode()
        (base_dir / name).write_bytes(body)
    return str(base_dir)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_logs_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, LOG_TABLE_SCHEMA)


def deliveries(
    lines: Iterable[str | None], received_at: datetime = NOON
) -> list[tuple]:
    """Wrap lines as log collector records, with line IDs starting at 0."""
    return [(line_id, "web-1", received_at, text) for line_id, text in enumerate(lines)]


def make_access_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return make_df(spark, deliveries(lines), ACCESS_LINES_SCHEMA)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first. Timestamps are in UTC."""
    return in_order(zip(*df.toArrow().to_pydict().values()))


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def list_data_files(path: Path | str) -> set[str]:
    """Return the relative paths of all Parquet files under ``path``, including hidden ones."""
    return {str(file.relative_to(path)) for file in Path(path).rglob("*.parquet")}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
