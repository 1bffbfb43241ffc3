"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickweave.session import BROADCAST_ROWS_SETTING, TASK_ROWS_SETTING
from tickweave.sources.tables import SCHEMAS

Rows = DataFrame | pa.Table | Iterable[Sequence]

START = datetime(2024, 1, 1, tzinfo=UTC)

# Force small inputs through the large-data code paths: keys split across tasks, and shuffle or salted joins.
SMALL_TASK_CONF = {
    TASK_ROWS_SETTING: "4",
    BROADCAST_ROWS_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after 2024-01-01 00:00 UTC."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a DDL schema, padding short tuples with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame from tuples. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def append_rows(data_dir: Path, name: str, rows: Iterable[Sequence] | pa.Table) -> None:
    """Append rows to an input table in `data_dir` as a new Parquet file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(rows, SCHEMAS[name])
    )
    name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it, so a running streaming query never reads a partial file.
    pq.write_table(arrow_table, table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / name)


def make_record(
    offset: int, key: str | None, value: str | bytes | None, seconds: float = 0
) -> tuple:
    """Build a record for partition 0 of the `trades` topic."""
    payload = value.encode() if isinstance(value, str) else value
    return (
        offset,
        None if key is None else key.encode(),
        payload,
        "trades",
        0,
        at(seconds),
        0,
    )


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result: Rows) -> list[tuple]:
    """Collect a DataFrame, Arrow table or iterable of rows as tuples, normalising timestamps to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return [tuple(_to_utc(value) for value in row) for row in result]


def assert_rows_equal(actual: Rows, expected: Rows) -> None:
    """Assert that both results contain the same rows in any order. Floats use a relative tolerance of 1e-9."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual_rows, expected_rows = (
        sorted(collect_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_utc(value: object) -> object:
    if not isinstance(value, datetime):
        return value
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    )


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, int | float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-15)
    return one == other
