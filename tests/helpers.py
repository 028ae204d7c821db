"""Helpers for building small test tables and comparing results."""

import json
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayline.sources import export
from assayline.sources.tables import Table

DAY = "2024-01-01"


def at(text: str) -> datetime:
    """Parse an ISO string as a UTC datetime. The date defaults to ``DAY`` if omitted."""
    return datetime.fromisoformat(text if "-" in text else f"{DAY} {text}").replace(
        tzinfo=UTC
    )


def parse_naive_utc(text: str) -> datetime:
    """Parse an ISO string as a naive UTC datetime, matching the output of :func:`collect_rows`."""
    return at(text).replace(tzinfo=None)


def transaction(
    transaction_id: str | None, time: str = "10:00", **changes: object
) -> dict:
    """Build a valid transaction with both the Bronze and Silver columns, then apply ``changes``."""
    event_ts = at(time)
    return {
        "transaction_id": transaction_id,
        "user_id": "1001",
        "amount": 10.0,
        "currency": "USD",
        "timestamp": event_ts.isoformat().replace("+00:00", "Z"),
        "event_ts_utc": event_ts,
        "event_date": event_ts.date(),
        "batch_id": 0,
        "ingested_at": event_ts,
        "ingestion_date": event_ts.date(),
    } | changes


def make_json_body(row: Mapping, **extra_fields: object) -> bytes:
    fields = ("transaction_id", "user_id", "amount", "currency", "timestamp")
    return json.dumps({name: row[name] for name in fields} | extra_fields).encode()


def make_message(
    offset: int, body: bytes | None, partition: int = 0, time: str = "10:00"
) -> dict:
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "broker_ts": at(time),
        "body": body,
    }


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def add_parquet_file(
    directory: str | Path, schema: StructType, rows: Iterable[Mapping]
) -> None:
    """Atomically add a Parquet file to a directory, as an upstream job would."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(_to_arrow_table(schema, rows), Path(directory, f".{name}"))
    Path(directory, f".{name}").rename(Path(directory, name))


def append_rows(table: Table, *rows: Mapping) -> None:
    """Append rows to a table, writing one new file per partition."""
    partition_col = table.partition_by
    if partition_col is None:
        add_parquet_file(table.path, table.schema, rows)
        return
    file_schema = StructType(
        [field for field in table.schema if field.name != partition_col]
    )
    for value in {row[partition_col] for row in rows}:
        directory = (
            f"{table.path}/{partition_col}={value or '__HIVE_DEFAULT_PARTITION__'}"
        )
        add_parquet_file(
            directory, file_schema, [row for row in rows if row[partition_col] == value]
        )


def write_export(directory: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Add one Parquet file to each given table of the export in ``directory``."""
    for name, rows in tables.items():
        add_parquet_file(
            export.get_table_path(str(directory), name), export.SCHEMAS[name], rows
        )
    return str(directory)


def data_files(table: Table) -> set[str]:
    """Return the table's data file paths, relative to its root directory."""
    files = (
        path.relative_to(table.path) for path in Path(table.path).rglob("*.parquet")
    )
    return {str(path) for path in files if not str(path).startswith("_")}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, converting timestamps to naive UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    values = [map(_to_naive_utc, column.to_pylist()) for column in table.columns]
    return sorted(zip(*values), key=_sort_key)


def collect_values(df: DataFrame, column: str = "transaction_id") -> list:
    return [value for (value,) in collect_rows(df, column)]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order. Floats may differ by rounding error; NaN equals NaN."""
    actual = sorted(actual, key=_match_key)
    expected = sorted(expected, key=_match_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against an export and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in export.SCHEMAS:
            path = Path(export.get_table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    return run_sql(data_dir, query)[1]


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    columns, expected = run_sql(data_dir, query)
    assert expected, "the data gives this statement nothing to return"
    assert df.columns == columns
    assert_same_rows(collect_rows(df), expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a crash."""


@contextmanager
def failing(owner: object, name: str, after_calls: int = 0) -> Iterator[None]:
    """Patch a function to raise :class:`SimulatedCrash` after its first ``after_calls`` calls."""
    original = getattr(owner, name)
    call_counter = count()

    def wrapper(*args: object, **kwargs: object) -> object:
        if next(call_counter) >= after_calls:
            raise SimulatedCrash(name)
        return original(*args, **kwargs)

    with patch.object(owner, name, wrapper):
        yield


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))


def _to_naive_utc(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row: Sequence) -> list[tuple]:
    """Return a key that sorts nulls first and NaN last, as Spark does."""
    return [
        (0,) if value is None else (2,) if _is_nan(value) else (1, value)
        for value in row
    ]


def _match_key(row: Sequence) -> tuple[list, list]:
    """Return a key that sorts by non-float columns first, so rounding cannot misalign rows."""
    return _sort_key(
        [None if isinstance(value, float) else value for value in row]
    ), _sort_key(row)


def _is_nan(value: object) -> bool:
    return isinstance(value, float) and math.isnan(value)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, abs_tol=1e-12) or (
            _is_nan(left) and _is_nan(right)
        )
    return type(left) is type(right) and left == right
