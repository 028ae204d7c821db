"""Helpers for building small test corpora. All words, hosts and pages are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.helpers import create_df

# Names that collide with the operators' temporary or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "block",
    "spans",
    "fingerprint",
    "node",
    "fields",
    "found",
    "row",
    "keep",
    "_0",
    "a.b",
]


def words(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    letters = "abcdeéilmnñorstu"
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(count)]


def prose(seed: int, count: int = 60) -> str:
    return " ".join(words(seed, count))


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return create_df(
        spark, schema, [dict(zip(schema.names, row, strict=True)) for row in rows]
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(query).fetchall()
