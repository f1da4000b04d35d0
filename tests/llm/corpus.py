"""Helpers for building small corpus tables. All texts, URLs and pages in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def table(
    spark: SparkSession, values: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in values],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's columns, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "odd.name `here`")})


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect the rows into a dict indexed by the ``key`` column, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words that are unlikely to repeat within or across seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(5, 11)))
        for _ in range(count)
    ]


def random_text(seed: int, count: int) -> str:
    """Join the output of :func:`random_words` with spaces."""
    return " ".join(random_words(seed, count))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages", "benchmark", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(statement).to_arrow_table()
