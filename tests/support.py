"""Test helpers for Spark sessions, row comparisons and DuckDB reference queries."""

import math
import re
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from parcelscope.queries import sql
from parcelscope.session import get_spark
from parcelscope.sources.schemas import SCHEMAS


def create_local_spark_session(folder: Path) -> SparkSession:
    """Create a local session in a daylight saving time zone, which must not affect results."""
    spark = get_spark(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.warehouse.dir": str(folder / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(str(folder / "checkpoints"))
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each unique key to its column values: a scalar for one column, otherwise a tuple."""
    records = rows(df, key, *columns)
    by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in records}
    assert len(by_key) == len(records), f"{key} repeats"
    return by_key


def collect_single_row(df: DataFrame):
    (row,) = df.collect()
    return row


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    def sort_key(row: tuple) -> list[str]:
        return [repr(value) for value in row if not isinstance(value, float)]

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return type(a) is type(b) and a == b

    assert len(actual) == len(expected)
    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def run_duckdb_query(
    folder: str | Path, statement: str
) -> tuple[list[str], list[tuple]]:
    """Run SQL against the raw tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def query_fact_rows(
    folder: str | Path, select: str, where: str = "true"
) -> list[tuple]:
    """Query the fact table in DuckDB to provide input for brute-force reference implementations."""
    statement = (
        f"-- uses: fact_orders\nSELECT {select} FROM fact_orders WHERE {where}\n"
    )
    return run_duckdb_query(folder, sql.inline_dependencies(statement))[1]


def assert_matches_sql(
    df: DataFrame, folder: str | Path, query_name: str, ordered=False
) -> None:
    columns, expected = run_duckdb_query(folder, sql.load_statement(query_name))
    assert df.columns == columns
    assert_same_rows(rows(df), expected, ordered)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_unfiltered_shuffled_scans(df: DataFrame) -> list[str]:
    """Return the paths of Parquet scans that feed an exchange with no prior join or key filter."""

    def walk(node, feeds_exchange: bool) -> list[str]:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return walk(node.initialPlan(), feeds_exchange)
        if name.startswith("Scan parquet"):
            key_filter = re.search(
                r"(In|EqualTo)\(\w*id,", node.metadata().apply("PushedFilters")
            )
            return [node.relation().location().rootPaths().toString()] * (
                feeds_exchange and not key_filter
            )
        feeds_exchange = "Exchange" in name or (feeds_exchange and "Join" not in name)
        return [
            scan
            for n in range(children.size())
            for scan in walk(children.apply(n), feeds_exchange)
        ]

    return walk(df._jdf.queryExecution().executedPlan(), False)


def count_parquet_rows(uris) -> int:
    return sum(pq.read_metadata(unquote(urlparse(uri).path)).num_rows for uri in uris)
