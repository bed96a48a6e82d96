"""Query the corpus tables with DuckDB to get expected results independently of Spark."""

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.support import assert_same_rows, rows


def select(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the corpus tables in ``data_dir`` and return its columns and rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "pages", "embeddings", "conversations"):
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    columns, expected = select(data_dir, query)
    assert df.columns == columns
    assert_same_rows(rows(df), expected)
