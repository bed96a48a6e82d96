"""Helpers for creating, combining and reshaping DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.columns import alias_columns


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def create_literal_df(
    spark: SparkSession, name: str, values: Sequence[Any]
) -> DataFrame:
    """Create a single-column DataFrame from a short list.

    Use it to seed result rows that must exist even when the input is empty.
    """
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(name)
    )


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that expands each input row into one row per mapping.

    All mappings must define the same columns.
    """
    return F.inline(F.array(*(F.struct(*alias_columns(row)) for row in rows)))


def aggregate_per_column(
    df: DataFrame,
    columns: Iterable[str],
    label_column: str,
    build_aggregates: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Compute one row of aggregates per column, named in ``label_column``, in a single scan."""
    rows = (
        {label_column: F.lit(name), **build_aggregates(F.col(f"`{name}`"))}
        for name in columns
    )
    return df.agg(explode_rows(rows))
