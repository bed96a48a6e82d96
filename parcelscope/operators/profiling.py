"""Exact table profiling: shape, null counts, duplicates, key cardinality and join coverage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from parcelscope.functions.columns import ColumnLike
from parcelscope.functions.numbers import percent, weighted_count
from parcelscope.operators.frames import (
    explode_rows,
    create_literal_df,
    aggregate_per_column,
    union_with_label,
)
from parcelscope.operators.joins import null_safe_join
from parcelscope.operators.ranks import quantile, value_counts, with_ranks


def _count_by_keys(
    df: DataFrame, keys: Sequence[ColumnLike], name: str = "n_rows"
) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def _quoted_column(name: str) -> Column:
    return F.col(f"`{name}`")


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    shapes = {
        name: df.agg(
            F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
        )
        for name, df in tables.items()
    }
    return union_with_label(shapes, "table_name")


def null_profile(df: DataFrame) -> DataFrame:
    """Return the row count and null count for each column."""

    def build_metrics(value: Column) -> dict[str, Column]:
        return {"n_rows": F.count("*"), "n_null": F.count_if(value.isNull())}

    return aggregate_per_column(df, df.columns, "column_name", build_metrics)


def audit_table(df: DataFrame) -> DataFrame:
    """Return null statistics per column, along with the table's shape and duplicate row count.

    Uses a single scan: nulls are counted on distinct rows, weighted by their frequency.
    ``has_nulls`` is based on the rounded percentage, so it ignores null rates that round to zero.
    """
    columns = df.columns
    null_counts = F.array(
        *(weighted_count("_copies", _quoted_column(name).isNull()) for name in columns)
    )
    totals_df = _count_by_keys(df, list(map(_quoted_column, columns)), "_copies").agg(
        weighted_count("_copies").alias("n_rows"),
        weighted_count(F.col("_copies") - 1).alias("duplicate_rows"),
        F.map_from_arrays(F.lit(columns), null_counts).alias("nulls"),
    )
    null_pct = percent("n_null", "n_rows", 2)
    return totals_df.select(
        "*", F.explode("nulls").alias("column_name", "n_null")
    ).select(
        "column_name",
        "n_rows",
        F.lit(len(columns)).alias("n_columns"),
        "n_null",
        null_pct.alias("null_pct"),
        F.coalesce(null_pct > 0, F.lit(False)).alias("has_nulls"),
        "duplicate_rows",
    )


def content_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts per table and column, plus total length for strings.

    These metrics match for identical tables, so they can be used to validate a load. Columns are
    unpivoted to (position, value) pairs so that they all share one shuffle.
    """
    fields = [(name, field) for name, df in tables.items() for field in df.schema]

    def cast_to_string(field: StructField) -> Column:
        value = _quoted_column(field.name)
        # Add zero to normalise -0.0 to 0.0: they are equal but would cast to different strings.
        return (value + 0.0 if field.dataType == DoubleType() else value).cast("string")

    def unpivot_columns(df: DataFrame) -> DataFrame:
        values = F.array(*map(cast_to_string, df.schema))
        return df.select(F.posexplode(values).alias("position", "value"))

    keys = ["table_name", "position"]
    value = F.col("value")
    unpivoted_df = union_with_label(
        {name: unpivot_columns(df) for name, df in tables.items()}, "table_name"
    )
    stats_df = (
        _count_by_keys(unpivoted_df, [*keys, "value"], "n")
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_rows"),
            weighted_count("n", value.isNull()).alias("n_null"),
            F.count(value).alias("n_distinct"),
            weighted_count(F.col("n") * F.length(value)).alias("n_chars"),
        )
    )
    metadata_df = unpivoted_df.sparkSession.range(1, numPartitions=1).select(
        explode_rows(
            {
                "table_name": F.lit(name),
                "position": F.lit(tables[name].columns.index(field.name)),
                "column_name": F.lit(field.name),
                "is_text": F.lit(field.dataType == StringType()),
            }
            for name, field in fields
        )
    )
    n_chars = F.when(F.col("is_text"), F.col("n_chars")).alias("n_chars")
    profile_df = metadata_df.join(stats_df, keys, "left").fillna(0)
    return profile_df.select(
        "table_name", "column_name", "n_rows", "n_null", "n_distinct", n_chars
    )


def key_cardinality(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the row count, distinct non-null key count and their difference."""
    n_rows = F.count("*")
    n_keys = F.count_distinct(key)
    return df.agg(
        n_rows.alias("n_rows"),
        n_keys.alias("n_keys"),
        (n_rows - n_keys).alias("n_surplus"),
    )


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Return the count of each non-null ``value`` and its share of all rows, including nulls."""
    counts_df = _count_by_keys(df, [F.col(column).alias("value")])
    total_rows = counts_df.agg(F.sum("n_rows")).scalar()
    share = F.when(F.col("value").isNotNull(), F.col("n_rows") / total_rows)
    # Filter on share: a predicate on value would be pushed down, forcing a second scan for the total.
    return counts_df.withColumn("share", share).dropna(subset=["share"])


def distribution_by_group(
    df: DataFrame, column: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return the row count and share of each value of a column within each group."""
    counts_df = _count_by_keys(df, [*group_cols, column])
    group_sizes_df = counts_df.groupBy(*group_cols).agg(F.sum("n_rows").alias("size"))
    share = (F.col("n_rows") / F.col("size")).alias("share")
    return null_safe_join(counts_df, group_sizes_df, group_cols).select(
        *group_cols, column, "n_rows", share
    )


def class_balance(df: DataFrame, condition: Column) -> DataFrame:
    """Return one row with a condition's positive and negative counts and positive percentage."""
    n_rows = F.count("*")
    n_positive = F.count_if(condition)
    return df.agg(
        n_rows.alias("n_rows"),
        n_positive.alias("n_positive"),
        (n_rows - n_positive).alias("n_negative"),
        F.try_divide(n_positive * 100, n_rows).alias("positive_pct"),
    )


def join_expansion(left_df: DataFrame, right_df: DataFrame, join_key: str) -> DataFrame:
    """Return one row with the row counts before and after a left join, and the unmatched count.

    Joins per-key counts, so it stays cheap even when the actual join would have a large fan-out.
    """
    joined_df = _count_by_keys(left_df, [join_key]).join(
        _count_by_keys(right_df, [join_key], "partners"), join_key, "left"
    )
    return joined_df.agg(
        weighted_count("n_rows").alias("rows_before"),
        weighted_count(F.col("n_rows") * F.coalesce("partners", F.lit(1))).alias(
            "rows_after"
        ),
        weighted_count("n_rows", F.col("partners").isNull()).alias("rows_unmatched"),
    )


def fanout_profile(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return each table's min, max and exact median rows per key, and its duplicate key rate."""
    key_counts_df = union_with_label(
        {name: _count_by_keys(df, [key]) for name, df in tables.items()}, "table_name"
    )
    n_duplicate_keys = weighted_count("n", F.col("value") > 1)
    stats_df = (
        with_ranks(
            value_counts(key_counts_df, ["n_rows"], ["table_name"]), ["table_name"]
        )
        .groupBy("table_name", "variable")
        .agg(
            F.sum("n").alias("n_keys"),
            F.min("value").alias("min_rows"),
            F.max("value").alias("max_rows"),
            quantile(0.5).cast("double").alias("median_rows"),
            n_duplicate_keys.alias("n_multi"),
            (n_duplicate_keys / F.sum("n")).alias("multi_share"),
        )
    )
    table_names_df = create_literal_df(
        key_counts_df.sparkSession, "table_name", list(tables)
    )
    return (
        table_names_df.join(stats_df, "table_name", "left")
        .drop("variable")
        .fillna(0, ["n_keys", "n_multi"])
    )


def find_unmatched_keys(
    df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the distinct non-null keys that are missing from the lookup table."""
    return (
        df.select(join_key).dropna().distinct().join(lookup_df, join_key, "left_anti")
    )
