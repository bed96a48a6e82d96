"""Approximate profiling with fixed-size sketches, in one scan and without shuffling input rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.frames import aggregate_per_column

# 2^14 HyperLogLog registers give a standard error of 0.8%.
CARDINALITY_BITS = 14


def approx_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's distinct count, capped at its non-null count."""

    def build_metrics(value: Column) -> dict[str, Column]:
        # Hash first, because the sketch supports few types and would ignore empty strings.
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(hashed, CARDINALITY_BITS))
        return {
            "n_values": F.count(value),
            "approx_distinct": F.least(estimate, F.count(value)),
        }

    return aggregate_per_column(df, columns, "column_name", build_metrics)


def approx_heavy_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: all values with at least ``min_share`` of a column's non-null rows.

    Values below half of ``min_share`` are never returned. For any input, the error of a
    frequent-items sketch is at most 3.5 / (items tracked) of the total count. The sketch is sized
    to bound that error at ``min_share / 8``, and the reporting threshold is ``0.75 * min_share``.
    """
    top_k = F.lit(math.ceil(2 / min_share))
    max_items_tracked = F.lit(math.ceil(3.5 * 8 / min_share))

    def build_metrics(value: Column) -> dict[str, Column]:
        frequent_items = F.call_function(
            "approx_top_k", value.cast("string"), top_k, max_items_tracked
        )
        return {"n_values": F.count(value), "frequent": frequent_items}

    candidates_df = aggregate_per_column(
        df, columns, "column_name", build_metrics
    ).select(
        "column_name",
        F.inline("frequent").alias("key_value", "approx_rows"),
        "n_values",
    )
    is_heavy_hitter = F.col("approx_rows") >= F.col("n_values") * (0.75 * min_share)
    return candidates_df.filter(F.col("key_value").isNotNull() & is_heavy_hitter)


def approx_quantiles(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    levels: Mapping[str, float],
    rank_error: float = 0.002,
) -> DataFrame:
    """Return each group's non-null count and named quantiles, accurate to within ``rank_error``."""
    value = F.col(column).cast("double")
    estimates = F.percentile_approx(
        value, list(levels.values()), math.ceil(1 / rank_error)
    )
    return df.groupBy(*group_cols).agg(
        F.count(value).alias("n"),
        *(estimates[i].alias(name) for i, name in enumerate(levels))
    )
