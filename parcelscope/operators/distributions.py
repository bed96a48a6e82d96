"""Exact summary statistics of numeric columns for box plots, histograms and density curves."""

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import translate
from parcelscope.operators.joins import null_safe_join
from parcelscope.operators.ranks import QUARTILES, quantiles

WHISKER_IQR_MULTIPLIER = Decimal("1.5")
MIN_DENSITY = 1e-12


def _compute_moments(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute count, min, max, mean and sample stddev. Two passes avoid numerical cancellation."""
    value = F.col("value").cast("double")
    weight = F.col("n")
    means = counts.groupBy(*keys).agg(
        (F.sum(value * weight) / F.sum(weight)).alias("mean")
    )
    sum_of_squares = F.sum(weight * (value - F.col("mean")) ** 2)
    return (
        null_safe_join(counts, means, keys)
        .groupBy(*keys)
        .agg(
            F.sum(weight).alias("size"),
            F.max("mean").alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(weight) - 1)).alias("std"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        )
    )


def describe(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles from value counts."""
    keys = [*by, "variable"]
    summary = null_safe_join(
        _compute_moments(counts, keys), quantiles(counts, QUARTILES, by), keys
    )
    quartiles = (F.col(name).cast("double") for name in QUARTILES)
    return summary.select(
        *keys, F.col("size").alias("n"), "mean", "std", "min", *quartiles, "max"
    )


def box_summary(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts from value counts.

    An outlier lies strictly more than 1.5 interquartile ranges outside the box. A whisker ends at
    the most extreme non-outlier value, but never inside the box.
    """
    keys = [*by, "variable"]
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    fence_offset = (q3 - q1) * F.lit(WHISKER_IQR_MULTIPLIER)
    is_inlier = value.between(q1 - fence_offset, q3 + fence_offset)
    return (
        null_safe_join(counts, quantiles(counts, QUARTILES, by), keys)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            *(F.max(name).cast("double").alias(name) for name in QUARTILES),
            F.min(F.least(q1, F.when(is_inlier, value)))
            .cast("double")
            .alias("whisker_low"),
            F.max(F.greatest(q3, F.when(is_inlier, value)))
            .cast("double")
            .alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("n_outliers"),
        )
    )


def histogram(counts: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute an equal-width histogram per variable from value counts, including empty bins.

    ``bins`` maps each variable to its bin count. A value on an edge falls in the higher bin and
    the maximum in the last; binning is exact for integers and decimals. A zero-width range is
    padded by 0.5 on each side.
    """
    padding = F.when(F.min("value") == F.max("value"), F.lit(Decimal("0.5"))).otherwise(
        0
    )
    ranges = counts.groupBy("variable").agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") - F.min("value") + padding * 2).alias("span"),
        translate("variable", bins).alias("bins"),
    )
    low = F.col("low")
    span = F.col("span")
    num_bins = F.col("bins")
    scaled = (F.col("value") - low) * num_bins
    bin_index = F.round((scaled - scaled % span) / span).cast("int")

    range_cols = ["variable", "low", "span", "bins"]
    populated_bins = counts.join(ranges, "variable").select(
        *range_cols, F.least(bin_index + 1, num_bins).alias("bin"), "n"
    )
    bin_spine = ranges.select(
        *range_cols, F.explode(F.sequence(F.lit(1), num_bins)), F.lit(0)
    )
    bin_counts = (
        populated_bins.union(bin_spine)
        .groupBy(*range_cols, "bin")
        .agg(F.sum("n").alias("n"))
    )
    edges = (
        (low.cast("double") + (span * edge_index).cast("double") / num_bins).alias(name)
        for name, edge_index in {
            "lower_edge": F.col("bin") - 1,
            "upper_edge": F.col("bin"),
        }.items()
    )
    return bin_counts.select("variable", "bin", *edges, "n")


def density_curve(counts: DataFrame, num_points: int = 200) -> DataFrame:
    """Estimate each variable's Gaussian kernel density on an evenly spaced grid from value counts.

    The bandwidth follows Scott's rule. Each distinct value's kernel is evaluated over the
    fixed-size grid within the task that holds the value. Constant variables are excluded.
    """
    bandwidth = F.col("std") * F.pow("size", -0.2)
    moments = _compute_moments(counts, ["variable"]).filter(F.col("max") > F.col("min"))
    point_index = F.explode(F.sequence(F.lit(1), F.lit(num_points)))
    x = F.col("min") + (F.col("max") - F.col("min")) * (F.col("point") - 1) / (
        num_points - 1
    )
    grid_df = (
        counts.repartition(counts.sparkSession.sparkContext.defaultParallelism, "value")
        .join(moments.withColumn("bandwidth", bandwidth), "variable")
        .withColumn("point", point_index)
        .withColumn("x", x)
    )
    z = (F.col("x") - F.col("value").cast("double")) / F.col("bandwidth")
    scale = F.col("n") / (F.col("size") * F.col("bandwidth") * math.sqrt(2 * math.pi))
    density = F.sum(scale * F.exp(-z * z / 2))
    return grid_df.groupBy("variable", "point", "x").agg(
        F.when(density < MIN_DENSITY, 0.0).otherwise(density).alias("density")
    )


def sample_rows(
    df: DataFrame, key: str, size: int = 5_000, seed: int = 42
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all rows if there are fewer.

    Selects the rows with the smallest seeded hash of their unique ``key``, so the sample does not
    depend on row order or file layout. A first pass finds a bit-length cutoff to prefilter the
    hashes. Without it, each of thousands of tasks would return ``size`` candidate rows.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 1)
    hash_bits = F.floor(F.log2(key_hash + 1.0))
    candidate_count, max_bits = 0, 0
    for max_bits, row_count in sorted(df.groupBy(hash_bits).count().collect()):
        candidate_count += row_count
        if candidate_count >= size:
            break
    return df.filter(hash_bits <= max_bits).orderBy(key_hash, key).limit(size)
