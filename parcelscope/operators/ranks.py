"""Exact ranks and quantiles without sorting or buffering an entire column in one task.

Rows are first aggregated to value counts, so even a heavily skewed value takes only one row.
High-cardinality columns are split into balanced range buckets. Cumulative counts are computed
within each bucket and then offset by the totals of the preceding buckets.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.columns import alias_columns
from parcelscope.operators.joins import (
    is_broadcastable,
    null_safe_join,
    get_shuffle_partitions,
)
from parcelscope.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MAX_RANGES = 2_000


def value_counts(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` of each non-null ``value`` per numeric ``variable`` and group.

    This is the only scan of the input. The result is materialized eagerly for downstream steps.
    """
    unpivoted_df = df.select(*group_cols, *columns).unpivot(
        list(group_cols), list(columns), "variable", "value"
    )
    counts_df = unpivoted_df.groupBy(*group_cols, "variable", "value").agg(
        F.count("*").alias("n")
    )
    return materialize(counts_df.filter(F.col("value").isNotNull()))


def with_ranks(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add the counts of smaller values (``below``), equal values (``tied``) and all values
    (``total``) to each row, computed per variable and group.
    """
    keys = [*group_cols, "variable"]
    if is_broadcastable(counts_df):
        return counts_df.withColumns(_rank_window_columns(keys, "value"))

    n_buckets = min(max(get_shuffle_partitions(counts_df), 2), MAX_RANGES)
    discretizer = QuantileDiscretizer(
        numBuckets=n_buckets,
        inputCol="value",
        outputCol="range",
        relativeError=0.1 / n_buckets,
    )
    bucketed_df = counts_df.withColumn("range", F.lit(0.0))
    if not counts_df.isEmpty():
        bucketed_df = discretizer.fit(counts_df).transform(counts_df)
    bucket_sizes_df = bucketed_df.groupBy(*keys, "range").agg(F.sum("n").alias("n"))
    bucket_ranks = _rank_window_columns(keys, "range")
    local_ranks = _rank_window_columns([*keys, "range"], "value")
    offsets_df = bucket_sizes_df.select(
        *keys,
        "range",
        bucket_ranks["below"].alias("offset"),
        bucket_ranks["total"].alias("total"),
    )
    local_ranks_df = bucketed_df.withColumns(
        {"below": local_ranks["below"], "tied": local_ranks["tied"]}
    )
    joined_df = null_safe_join(local_ranks_df, offsets_df, [*keys, "range"])
    return joined_df.withColumn("below", F.col("below") + F.col("offset")).drop(
        "range", "offset"
    )


def centred_rank() -> Column:
    """Return a ranked row's mid-rank minus the mean rank. Centring keeps rank sums small."""
    return F.col("below") + (F.col("tied") - F.col("total")) / 2


def quantile(level: float) -> Column:
    """Aggregate ranked rows to their exact quantile, interpolated at ``level * (n - 1)``.

    The result is a decimal, free of floating-point error, unless the inputs are floating-point.
    """
    position = (F.col("total") - 1) * F.lit(Decimal(str(level)))

    def get_value_at(index: Column) -> Column:
        return F.max(F.when(F.col("below") <= index, F.col("value")))

    low = get_value_at(F.floor(position))
    high = get_value_at(F.ceil(position))
    return low + (high - low) * F.max((position % 1).cast("decimal(7,6)"))


def quantiles(
    counts_df: DataFrame, levels: Mapping[str, float], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the named exact quantiles per variable and group from value counts."""
    quantile_exprs = {name: quantile(level) for name, level in levels.items()}
    return (
        with_ranks(counts_df, group_cols)
        .groupBy(*group_cols, "variable")
        .agg(*alias_columns(quantile_exprs))
    )


def _rank_window_columns(
    partition_cols: Sequence[str], order_col: str
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_cols).orderBy(order_col)
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    n_tied = F.sum("n").over(window.rangeBetween(Window.currentRow, Window.currentRow))
    return {
        "below": F.sum("n").over(window.rangeBetween(start, Window.currentRow))
        - n_tied,
        "tied": n_tied,
        "total": F.sum("n").over(window.rowsBetween(start, end)),
    }
