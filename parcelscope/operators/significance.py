"""Significance tests and effect sizes for any DataFrame.

Rows are aggregated to counts or moments across the cluster, leaving only tail probabilities to
compute on the result rows. Nulls are dropped, and tests return nulls for insufficient data.
"""

import itertools
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import ColumnLike, as_column, first_match
from parcelscope.functions.numbers import weighted_count
from parcelscope.functions.probability import (
    chi_square_tail,
    correlation_tail,
    normal_tail,
)
from parcelscope.operators.frames import explode_rows, aggregate_per_column
from parcelscope.operators.joins import lookup_join
from parcelscope.operators.ranks import (
    centred_rank,
    quantiles,
    value_counts,
    with_ranks,
)
from parcelscope.sources.scratch import materialize

ALPHA = 0.05
MAX_CLASSES = 1_000
MAX_PAIRWISE_GROUPS = 50

# Conventional effect size labels, each mapped to an exclusive upper bound on the absolute value.
LARGE_EFFECT = "grande"
CLIFFS_DELTA_SCALE = {"negligível": 0.147, "pequeno": 0.330, "médio": 0.474}
ETA_SQUARED_SCALE = {"pequeno": 0.06, "médio": 0.14}
CRAMERS_V_SCALE = {"negligível": 0.1, "pequeno": 0.3, "médio": 0.5}
CORRELATION_SCALE = {"negligível": 0.1, "pequena": 0.3, "média": 0.5}


def _classify_effect_size(effect_size: Column, thresholds: dict[str, float]) -> Column:
    cases = [
        (effect_size < upper_bound, label) for label, upper_bound in thresholds.items()
    ]
    return first_match([*cases, (effect_size.isNotNull(), LARGE_EFFECT)]).alias(
        "magnitude"
    )


def normality_test(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run the D'Agostino-Pearson test per column. Requires at least eight values, not all equal."""

    def compute_moments(value: Column) -> dict[str, Column]:
        is_testable = (F.count(value) >= 8) & (F.min(value) < F.max(value))
        return {
            "n": F.count(value),
            "skewness": F.when(is_testable, F.skewness(value)),
            "kurtosis": F.when(is_testable, F.kurtosis(value)),
        }

    moments_df = aggregate_per_column(df, columns, "variable", compute_moments)
    # Z-scores for skewness and kurtosis, following D'Agostino, Belanger and D'Agostino (1990).
    # beta2 - 3 and W^2 - 1 are expanded algebraically to avoid catastrophic cancellation at large n.
    scores_df = moments_df.selectExpr(
        "*",
        "if(skewness IS NULL, null, double(n)) AS m",
        "36 * (m - 7) * (m * m + 2 * m - 5) / ((m - 2) * (m + 5) * (m + 7) * (m + 9)) AS excess",
        "2 * excess / (sqrt(4 + 2 * excess) + 2) AS w",
        "skewness * sqrt((m + 1) * (m + 3) / (6 * (m - 2))) AS y",
        "asinh(y * sqrt(w / 2)) / sqrt(log1p(w) / 2) AS z_skewness",
        "24 * m * (m - 2) * (m - 3) / ((m + 1) * (m + 1) * (m + 3) * (m + 5)) AS variance",
        "(kurtosis + 6 / (m + 1)) / sqrt(variance) AS x",
        "6 * (m * m - 5 * m + 2) / ((m + 7) * (m + 9))"
        " * sqrt(6 * (m + 3) * (m + 5) / (m * (m - 2) * (m - 3))) AS lean",
        "6 + 8 / lean * (2 / lean + sqrt(1 + 4 / (lean * lean))) AS a",
        "cbrt(try_divide(1 - 2 / a, 1 + x * sqrt(2 / (a - 4)))) AS root",
        "(1 - 2 / (9 * a) - root) / sqrt(2 / (9 * a)) AS z_kurtosis",
        "z_skewness * z_skewness + z_kurtosis * z_kurtosis AS k2",
    )
    p_value = chi_square_tail(F.col("k2"), F.lit(2)).alias("p_value")
    return scores_df.select(*moments_df.columns, "k2", p_value)


def _rank_sum_test(
    counts_df: DataFrame, is_sample_a: Column, group_cols: Sequence[str], sides: int
) -> DataFrame:
    """Compute the Mann-Whitney U and p-value per group from the value counts of two samples."""
    weight, rank = F.col("n"), centred_rank()
    rank_sums_df = (
        with_ranks(counts_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            weighted_count(weight, is_sample_a).alias("n_a"),
            weighted_count(weight, ~is_sample_a).alias("n_b"),
            F.sum(F.when(is_sample_a, weight * rank)).alias("lead"),
            F.sum(weight * rank * rank).alias("spread"),
        )
    )
    n_a = F.col("n_a").cast("double")
    n_b = F.col("n_b").cast("double")
    centred_rank_sum = F.col("lead")
    n_pairs = F.nullifzero(n_a * n_b)
    # Deriving the rank-sum variance from the squared centred mid-ranks accounts for ties.
    stddev = F.sqrt(
        F.try_divide(n_pairs * F.col("spread"), (n_a + n_b) * (n_a + n_b - 1))
    )
    z = F.try_divide(
        (F.abs(centred_rank_sum) if sides == 2 else centred_rank_sum) - 0.5, stddev
    )
    return rank_sums_df.select(
        *group_cols,
        "n_a",
        "n_b",
        (n_pairs / 2 + centred_rank_sum).alias("u"),
        normal_tail(z, sides).alias("p_value"),
        (2 * centred_rank_sum / n_pairs).alias("cliffs_delta"),
    )


def mann_whitney(
    df: DataFrame,
    value_col: str,
    group_col: str,
    a: Any,
    b: Any,
    two_sided: bool = False,
) -> DataFrame:
    """Run a Mann-Whitney U test of whether group ``a`` exceeds ``b``, or differs if ``two_sided``.

    Returns one row. ``u`` counts the pairs where ``a`` is greater, with ties counting as 0.5.
    ``p_value`` uses the normal approximation with tie and continuity corrections.
    ``cliffs_delta`` is P(a > b) - P(a < b) over all pairs.
    """
    counts_df = value_counts(
        df.filter(F.col(group_col).isin(a, b)), [value_col], [group_col]
    )
    medians_df = quantiles(counts_df, {"median": 0.5}, [group_col]).agg(
        F.array(
            *(F.max(F.when(F.col(group_col) == g, F.col("median"))) for g in (a, b))
        )
    )
    result_df = _rank_sum_test(
        counts_df, F.col(group_col) == a, [], sides=2 if two_sided else 1
    )
    return result_df.withColumn(
        "medians", medians_df.scalar().cast("array<double>")
    ).select(
        "n_a",
        "n_b",
        F.col("medians")[0].alias("median_a"),
        F.col("medians")[1].alias("median_b"),
        "u",
        "p_value",
        "cliffs_delta",
        _classify_effect_size(F.abs("cliffs_delta"), CLIFFS_DELTA_SCALE),
    )


def get_top_groups(df: DataFrame, group_col: str, top_n: int = 5) -> list[Any]:
    """Return the most frequent non-null values of a column, breaking ties by ascending value."""
    counts_df = df.filter(F.col(group_col).isNotNull()).groupBy(group_col).count()
    return [
        row[group_col]
        for row in counts_df.orderBy(F.desc("count"), group_col).limit(top_n).collect()
    ]


def kruskal_wallis(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    """Run a Kruskal-Wallis H test and return one row, with eta squared as the effect size."""
    counts_df = value_counts(
        df.filter(F.col(group_col).isNotNull()), [value_col], [group_col]
    )
    weight, rank = F.col("n"), centred_rank()
    rank_sums_df = (
        with_ranks(counts_df)
        .groupBy("variable", group_col)
        .agg(
            F.sum(weight).alias("n"),
            F.sum(weight * rank).alias("lead"),
            F.sum(weight * rank * rank).alias("spread"),
        )
    )
    k, n = F.count("*"), weighted_count("n")
    # Using the ratio of between-group to total rank variance corrects for ties.
    h = (n - 1) * F.try_divide(F.sum(F.col("lead") ** 2 / weight), F.sum("spread"))
    result_df = rank_sums_df.agg(
        k.cast("int").alias("k"), n.alias("n"), F.when((k > 1) & (n > k), h).alias("h")
    )
    k, n, h = F.col("k"), F.col("n"), F.col("h")
    eta_squared = F.try_divide(h - k + 1, n - k)
    return result_df.select(
        "*",
        chi_square_tail(h, k - 1).alias("p_value"),
        eta_squared.alias("eta_squared"),
        _classify_effect_size(eta_squared, ETA_SQUARED_SCALE),
    )


def pairwise_mann_whitney(
    df: DataFrame,
    value_col: str,
    group_col: str,
    groups: Sequence[Any],
    alpha: float = ALPHA,
) -> DataFrame:
    """Run two-sided Mann-Whitney tests between a few ``groups``, with Bonferroni correction.

    Returns one row per pair of non-empty groups, with each pair ranked independently. Input rows
    are never cross joined: a group's value counts are replicated for each of its comparisons.
    """
    if len(groups) > MAX_PAIRWISE_GROUPS:
        raise ValueError(
            f"Compare at most {MAX_PAIRWISE_GROUPS} groups, not {len(groups)}"
        )
    counts_df = value_counts(
        df.filter(F.col(group_col).isin(list(groups))), [value_col], [group_col]
    )
    observed_groups = sorted(
        row[group_col] for row in counts_df.select(group_col).distinct().collect()
    )
    comparisons = [list(pair) for pair in itertools.combinations(observed_groups, 2)]
    group_type = counts_df.schema[group_col].dataType.simpleString()
    group_pair = F.col("ends")
    pair_counts_df = (
        counts_df.withColumn(
            "ends", F.explode(F.lit(comparisons).cast(f"array<array<{group_type}>>"))
        )
        .filter(F.array_contains(group_pair, F.col(group_col)))
        .withColumns({"a": group_pair[0], "b": group_pair[1]})
    )
    results_df = _rank_sum_test(
        pair_counts_df, F.col(group_col) == F.col("a"), ["a", "b"], sides=2
    )
    return apply_bonferroni(results_df.drop("cliffs_delta"), len(comparisons), alpha)


def apply_bonferroni(
    results_df: DataFrame, n_comparisons: int, alpha: float = ALPHA
) -> DataFrame:
    """Add the Bonferroni-adjusted p-value and a flag for whether it is significant."""
    p_scaled = F.col("p_value") * n_comparisons
    p_adjusted = F.when(p_scaled > 1, 1.0).otherwise(p_scaled)
    return results_df.withColumns(
        {"p_adjusted": p_adjusted, "differs": is_significant(p_adjusted, alpha)}
    )


def is_significant(p_value: ColumnLike, alpha: float = ALPHA) -> Column:
    """Return whether the p-value is below ``alpha``, or false if it is null."""
    return F.coalesce(as_column(p_value) < alpha, F.lit(False))


def contingency_table(df: DataFrame, row_var: str, col_var: str) -> DataFrame:
    """Return ``observed`` counts and those ``expected`` under independence for all cells, including
    empty ones. ``row_var`` may have any cardinality; ``col_var`` is limited to ``MAX_CLASSES``.
    """
    counts_df = materialize(df.groupBy(row_var, col_var).count().dropna())
    col_totals = dict(
        counts_df.groupBy(col_var).sum("count").limit(MAX_CLASSES + 1).collect()
    )
    if len(col_totals) > MAX_CLASSES:
        raise ValueError(
            f"{col_var} has over {MAX_CLASSES} values; use it for the rows instead"
        )
    if not col_totals:
        return counts_df.selectExpr(
            row_var, col_var, "count AS observed", "double(count) AS expected"
        )

    n = sum(col_totals.values())
    col_type = counts_df.schema[col_var].dataType
    cell_exprs = (
        {
            col_var: F.lit(value).cast(col_type),
            "observed": weighted_count("count", F.col(col_var) == value),
            "expected": F.sum("count").cast("double") * total / n,
        }
        for value, total in col_totals.items()
    )
    return counts_df.groupBy(row_var).agg(explode_rows(cell_exprs))


def rate_by_group(
    contingency_df: DataFrame, flag_col: str, group_col: str
) -> DataFrame:
    """Return the positive rate of a 0/1 flag, as a fraction, per group of a contingency table."""
    rate = F.sum(F.col("observed") * F.col(flag_col)) / F.sum("observed")
    return (
        contingency_df.groupBy(group_col)
        .agg(rate.alias("rate"))
        .orderBy(F.desc("rate"), group_col)
    )


def chi_square(df: DataFrame, row_var: str, col_var: str) -> DataFrame:
    """Run a chi-square test of independence, with Cramér's V as the effect size.

    Returns one row. Yates's correction is applied when there is one degree of freedom.
    """
    abs_residual = F.abs(F.col("observed") - F.col("expected"))
    expected = F.col("expected")
    row_stats_df = (
        contingency_table(df, row_var, col_var)
        .groupBy(row_var)
        .agg(
            F.count("*").alias("width"),
            F.sum("observed").alias("n"),
            F.sum(abs_residual**2 / expected).alias("plain"),
            F.sum(F.greatest(abs_residual - 0.5, F.lit(0.0)) ** 2 / expected).alias(
                "corrected"
            ),
        )
    )
    n_rows = F.count("*")
    n_cols = F.coalesce(F.max("width"), F.lit(1))
    dof = (n_rows - 1) * (n_cols - 1)
    chi2 = F.when(dof == 1, F.sum("corrected")).when(dof > 1, F.sum("plain"))
    result_df = row_stats_df.agg(
        weighted_count("n").alias("n"),
        dof.cast("int").alias("dof"),
        chi2.alias("chi2"),
        F.sqrt(F.try_divide(chi2, F.sum("n") * (F.least(n_rows, n_cols) - 1))).alias(
            "cramers_v"
        ),
    )
    p_value = chi_square_tail(F.col("chi2"), F.col("dof")).alias("p_value")
    magnitude = _classify_effect_size(F.col("cramers_v"), CRAMERS_V_SCALE)
    return result_df.select("n", "dof", "chi2", p_value, "cramers_v", magnitude)


def spearman(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with the Spearman correlation of two columns, where both are non-null."""
    pair_counts_df = materialize(
        df.groupBy(x, y).agg(F.count("*").alias("weight")).dropna()
    )
    ranked_df = pair_counts_df
    for name in (x, y):
        grouped = pair_counts_df.unpivot("weight", name, "variable", "value").groupBy(
            "variable", "value"
        )
        value_ranks_df = with_ranks(grouped.agg(F.sum("weight").alias("n")))
        lookup_df = value_ranks_df.select(
            F.col("value").alias(name), centred_rank().alias(f"{name}_rank")
        )
        ranked_df = lookup_join(
            ranked_df,
            lookup_df,
            name,
            F.struct(x, y),
            "inner",
            keys_like=pair_counts_df,
        )

    weight = F.col("weight")
    rank_x = F.col(f"{x}_rank")
    rank_y = F.col(f"{y}_rank")
    denominator = F.sqrt(
        F.sum(weight * rank_x * rank_x) * F.sum(weight * rank_y * rank_y)
    )
    rho = F.try_divide(F.sum(weight * rank_x * rank_y), denominator)
    n = weighted_count(weight)
    result_df = ranked_df.agg(n.alias("n"), F.when(n > 2, rho).alias("rho"))
    p_value = correlation_tail(F.col("rho"), F.col("n") - 2).alias("p_value")
    return result_df.select(
        "n", "rho", p_value, _classify_effect_size(F.abs("rho"), CORRELATION_SCALE)
    )
