"""Statistical tests of four business hypotheses on the full fact table.

At this sample size almost any difference is significant, so every test also reports an
effect size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.operators import significance
from parcelscope.operators.distributions import box_summary
from parcelscope.operators.frames import union_with_label
from parcelscope.operators.ranks import value_counts
from parcelscope.session import map_concurrently

TOP_STATE_COUNT = 5


def delay_score_rank_test(fact: DataFrame) -> DataFrame:
    """Compare the review scores of on-time and late orders with a Mann-Whitney U test."""
    result = significance.mann_whitney(fact, "review_score", "flag_atraso", a=0, b=1)
    size_renames = {"n_a": "n_on_time", "n_b": "n_late"}
    median_renames = {"median_a": "median_on_time", "median_b": "median_late"}
    return result.withColumnsRenamed(size_renames | median_renames)


def filter_top_states(fact: DataFrame, top: int = TOP_STATE_COUNT) -> DataFrame:
    """Filter to the top destination states by order count, including orders with null freight."""
    return fact.filter(
        F.col("uf_cliente").isin(significance.get_top_groups(fact, "uf_cliente", top))
    )


def freight_state_rank_test(fact: DataFrame, top: int = TOP_STATE_COUNT) -> DataFrame:
    """Compare freight across the top destination states with a Kruskal-Wallis test."""
    return significance.kruskal_wallis(
        filter_top_states(fact, top), "frete_total", "uf_cliente"
    )


def freight_state_pairwise_tests(
    fact: DataFrame, top: int = TOP_STATE_COUNT
) -> DataFrame:
    """Compare freight between the top destination states with pairwise Mann-Whitney U tests."""
    states = significance.get_top_groups(fact, "uf_cliente", top)
    results = significance.pairwise_mann_whitney(
        fact, "frete_total", "uf_cliente", states
    )
    return results.withColumnsRenamed({"a": "uf_a", "b": "uf_b"})


def freight_box_by_state(fact: DataFrame, top: int = TOP_STATE_COUNT) -> DataFrame:
    """Return freight box-plot statistics for each of the top destination states."""
    counts = value_counts(filter_top_states(fact, top), ["frete_total"], ["uf_cliente"])
    return box_summary(counts, ["uf_cliente"]).drop("variable")


def payment_review_contingency(fact: DataFrame) -> DataFrame:
    """Cross-tabulate payment type and the bad-review flag, with each type's bad-review rate."""
    contingency = significance.contingency_table(
        fact, "tipo_pagamento", "flag_review_ruim"
    )
    rates = significance.rate_by_group(
        contingency, "flag_review_ruim", "tipo_pagamento"
    )
    return contingency.join(
        rates.withColumnRenamed("rate", "bad_review_rate"), "tipo_pagamento"
    )


def payment_review_chi_square(fact: DataFrame) -> DataFrame:
    """Run a chi-square test of independence between payment type and the bad-review flag."""
    return significance.chi_square(fact, "tipo_pagamento", "flag_review_ruim")


def filter_valid_freight_and_lead_time(fact: DataFrame) -> DataFrame:
    """Filter to orders with non-null freight and a valid (positive) lead time."""
    return fact.filter(F.col("frete_total").isNotNull() & (F.col("lead_time_dias") > 0))


def freight_lead_correlation(fact: DataFrame) -> DataFrame:
    """Compute the Spearman correlation between freight and lead time."""
    return significance.spearman(
        filter_valid_freight_and_lead_time(fact), "frete_total", "lead_time_dias"
    )


# Values: (test name, test function, sample size expression, statistic column, effect size column).
HYPOTHESES = {
    "H1": (
        "Mann-Whitney U",
        delay_score_rank_test,
        "n_on_time + n_late",
        "u",
        "cliffs_delta",
    ),
    "H2": ("Kruskal-Wallis", freight_state_rank_test, "n", "h", "eta_squared"),
    "H3": ("Qui-quadrado", payment_review_chi_square, "n", "chi2", "cramers_v"),
    "H4": ("Spearman", freight_lead_correlation, "n", "rho", "rho"),
}


def hypothesis_summary(fact: DataFrame, alpha: float = significance.ALPHA) -> DataFrame:
    """Return one row per hypothesis with its significance and effect size."""

    def summarise_hypothesis(hypothesis: str) -> DataFrame:
        test_name, run_test, sample_size, statistic, effect_size = HYPOTHESES[
            hypothesis
        ]
        rejects_null = significance.is_significant("p_value", alpha)
        return run_test(fact).select(
            F.lit(test_name).alias("test"),
            F.expr(sample_size).alias("n"),
            F.col(statistic).alias("statistic"),
            "p_value",
            F.col(effect_size).alias("effect_size"),
            "magnitude",
            F.when(rejects_null, "Rejeita H0")
            .otherwise("Não rejeita H0")
            .alias("decision"),
        )

    summaries = map_concurrently(fact.sparkSession, summarise_hypothesis, HYPOTHESES)
    return union_with_label(dict(zip(HYPOTHESES, summaries)), "hypothesis")
