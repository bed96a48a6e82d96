"""Cohorts, distributions, hypothesis tests and models on the fact table."""

from pyspark.sql import DataFrame, SparkSession

from parcelscope.models import effects, odds, risk
from parcelscope.operators import distributions, hypotheses, significance, sketches
from parcelscope.operators.cohorts import COHORT_COLUMNS, retention_cohorts
from parcelscope.operators.delivery_stages import MILESTONES, stage_breakdown
from parcelscope.operators.frames import union_with_label
from parcelscope.operators.ranks import value_counts
from parcelscope.queries._inputs import load_fact, load_reusable_fact
from parcelscope.session import map_concurrently

FREIGHT_STATE_COLUMNS = ("frete_total", "uf_cliente")
PAYMENT_REVIEW_COLUMNS = ("tipo_pagamento", "flag_review_ruim")


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention, comparing late and on-time first deliveries."""
    return retention_cohorts(load_fact(spark, data_dir, *COHORT_COLUMNS))


def delivery_stage_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down delivery time into approval, seller and carrier stages to locate delays."""
    return stage_breakdown(load_fact(spark, data_dir, "flag_atraso", *MILESTONES))


def score_freight_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of review score (5 bins) and order freight (50 bins)."""
    bins = {"review_score": 5, "frete_total": 50}
    counts = value_counts(load_fact(spark, data_dir, *bins), list(bins))
    return distributions.histogram(counts, bins).withColumnRenamed("n", "orders")


def freight_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed density of order freight at 200 points."""
    counts = value_counts(load_fact(spark, data_dir, "frete_total"), ["frete_total"])
    return distributions.density_curve(counts).drop("variable")


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test review score and freight for normality to determine whether rank tests are needed."""
    columns = ["review_score", "frete_total"]
    return significance.normality_test(load_fact(spark, data_dir, *columns), columns)


def delay_score_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether on-time orders score higher than late ones (Mann-Whitney U, Cliff's delta)."""
    fact = load_fact(spark, data_dir, "review_score", "flag_atraso")
    return hypotheses.delay_score_rank_test(fact)


def freight_state_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare freight across the top five states by volume (Kruskal-Wallis, eta squared)."""
    return hypotheses.freight_state_rank_test(
        load_reusable_fact(spark, data_dir, *FREIGHT_STATE_COLUMNS)
    )


def freight_state_pairwise_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise freight tests on the top five states by volume, adjusted for ten comparisons."""
    fact = load_reusable_fact(spark, data_dir, *FREIGHT_STATE_COLUMNS)
    return hypotheses.freight_state_pairwise_tests(fact)


def freight_box_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of freight for the top five states by volume."""
    return hypotheses.freight_box_by_state(
        load_reusable_fact(spark, data_dir, *FREIGHT_STATE_COLUMNS)
    )


def payment_review_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate payment type and bad reviews, with observed and expected counts and rates."""
    return hypotheses.payment_review_contingency(
        load_fact(spark, data_dir, *PAYMENT_REVIEW_COLUMNS)
    )


def payment_review_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether bad reviews are independent of payment type (chi-square, Cramer's V)."""
    return hypotheses.payment_review_chi_square(
        load_fact(spark, data_dir, *PAYMENT_REVIEW_COLUMNS)
    )


def freight_lead_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman's rank correlation between freight and lead time."""
    fact = load_fact(spark, data_dir, "frete_total", "lead_time_dias")
    return hypotheses.freight_lead_correlation(fact)


def freight_lead_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 5,000 orders for plotting freight against lead time."""
    fact = load_reusable_fact(
        spark, data_dir, "order_id", "frete_total", "lead_time_dias"
    )
    return distributions.sample_rows(
        hypotheses.filter_valid_freight_and_lead_time(fact), "order_id"
    )


def hypothesis_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the significance and effect size of the four business hypotheses."""
    outcomes = ["review_score", "flag_atraso", "lead_time_dias"]
    fact = load_reusable_fact(
        spark, data_dir, *outcomes, *FREIGHT_STATE_COLUMNS, *PAYMENT_REVIEW_COLUMNS
    )
    return hypotheses.hypothesis_summary(fact)


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate quartiles and 95th percentile of lead time per route."""
    route_cols = ["uf_seller", "uf_cliente"]
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    fact = load_fact(spark, data_dir, *route_cols, "lead_time_dias")
    return sketches.approx_quantiles(fact, "lead_time_dias", route_cols, quantiles)


def origin_destination_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seller and destination effects on lead time, each controlling for the other."""
    columns = ["seller_principal_id", "customer_zip_prefix", "lead_time_dias"]
    return effects.fit_origin_destination_effects(load_fact(spark, data_dir, *columns))


def late_delivery_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the late delivery odds ratio per standard deviation of each checkout feature."""
    fact = load_fact(spark, data_dir, "flag_atraso", *odds.LATENESS_FEATURES)
    return odds.odds_ratios(fact, "flag_atraso", odds.LATENESS_FEATURES)


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict late delivery risk for recent orders from features available at checkout."""
    fact = load_fact(spark, data_dir, *risk.LATE_DELIVERY.fact_columns)
    return risk.score_and_report(fact, risk.LATE_DELIVERY)


def bad_review_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict bad review risk for recent reviewed orders, given their delivery outcomes."""
    fact = load_fact(spark, data_dir, *risk.BAD_REVIEW.fact_columns)
    return risk.score_and_report(fact, risk.BAD_REVIEW)


def risk_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and ROC AUC for both risk models on held-out orders."""
    models = {"late_delivery": risk.LATE_DELIVERY, "bad_review": risk.BAD_REVIEW}
    columns = dict.fromkeys(
        name for model in models.values() for name in model.fact_columns
    )
    fact = load_reusable_fact(spark, data_dir, *columns)

    def evaluate_model(model: risk.RiskModel) -> DataFrame:
        return risk.model_quality(risk.score_orders(fact, model), model.label)

    return union_with_label(
        dict(zip(models, map_concurrently(spark, evaluate_model, models.values()))),
        "model",
    )
