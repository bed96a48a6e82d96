import logging
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelscope.models import odds, risk
from parcelscope.models.effects import fit_origin_destination_effects
from parcelscope.models.odds import LATENESS_FEATURES, odds_ratios
from parcelscope.operators.fact import fact_orders
from parcelscope.queries import analysis
from parcelscope.sources.raw import RawFolder
from parcelscope.sources.scratch import materialize
from tests import brute_force
from tests.support import query_fact_rows, collect_by_key, collect_single_row, rows

SHIPMENT_COLUMNS = ["seller_principal_id", "customer_zip_prefix", "lead_time_dias"]


def assert_ridge_optimum(effects, shipments):
    samples = [
        (("seller", s), ("destination", str(p)), d) for s, p, d in shipments if s and p
    ]
    order_counts = Counter(level for *levels, _ in samples for level in levels)
    index = {level: position for position, level in enumerate(order_counts)}
    design = np.zeros((len(samples), len(index)))
    days = np.array([float(d) for *_, d in samples])
    for row, (seller, destination, _) in enumerate(samples):
        design[row, [index[seller], index[destination]]] = 1
    normal_matrix = design.T @ design + 10 * np.eye(len(index))
    solution = days.mean() + np.linalg.solve(
        normal_matrix, design.T @ (days - days.mean())
    )
    actual = {row[:2]: row[2:] for row in rows(effects)}
    assert actual.keys() == index.keys()
    for level, position in index.items():
        assert actual[level] == pytest.approx(
            (order_counts[level], solution[position]), abs=1e-7
        )


def test_effects_match_ridge_solution_on_sample_tables(spark, data_dir):
    shipments = rows(fact_orders(RawFolder(spark, data_dir), SHIPMENT_COLUMNS))
    assert_ridge_optimum(
        analysis.origin_destination_effects(spark, data_dir), shipments
    )


def test_effects_handle_skew_disconnected_components_and_nulls(spark, either_size):
    shipments = [("hot", 1, 9.0)] * 3_000 + [("island", 9, 40.0)] * 500
    shipments += [("hot", 2, 1.0), ("b", 2, -3.0), ("b", 3, 8.0)]
    shipments += [(None, 1, 99.0), ("b", None, 99.0)]
    df = spark.createDataFrame(shipments, SHIPMENT_COLUMNS)
    assert_ridge_optimum(fit_origin_destination_effects(df), shipments)
    assert fit_origin_destination_effects(df.limit(0)).isEmpty()


def test_log_likelihood_gradient_is_zero_at_fitted_odds_ratios(spark, data_dir):
    fact_rows = query_fact_rows(
        data_dir, ", ".join(["flag_atraso", *LATENESS_FEATURES])
    )
    data = np.array([row for row in fact_rows if None not in row], dtype=float)
    y, x = data[:, 0], data[:, 1:]
    design = np.c_[np.ones(len(y)), (x - x.mean(0)) / x.std(0)]
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())

    terms = collect_by_key(
        analysis.late_delivery_drivers(spark, data_dir), "term", "n", "odds_ratio"
    )
    assert {n for n, _ in terms.values()} == {len(y)}
    coefficients = np.log(
        [terms[name][1] for name in ("intercept", *LATENESS_FEATURES)]
    )
    gradient = design.T @ (weight * (y - 1 / (1 + np.exp(-design @ coefficients))))
    assert np.abs(gradient).max() < 1e-10


def compute_odds_ratios(spark, data):
    df = spark.createDataFrame(data, "y int, a int, b int")
    return collect_by_key(odds_ratios(df, "y", ["a", "b"]), "term", "odds_ratio")


def test_odds_ratio_matches_known_two_by_two_table(spark):
    data = [(1, 1, 5)] * 3 + [(0, 1, 5), (1, -1, 5)] + [(0, -1, 5)] * 3 + [(1, None, 5)]
    assert compute_odds_ratios(spark, data) == pytest.approx(
        {"intercept": 1.0, "a": 3.0, "b": 1.0}
    )


@pytest.mark.parametrize(
    "data",
    [
        pytest.param([], id="no rows"),
        pytest.param([(1, 1, 2), (1, 2, 1)], id="one class"),
        pytest.param([(0, 1, 2), (1, 2, 4), (0, 3, 6), (1, 1, 2)], id="collinear"),
        pytest.param([(0, 1, 0), (0, 2, 0), (1, 3, 0), (1, 4, 0)], id="separated"),
        pytest.param(
            [(0, 1, 0), (0, 2, 0), (1, 2, 0), (1, 4, 0)], id="separated but for a tie"
        ),
    ],
)
def test_odds_ratios_are_null_without_unique_finite_optimum(spark, data):
    assert compute_odds_ratios(spark, data) == {"intercept": None, "a": None, "b": None}


def test_odds_ratios_raise_when_max_steps_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(odds, "MAX_STEPS", 1)
    with pytest.raises(ArithmeticError):
        compute_odds_ratios(
            spark, [(1, 1, 5)] * 3 + [(0, 1, 5), (1, -1, 5)] + [(0, -1, 5)] * 3
        )


def compute_roc_auc(scores):
    positive, negative = (
        [row.risk for row in scores if row[1] == label] for label in (1, 0)
    )
    return brute_force.mann_whitney(positive, negative)[0] / (
        len(positive) * len(negative)
    )


@pytest.mark.parametrize(
    ("query", "label", "least_area"),
    [
        (analysis.late_delivery_model, "flag_atraso", 0.77),
        (analysis.bad_review_model, "flag_review_ruim", 0.62),
    ],
)
def test_model_meets_minimum_auc_on_holdout(
    spark, large_dir, caplog, query, label, least_area
):
    with caplog.at_level(logging.INFO, "parcelscope"):
        scores = query(spark, large_dir).collect()
    holdout_filter = f"purchase_ts >= '2018-06-01' AND {label} IS NOT NULL"
    expected = query_fact_rows(large_dir, f"order_id, {label}", holdout_filter)
    assert sorted(row[:2] for row in scores) == sorted(expected)
    assert all(
        0 <= row.risk <= 1 and row.predicted == (row.risk >= 0.5) for row in scores
    )
    assert compute_roc_auc(scores) >= least_area
    assert "f1" in caplog.text and "roc_auc" in caplog.text


def test_model_quality_report_matches_brute_force(spark, data_dir):
    scores = analysis.late_delivery_model(spark, data_dir).collect()
    report = analysis.risk_model_quality(spark, data_dir).filter(
        "model = 'late_delivery'"
    )
    true_positives = sum(row.flag_atraso * row.predicted for row in scores)
    f1 = 2 * true_positives / sum(row.flag_atraso + row.predicted for row in scores)
    expected = (len(scores), f1, compute_roc_auc(scores))
    assert rows(report, "orders", "f1", "roc_auc") == [pytest.approx(expected)]


def test_risk_scores_are_independent_of_holdout_labels_and_partitioning(
    spark, tiny_dir
):
    fact = materialize(fact_orders(RawFolder(spark, tiny_dir)))
    flipped_label = F.expr(
        "if(purchase_ts >= '2018-06-01', 1 - flag_atraso, flag_atraso)"
    )
    modified_fact = fact.withColumn("flag_atraso", flipped_label).repartition(3)
    first, second = (
        collect_by_key(
            risk.score_orders(orders, risk.LATE_DELIVERY), "order_id", "risk"
        )
        for orders in (fact, modified_fact)
    )
    assert first == second


def test_high_cardinality_feature_stays_predictive_regardless_of_partitioning(spark):
    orders = spark.range(20_000).selectExpr(
        "string(id) AS order_id",
        "make_timestamp_ntz(if(id < 5000, 2019, 2017), 1, 1, 0, 0, 0) AS purchase_ts",
        "string(id % 5000) AS categoria_principal",
        "int(id % 2) AS flag_atraso",
    )
    model = risk.RiskModel("flag_atraso", ["categoria_principal"])
    first, second = (
        risk.score_orders(o, model).collect() for o in (orders, orders.repartition(3))
    )
    assert len(first) == 5000 and sorted(first) == sorted(second)
    assert all(row.risk > 0.5 if row.flag_atraso else row.risk < 0.5 for row in first)


def test_scores_orders_with_missing_or_unseen_feature_values(market):
    for i in range(40):
        state, delay = ("AM", 3) if i % 4 == 0 else ("SP", -3)
        market.order(f"earlier{i}", "2018-05-31 23:59:59", delay, state=state)
    for state in ("AM", "SP", "never seen", None):
        market.order(str(state), "2018-06-01 00:00:00", state=state)
    market.item("None", 1e9, -5.0)
    risks = collect_by_key(
        risk.score_orders(market.fact(), risk.LATE_DELIVERY), "order_id", "risk"
    )
    assert len(risks) == 4
    assert 0 < risks["SP"] < risks["never seen"] == risks["None"] < risks["AM"] < 1


def test_risk_scores_are_valid_under_perfect_separation(spark):
    orders = spark.range(20_000).selectExpr(
        "string(id) AS order_id",
        "make_timestamp_ntz(if(id % 7 = 0, 2019, 2017), 1, 1, 0, 0, 0) AS purchase_ts",
        "id % 1000 AS distancia_km",
        "int(distancia_km > 900) AS flag_atraso",
    )
    scores = risk.score_orders(
        orders, risk.RiskModel("flag_atraso", ["distancia_km"])
    ).collect()
    assert all(0 <= row.risk <= 1 for row in scores)
    assert compute_roc_auc(scores) > 0.99


def test_empty_holdout_returns_no_scores(market):
    market.order("late", late=3, state="AM")
    market.order("punctual")
    assert risk.score_and_report(market.fact(), risk.LATE_DELIVERY).isEmpty()


@pytest.mark.parametrize(
    "delays", [[], [-1, -2], [-1, 1]], ids=["none", "one class", "all alike"]
)
def test_uninformative_training_data_gives_even_odds(market, delays):
    for i, delay in enumerate(delays):
        market.order(f"earlier{i}", late=delay)
    market.order("new", "2018-07-01")
    assert collect_single_row(risk.score_orders(market.fact(), risk.LATE_DELIVERY)) == (
        "new",
        0,
        0.5,
        1,
    )
