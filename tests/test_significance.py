import math
from collections import Counter
from itertools import combinations

import pytest

from parcelscope.operators import significance
from parcelscope.queries import analysis
from tests import brute_force
from tests.support import query_fact_rows, collect_by_key, collect_single_row, rows


def approx_rel(expected):
    return pytest.approx(expected, rel=1e-6, abs=0)


def approx_abs(expected):
    return pytest.approx(expected, abs=1e-6)


def create_samples_df(spark, **groups):
    data = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    return spark.createDataFrame([*data, (None, 1)], "g string, x long")


def create_df_from_crosstab(spark, counts):
    data = [
        (r, c)
        for r, row in enumerate(counts)
        for c, n in enumerate(row)
        for _ in range(n)
    ]
    return spark.createDataFrame([*data, (None, 0), (0, None)], "r int, c int")


def create_paired_df(spark, xs, ys):
    return spark.createDataFrame([*zip(xs, ys), (None, 1), (1, None)], "x long, y long")


def test_mann_whitney_matches_known_example(spark, either_size):
    df = create_samples_df(spark, a=[5, 5, 4, 4, 3], b=[1, 2, 3, 4], ignored=[9])
    result = collect_single_row(significance.mann_whitney(df, "x", "g", "a", "b"))
    assert result == approx_abs((5, 4, 4.0, 2.5, 17.5, 0.039273, 0.75, "grande"))


def test_mann_whitney_handles_zero_variance_and_missing_group(spark):
    df = create_samples_df(spark, a=[2, 2], b=[2])
    tied, missing_group = (
        collect_single_row(significance.mann_whitney(df, "x", "g", "a", b))
        for b in ("b", "none")
    )
    assert tied == (2, 1, 2.0, 2.0, 1.0, None, 0.0, "negligível")
    assert missing_group == (2, 0, 2.0, None, None, None, None, None)


def test_kruskal_wallis_matches_known_example(spark, either_size):
    df = create_samples_df(spark, a=[1, 2, 2], b=[2, 3, 4], c=[5, 6, 6], empty=[])
    result = collect_single_row(significance.kruskal_wallis(df, "x", "g"))
    assert result == approx_abs((3, 9, 6.771014, 0.033860, 0.795169, "grande"))


@pytest.mark.parametrize(
    "groups", [{"a": [1, 2]}, {"a": [1], "b": [2]}, {"a": [1, 1], "b": [1]}]
)
def test_kruskal_wallis_returns_nulls_for_degenerate_groups(spark, groups):
    assert (
        collect_single_row(
            significance.kruskal_wallis(create_samples_df(spark, **groups), "x", "g")
        )[2:]
        == (None,) * 4
    )


def test_pairwise_mann_whitney_skips_empty_groups_and_handles_ties(spark):
    df = create_samples_df(spark, b=[1, 1], a=[1], c=[2, 3], empty=[])
    results = significance.pairwise_mann_whitney(
        df, "x", "g", ["c", "empty", "b", "a"]
    ).collect()
    assert sorted(row[:2] for row in results) == [("a", "b"), ("a", "c"), ("b", "c")]
    assert ("a", "b", 1, 2, 1.0, None, None, False) in results


def test_bonferroni_caps_adjusted_p_value_at_one(spark):
    p_values_df = spark.createDataFrame([(0.01,), (0.04,), (0.5,)], "p_value double")
    adjusted = rows(
        significance.apply_bonferroni(p_values_df, 3), "p_adjusted", "differs"
    )
    assert adjusted == [(0.03, True), (0.12, False), (1.0, False)]


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([[10, 20], [20, 10], [30, 0]], (90, 2, 30.0, 3.059023e-7, 0.577350, "grande")),
        ([[10, 20], [20, 10]], (60, 1, 5.4, 0.020137, 0.3, "médio")),
        ([[5, 5], [5, 5]], (20, 1, 0.0, 1.0, 0.0, "negligível")),
        ([[3, 4]], (7, 0, None, None, None, None)),
        ([], (0, 0, None, None, None, None)),
    ],
)
def test_chi_square_matches_known_contingency_tables(spark, counts, expected):
    result = collect_single_row(
        significance.chi_square(create_df_from_crosstab(spark, counts), "r", "c")
    )
    assert result == approx_abs(expected)


@pytest.mark.parametrize(
    ("ys", "expected"),
    [
        ([5, 6, 7, 8, 7], (5, 0.820783, 0.088587, "grande")),
        ([9, 7, 5, 3, 1], (5, -1.0, 0.0, "grande")),
        ([4, 4, 4, 4, 4], (5, None, None, None)),
        ([1, 2], (2, None, None, None)),
    ],
)
def test_spearman_matches_known_examples(spark, either_size, ys, expected):
    result = collect_single_row(
        significance.spearman(create_paired_df(spark, range(5), ys), "x", "y")
    )
    assert result == approx_abs(expected)


def test_normality_on_known_constant_and_undersized_samples(spark):
    weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    data = [(weight, 1, weight if weight < 170 else None) for weight in weights]
    df = spark.createDataFrame(data, "known long, constant long, seven long")
    result_df = significance.normality_test(df, df.columns)
    results = collect_by_key(result_df, "variable", "n", "k2", "p_value")
    assert results["known"] == approx_abs((11, 13.034263, 0.001478))
    assert (results["constant"], results["seven"]) == (
        (11, None, None),
        (7, None, None),
    )


@pytest.fixture(scope="module")
def freights(data_dir):
    orders = query_fact_rows(
        data_dir, "uf_cliente, frete_total", "uf_cliente IS NOT NULL"
    )
    top_states = sorted(
        state for state, _ in Counter(state for state, _ in orders).most_common(5)
    )
    return {
        s: [f for state, f in orders if state == s and f is not None]
        for s in top_states
    }


def test_hypothesis_results_match_brute_force(spark, data_dir, freights, either_size):
    def get_non_null_rows(*columns):
        return [
            row
            for row in query_fact_rows(data_dir, ", ".join(columns))
            if None not in row
        ]

    scores = get_non_null_rows("flag_atraso", "review_score")
    pairs = [
        pair
        for pair in get_non_null_rows("frete_total", "lead_time_dias")
        if pair[1] > 0
    ]
    expected = {
        "H1": brute_force.mann_whitney(
            *([s for f, s in scores if f == flag] for flag in (0, 1))
        ),
        "H2": brute_force.kruskal_wallis(list(freights.values())),
        "H3": brute_force.chi_square(
            get_non_null_rows("tipo_pagamento", "flag_review_ruim")
        ),
        "H4": brute_force.spearman(pairs),
    }
    standalone_queries = {
        "H1": (analysis.delay_score_rank_test, "u"),
        "H2": (analysis.freight_state_rank_test, "h"),
        "H3": (analysis.payment_review_chi_square, "chi2"),
        "H4": (analysis.freight_lead_correlation, "rho"),
    }
    summary = {
        row[0]: row for row in analysis.hypothesis_summary(spark, data_dir).collect()
    }
    assert summary.keys() == expected.keys()
    for name, (query, statistic) in standalone_queries.items():
        row, standalone_row = summary[name], collect_single_row(query(spark, data_dir))
        assert (row.statistic, row.p_value) == approx_rel(expected[name])
        assert (standalone_row[statistic], standalone_row.p_value) == approx_rel(
            expected[name]
        )
        assert row.decision == (
            "Rejeita H0" if expected[name][1] < 0.05 else "Não rejeita H0"
        )


def test_pairwise_state_tests_match_brute_force(spark, data_dir, freights, either_size):
    result_df = analysis.freight_state_pairwise_tests(spark, data_dir)
    results = {row[:2]: row for row in result_df.collect()}
    assert sorted(results) == list(combinations(freights, 2))
    for (a, b), result in results.items():
        u, p = brute_force.mann_whitney(freights[a], freights[b], two_sided=True)
        assert (result.u, result.p_value, result.p_adjusted) == approx_rel(
            (u, p, min(10 * p, 1))
        )


def test_fact_table_normality_matches_brute_force(spark, data_dir):
    for row in analysis.normality_test(spark, data_dir).collect():
        values = [
            v for (v,) in query_fact_rows(data_dir, row.variable) if v is not None
        ]
        k2 = brute_force.normality_statistic(values)
        assert (row.n, row.k2, row.p_value) == approx_rel(
            (len(values), k2, math.exp(-k2 / 2))
        )
