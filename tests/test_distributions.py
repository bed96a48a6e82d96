from decimal import Decimal

import numpy as np
import pytest

from parcelscope.operators import distributions
from parcelscope.operators.imputation import impute_median
from parcelscope.operators.ranks import quantiles, value_counts, with_ranks
from parcelscope.queries import analysis
from tests.support import query_fact_rows, collect_by_key, collect_single_row, rows


def compute_value_counts(spark, values, data_type="double"):
    return value_counts(
        spark.createDataFrame([(v,) for v in values], f"x {data_type}"), ["x"]
    )


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(1)
    return {
        "spread": rng.normal(0, 100, 400).tolist(),
        "narrow": (1e6 + rng.random(301) * 1e-3).tolist(),
        "mostly_one_value": [2.5] * 200 + [-1.0, 9.0],
        None: [4.0],
    }


@pytest.fixture
def grouped_counts(spark, groups):
    data = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    return value_counts(spark.createDataFrame(data, "g string, x double"), ["x"], ["g"])


def test_ranks_match_brute_force_counts(groups, grouped_counts, either_size):
    for row in with_ranks(grouped_counts, ["g"]).collect():
        values = np.array(groups[row.g])
        expected = (
            (values < row.value).sum(),
            (values == row.value).sum(),
            len(values),
        )
        assert (row.below, row.tied, row.total) == expected


def test_quantiles_match_numpy(groups, grouped_counts, either_size):
    levels = {"least": 0, "low": 0.013, "middle": 0.5, "most": 1}
    actual = collect_by_key(quantiles(grouped_counts, levels, ["g"]), "g", *levels)
    for name, values in groups.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, list(levels.values())), rel=1e-12
        )


def test_describe_matches_numpy(groups, grouped_counts):
    actual = collect_by_key(
        distributions.describe(grouped_counts, ["g"]), "g", "n", "mean", "std", "q3"
    )
    assert actual.pop(None) == (1, 4.0, None, 4.0)
    for name, summary in actual.items():
        values = np.array(groups[name])
        expected = (
            len(values),
            values.mean(),
            values.std(ddof=1),
            np.quantile(values, 0.75),
        )
        assert summary == pytest.approx(expected, rel=1e-6)


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    amounts = [
        Decimal(text) for text in "-0.21 -0.20 0.1 0.2 0.2 0.2 0.3 0.60 0.61".split()
    ]
    summary = collect_single_row(
        distributions.box_summary(compute_value_counts(spark, amounts, "decimal(18,2)"))
    )
    assert summary[1:] == (9, 0.1, 0.2, 0.3, -0.2, 0.6, 2)


def test_value_on_bin_edge_falls_in_upper_bin(spark):
    amounts = [Decimal(text) for text in "0.1 0.3 0.3 0.8".split()]
    bins_df = distributions.histogram(
        compute_value_counts(spark, amounts, "decimal(18,2)"), {"x": 7}
    )
    assert collect_by_key(bins_df, "bin", "n") == {
        1: 1,
        2: 0,
        3: 2,
        4: 0,
        5: 0,
        6: 0,
        7: 1,
    }


def test_constant_column_has_widened_histogram_and_no_density(spark):
    counts_df = compute_value_counts(spark, [3.0, 3.0, None])
    bins_df = distributions.histogram(counts_df, {"x": 2})
    assert sorted(rows(bins_df)) == [("x", 1, 2.5, 3.0, 0), ("x", 2, 3.0, 3.5, 2)]
    assert distributions.density_curve(counts_df).isEmpty()


def test_impute_median_fills_nulls_and_preserves_zeros_and_all_null_columns(spark):
    data = [(0.0, None), (5.0, None), (None, None)]
    imputed_df = impute_median(
        spark.createDataFrame(data, "a double, b double"), ["a", "b"]
    )
    assert rows(imputed_df) == [(0.0, None, 0), (5.0, None, 0), (2.5, None, 1)]


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(df, **options):
        return sorted(rows(distributions.sample_rows(df, "id", 50, **options)))

    ids_df = spark.range(1_000)
    assert (
        collect_sample(ids_df)
        == collect_sample(ids_df.repartition(7))
        != collect_sample(ids_df, seed=1)
    )
    assert len(set(collect_sample(ids_df))) == 50
    assert len(collect_sample(ids_df.limit(20))) == 20


def test_scatter_sample_matches_population_distribution(spark, large_dir):
    predicate = "frete_total IS NOT NULL AND lead_time_dias > 0"
    population = query_fact_rows(
        large_dir, "order_id, frete_total, lead_time_dias", predicate
    )
    sample = rows(analysis.freight_lead_sample(spark, large_dir))
    assert len(set(sample)) == 5_000 and set(sample) <= set(population)
    for column in (1, 2):
        sample_values, all_values = (
            np.sort([float(row[column]) for row in r]) for r in (sample, population)
        )
        ecdfs = [
            np.searchsorted(v, all_values, "right") / len(v)
            for v in (sample_values, all_values)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() < 0.04
