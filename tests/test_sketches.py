import math
from collections import Counter, defaultdict

from parcelscope.operators import sketches
from parcelscope.queries import analysis, profiles
from tests.support import run_duckdb_query, query_fact_rows, collect_by_key, rows


def test_cardinalities_are_within_five_percent(spark, large_dir):
    estimates = profiles.approx_key_cardinality(spark, large_dir).collect()
    assert len(estimates) == 12
    for table, column, n_values, estimate in estimates:
        statement = f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        ((non_null_count, distinct_count),) = run_duckdb_query(large_dir, statement)[1]
        assert n_values == non_null_count >= estimate
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def test_sketches_count_empty_strings_and_ignore_nulls(spark):
    df = spark.createDataFrame([("", None), ("", None)], "blank string, missing long")
    assert rows(sketches.approx_cardinality(df, df.columns)) == [
        ("blank", 2, 1),
        ("missing", 0, 0),
    ]
    assert rows(sketches.approx_heavy_keys(df, df.columns)) == [("blank", "", 2, 2)]


def test_detects_all_heavy_hitters_and_excludes_rare_keys(spark, large_dir):
    heavy_keys = profiles.approx_heavy_keys(spark, large_dir).collect()
    for table, columns in profiles.SKEW_PRONE_COLUMNS.items():
        for column in columns:
            values = run_duckdb_query(
                large_dir, f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL"
            )[1]
            counts, n = Counter(str(value) for (value,) in values), len(values)
            actual = {
                row.key_value: row for row in heavy_keys if row.column_name == column
            }
            assert {
                key for key, count in counts.items() if count >= 0.01 * n
            } <= actual.keys()
            for key, row in actual.items():
                assert row.n_values == n and counts[key] >= 0.005 * n
                assert abs(row.approx_rows - counts[key]) <= 0.005 * n


def test_detects_heavy_hitter_at_threshold_among_rare_keys(spark):
    key_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 210 = 1 THEN -2 ELSE id END AS key"
    )
    heavy_keys = sketches.approx_heavy_keys(
        spark.range(400_000).selectExpr(key_expr), ["key"]
    )
    (estimate,) = collect_by_key(heavy_keys, "key_value", "approx_rows").items()
    assert estimate[0] == "-1" and abs(estimate[1] - 4_000) <= 500


def test_route_quantile_rank_error_is_within_one_percent(spark, large_dir):
    lead_times_by_route = defaultdict(list)
    for *route, days in query_fact_rows(
        large_dir, "uf_seller, uf_cliente, lead_time_dias"
    ):
        lead_times_by_route[tuple(route)].append(float(days))
    result_df = analysis.approx_lead_time_quantiles(spark, large_dir)
    actual = {row[:2]: row[2:] for row in rows(result_df)}
    assert actual.keys() == lead_times_by_route.keys()
    for route, (n, *estimates) in actual.items():
        days = sorted(lead_times_by_route[route])
        assert n == len(days) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.95), estimates):
            low = math.floor((quantile - 0.01) * n)
            high = math.ceil((quantile + 0.01) * n) + 1
            assert days[max(low, 1) - 1] <= estimate <= days[min(high, n) - 1]
