from pyspark.sql import functions as F

from parcelscope.operators import exploration, profiling
from tests.support import collect_by_key, collect_single_row, rows


def test_duplicate_count_excludes_first_occurrence_and_is_null_safe(spark):
    data = [("a", None)] * 3 + [("A", None), ("", 1)]
    audit = profiling.audit_table(
        spark.createDataFrame(data, "`odd.name` string, n int")
    )
    assert rows(audit) == [
        ("odd.name", 5, 2, 0, 0.0, False, 2),
        ("n", 5, 2, 4, 80.0, True, 2),
    ]


def test_nulls_are_counted_but_not_flagged_when_percentage_rounds_to_zero(spark):
    audit = collect_single_row(
        profiling.audit_table(spark.range(30_000).selectExpr("nullif(id, 0) AS x"))
    )
    assert (audit.n_null, audit.null_pct, audit.has_nulls) == (1, 0.0, False)


def test_content_profile_measures_length_in_code_points(spark):
    df = spark.createDataFrame(
        [("é😀", 0.0), ("é😀", -0.0), (None, 1.5)], "s string, x double"
    )
    assert sorted(rows(profiling.content_profile({"t": df, "none": df.limit(0)}))) == [
        ("none", "s", 0, 0, 0, 0),
        ("none", "x", 0, 0, 0, None),
        ("t", "s", 3, 1, 1, 4),
        ("t", "x", 3, 0, 2, None),
    ]


def test_join_expansion_is_computed_without_running_the_join(spark):
    single_key_df = spark.range(1_000_000).select(F.lit(1).alias("key"))
    left_df = single_key_df.union(spark.createDataFrame([(2,), (None,)], "key int"))
    assert collect_single_row(
        profiling.join_expansion(left_df, single_key_df, "key")
    ) == (1_000_002, 10**12 + 2, 2)


def test_whole_day_delays_round_down(market):
    for name, delay in {
        "hours_late": 0.2,
        "hours_early": -0.2,
        "day": 1,
        "almost": 0.99999,
    }.items():
        market.order(name, late=delay)
    delays = exploration.whole_day_delay(market.save()["raw_orders"])
    assert collect_by_key(delays, "order_id", "atraso_dias", "flag_atraso") == {
        "hours_late": (0, 0),
        "hours_early": (-1, 0),
        "day": (1, 1),
        "almost": (0, 0),
    }


def test_delay_summary_rounds_half_to_even(market):
    for i, delay in enumerate([1, 1, 1, 2]):
        market.order(str(i), late=delay)
    summary = collect_single_row(
        exploration.late_delay_summary(market.save()["raw_orders"])
    )
    assert summary == (4, 1.2, 0.5, 1.0, 1.0, 1.0, 1.2, 2.0)
