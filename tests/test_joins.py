import pytest
from pyspark.sql import functions as F

from parcelscope.operators.joins import (
    find_hot_keys,
    is_broadcastable,
    null_safe_join,
    lookup_join,
)
from parcelscope.sources.scratch import materialize
from tests.support import assert_same_rows, get_physical_plan, rows, settings

NUM_ROWS = 9_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: a third with key 7, a third with null keys, the rest uniform."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    return materialize(spark.range(NUM_ROWS).selectExpr("id", key_expr))


@pytest.fixture(scope="module")
def lookup(spark):
    return materialize(
        spark.range(900).selectExpr("nullif(id, 0) AS key", "-id AS payload")
    )


def test_finds_hot_keys_including_null(skewed):
    assert set(find_hot_keys(skewed, "key")) == {7, None}
    assert find_hot_keys(skewed, "id") == find_hot_keys(skewed.limit(0), "key") == []


def test_broadcasts_lookup_only_when_size_is_known_and_below_threshold(
    spark, skewed, lookup
):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(skewed, lookup, "key", "id")
    )
    assert not is_broadcastable(spark.createDataFrame(lookup.rdd, lookup.schema))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert not is_broadcastable(lookup)
        assert "Broadcast" not in get_physical_plan(
            lookup_join(skewed, lookup, "key", "id")
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(skewed, lookup, nothing_is_small, how):
    salted_df = lookup_join(skewed, lookup, "key", "id", how)
    assert_same_rows(rows(salted_df), rows(skewed.join(lookup, "key", how)))


def test_salting_balances_the_partitions(spark, skewed, lookup, nothing_is_small):
    def get_max_partition_fraction(df):
        return (
            max(n for _, n in rows(df.groupBy(F.spark_partition_id()).count()))
            / NUM_ROWS
        )

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert get_max_partition_fraction(skewed.join(lookup, "key", "left")) > 1 / 3
        assert (
            get_max_partition_fraction(lookup_join(skewed, lookup, "key", "id"))
            < 1.5 / 8
        )


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.createDataFrame([(None, 1), ("a", 2)], "g string, x int")
    right_df = spark.createDataFrame([(None, 3), ("b", 4)], "g string, y int")
    assert_same_rows(
        rows(null_safe_join(left_df, right_df, ["g"], "left")),
        [(None, 1, 3), ("a", 2, None)],
    )
