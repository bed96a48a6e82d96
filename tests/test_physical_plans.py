"""Check the physical plan properties that determine whether jobs scale to large data."""

import re

import pytest

from parcelscope.cli import QUERIES
from parcelscope.operators.fact import fact_orders
from parcelscope.queries import business, jobs, pages
from parcelscope.sources.raw import RawFolder
from parcelscope.sources.scratch import materialize
from tests.support import get_physical_plan, settings

UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|collect_list|collect_set"
    r"|\bpercentile\(|\bmedian\(|Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)
READ_ONLY_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ != jobs.__name__
]


@pytest.fixture(autouse=True)
def untruncated_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_query_plans_have_no_unscalable_operators(spark, tiny_dir, monkeypatch, name):
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def record_plan_on_write(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(record_plan_on_write))
    plans.append(get_physical_plan(QUERIES[name](spark, tiny_dir)))
    assert not [
        match for plan in plans for match in UNSCALABLE_PLAN_PATTERN.findall(plan)
    ]


def test_report_scans_only_required_tables_and_columns(spark, tiny_dir):
    plan = get_physical_plan(business.delay_by_weekday(spark, tiny_dir))
    assert set(re.findall(r"(raw_\w+)\.parquet", plan)) == {
        "raw_orders",
        "raw_customers",
    }
    assert "ReadSchema: struct<customer_id:string>" in plan
    assert "order_approved_at" not in plan
    assert "GreaterThanOrEqual(order_purchase_timestamp,2017-01-01)" in plan


def test_fact_build_scans_each_table_once_and_shuffles_orders_by_id_once(
    spark, tiny_dir, nothing_is_small
):
    plan = get_physical_plan(fact_orders(RawFolder(spark, tiny_dir)))
    scans = re.findall(r"(raw_\w+)\.parquet", plan)
    assert len(scans) == len(set(scans))
    expected_order_shuffles = 4  # Orders plus three per-order aggregations
    order_shuffles = re.findall(r"Exchange hashpartitioning\(order_id#\d+, 8\)", plan)
    assert len(order_shuffles) == expected_order_shuffles
    lookup_shuffles, seller_shuffles = (
        12,
        1,
    )  # Both sides of six lookup joins; distinct sellers
    assert (
        plan.count("Exchange ")
        == len(order_shuffles) + lookup_shuffles + seller_shuffles
    )
    assert "Broadcast" not in plan


def test_count_by_state_scans_two_tables_without_materializing(spark, tiny_dir):
    counts = pages.star_measures(spark, tiny_dir, ["orders"], ["uf_cliente"])
    input_files = {path.rpartition("/")[2] for path in counts.inputFiles()}
    assert input_files == {"raw_orders.parquet", "raw_customers.parquet"}
