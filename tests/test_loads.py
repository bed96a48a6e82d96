from collections import Counter

import pytest

from parcelscope import cli
from parcelscope.operators.star import Between
from parcelscope.queries import jobs
from parcelscope.sources.csv_exports import write_export
from parcelscope.sources.raw import RawFolder
from parcelscope.sources.schemas import RAW_SCHEMAS
from parcelscope.sources.store import TableStore
from parcelscope.sources.warehouse import LAYERS, Warehouse
from tests.support import assert_matches_sql, assert_same_rows, rows

# Maps each published relation to the reference SQL statement it must match.
SQL_NAME_BY_RELATION = {
    "staging.orders": "stage_orders",
    "staging.order_reviews": "stage_reviews",
    "staging.geolocation": "stage_geolocation",
    "staging.customers": "stage_customers",
    "staging.sellers": "stage_sellers",
    "staging.products": "stage_products",
    "analytics.fact_orders": "fact_orders",
    "analytics.mart_logistics": "mart_logistics",
    "analytics.mart_customer_satisfaction": "mart_customer_satisfaction",
    "analytics.dim_date": "dim_date",
    "analytics.dim_geografia": "dim_geography",
    "analytics.dim_categoria": "dim_category",
    "analytics.dim_pagamento": "dim_payment",
    "analytics.dim_cliente": "dim_customer",
}


def export_raw_tables(raw, folder) -> str:
    for name in RAW_SCHEMAS:
        write_export(raw[name], f"{folder}/{name}.csv")
    return str(folder)


def assert_published(spark, raw_folder):
    for relation, sql_name in SQL_NAME_BY_RELATION.items():
        assert_matches_sql(spark.sql(f"SELECT * FROM {relation}"), raw_folder, sql_name)


@pytest.fixture(autouse=True)
def empty_catalog(spark):
    for layer in LAYERS:
        spark.sql(f"DROP DATABASE IF EXISTS {layer} CASCADE")


@pytest.fixture(scope="module")
def csv_dir(spark, tiny_dir, tmp_path_factory):
    return export_raw_tables(RawFolder(spark, tiny_dir), tmp_path_factory.mktemp("csv"))


def test_raw_ingest_matches_source_and_is_idempotent(
    spark, tiny_dir, csv_dir, tmp_path
):
    first, second = (
        rows(jobs.ingest_raw_csv(spark, csv_dir, tmp_path)) for _ in range(2)
    )
    assert_same_rows(first, second)
    for name in RAW_SCHEMAS:
        expected_df = RawFolder(spark, tiny_dir)[name].replace("", None)
        assert Counter(rows(spark.table(f"raw.{name}"))) == Counter(rows(expected_df))


def test_rebuild_recovers_from_interrupted_run(
    spark, tiny_dir, csv_dir, tmp_path, monkeypatch
):
    original_write = TableStore.write

    def fail_on_customer_dim(store, name, *args):
        if name == "dim_cliente":
            raise InterruptedError
        original_write(store, name, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "write", fail_on_customer_dim)
        jobs.warehouse_rebuild(spark, csv_dir, tmp_path)
    assert list(Warehouse(spark, tmp_path).layer("analytics")) == []

    load_summary = jobs.warehouse_rebuild(spark, csv_dir, tmp_path).collect()
    assert len(load_summary) == 23 and all(row.checks_passed for row in load_summary)
    for layer, name, n_rows, _ in load_summary:
        assert spark.table(f"{layer}.{name}").count() == n_rows
    assert_published(spark, tiny_dir)


def test_cli_runs_pipeline_steps_individually(
    spark, tiny_dir, csv_dir, tmp_path, capsys
):
    root = str(tmp_path / "warehouse")
    assert cli.main(["ingest", root, csv_dir]) == 0
    for command in (
        "staging",
        "analytics",
        "dimensions",
        "dashboard",
        "check",
        "unused",
    ):
        assert cli.main([command, root]) == 0
    assert capsys.readouterr().out == ""
    assert_published(spark, tiny_dir)

    spark.sql("DROP DATABASE analytics CASCADE")
    statement = "SELECT rota FROM analytics.mart_logistics JOIN dashboard.fact_orders USING (order_id)"
    assert cli.main(["sql", root, statement, "--output", str(tmp_path / "out")]) == 0
    order_count = spark.table("analytics.fact_orders").count()
    assert spark.read.parquet(str(tmp_path / "out")).count() == order_count


def test_cli_runs_predefined_query(spark, tiny_dir, capsys):
    assert cli.main(["query", "delay_by_weekday", tiny_dir]) == 0
    assert "6-Sáb" in capsys.readouterr().out


def test_queries_read_only_stored_star_schema(
    spark, tiny_dir, csv_dir, tmp_path, monkeypatch
):
    root = str(tmp_path / "warehouse")
    accessed = set()
    read = TableStore.__getitem__
    assert cli.main(["rebuild", root, csv_dir]) == 0
    monkeypatch.setattr(
        TableStore, "__getitem__", lambda *args: accessed.add(args[1]) or read(*args)
    )

    def run_cli_query(name, *options):
        output = str(tmp_path / name)
        assert cli.main(["query", name, root, *options, "--output", output]) == 0
        return rows(spark.read.parquet(output))

    filters = {
        "uf_cliente": ["SP", "RJ"],
        "data": Between("2017-06-01", "2018-03-31"),
        "ano": 2018,
    }
    filter_args = ["--filters", "uf_cliente=SP,RJ;data=2017-06-01..2018-03-31;ano=2018"]
    for name, options, query_args in [
        ("delay_by_weekday", [], []),
        ("hypothesis_summary", [], []),
        ("customer_value_page", filter_args, [filters]),
        ("kpi_cards_vs_previous_quarter", filter_args, [{filter_args[1]: filters}]),
        (
            "dashboard_visuals",
            ["--visual", "geography.route"],
            [None, "geography.route"],
        ),
    ]:
        expected = rows(cli.QUERIES[name](spark, tiny_dir, *query_args))
        assert_same_rows(run_cli_query(name, *options), expected)
    assert "fact_orders" in accessed and not any(
        name.startswith("raw_") for name in accessed
    )


@pytest.mark.parametrize(
    "job",
    [
        "fact_orders",
        "build_analytics_layer",
        "build_dimensions",
        "dashboard_model_refresh",
        "publish_star_to_database",
        "fact_incremental_refresh",
        "warehouse_rebuild",
    ],
)
def test_failed_fact_check_blocks_publishing_to_target(
    spark, market, tmp_path, caplog, job
):
    market.order("delivered_before_it_was_bought", late=-30)
    raw = market.save()
    target = str(tmp_path / "warehouse")
    source = (
        export_raw_tables(raw, tmp_path / "csv")
        if job == "warehouse_rebuild"
        else raw.folder
    )
    assert cli.main(["query", job, source, "--target", target]) == 1
    assert "lead_time_non_negative" in caplog.text
    assert list(Warehouse(spark, target).layer("analytics")) == []


def test_cli_refreshes_stored_fact_table(spark, tiny_dir, tmp_path):
    assert cli.main(["query", "fact_orders", tiny_dir, "--target", str(tmp_path)]) == 0
    assert cli.main(["refresh", str(tmp_path), tiny_dir, "2018-08-01"]) == 0
    assert_matches_sql(
        spark.table("analytics.fact_orders"), tiny_dir, "fact_incremental_refresh"
    )
