"""End-to-end jobs that read a directory of raw tables and write output tables.

``target`` is the output directory; a fact table that fails a quality check is never published
there. Without a target, the job is a dry run: it writes to shared scratch space that is cleared
when the application ends, and failed checks do not stop it.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.times import month_label
from parcelscope.operators import reconciliation, reports
from parcelscope.operators.quality import fact_checks, quality_report
from parcelscope.operators.staging import Staging
from parcelscope.operators.star import (
    DIMENSIONS,
    FACT,
    Star,
    order_dimension_attributes,
)
from parcelscope.plans import incremental, loads, receipts
from parcelscope.queries._inputs import load_fact, load_raw_tables, get_published_layer
from parcelscope.sources.database import Database
from parcelscope.sources.raw import RawFolder
from parcelscope.sources.schemas import RAW_SCHEMAS
from parcelscope.sources.scratch import materialize, create_scratch_folder
from parcelscope.sources.store import TableStore
from parcelscope.sources.warehouse import Warehouse
from parcelscope.streaming import delay, revenue, reviews, satisfaction


def _open_store(spark: SparkSession, target: str | None) -> TableStore:
    return TableStore(spark, target or create_scratch_folder(spark))


def _build_warehouse_with_fact(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    dimensions: Iterable[str] = (),
) -> Warehouse:
    warehouse = Warehouse.at(spark, target)
    raw = load_raw_tables(spark, data_dir)
    loads.load_fact(warehouse, raw, dimensions=dimensions, enforce=target is not None)
    return warehouse


def _get_or_build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published fact table, or build it from raw tables in a dry run."""
    analytics = get_published_layer(spark, data_dir, "analytics")
    return analytics[FACT] if analytics else fact_orders(spark, data_dir)


def ingest_raw_csv(
    spark: SparkSession, csv_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest a directory of CSV exports into the raw layer and profile the stored tables."""
    return receipts.raw_receipt(loads.load_raw(Warehouse.at(spark, target), csv_dir))


def warehouse_rebuild(
    spark: SparkSession, csv_dir: str, target: str | None = None
) -> DataFrame:
    """Run a full load from CSV exports and report row counts and whether the checks passed."""
    warehouse = Warehouse.at(spark, target)
    failures = loads.rebuild(warehouse, csv_dir, enforce=target is not None)
    return receipts.warehouse_receipt(warehouse).withColumn(
        "checks_passed", F.lit(not failures)
    )


def build_staging_layer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the six staging tables and report row and null counts per column."""
    staging = loads.load_staging(
        Warehouse.at(spark, target), load_raw_tables(spark, data_dir)
    )
    return receipts.staging_receipt(staging)


def fact_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish and return the fact table, with one row per delivered order."""
    return _build_warehouse_with_fact(spark, data_dir, target).layer("analytics")[FACT]


def fact_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality gate results for the whole fact table and for each purchase month."""
    fact = load_fact(
        spark, data_dir, "order_id", "purchase_ts", "flag_atraso", "lead_time_dias"
    )
    return quality_report(fact, fact_checks(), scope=month_label("purchase_ts"))


def build_analytics_layer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the fact table, date dimension and both marts; report totals and check status."""
    warehouse = Warehouse.at(spark, target)
    raw = load_raw_tables(spark, data_dir)
    failures = loads.load_analytics(warehouse, raw, enforce=target is not None)
    load_summary = receipts.analytics_receipt(warehouse.layer("analytics"))
    return load_summary.withColumn("checks_passed", F.lit(not failures))


def build_dimensions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the fact table, derive four dimensions, and summarize segments and repeat customers."""
    warehouse = _build_warehouse_with_fact(spark, data_dir, target)
    return receipts.dimensions_receipt(loads.load_dimensions(warehouse))


def dashboard_model_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the star schema, refresh the dashboard model, and return each order's attributes."""
    warehouse = _build_warehouse_with_fact(spark, data_dir, target, DIMENSIONS)
    return order_dimension_attributes(
        Star.stored(loads.load_dashboard_model(warehouse))
    )


def publish_star_to_database(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the star schema, overwrite it in the configured SQL database, and verify the copy."""
    database = Database.from_settings(spark, or_embedded=True)
    warehouse = _build_warehouse_with_fact(spark, data_dir, target, DIMENSIONS)
    return materialize(
        receipts.database_receipt(loads.publish_star(warehouse, database), database)
    )


def warehouse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all twelve business reports in one run, using only the stored fact table."""
    return reports.build_all_reports(_get_or_build_fact(spark, data_dir))


def fact_reconciliation(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Reconcile raw orders and amounts with the fact table, read from ``stored`` if given."""
    fact = _get_or_build_fact(spark, stored or data_dir)
    return reconciliation.reconcile(load_raw_tables(spark, data_dir), fact)


def left_out_orders(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Return each order ID missing from the fact table, with its exclusion reason."""
    fact = _get_or_build_fact(spark, stored or data_dir)
    return reconciliation.left_out_orders(load_raw_tables(spark, data_dir), fact)


def merge_order_updates(
    spark: SparkSession, data_dir: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Initialize the orders table and upsert updates in batches, keeping the latest revisions."""
    raw = RawFolder(spark, data_dir)
    store = _open_store(spark, target)
    incremental.init_orders_table(store, raw["raw_orders"])
    for batch in incremental.split_by_export_time(raw["raw_order_updates"], batches):
        incremental.merge_order_updates(store, batch)
    return incremental.read_current_orders(store)


def fact_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: str = "2018-08-01",
) -> DataFrame:
    """Write the fact table with reviews answered before ``as_of``, then refresh incrementally."""
    raw = RawFolder(spark, data_dir)
    snapshot = {name: raw[name] for name in RAW_SCHEMAS}
    before_cutoff = incremental.answered_before(as_of)
    snapshot["raw_order_reviews"] = raw["raw_order_reviews"].filter(before_cutoff)
    centroids = materialize(Staging(raw)["geolocation"].drop("uf"))
    staging = Staging(snapshot, {"geolocation": centroids})

    enforce = target is not None
    analytics = loads.load_fact(
        Warehouse.at(spark, target), snapshot, staging, enforce=enforce
    )
    incremental.refresh_incrementally(analytics, raw, as_of, centroids, enforce)
    return analytics[FACT]


def stream_latest_review(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream unprocessed reviews to update the latest review for each order."""
    raw = RawFolder(spark, data_dir)
    store = _open_store(spark, target)
    reviews.track_latest_review(
        store, raw.stream("raw_order_reviews")
    ).awaitTermination()
    return reviews.read_latest_reviews(store)


def stream_monthly_delay(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream unprocessed orders to update monthly delay metrics per destination state."""
    raw = RawFolder(spark, data_dir)
    store = _open_store(spark, target)
    delay.track_monthly_delay(store, raw.stream("raw_orders"), raw).awaitTermination()
    return delay.read_monthly_delay(store)


def stream_satisfaction_by_delivery(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream unprocessed orders and reviews to update monthly scores by delivery status."""
    raw = RawFolder(spark, data_dir)
    store = _open_store(spark, target)
    satisfaction.track_satisfaction(
        store, raw.stream("raw_orders"), raw.stream("raw_order_reviews"), raw
    ).awaitTermination()
    return satisfaction.satisfaction_by_delivery(store)


def stream_revenue_at_risk(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream unprocessed order revisions to update quarterly revenue and revenue at risk."""
    raw = RawFolder(spark, data_dir)
    store = _open_store(spark, target)
    revenue.track_revenue_at_risk(
        store, raw.stream("raw_order_updates"), raw
    ).awaitTermination()
    return revenue.revenue_at_risk(store)
