"""Incremental updates to the orders and fact tables between full loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.times import epoch_seconds, midnight, parse_timestamp
from parcelscope.operators.changes import (
    KEY,
    get_current_orders,
    compute_change_set,
    to_signed_rows,
)
from parcelscope.operators.fact import fact_orders
from parcelscope.operators.joins import semi_join, semi_join_details
from parcelscope.operators.quality import QualityError
from parcelscope.operators.staging import Staging
from parcelscope.operators.star import CUSTOMER_KEY, CUSTOMERS, DIMENSIONS, FACT
from parcelscope.plans import tallies
from parcelscope.plans.upserts import apply_changes, upsert
from parcelscope.session import map_concurrently
from parcelscope.sources.raw import Tables
from parcelscope.sources.schemas import ORDER_COLUMNS, RAW_SCHEMAS
from parcelscope.sources.scratch import materialize, scratch_scope
from parcelscope.sources.store import TableStore

ORDERS_TABLE = "current_orders"


def _select_order_columns(orders: DataFrame, outcome: str) -> DataFrame:
    return orders.select(*ORDER_COLUMNS, "revision", F.lit(outcome).alias("outcome"))


def init_orders_table(store: TableStore, orders: DataFrame) -> None:
    """Initialize the merge target from a full export, with every row at revision 0."""
    snapshot = _select_order_columns(
        orders.withColumn("revision", F.lit(0).cast("long")), "kept"
    )
    store.write(ORDERS_TABLE, snapshot, bucket_by=KEY)
    store.publish()


@scratch_scope()
def merge_order_updates(store: TableStore, updates: DataFrame) -> None:
    """Upsert a batch of updates, keeping the entire row of each order's highest revision.

    ``outcome`` is relative to the full export: ``kept``, ``updated`` or ``inserted``. The merge is
    idempotent, and batches may arrive in any order.
    """
    incoming = materialize(_select_order_columns(updates, "inserted"))
    in_snapshot = F.bool_or(F.col("outcome") != "inserted")
    outcome = (
        F.when(F.max("revision") == 0, "kept")
        .when(in_snapshot, "updated")
        .otherwise("inserted")
    )
    latest_row = F.max_by(F.struct(*incoming.columns), "revision").withField(
        "outcome", outcome
    )
    with store.all_or_nothing():
        if upsert(store, ORDERS_TABLE, incoming, latest_row) is not None:
            store.publish()


def read_current_orders(store: TableStore) -> DataFrame:
    """Read the current row for each order, including its ``revision`` and ``outcome``."""
    return store[ORDERS_TABLE]


def split_by_export_time(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split updates into batches covering equal intervals of export time, oldest first."""
    export_ts = epoch_seconds("exported_at")
    min_ts, max_ts = updates.agg(F.min(export_ts), F.max(export_ts)).first()
    if min_ts is None:
        return []
    batch_index = F.floor((export_ts - min_ts) * num_batches / (max_ts - min_ts + 1))
    return [updates.filter(batch_index == i) for i in range(num_batches)]


def answered_before(cutoff: str) -> Column:
    """Match raw reviews answered before the ``cutoff`` date; false if the timestamp is unknown."""
    return F.coalesce(
        parse_timestamp("review_answer_timestamp") < midnight(cutoff), F.lit(False)
    )


def refresh_incrementally(
    store: TableStore,
    raw: Tables,
    reviews_since: str,
    centroids: DataFrame | None = None,
    enforce: bool = True,
) -> None:
    """Refresh the fact table with all order updates and the reviews from ``reviews_since`` on."""
    updates = raw["raw_order_updates"]
    new_reviews = raw["raw_order_reviews"].filter(~answered_before(reviews_since))
    current_raw = {name: raw[name] for name in RAW_SCHEMAS}
    current_raw["raw_orders"] = get_current_orders(raw["raw_orders"], updates)
    affected = updates.select(KEY).union(new_reviews.select(KEY))
    refresh_fact(store, current_raw, affected, centroids, enforce)


@scratch_scope()
def refresh_fact(
    store: TableStore,
    raw: Tables,
    affected: DataFrame,
    centroids: DataFrame | None = None,
    enforce: bool = True,
) -> None:
    """Recompute the ``affected`` orders in the stored fact table from the current ``raw`` tables.

    Orders are inserted, updated or deleted to match a full rebuild, and any stored dimensions are
    refreshed in the same release. Inputs are filtered to the affected orders before joining, and
    only changed rows are written. Pass the staged ``centroids`` to also avoid scanning the raw
    geolocation points.

    If ``enforce`` is set, the refreshed fact table must pass the quality gate to be published.
    """
    order_ids = materialize(affected.select(KEY).distinct())
    raw_subset = _filter_raw_by_orders(raw, order_ids)
    staging = Staging(
        raw_subset, {} if centroids is None else {"geolocation": centroids}
    )
    before = semi_join(store[FACT], order_ids, KEY)
    after = fact_orders(raw_subset, staging=staging)
    with store.all_or_nothing():
        changes = apply_changes(store, FACT, compute_change_set(before, after))
        if changes is None:
            return
        if not enforce:
            tallies.forget(store, (tallies.CHECKS,))
        elif failed_checks := tallies.failed_checks(store, to_signed_rows(changes)):
            raise QualityError(failed_checks)
        _refresh_dimensions(store, to_signed_rows(changes))
        store.publish()


def _refresh_dimensions(store: TableStore, signed_rows: DataFrame) -> None:
    """Rebuild the small dimensions from running counts and recompute only affected customers."""
    if small_dims := [
        name for name in DIMENSIONS if name in store and name != CUSTOMERS
    ]:
        members = tallies.members(store, signed_rows)
        map_concurrently(
            store.spark,
            lambda dim: store.write(dim, DIMENSIONS[dim](members)),
            small_dims,
        )
    if CUSTOMERS in store:
        orders = semi_join_details(store[FACT], signed_rows, CUSTOMER_KEY)
        before = semi_join(store[CUSTOMERS], signed_rows, CUSTOMER_KEY)
        changes = compute_change_set(
            before, DIMENSIONS[CUSTOMERS](orders), CUSTOMER_KEY
        )
        apply_changes(store, CUSTOMERS, changes, CUSTOMER_KEY)


def _filter_raw_by_orders(raw: Tables, order_ids: DataFrame) -> dict[str, DataFrame]:
    """Filter the raw tables to the given orders, except category translations and geolocation."""
    orders = materialize(semi_join(raw["raw_orders"], order_ids, KEY))
    items = materialize(semi_join_details(raw["raw_order_items"], order_ids, KEY))
    return {
        "raw_orders": orders,
        "raw_order_items": items,
        "raw_order_payments": semi_join_details(
            raw["raw_order_payments"], order_ids, KEY
        ),
        "raw_order_reviews": semi_join_details(
            raw["raw_order_reviews"], order_ids, KEY
        ),
        "raw_customers": semi_join(raw["raw_customers"], orders, "customer_id"),
        "raw_products": semi_join(raw["raw_products"], items, "product_id"),
        "raw_sellers": semi_join(raw["raw_sellers"], items, "seller_id"),
        "raw_category_translation": raw["raw_category_translation"],
        "raw_geolocation": raw["raw_geolocation"],
    }
