"""The orders fact table, with one row per delivered order."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.geography import haversine_km
from parcelscope.functions.labels import bad_review_flag, flag
from parcelscope.functions.times import days_between, midnight, weekday_number
from parcelscope.operators.joins import is_broadcastable, lookup_join
from parcelscope.operators.rollups import rollup_items, rollup_payments
from parcelscope.operators.staging import Staging, stage_orders
from parcelscope.sources.raw import Tables
from parcelscope.sources.scratch import materialize

# Earlier months cover the marketplace's launch and have too few orders to compare with later ones.
ANALYSIS_START = "2017-01-01"

FACT_COLUMNS = (
    "order_id",
    "customer_unique_id",
    "uf_cliente",
    "uf_seller",
    "distancia_km",
    "categoria_principal",
    "purchase_ts",
    "ano_compra",
    "mes_compra",
    "dia_semana_compra",
    "prazo_prometido_dias",
    "estimated_ts",
    "delivered_ts",
    "qtd_itens",
    "qtd_sellers",
    "valor_produtos",
    "frete_total",
    "peso_total_g",
    "valor_pago",
    "max_parcelas",
    "tipo_pagamento",
    "review_score",
    "lead_time_dias",
    "atraso_dias",
    "flag_atraso",
    "flag_review_ruim",
)

# Columns that require joining a table other than orders and customers.
_PRODUCT_COLUMNS = {"categoria_principal", "peso_total_g"}
_SELLER_COLUMNS = {"uf_seller", "seller_zip_prefix", "distancia_km"}
_ITEM_COLUMNS = {
    "qtd_itens",
    "qtd_sellers",
    "valor_produtos",
    "frete_total",
    "seller_principal_id",
}
_PAYMENT_COLUMNS = {"valor_pago", "max_parcelas", "tipo_pagamento"}
_REVIEW_COLUMNS = {"review_score", "flag_review_ruim"}


def is_delivered(since: str = ANALYSIS_START) -> Column:
    """Match delivered orders with a delivery timestamp, purchased on or after ``since``."""
    return (
        (F.col("order_status") == "delivered")
        & F.col("delivered_ts").isNotNull()
        & (F.col("purchase_ts") >= midnight(since))
    )


def late_flag() -> Column:
    """Return 1 if a staged order was delivered after its estimate; 0 if not or if it has none."""
    return flag(F.col("delivered_ts") > F.col("estimated_ts"))


def filter_delivered_orders(
    orders: DataFrame, since: str = ANALYSIS_START
) -> DataFrame:
    """Filter staged orders to the delivered orders in scope for the analysis."""
    return orders.filter(is_delivered(since))


def add_purchase_date_parts(orders: DataFrame) -> DataFrame:
    """Add the purchase year, month and weekday (Sunday is 0)."""
    return orders.withColumns(
        {
            "ano_compra": F.year("purchase_ts"),
            "mes_compra": F.month("purchase_ts"),
            "dia_semana_compra": weekday_number("purchase_ts"),
        }
    )


def add_delivery_durations(orders: DataFrame) -> DataFrame:
    """Add promised lead time, actual lead time and delay in days; delay is negative when early."""
    return orders.withColumns(
        {
            "prazo_prometido_dias": days_between("purchase_ts", "estimated_ts"),
            "lead_time_dias": days_between("purchase_ts", "delivered_ts"),
            "atraso_dias": days_between("estimated_ts", "delivered_ts"),
        }
    )


def delivery_outcomes(orders: DataFrame, since: str = ANALYSIS_START) -> DataFrame:
    """Return delivered orders with purchase date parts, delivery durations and a late flag."""
    enriched = add_delivery_durations(
        add_purchase_date_parts(filter_delivered_orders(orders, since))
    )
    return enriched.withColumn("flag_atraso", late_flag())


def add_review_outcomes(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each order's staged review score and a bad-review flag."""
    scored_orders = orders.join(
        reviews.select("order_id", "review_score"), "order_id", "left"
    )
    return scored_orders.withColumn("flag_review_ruim", bad_review_flag("review_score"))


def fact_orders(
    raw: Tables,
    columns: Sequence[str] = FACT_COLUMNS,
    staging: Tables | None = None,
    since: str = ANALYSIS_START,
) -> DataFrame:
    """Build the fact table with ``columns``, one row per delivered order of a known customer.

    Orders missing items, a seller, payments, a review or coordinates are kept, with nulls in
    those columns. Only the tables needed for the requested columns are read. In addition to
    ``FACT_COLUMNS``, callers may request ``seller_principal_id``, ``customer_zip_prefix`` and
    ``seller_zip_prefix``. Pass a persisted ``staging`` layer to avoid recomputing it.

    The three joins on ``order_id`` are adjacent, so they share one shuffle of the orders and
    reuse the partitioning from each rollup's aggregation.
    """
    raw_orders = raw["raw_orders"]
    if staging is None:
        # Valid timestamp strings sort chronologically, so filter on them for Parquet predicate pushdown.
        recent_orders = raw_orders.filter(F.col("order_purchase_timestamp") >= since)
        staging = Staging(raw, {"orders": stage_orders(recent_orders)})

    def is_any_requested(names: Collection[str]) -> bool:
        return any(column in names for column in columns)

    centroids = (
        _prepare_centroids(staging["geolocation"])
        if is_any_requested({"distancia_km"})
        else None
    )
    customers = _join_centroids(staging["customers"], "customer", centroids)
    orders = delivery_outcomes(staging["orders"], since)
    fact = lookup_join(
        orders, customers, "customer_id", "order_id", "inner", keys_like=raw_orders
    )

    if is_any_requested(_ITEM_COLUMNS | _PRODUCT_COLUMNS | _SELLER_COLUMNS):
        items, products = raw["raw_order_items"], None
        if is_any_requested(_PRODUCT_COLUMNS):
            needs_translation = is_any_requested({"categoria_principal"})
            products = staging["products"] if needs_translation else raw["raw_products"]
        fact = fact.join(rollup_items(items, products), "order_id", "left")
    if is_any_requested(_PAYMENT_COLUMNS):
        fact = fact.join(rollup_payments(raw["raw_order_payments"]), "order_id", "left")
    if is_any_requested(_REVIEW_COLUMNS):
        fact = add_review_outcomes(fact, staging["order_reviews"])
    if is_any_requested(_SELLER_COLUMNS):
        sellers = _join_centroids(staging["sellers"], "seller", centroids)
        with_seller_id = fact.withColumn("seller_id", F.col("seller_principal_id"))
        fact = lookup_join(
            with_seller_id, sellers, "seller_id", "order_id", keys_like=items
        )
    if centroids is not None:
        distance = haversine_km(
            "customer_lat", "customer_lng", "seller_lat", "seller_lng"
        )
        fact = fact.withColumn("distancia_km", distance)
    return fact.select(*columns)


def shipping_distance(raw: Tables) -> DataFrame:
    """Return each order's distance between the customer and principal seller postal centroids."""
    prefix_columns = ["customer_zip_prefix", "seller_zip_prefix"]
    return fact_orders(raw, ["order_id", *prefix_columns, "distancia_km"])


def _prepare_centroids(geolocation: DataFrame) -> DataFrame:
    """Select the centroids; if not broadcastable, materialize them to get their actual size."""
    centroids = geolocation.select("zip_prefix", "lat", "lng")
    return centroids if is_broadcastable(centroids) else materialize(centroids)


def _join_centroids(df: DataFrame, role: str, centroids: DataFrame | None) -> DataFrame:
    """Cast staged customers' or sellers' zip prefixes to long and join ``centroids``, if given.

    The zip prefix and coordinate column names are prefixed with ``role``.
    """
    enriched = df.withColumn("zip_prefix", F.col("zip_prefix").cast("long"))
    if centroids is not None:
        enriched = lookup_join(
            enriched, centroids, "zip_prefix", spread_by=f"{role}_id"
        )
    return enriched.withColumnsRenamed(
        {n: f"{role}_{n}" for n in ("zip_prefix", "lat", "lng")}
    )
