"""Queries for the individual tables of the data model: staging, rollups, marts and dimensions."""

from pyspark.sql import DataFrame, SparkSession

from parcelscope.operators import dimensions, fact, imputation, marts, rollups
from parcelscope.operators.staging import Staging
from parcelscope.queries._inputs import load_fact, load_raw_tables, load_reusable_fact


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the order status and parse the five timestamps; invalid timestamps become null."""
    return Staging(load_raw_tables(spark, data_dir))["orders"]


def stage_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest review per order, since a customer can submit more than one."""
    return Staging(load_raw_tables(spark, data_dir))["order_reviews"]


def stage_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one centroid per postal prefix to avoid fan-out when joining on the prefix."""
    return Staging(load_raw_tables(spark, data_dir))["geolocation"]


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each customer's city, state and postal prefix."""
    return Staging(load_raw_tables(spark, data_dir))["customers"]


def stage_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each seller's city, state and postal prefix."""
    return Staging(load_raw_tables(spark, data_dir))["sellers"]


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with English and Portuguese categories, each defaulting to ``unknown``."""
    return Staging(load_raw_tables(spark, data_dir))["products"]


def impute_product_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing product weights and sizes with the median, and count the imputed values."""
    return imputation.impute_products(load_raw_tables(spark, data_dir)["raw_products"])


def rollup_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate items per order, with the category and seller of the highest-priced item."""
    raw = load_raw_tables(spark, data_dir)
    return rollups.rollup_items(raw["raw_order_items"], Staging(raw)["products"])


def rollup_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments per order, with the type and installments of the largest payment."""
    return rollups.rollup_payments(
        load_raw_tables(spark, data_dir)["raw_order_payments"]
    )


def rollup_payments_modal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments per order, with the maximum installments and most frequent payment type."""
    return rollups.rollup_payments_modal(
        load_raw_tables(spark, data_dir)["raw_order_payments"]
    )


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date parts, promised days, lead time, delay and a late flag per delivered order."""
    timestamp_cols = ["purchase_ts", "estimated_ts", "delivered_ts"]
    orders = stage_orders(spark, data_dir).select(
        "order_id", "order_status", *timestamp_cols
    )
    return fact.delivery_outcomes(orders).drop("order_status")


def shipping_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between the seller and customer postal centroids for each order."""
    return fact.shipping_distance(load_raw_tables(spark, data_dir))


def purchase_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order features known at checkout, imputing missing distances with the median."""
    orders = load_reusable_fact(
        spark, data_dir, "order_id", *imputation.CHECKOUT_COLUMNS
    )
    return imputation.purchase_time_features(orders)


def mart_logistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per delivered order, with shipment and delay data."""
    build_mart = marts.mart_logistics
    return build_mart(load_fact(spark, data_dir, *build_mart.fact_columns))


def mart_customer_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per delivered and scored order, with delay and review data."""
    build_mart = marts.mart_customer_satisfaction
    return build_mart(load_fact(spark, data_dir, *build_mart.fact_columns))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from first to last purchase, with month and quarter labels."""
    return dimensions.dim_date(load_fact(spark, data_dir, "purchase_ts"))


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of customer and seller states, with name, region and coordinates."""
    return dimensions.dim_geography(
        load_fact(spark, data_dir, "uf_cliente", "uf_seller")
    )


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of primary categories, mapped to business segments by keyword."""
    return dimensions.dim_category(load_fact(spark, data_dir, "categoria_principal"))


def dim_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of primary payment types, with display names."""
    return dimensions.dim_payment(load_fact(spark, data_dir, "tipo_pagamento"))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, lateness, mean score, spend and repeat status per unique customer."""
    columns = ["customer_unique_id", "flag_atraso", "review_score", "valor_pago"]
    return dimensions.dim_customer(load_fact(spark, data_dir, *columns))


def order_reporting_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive dashboard labels per order: status, delay band, seller profile, weekday and route."""
    timing_cols = ["purchase_ts", "dia_semana_compra", "flag_atraso", "atraso_dias"]
    columns = [*timing_cols, "qtd_sellers", "uf_seller", "uf_cliente"]
    return dimensions.enrich_fact(
        load_fact(spark, data_dir, "order_id", *columns)
    ).drop(*columns)
