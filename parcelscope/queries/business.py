"""The twelve standard business reports."""

from pyspark.sql import DataFrame, SparkSession

from parcelscope.operators import reports
from parcelscope.queries._inputs import load_fact

DELIVERY_COLUMNS = ("flag_atraso", "lead_time_dias")
REVIEW_COLUMNS = ("review_score", "flag_review_ruim")


def delay_by_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late delivery metrics by destination state."""
    return reports.delay_by_customer_state(
        load_fact(spark, data_dir, "uf_cliente", *DELIVERY_COLUMNS)
    )


def satisfaction_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review scores of late and on-time orders."""
    return reports.satisfaction_by_delivery(
        load_fact(spark, data_dir, "flag_atraso", *REVIEW_COLUMNS)
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order volume, order value, freight, lead time and late rate by month."""
    fact = load_fact(
        spark, data_dir, "purchase_ts", "valor_pago", "frete_total", *DELIVERY_COLUMNS
    )
    return reports.monthly_trend(fact)


def worst_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 categories with the highest late rate, subject to a minimum order volume."""
    columns = ["categoria_principal", "frete_total", "review_score", *DELIVERY_COLUMNS]
    return reports.worst_categories(load_fact(spark, data_dir, *columns))


def delay_by_seller_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late delivery metrics by origin state, subject to a minimum order volume."""
    fact = load_fact(spark, data_dir, "uf_seller", "frete_total", *DELIVERY_COLUMNS)
    return reports.delay_by_seller_state(fact)


def late_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the value, weight and size of late and on-time orders."""
    order_cols = [
        "valor_pago",
        "frete_total",
        "qtd_itens",
        "peso_total_g",
        "max_parcelas",
    ]
    return reports.late_order_profile(
        load_fact(spark, data_dir, *order_cols, *DELIVERY_COLUMNS)
    )


def delay_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late rate by weekday of purchase."""
    return reports.delay_by_weekday(
        load_fact(spark, data_dir, "dia_semana_compra", "flag_atraso")
    )


def payment_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order value, installments, late rate and bad review rate by payment type."""
    payment_cols = ["tipo_pagamento", "valor_pago", "max_parcelas"]
    fact = load_fact(spark, data_dir, *payment_cols, "flag_atraso", "flag_review_ruim")
    return reports.payment_type_profile(fact)


def delay_band_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review scores by delivery delay band."""
    return reports.delay_band_impact(
        load_fact(spark, data_dir, "atraso_dias", *REVIEW_COLUMNS)
    )


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery performance for the top ten state-to-state routes by volume."""
    fact = load_fact(
        spark, data_dir, "uf_seller", "uf_cliente", "frete_total", *DELIVERY_COLUMNS
    )
    return reports.top_routes(fact)


def quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery, review and sales metrics by quarter."""
    fact = load_fact(
        spark, data_dir, "purchase_ts", "review_score", "valor_pago", *DELIVERY_COLUMNS
    )
    return reports.quarterly_trend(fact)


def multi_seller_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delivery performance and review scores of single-seller and multi-seller orders."""
    fact = load_fact(spark, data_dir, "qtd_sellers", "review_score", *DELIVERY_COLUMNS)
    return reports.multi_seller_impact(fact)
