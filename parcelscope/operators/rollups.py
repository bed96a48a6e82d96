"""Aggregate items and payments to one row per order to prevent join fan-out.

Every metric uses a fixed-size aggregation buffer and is partially aggregated before the shuffle.
The work for a skewed order with millions of rows is therefore spread across the input tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import alias_columns
from parcelscope.functions.labels import category_or_unknown
from parcelscope.functions.numbers import TWO_PLACES, total_money
from parcelscope.operators.joins import lookup_join, input_split_salt


def _max_by_amount(amount_col: str, tiebreak_col: str, *fields: str) -> Column:
    """Return a struct of fields from the row with the largest amount.

    Null amounts rank first, and ties are broken by the lowest ``tiebreak_col``.
    """
    return F.min(F.struct((-F.col(amount_col)).alias("negated"), tiebreak_col, *fields))


def rollup_items(items: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Return item counts, totals and the seller of the highest-priced item for each order.

    If ``products`` is given, adds the order weight; if it is staged, also adds the category of the
    highest-priced item. Rows are not deduplicated, and a null weight is treated as 0.
    """
    agg_exprs = {
        "qtd_itens": F.count("*"),
        "qtd_sellers": F.count_distinct("seller_id"),
        "valor_produtos": total_money("price"),
        "frete_total": total_money("freight_value"),
    }
    is_staged = products is not None and "categoria_en" in products.columns
    category_cols = ["categoria_en"] if is_staged else []
    top_item = _max_by_amount("price", "order_item_id", "seller_id", *category_cols)
    if products is not None:
        lookup_df = products.select("product_id", "product_weight_g", *category_cols)
        items = lookup_join(
            items, lookup_df, "product_id", spread_by=input_split_salt("order_id")
        )
        agg_exprs["peso_total_g"] = F.sum(F.coalesce("product_weight_g", F.lit(0.0)))
    if is_staged:
        agg_exprs["categoria_principal"] = category_or_unknown(top_item["categoria_en"])
    agg_exprs["seller_principal_id"] = top_item["seller_id"]
    return items.groupBy("order_id").agg(*alias_columns(agg_exprs))


def principal_item(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return each order's primary category and seller, taken from its highest-priced item."""
    rollup_df = rollup_items(items, products)
    return rollup_df.select("order_id", "categoria_principal", "seller_principal_id")


def rollup_payments(payments: DataFrame) -> DataFrame:
    """Return each order's total paid, with the instalment count and type of its largest payment.

    Despite its name, ``max_parcelas`` is that payment's instalment count, not the order's maximum.
    """
    largest_payment = _max_by_amount(
        "payment_value", "payment_sequential", "payment_installments", "payment_type"
    )
    return payments.groupBy("order_id").agg(
        total_money("payment_value").alias("valor_pago"),
        largest_payment["payment_installments"].alias("max_parcelas"),
        largest_payment["payment_type"].alias("tipo_pagamento"),
    )


def rollup_payments_modal(payments: DataFrame) -> DataFrame:
    """Return each order's total paid, maximum instalment count and most frequent payment type.

    Ties between payment types are broken alphabetically.
    """
    per_type_df = payments.groupBy("order_id", "payment_type").agg(
        total_money("payment_value").alias("paid"),
        F.max("payment_installments").alias("instalments"),
        F.count("payment_type").alias("uses"),
    )
    return per_type_df.groupBy("order_id").agg(
        F.sum("paid").cast(TWO_PLACES).alias("valor_pago"),
        F.max("instalments").alias("max_parcelas"),
        _max_by_amount("uses", "payment_type")["payment_type"].alias("tipo_pagamento"),
    )
