"""Reconcile raw orders and amounts with the fact table, attributing each exclusion to a rule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import (
    all_of,
    first_match,
    alias_columns,
    value_at_index,
)
from parcelscope.functions.numbers import from_hundredths
from parcelscope.functions.times import midnight
from parcelscope.operators.fact import ANALYSIS_START
from parcelscope.operators.frames import explode_rows
from parcelscope.operators.joins import lookup_join
from parcelscope.operators.staging import stage_orders
from parcelscope.sources.raw import Tables

# Listed by precedence: each order is assigned the first outcome that applies.
OUTCOMES = (
    "in_fact",
    "unknown_order",
    "not_delivered",
    "no_delivery_time",
    "no_purchase_time",
    "before_2017",
    "no_customer",
    "unexplained",
)

_AMOUNT_COLUMNS = ("valor_produtos", "frete_total", "valor_pago")
_METRIC_COLUMNS = ("orders", "qtd_itens", *_AMOUNT_COLUMNS)


def left_out_orders(raw_tables: Tables, fact: DataFrame) -> DataFrame:
    """Return order IDs in raw orders, items or payments but not the fact table, with the reason."""
    excluded_df = _reconcile_orders(raw_tables, fact).filter(
        F.col("outcome") != OUTCOMES.index("in_fact")
    )
    return excluded_df.select(
        "order_id", value_at_index("outcome", OUTCOMES).alias("outcome")
    )


def reconcile(raw_tables: Tables, fact: DataFrame) -> DataFrame:
    """Return order, item and amount totals per outcome, taking ``in_fact`` from the fact table.

    ``balanced`` is true if no order is unexplained and all metrics add up to the raw totals.
    """

    def sum_for_outcome(outcome: str, column: str) -> Column:
        matches_outcome = F.col("outcome") == OUTCOMES.index(outcome)
        return F.coalesce(F.sum(F.when(matches_outcome, F.col(column))), F.lit(0))

    def build_output_metric(outcome: str, metric: str) -> Column:
        value = sum_for_outcome(
            outcome, f"stored_{metric}" if outcome == "in_fact" else metric
        )
        return from_hundredths(value) if metric in _AMOUNT_COLUMNS else value

    columns = [*_METRIC_COLUMNS, *(f"stored_{metric}" for metric in _METRIC_COLUMNS)]
    totals_df = (
        _reconcile_orders(raw_tables, fact)
        .groupBy("outcome")
        .agg(*(F.sum(c).alias(c) for c in columns))
    )
    balance_checks = (
        sum_for_outcome("in_fact", c) == sum_for_outcome("in_fact", f"stored_{c}")
        for c in _METRIC_COLUMNS
    )
    is_balanced = all_of(balance_checks) & (
        sum_for_outcome("unexplained", "orders") == 0
    )
    rows = (
        {"outcome": F.lit(o), **{c: build_output_metric(o, c) for c in _METRIC_COLUMNS}}
        for o in OUTCOMES
    )
    return totals_df.agg(explode_rows(rows), is_balanced.alias("balanced"))


def _reconcile_orders(raw_tables: Tables, fact: DataFrame) -> DataFrame:
    """Return the outcome index and the raw and fact metrics per order ID, using one shuffle."""

    def to_cents(amount_col: str) -> Column:
        return F.rint(F.col(amount_col) * 100).cast("long")

    def select_with_order_id(df: DataFrame, **columns: Column) -> DataFrame:
        return df.select("order_id", *alias_columns(columns))

    one = F.lit(1)
    raw_orders_df = raw_tables["raw_orders"]
    customers_df = raw_tables["raw_customers"].select(
        "customer_id", F.lit(True).alias("has_customer")
    )
    orders_df = lookup_join(
        stage_orders(raw_orders_df), customers_df, "customer_id", "order_id"
    )
    exclusion_rules = {
        "not_delivered": ~F.col("order_status").eqNullSafe("delivered"),
        "no_delivery_time": F.col("delivered_ts").isNull(),
        "no_purchase_time": F.col("purchase_ts").isNull(),
        "before_2017": F.col("purchase_ts") < midnight(ANALYSIS_START),
        "no_customer": F.col("has_customer").isNull(),
        "unexplained": F.lit(True),
    }
    outcome_index = first_match(
        (condition, OUTCOMES.index(name)) for name, condition in exclusion_rules.items()
    )
    fact_metrics = {
        "orders": one,
        "qtd_itens": F.col("qtd_itens"),
        **{c: to_cents(c) for c in _AMOUNT_COLUMNS},
    }
    item_amounts = {
        "valor_produtos": to_cents("price"),
        "frete_total": to_cents("freight_value"),
    }

    combined_df = select_with_order_id(
        fact,
        outcome=F.lit(0),
        **{f"stored_{c}": value for c, value in fact_metrics.items()},
    )
    for source_df in (
        select_with_order_id(orders_df, orders=one, outcome=outcome_index),
        select_with_order_id(
            raw_tables["raw_order_items"], orders=one, qtd_itens=one, **item_amounts
        ),
        select_with_order_id(
            raw_tables["raw_order_payments"],
            orders=one,
            valor_pago=to_cents("payment_value"),
        ),
    ):
        combined_df = combined_df.unionByName(source_df, allowMissingColumns=True)
    return combined_df.groupBy("order_id").agg(
        F.coalesce(F.min("outcome"), F.lit(OUTCOMES.index("unknown_order"))).alias(
            "outcome"
        ),
        *(
            (F.max if c.endswith("orders") else F.sum)(c).alias(c)
            for c in combined_df.columns[2:]
        ),
    )
