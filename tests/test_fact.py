from decimal import Decimal

import pytest

from parcelscope.operators.fact import FACT_COLUMNS, fact_orders
from parcelscope.operators.marts import mart_customer_satisfaction, mart_logistics
from parcelscope.operators.rollups import (
    principal_item,
    rollup_payments,
    rollup_payments_modal,
)
from parcelscope.operators.staging import Staging
from parcelscope.sources.raw import RawFolder
from parcelscope.sources.schemas import RAW_SCHEMAS
from tests.support import assert_same_rows, collect_by_key, collect_single_row, rows

ONE_SECOND_IN_DAYS = 1 / 86_400


def test_fact_includes_only_valid_delivered_orders_since_cutoff(market):
    market.order("first_second", "2017-01-01 00:00:00")
    market.order("upper_case", order_status="DELIVERED")
    market.order("launch", "2016-12-31 23:59:59")
    market.order("leading_space", order_status=" delivered")
    market.order("undated", order_delivered_customer_date=None)
    market.order("no_customer", customer_id="nobody")
    raw = market.save()
    assert sorted(rows(fact_orders(raw, ["order_id"]))) == [
        ("first_second",),
        ("upper_case",),
    ]
    assert ("launch",) in rows(fact_orders(raw, ["order_id"], since="2016-01-01"))


def test_late_flag_is_exact_while_delay_is_rounded(market):
    for seconds in (-432, -431, 0, 1, 431, 432):
        market.order(str(seconds), late=seconds * ONE_SECOND_IN_DAYS)
    market.order("no_estimate", order_estimated_delivery_date=None)
    assert collect_by_key(market.fact(), "order_id", "atraso_dias", "flag_atraso") == {
        "-432": (Decimal("-0.01"), 0),
        "-431": (0, 0),
        "0": (0, 0),
        "1": (0, 1),
        "431": (0, 1),
        "432": (Decimal("0.01"), 1),
        "no_estimate": (None, 0),
    }


def test_daylight_saving_does_not_shift_timestamps(market):
    market.order("missing_hour", "2017-10-15 00:30:00", late=0)
    order = collect_single_row(market.fact())
    assert (order.lead_time_dias, order.dia_semana_compra, order.purchase_ts.hour) == (
        20,
        0,
        0,
    )


def test_item_payment_and_review_joins_do_not_fan_out(market, either_size):
    market.order("o", score=5)
    market.review("o", 2, "2018-05-01 00:00:00")
    market.product("heavy", "casa", "home", 500.0)
    market.seller("dearest", "rj")
    market.item("o", 0.1, 1.0, "heavy", "other")
    market.item("o", 0.2, 2.0, "heavy", "dearest")
    market.item("o", 0.1, None, "unlisted", None)
    market.payment("o", 100.0, "credit_card", 2)
    market.payment("o", 10.0, "voucher", 12)
    order = collect_single_row(market.fact())
    assert (order.qtd_itens, order.qtd_sellers, order.peso_total_g) == (3, 2, 1000)
    assert (order.valor_produtos, order.frete_total) == (Decimal("0.40"), 3)
    assert (order.categoria_principal, order.uf_seller) == ("home", "RJ")
    assert (order.valor_pago, order.max_parcelas, order.tipo_pagamento) == (
        110,
        2,
        "credit_card",
    )
    assert (order.review_score, order.flag_review_ruim) == (2, 1)


def test_order_without_details_is_retained_with_nulls(market):
    market.order("bare")
    fact_df = market.fact()
    detail_cols = [
        "uf_seller",
        "distancia_km",
        "categoria_principal",
        "qtd_itens",
        "valor_pago",
    ]
    assert rows(fact_df, *detail_cols, "flag_review_ruim") == [(None,) * 6]
    assert (
        mart_logistics(fact_df).count(),
        mart_customer_satisfaction(fact_df).count(),
    ) == (1, 0)


def test_principal_item_handles_ties_and_null_prices(market):
    market.item("tied", 5.0, seller="second", position=2)
    market.item("tied", 5.0, seller="first", position=1)
    market.item("unpriced", 99.0, seller="priced", position=1)
    market.item("unpriced", None, seller=None, position=2)
    raw = market.save()
    principal_df = principal_item(raw["raw_order_items"], Staging(raw)["products"])
    assert sorted(rows(principal_df)) == [
        ("tied", "unknown", "first"),
        ("unpriced", "unknown", None),
    ]


def test_payment_rollups_use_largest_payment_or_most_frequent_type(market):
    market.payment("o", 100.0, "credit_card", 2)
    for method in ("voucher", "voucher", None, None, None):
        market.payment("o", 2.0, method, 12)
    payments_df = market.save()["raw_order_payments"]
    assert collect_single_row(rollup_payments(payments_df)) == (
        "o",
        110,
        2,
        "credit_card",
    )
    assert collect_single_row(rollup_payments_modal(payments_df)) == (
        "o",
        110,
        12,
        "voucher",
    )


def test_seller_to_customer_distances(market, either_size):
    market.seller("s", prefix=1)
    points = {
        1: (0.0, 0.0),
        2: (0.0, 1.0),
        3: (0.0, 180.0),
        4: (None, 1.0),
        None: (5.0, 5.0),
    }
    for prefix, (lat, lng) in points.items():
        market.point(prefix, lat, lng)
    for prefix in (*points, 99):
        market.order(f"to-{prefix}", prefix=prefix)
        market.item(f"to-{prefix}", 1.0, seller="s")
    assert collect_by_key(market.fact(), "order_id", "distancia_km") == {
        "to-1": 0,
        "to-2": Decimal("111.19"),
        "to-3": Decimal("20015.09"),
        **dict.fromkeys(["to-4", "to-None", "to-99"]),
    }


@pytest.fixture(scope="module")
def whole_fact(spark, tiny_dir):
    return fact_orders(RawFolder(spark, tiny_dir)).collect()


@pytest.mark.parametrize("column", FACT_COLUMNS[1:])
def test_single_column_build_matches_full_fact(spark, tiny_dir, whole_fact, column):
    projected_df = fact_orders(RawFolder(spark, tiny_dir), ["order_id", column])
    assert collect_by_key(projected_df, "order_id", column) == {
        row.order_id: row[column] for row in whole_fact
    }


def test_fact_is_independent_of_row_order_and_partitioning(spark, tiny_dir, whole_fact):
    raw = RawFolder(spark, tiny_dir)
    repartitioned = {name: raw[name].repartition(5) for name in RAW_SCHEMAS}
    assert_same_rows(rows(fact_orders(repartitioned)), list(map(tuple, whole_fact)))
