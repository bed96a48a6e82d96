"""Test each report against hand-calculated results for four delivered orders.

======  ================  =====  ====  =====  =====  ====  ===============  =======  ========
order   purchase date     delay  lead  state  score  paid  payment          freight  customer
======  ================  =====  ====  =====  =====  ====  ===============  =======  ========
a       Sun 2018-01-07    +2     22    SP     1      100   credit_card x4   10 + 20  ana
b       Mon 2018-01-08    -8     12    SP     5      50    boleto           10       bia
c       Sun 2018-04-01    -5     15    SP     4      30    credit_card x1   20       ana
d       Tue 2018-04-03    +10    30    BA     none   20    boleto           no item  caio
======  ================  =====  ====  =====  =====  ====  ===============  =======  ========
"""

import math
from datetime import date
from decimal import Decimal

import pytest

from parcelscope.cli import QUERIES
from parcelscope.operators import dashboard
from parcelscope.queries import jobs, pages
from parcelscope.sources.warehouse import PREFIX_SETTING
from tests.marketplace import Marketplace
from tests.support import assert_same_rows, collect_by_key, rows, settings


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    market = Marketplace(spark, tmp_path_factory.mktemp("worked"))

    def make_timestamps(approved: str, shipped: str) -> dict:
        return {
            "order_approved_at": f"2018-{approved} 00:00:00",
            "order_delivered_carrier_date": f"2018-{shipped} 00:00:00",
        }

    market.order(
        "a", "2018-01-07", 2, score=1, person="ana", **make_timestamps("01-07", "01-18")
    )
    market.order(
        "b",
        "2018-01-08",
        -8,
        score=5,
        person="bia",
        **make_timestamps("01-11", "01-14"),
    )
    market.order(
        "c",
        "2018-04-01",
        -5,
        score=4,
        person="ana",
        **make_timestamps("04-03", "04-02"),
    )
    market.order("d", "2018-04-03", 10, person="caio", state="BA")
    market.order("canceled", "2017-12-01", paid=7.0, order_status="canceled")
    market.review("a", 3, "2018-02-01 00:00:00")
    market.payment("a", 100.0, "credit_card", 4)
    market.payment("b", 50.0)
    market.payment("c", 30.0, "credit_card")
    market.payment("d", 20.0)
    market.seller("north", "AM")
    market.seller("south", "RS")
    market.product("doll", "brinquedos", "toys", 100.0)
    market.product("bell", "sinos", weight=300.0)
    market.item("a", 60.0, 10.0, "doll", "north")
    market.item("a", 10.0, 20.0, "bell", "south")
    market.item("b", 40.0, 10.0, "doll", "south")
    market.item("c", 10.0, 20.0, "bell", "south")
    return market.save().folder


EXPECTED_REPORTS = {
    "delay_by_customer_state": [("BA", 1, 100.0, 30.0), ("SP", 3, 33.33, 16.3)],
    "satisfaction_by_delivery": [
        ("Atrasado", 1, 1.0, 100.0),
        ("No prazo", 2, 4.5, 0.0),
    ],
    "late_order_profile": [
        ("No prazo", 2, 40.0, 15.0, 1.0, 200.0, 1.0, 13.5),
        ("Atrasado", 2, 60.0, 30.0, 2.0, 400.0, 2.5, 26.0),
    ],
    "delay_by_weekday": [("0-Dom", 2, 50.0), ("1-Seg", 1, 0.0), ("2-Ter", 1, 100.0)],
    "payment_type_profile": [
        ("boleto", 2, 35.0, 1.0, 50.0, 0.0),
        ("credit_card", 2, 65.0, 2.5, 50.0, 50.0),
    ],
    "quarterly_trend": [
        (date(2018, 1, 1), 2, 50.0, 3.0, 17.0, 75.0),
        (date(2018, 4, 1), 2, 50.0, 4.0, 22.5, 25.0),
    ],
    "multi_seller_impact": [
        ("1 seller", 2, 0.0, 13.5, 4.5),
        ("2 sellers", 1, 100.0, 22.0, 1.0),
        ("3+ sellers", 1, 100.0, 30.0, None),
    ],
}

# Expected rows per visual, in display order: label -> values in the visual's measure order.
EXPECTED_PAGES = {
    "executive": {
        "cards": {"total": (4, 0.5, 10 / 3, 19.75, 1 / 3)},
        "month": {"2018-01": (2, 0.5), "2018-04": (2, 0.5)},
        "quarter": {"2018-T1": (3, 0.5), "2018-T2": (4, 0)},
        "category": {None: (1,), "toys": (0.5,), "unknown": (0,)},
        "score": {"1": (1,), "4": (1,), "5": (1,)},
    },
    "logistics": {
        "cards": {"total": (0.5, 6, 19.75, 20)},
        "delay_band": {
            "Adiantado (8-15d)": (5,),
            "Levemente adiantado (2-7d)": (4,),
            "Atrasado até 7 dias": (1,),
            "Atrasado 8-15 dias": (None,),
        },
        "delivery_status": {
            "Atrasado": (60, 30, 2, 2.5, 26),
            "No prazo": (40, 15, 1, 1, 13.5),
        },
        "weekday": {"Dom": (0.5,), "Seg": (0,), "Ter": (1,)},
        "customer_state": {"BA": (None, 30, 1), "SP": (20, 49 / 3, 3)},
        "seller_profile": {"1 seller": (0,), "2 sellers": (1,), "3+ sellers": (1,)},
    },
    "satisfaction": {
        "cards": {"total": (10 / 3, 1 / 3, 1 / 3, 3)},
        "delivery_status": {"No prazo": (4.5,), "Atrasado": (1,)},
        "score": {None: (1,), "1": (1,), "4": (1,), "5": (1,)},
        "payment_type": {"boleto": (0,), "credit_card": (0.5,)},
        "category": {"unknown": (4,), "toys": (3,), None: (None,)},
        "delay_band": {
            "Adiantado (8-15d)": (0,),
            "Levemente adiantado (2-7d)": (0,),
            "Atrasado até 7 dias": (1,),
            "Atrasado 8-15 dias": (None,),
        },
    },
    "geography": {
        "region": {
            "Nordeste": (1, None),
            "Sudeste": (1 / 3, None),
            None: (None, 1),
            "Norte": (None, 1),
            "Sul": (None, 0),
        },
        "state_map": {
            "Bahia": (1, 1, 30, 10, None, None),
            "São Paulo": (1 / 3, 3, 49 / 3, 2, 20, None),
        },
        "route": {"RS → SP": (2, 0), " → BA": (1, 1), "AM → SP": (1, 1)},
        "customer_state": {"BA": (1,), "SP": (1 / 3,)},
        "seller_state": {None: (1,), "AM": (1,), "RS": (0,)},
    },
    "customer_value": {
        "cards": {"total": (3, 1 / 3, 200, 120, 200 / 3)},
        "frequency": {"1 pedido": (2,), "2 pedidos": (1,)},
        "experience": {"Sempre no prazo": (5,), "Teve atraso": (2.5,)},
        "quarter": {"2018-T1": (100,), "2018-T2": (20,)},
        "customer_type": {"Recorrente": (130,), "Único": (35,)},
    },
}


def get_expected_measures(page: str) -> dict:
    return {
        (visual, label, measure): value
        for visual, values_by_label in EXPECTED_PAGES[page].items()
        for label, values in values_by_label.items()
        for measure, value in zip(
            dashboard.PAGES[page][visual].measures, values, strict=True
        )
    }


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_returns_expected_rows(spark, folder, name):
    assert rows(QUERIES[name](spark, folder)) == EXPECTED_REPORTS[name]


def test_warehouse_reports_match_expected_values(spark, folder):
    report_rows = rows(jobs.warehouse_reports(spark, folder))
    assert {row[0] for row in report_rows} == {
        *EXPECTED_REPORTS,
        "monthly_trend",
        "delay_band_impact",
    }
    expected = [
        (name, position, str(label), None if value is None else float(value))
        for name, report in EXPECTED_REPORTS.items()
        for position, (label, *values) in enumerate(report, 1)
        for value in values
    ]
    values = [(*row[:3], row[4]) for row in report_rows if row[0] in EXPECTED_REPORTS]
    assert sorted(values, key=str) == sorted(expected, key=str)
    assert ("delay_by_customer_state", 2, "SP", "taxa_atraso_pct", 33.33) in report_rows


@pytest.mark.parametrize("page", EXPECTED_PAGES)
def test_dashboard_page_returns_expected_measures(spark, folder, page):
    page_rows = rows(
        QUERIES[f"{page}_page"](spark, folder), "visual", "label", "measure", "value"
    )
    assert {row[:3]: row[3] for row in page_rows} == pytest.approx(
        get_expected_measures(page)
    )


def test_dashboard_visuals_match_expected_values_and_display_order(spark, folder):
    rows_by_key = {
        row[:3]: row.asDict()
        for row in pages.dashboard_visuals(spark, folder).collect()
    }
    assert rows_by_key["satisfaction", "delivery_status", 2]["colour"] == "red"
    for page, visuals in EXPECTED_PAGES.items():
        for visual, labels in visuals.items():
            for position, label in enumerate(labels, 1):
                row = rows_by_key.pop((page, visual, position))
                measures = list(row)[4:-1]
                expected = [
                    get_expected_measures(page).get((visual, label, name))
                    for name in measures
                ]
                assert row["label"] == label
                assert [row[name] for name in measures] == pytest.approx(expected)
    assert not rows_by_key


def test_filters_apply_to_single_visual_and_full_dashboard(spark, folder):
    late_filter = {"situacao_entrega": "Atrasado"}
    seller_states_df = pages.dashboard_visuals(
        spark, folder, late_filter, "geography.seller_state"
    )
    assert seller_states_df.columns == ["uf_seller", "late_rate"]
    assert rows(seller_states_df) == [(None, 1.0), ("AM", 1.0)]
    cards = pages.sliced_dashboard(spark, folder).filter("visual = 'cards'")
    cards = {row[:2]: row[2] for row in rows(cards, "page", "measure", "value")}
    assert (cards["executive", "orders"], cards["logistics", "avg_delay"]) == (2, 2)
    assert (
        cards["customer_value", "customers"],
        cards["customer_value", "revenue"],
    ) == (3, 150)


EXPECTED_UNORDERED_RESULTS = {
    "slicer_values": [
        *[("ano_trimestre", "2018-T1", 2), ("ano_trimestre", "2018-T2", 2)],
        *[("uf_cliente", "SP", 3), ("uf_cliente", "BA", 1)],
        *[("uf_seller", "RS", 2), ("uf_seller", "AM", 1), ("uf_seller", None, 1)],
        *[("categoria_principal", "toys", 2), ("categoria_principal", "unknown", 1)],
        ("categoria_principal", None, 1),
        *[("tipo_pagamento", "boleto", 2), ("tipo_pagamento", "credit_card", 2)],
        *[("situacao_entrega", "Atrasado", 2), ("situacao_entrega", "No prazo", 2)],
        *[("tipo_cliente", "Recorrente", 2), ("tipo_cliente", "Único", 2)],
    ],
    "volume_by_period": [
        *[
            ("year", "2017", 1, 0.2),
            ("year", "2018", 4, 0.8),
            ("month", "2017-12", 1, 0.2),
        ],
        *[("month", "2018-01", 2, 0.4), ("month", "2018-04", 2, 0.4)],
    ],
    "value_distribution": [
        *[("order_status", "delivered", 4, 0.8), ("order_status", "canceled", 1, 0.2)],
        *(("review_score", score, 1, 0.25) for score in "1345"),
    ],
    "fanout_profile": [
        ("raw_order_items", 3, 1, 2, 1.0, 1, 1 / 3),
        ("raw_order_payments", 5, 1, 1, 1.0, 0, 0.0),
        ("raw_order_reviews", 3, 1, 2, 1.0, 1, 1 / 3),
    ],
    "delay_vs_review": [
        (0, 2, 4.5, 0.0, 4.25, 4.5, 4.75, 4.0, 5.0, 0),
        (1, 1, 3.0, 100.0, 3.0, 3.0, 3.0, 3.0, 3.0, 0),
    ],
    "score_mix_by_delay": [(0, 4, 1, 0.5), (0, 5, 1, 0.5), (1, 3, 1, 1.0)],
    "revenue_risk_by_segment": [
        ("Lazer & Cultura", 2, Decimal("150.00"), Decimal("100.00"), 2 / 3),
        ("Outros", 1, Decimal("30.00"), None, None),
        (None, 1, Decimal("20.00"), Decimal("20.00"), 1.0),
    ],
    "untranslated_categories": [("sinos",)],
    "best_review_per_order": [("a", 3), ("b", 5), ("c", 4)],
    "left_out_orders": [("canceled", "not_delivered")],
    "delivery_stage_breakdown": [
        ("2018-01", "Atrasado", "approval", 1, 1, 0.0, 0.0, 0.0),
        ("2018-01", "Atrasado", "handling", 1, 1, 11.0, 11.0, 0.5),
        ("2018-01", "Atrasado", "transit", 1, 1, 11.0, 11.0, 0.5),
        ("2018-01", "No prazo", "approval", 1, 1, 3.0, 3.0, 0.25),
        ("2018-01", "No prazo", "handling", 1, 1, 3.0, 3.0, 0.25),
        ("2018-01", "No prazo", "transit", 1, 1, 6.0, 6.0, 0.5),
        *(
            ("2018-04", status, stage, 1, 0, None, None, None)
            for status in ("Atrasado", "No prazo")
            for stage in ("approval", "handling", "transit")
        ),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_UNORDERED_RESULTS)
def test_query_returns_expected_rows_in_any_order(spark, folder, name):
    assert_same_rows(
        rows(QUERIES[name](spark, folder)), EXPECTED_UNORDERED_RESULTS[name]
    )


def test_exploration_findings(spark, folder):
    assert collect_by_key(
        QUERIES["exploration_findings"](spark, folder), "finding", "value"
    ) == {
        **{
            "orders": 5,
            "delivered": 4,
            "delivered_without_date": 0,
            "dated_deliveries": 4,
        },
        **{"late": 2, "on_time": 2, "late_pct": 50, "orders_with_customers": 5},
        **{"review_rows": 4, "reviewed_orders": 3, "surplus_reviews": 1},
        **{"bad_reviews": 2, "bad_review_pct": 50},
        **{"geo_rows": 0, "geo_prefixes": 0, "surplus_geo_rows": 0},
    }


def test_purchase_time_features(spark, folder):
    assert sorted(rows(QUERIES["purchase_time_features"](spark, folder)))[::3] == [
        ("a", "SP", "AM", None, False, "toys", 1, 0, 20, 2, 2, 70, 30, 400),
        ("d", "BA", None, None, False, None, 4, 2, 20, None, None, None, None, None),
    ]


def test_customer_retention_cohorts(spark, folder):
    assert sorted(rows(QUERIES["customer_retention_cohorts"](spark, folder))) == [
        ("2018-01", "Atrasado", 0, 1, 1, 0, 1.0, 0.0, 1, 100),
        *(("2018-01", "Atrasado", n, 1, 0, 0, 0.0, 0.0, 0, None) for n in (1, 2)),
        ("2018-01", "Atrasado", 3, 1, 1, 1, 1.0, 1.0, 1, 30),
        ("2018-01", "No prazo", 0, 1, 1, 0, 1.0, 0.0, 1, 50),
        *(("2018-01", "No prazo", n, 1, 0, 0, 0.0, 0.0, 0, None) for n in (1, 2, 3)),
        ("2018-04", "Atrasado", 0, 1, 1, 0, 1.0, 0.0, 1, 20),
    ]


def test_freight_density_curve_matches_gaussian_kde(spark, folder):
    bandwidth = 10 * 3**-0.2
    kernel_sum_at_ten = sum(
        math.exp(-((distance / bandwidth) ** 2) / 2) for distance in (0, 10, 20)
    )
    curve = sorted(
        row[-2:] for row in rows(QUERIES["freight_density_curve"](spark, folder))
    )
    assert len(curve) == 200 and curve[-1][0] == 30
    assert curve[0] == pytest.approx(
        (10, kernel_sum_at_ten / (3 * bandwidth * math.sqrt(2 * math.pi)))
    )


def test_reconciliation_detects_stale_fact_table(spark, market, tmp_path):
    def reconcile(warehouse_dir):
        reconciliation_df = jobs.fact_reconciliation(
            spark, market.save().folder, warehouse_dir
        )
        return collect_by_key(
            reconciliation_df.filter("orders > 0"),
            "outcome",
            "orders",
            "valor_pago",
            "balanced",
        )

    market.order("kept", paid=10.0)
    with settings(spark, {PREFIX_SETTING: "books_"}):
        jobs.fact_orders(
            spark, market.save().folder, warehouse_dir := str(tmp_path / "warehouse")
        )
    market.payment("ghost", 0.01)
    assert reconcile(warehouse_dir) == {
        "in_fact": (1, 10, True),
        "unknown_order": (1, Decimal("0.01"), True),
    }
    market.payment("kept", 0.01)
    assert reconcile(warehouse_dir)["in_fact"] == (1, 10, False)
    market.order("newer")
    assert reconcile(warehouse_dir)["unexplained"] == (1, 0, False)
