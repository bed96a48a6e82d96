from datetime import date
from decimal import Decimal

from parcelscope.functions.geography import STATES, State
from parcelscope.operators import dimensions
from tests.support import collect_by_key, collect_single_row, rows


def test_dim_date_has_no_gaps(market):
    market.order("first", "2017-01-01 23:00:00")
    market.order("last", "2017-10-16 01:00:00")
    days = dimensions.dim_date(market.fact()).collect()
    assert len({day.data for day in days}) == len(days) == 289
    assert days[0][:10] == (
        date(2017, 1, 1),
        2017,
        1,
        1,
        "Janeiro",
        52,
        0,
        "Domingo",
        1,
        True,
    )
    assert days[-1][10:] == ("2017-10", 201710, "2017-T4", 20174)


def test_enrich_calendar_adds_period_labels(spark):
    calendar_df = spark.createDataFrame([(date(2018, 6, 30),)], "data date")
    assert collect_single_row(dimensions.enrich_calendar(calendar_df))[1:] == (
        "2018-06",
        201806,
        "2018-T2",
        20182,
    )


def test_dim_geography_includes_customer_seller_and_unknown_states(spark):
    fact_df = spark.createDataFrame(
        [("SP", "ZZ"), ("SP", None)], ["uf_cliente", "uf_seller"]
    )
    assert len(STATES) == 27
    assert sorted(rows(dimensions.dim_geography(fact_df))) == [
        ("SP", "São Paulo", "Sudeste", -22.19, -48.79),
        ("ZZ", "ZZ", "Outros", None, None),
    ]
    custom_df = dimensions.dim_geography(
        fact_df, {"ZZ": State("Abroad", "World", 1.0, 2.0)}
    )
    assert collect_by_key(custom_df, "uf", "regiao") == {"SP": "Outros", "ZZ": "World"}


def test_dim_category_assigns_first_segment_with_substring_match(spark):
    names = ["home_construction", "smart_lock", "TV_Mounts", "bedXbath", "a.c", None]
    fact_df = spark.createDataFrame(
        [(name,) for name in names], "categoria_principal string"
    )
    categories_df = dimensions.dim_category(fact_df)
    assert collect_by_key(categories_df, "categoria_principal", "segmento") == {
        "home_construction": "Casa & Móveis",
        "smart_lock": "Lazer & Cultura",
        "TV_Mounts": "Eletrônicos & Tech",
        "bedXbath": "Outros",
        "a.c": "Outros",
    }
    literal_dot_df = dimensions.dim_category(fact_df, {"Dotted": ["."]})
    assert rows(dimensions.segment_counts(literal_dot_df)) == [
        ("Outros", 4),
        ("Dotted", 1),
    ]


def test_dim_customer_aggregates_orders_per_unique_customer(market):
    market.order("a", person="loyal", score=5, paid=10.0)
    market.order("b", person="loyal", score=4, late=1)
    market.order("c", person="loyal", score=5, paid=0.5)
    market.order("d", person="once")
    customers_df = dimensions.dim_customer(market.fact())
    assert sorted(rows(customers_df)) == [
        (
            "loyal",
            3,
            1,
            Decimal("4.67"),
            10.5,
            1,
            "Teve atraso",
            "3+ pedidos",
            "Recorrente",
        ),
        ("once", 1, 0, None, None, 0, "Sempre no prazo", "1 pedido", "Único"),
    ]
    assert collect_single_row(dimensions.repeat_customer_summary(customers_df)) == (
        2,
        1,
        50.0,
    )


def test_dashboard_labels_for_order_with_null_attributes(market):
    market.order("bare", state=None, order_estimated_delivery_date=None)
    order = collect_single_row(dimensions.enrich_fact(market.fact()))
    assert (order.faixa_atraso_ord, order.faixa_atraso) == (4, "No prazo (0-1d)")
    assert (order.perfil_seller, order.rota, order.uf_cliente_nome) == (
        "3+ sellers",
        " → ",
        None,
    )
