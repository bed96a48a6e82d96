from parcelscope.operators import reports
from tests.support import collect_single_row, rows


def test_means_round_half_away_from_zero(market):
    market.order("a", paid=1.00, late=-20.1)
    market.order("b", paid=1.01, late=-20.2)
    month = collect_single_row(reports.monthly_trend(market.fact()))
    assert (month.ticket_medio, month.lead_time_medio_dias) == (1.01, -0.2)


def test_delay_bands_include_their_upper_bound(market):
    for delay in (-15, -7, -1, 0, 7, 15, 431 / 86_400):
        market.order(str(delay), late=delay, score=5)
    market.order("no_estimate", score=1, order_estimated_delivery_date=None)
    market.order("unscored", late=30)
    bands = rows(reports.delay_band_impact(market.fact()), "faixa_atraso", "pedidos")
    assert [(label[0], n) for label, n in bands] == list(
        zip("1234567", [1, 1, 1, 2, 1, 1, 1])
    )


def test_group_size_threshold_is_exclusive_and_ties_sort_by_name(market):
    for state, order_count in {"AC": 2, "RJ": 3, "BA": 3}.items():
        market.seller(state, state)
        market.product(state, state, state)
        for i in range(order_count):
            market.order(f"{state}{i}")
            market.item(f"{state}{i}", 1.0, product=state, seller=state)
    for i in range(3):
        market.order(f"no_items{i}")
    fact = market.fact()
    categories = reports.worst_categories(fact, more_than=2)
    assert rows(categories, "categoria_principal") == [("BA",), ("RJ",), (None,)]
    assert rows(reports.delay_by_seller_state(fact, more_than=2), "uf_seller") == [
        ("BA",),
        ("RJ",),
    ]
    assert rows(reports.top_routes(fact, more_than=2, top=1), "rota") == [("BA → SP",)]
