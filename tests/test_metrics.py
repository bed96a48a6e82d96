import pytest

from parcelscope.operators import dashboard, dimensions
from parcelscope.operators.dashboard import PAGES
from parcelscope.operators.fact import fact_orders
from parcelscope.operators.measures import Targets
from parcelscope.operators.metrics import compute_metrics
from parcelscope.operators.star import Between, Star, join_star, slice_orders
from parcelscope.sources.raw import RawFolder
from parcelscope.sources.scratch import materialize
from tests.marketplace import Marketplace
from tests.support import assert_same_rows, collect_by_key, collect_single_row, rows


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    """Build a star schema with five orders across Q1, Q2 and Q4 of 2017."""
    market = Marketplace(spark, tmp_path_factory.mktemp("star"))
    market.seller("southern", "RS")
    market.order("a", "2017-03-10", late=1, score=1, paid=10.0, person="loyal")
    market.order("b", "2017-03-31 23:59:59", score=5, paid=20.0)
    market.order("c", "2017-06-10", score=4, paid=30.0, person="loyal")
    market.order("d", "2017-06-20", late=2, paid=40.0, state="BA")
    market.order("e", "2017-12-01", score=3, state=None)
    for order_id in "ac":
        market.item(order_id, 1.0, seller="southern")
    return Star(market.fact())


@pytest.fixture(scope="module")
def sample_star(spark, tiny_dir):
    return Star(materialize(fact_orders(RawFolder(spark, tiny_dir))))


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({}, "abcde"),
        ({"data": Between("2017-03-31", "2017-06-10")}, "bc"),
        ({"ano_trimestre": ["2017-T1", "2017-T4"]}, "abe"),
        ({"uf_cliente": ["SP", "BA", None]}, "abcd"),
        ({"uf_seller": "RS", "situacao_entrega": "Atrasado"}, "a"),
        ({"tipo_cliente": "Recorrente", "mes": 6}, "c"),
        ({"regiao": "Nordeste", "tipo_pagamento": ["boleto"]}, "d"),
        ({"categoria_principal": []}, ""),
    ],
)
def test_filters_combine_with_and_and_list_values_with_or(star, filters, expected):
    assert sorted(
        row.order_id for row in slice_orders(star, filters).collect()
    ) == list(expected)
    coverage = compute_metrics(
        star, ["orders", "total_orders", "selection_coverage"], filters=filters
    )
    assert collect_single_row(coverage) == (len(expected), 5, len(expected) / 5)


def test_empty_selection_returns_zero_counts_and_null_aggregates(star):
    measures = ["orders", "reviews", "late_rate", "revenue", "late_rate_status"]
    assert collect_single_row(
        compute_metrics(star, measures, filters={"ano": 2016})
    ) == (0, 0, None, None, None)


def test_previous_quarter_does_not_fall_back_to_older_quarter(star):
    quarters = dashboard.quarter_over_quarter(star)
    assert collect_by_key(
        quarters, "ano_trimestre", "avg_score_prev_quarter", "avg_score_change"
    ) == {
        "2017-T1": (None, None),
        "2017-T2": (3.0, 1.0),
        "2017-T4": (None, None),
    }


def test_previous_quarter_reads_outside_date_filter(star):
    def get_prev_quarter_score(filters):
        return collect_single_row(
            compute_metrics(star, ["avg_score_prev_quarter"], filters=filters)
        )[0]

    assert get_prev_quarter_score({"ano_mes": "2017-06"}) == 3.0
    assert get_prev_quarter_score({"data": Between("2017-06-01", "2017-06-15")}) == 1.0
    assert get_prev_quarter_score({"ano_mes": "2017-06", "uf_cliente": "BA"}) is None


@pytest.fixture(scope="module")
def short_year(spark, tmp_path_factory):
    """Build a star schema with distinct power-of-two lead times, so a sum identifies its orders."""
    market = Marketplace(spark, tmp_path_factory.mktemp("short_year"))
    days = [
        "2017-09-30",
        "2017-10-01",
        "2018-02-27",
        "2018-02-28",
        "2018-05-31",
        "2018-06-01",
    ]
    for i, day in enumerate([*days, "2018-08-10"]):
        market.order(day, day, late=2**i - 20)
    return Star(market.fact())


@pytest.mark.parametrize(
    ("filters", "earlier"),
    [
        pytest.param({}, [1, 2, 4, 8, 16], id="up to the end of May"),
        pytest.param({"ano": 2018}, [2, 4, 8, 16], id="October to May"),
        pytest.param(
            {"data": Between("2018-05-29", "2018-05-31")}, [8], id="28 February, once"
        ),
        pytest.param(
            {"data": Between("2018-08-02", "2018-12-31")}, [], id="2 to 10 May"
        ),
    ],
)
def test_previous_quarter_shifts_only_dates_in_date_dimension(
    short_year, filters, earlier
):
    measures = ["orders_prev_quarter", "avg_lead_time_prev_quarter"]
    mean = sum(earlier) / len(earlier) if earlier else None
    assert collect_single_row(
        compute_metrics(short_year, measures, filters=filters)
    ) == (len(earlier), mean)


def test_partial_quarter_is_compared_with_full_previous_quarter(short_year):
    quarters = dashboard.quarter_over_quarter(short_year)
    assert (
        collect_by_key(quarters, "ano_trimestre", "late_rate_prev_quarter")["2018-T3"]
        == 0.5
    )


def test_kpi_cards_compare_with_previous_quarter(short_year):
    cards = dashboard.cards_vs_previous_quarter(
        short_year, {"may": {"ano_mes": "2018-05"}}
    )
    assert collect_by_key(
        cards, "measure", "value", "previous", "change", "relative_change", "status"
    ) == {
        "orders": (1, 2, -1, -0.5, None),
        "late_rate": (0, 0, 0, None, "green"),
        "avg_score": (None,) * 5,
        "avg_lead_time": (16, 6, 10, 10 / 6, None),
        "bad_review_rate": (None,) * 5,
    }


def test_stored_date_dimension_does_not_truncate_previous_quarter(star):
    fact = star.fact.filter("mes_compra <= 6")
    stored_star = Star(fact, {"dim_date": dimensions.dim_date(fact)})
    quarters = dashboard.quarter_over_quarter(stored_star)
    assert (
        collect_by_key(quarters, "ano_trimestre", "avg_score_prev_quarter")["2017-T2"]
        == 3.0
    )


def test_geography_dimension_plays_destination_and_origin_roles(star):
    regions = compute_metrics(
        star, ["orders", "origin_orders", "origin_late_rate"], ["regiao"]
    )
    assert collect_by_key(
        regions, "regiao", "orders", "origin_orders", "origin_late_rate"
    ) == {
        "Sudeste": (3, 0, None),
        "Nordeste": (1, 0, None),
        "Sul": (0, 2, 0.5),
        None: (1, 3, 1 / 3),
    }
    assert collect_single_row(
        compute_metrics(star, ["orders", "origin_orders"], filters={"regiao": "Sul"})
    ) == (0, 2)


def test_only_customer_attributes_filter_customer_base(star, either_size):
    measures = ["customers", "repurchase_rate", "revenue", "revenue_per_customer"]
    assert collect_single_row(compute_metrics(star, measures, filters={"mes": 3})) == (
        4,
        0.25,
        30,
        7.5,
    )
    repeat_filters = {"mes": 3, "tipo_cliente": "Recorrente"}
    assert collect_single_row(
        compute_metrics(star, measures, filters=repeat_filters)
    ) == (1, 1.0, 10, 10.0)


def test_customer_group_is_retained_when_its_orders_are_filtered_out(star):
    by_customer_type = compute_metrics(
        star, ["customers", "orders"], ["tipo_cliente"], {"mes": 12}
    )
    assert sorted(rows(by_customer_type)) == [("Recorrente", 1, 0), ("Único", 3, 1)]


def test_status_thresholds_are_inclusive(star):
    def get_statuses(targets):
        return collect_single_row(
            compute_metrics(star, ["late_rate_status", "score_status"], targets=targets)
        )

    assert get_statuses(Targets()) == ("red", "red")
    assert get_statuses(Targets(late_rate=(0.4, 0.5), avg_score=(4, 3.25))) == (
        "green",
        "amber",
    )
    assert get_statuses(Targets(late_rate=(0.3, 0.4), avg_score=(3.25, 3))) == (
        "amber",
        "green",
    )


def test_group_with_mixed_values_is_classified_grey(star):
    states = compute_metrics(star, ["delivery_class", "score_class"], ["uf_cliente"])
    assert collect_by_key(states, "uf_cliente", "delivery_class", "score_class") == {
        "SP": ("grey", "grey"),
        "BA": ("red", "grey"),
        None: ("green", "grey"),
    }


def test_custom_dimension_overrides_default(star):
    payment_dim = dimensions.dim_payment(star.fact, {"boleto": "Slip"})
    custom_star = Star(star.fact, {"dim_pagamento": payment_dim})
    labels = collect_by_key(
        join_star(custom_star, ["descricao"]), "order_id", "descricao"
    )
    assert labels == dict.fromkeys("abcd", "Slip") | {"e": None}


def test_unknown_measure_raises_error_with_its_name(star):
    with pytest.raises(ValueError, match="profit"):
        compute_metrics(star, ["orders", "profit"])


def test_rankings_exclude_members_with_null_amount(star):
    top = dashboard.top_revenue(star, {"person": "customer_unique_id"}, top=2)
    assert sorted(rows(top, "ranked_by", "position", "member")) == [
        ("revenue", 1, "d"),
        ("revenue", 2, "loyal"),
        ("revenue_at_risk", 1, "d"),
        ("revenue_at_risk", 2, "loyal"),
    ]


@pytest.mark.parametrize("name", PAGES)
def test_filtered_page_matches_individually_evaluated_visuals(sample_star, name):
    filters = {"ano": 2018, "tipo_pagamento": ["credit_card", "boleto"]}
    expected = []
    for title, visual in PAGES[name].items():
        for row in visual(sample_star, filters).collect():
            label = row[visual.by] if visual.by else "total"
            for measure in visual.measures:
                value = None if row[measure] is None else float(row[measure])
                expected.append(
                    (title, None if label is None else str(label), measure, value)
                )
    page = dashboard.evaluate_page(sample_star, PAGES[name], filters)
    assert_same_rows(rows(page, "visual", "label", "measure", "value"), expected)


def test_visuals_are_sorted_for_display(sample_star):
    weekdays = [row[0] for row in rows(dashboard.weekday_delay(sample_star))]
    assert weekdays == ["Dom", "Seg", "Ter", "Qua", "Qui", "Sex", "Sáb"]
    order_counts = [
        row.orders for row in dashboard.route_ranking(sample_star).collect()
    ]
    assert order_counts == sorted(order_counts, reverse=True)
