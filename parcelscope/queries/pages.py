"""Queries for dashboard pages, filters and comparisons."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators import dashboard
from parcelscope.operators.measures import TOTAL_ORDERS
from parcelscope.operators.metrics import Breakdown, compute_metrics
from parcelscope.operators.star import Between, Filters, Star
from parcelscope.queries._inputs import load_fact, load_reusable_fact, load_star

OVERVIEW_MEASURES = (
    *(
        "orders",
        "reviews",
        "late_rate",
        "bad_review_rate",
        "promoter_rate",
        "avg_score",
    ),
    *("avg_lead_time", "avg_delay", "avg_promised_days", "avg_ticket", "avg_freight"),
    *("avg_weight", "avg_items", "avg_installments", "avg_distance"),
    *("revenue", "revenue_at_risk", "revenue_at_risk_rate"),
)

# Presets for the filter panel.
SAVED_SELECTIONS = {
    "all": {},
    "peak_southeast": {
        "data": Between("2017-11-15", "2018-03-31"),
        "uf_cliente": ["SP", "RJ", "MG"],
    },
    "late_from_sp": {
        "situacao_entrega": "Atrasado",
        "uf_seller": "SP",
        "tipo_pagamento": ["credit_card", "boleto"],
    },
    "repeat_home": {
        "ano_trimestre": ["2018-T1", "2018-T2"],
        "categoria_principal": ["home_linens", "kitchen_pans"],
        "tipo_cliente": "Recorrente",
    },
    "launch": {"ano": 2016},
}

# Date range presets for comparing KPI cards with the previous quarter.
SAVED_PERIODS = {
    "all": {},
    "year_2018": {"ano": 2018},
    "first_quarter": {"data": Between("2017-01-01", "2017-03-31")},
    "end_of_may": {"data": Between("2018-05-29", "2018-05-31")},
    "sp_rj": {"data": Between("2018-02-10", "2018-06-30"), "uf_cliente": ["SP", "RJ"]},
}


def _cast_amounts_to_double(df: DataFrame) -> DataFrame:
    decimal_cols = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def _load_star_for_visuals(
    spark: SparkSession,
    data_dir: str,
    visuals: Iterable[dashboard.Visual],
    filters: Filters | None,
) -> Star:
    return load_star(spark, data_dir, (visual.breakdown(filters) for visual in visuals))


def _page(
    spark: SparkSession, data_dir: str, name: str, filters: Filters | None
) -> DataFrame:
    visuals = dashboard.PAGES[name]
    star = _load_star_for_visuals(spark, data_dir, visuals.values(), filters)
    return dashboard.evaluate_page(star, visuals, filters)


def star_measures(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = OVERVIEW_MEASURES,
    by: Sequence[str] = ("regiao", "segmento", "tipo_cliente"),
    filters: Filters | None = None,
) -> DataFrame:
    """Aggregate measures; by default, the overview set by region, segment and customer type."""
    star = load_star(spark, data_dir, [Breakdown(measures, by, filters or {})])
    return _cast_amounts_to_double(compute_metrics(star, measures, by, filters))


def executive_page(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Compute headline KPIs, trends, category metrics and the review score distribution."""
    return _page(spark, data_dir, "executive", filters)


def logistics_page(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Compute order profiles and delay metrics by delay band, weekday, state and seller count."""
    return _page(spark, data_dir, "logistics", filters)


def satisfaction_page(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Compute review metrics by delivery status, payment type, category and delay band."""
    return _page(spark, data_dir, "satisfaction", filters)


def geography_page(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Compute metrics by destination region, origin region, state and route."""
    return _page(spark, data_dir, "geography", filters)


def customer_value_page(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Compute customer revenue, revenue at risk and repurchase metrics."""
    return _page(spark, data_dir, "customer_value", filters)


def sliced_dashboard(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = SAVED_SELECTIONS["peak_southeast"],
) -> DataFrame:
    """Evaluate all five pages with the same filters, by default the ``peak_southeast`` preset."""
    star = _load_star_for_visuals(spark, data_dir, dashboard.VISUALS.values(), filters)
    return dashboard.evaluate_all_pages(star, filters)


def dashboard_visuals(
    spark: SparkSession,
    data_dir: str,
    filters: Filters | None = None,
    visual: str | None = None,
) -> DataFrame:
    """All visuals as wide rows in display order, or just one such as ``geography.route``."""
    if visual is None:
        star = _load_star_for_visuals(
            spark, data_dir, dashboard.VISUALS.values(), filters
        )
        return dashboard.evaluate_all_visuals(star, filters)
    if visual not in dashboard.VISUALS:
        raise ValueError(
            f"Unknown visual {visual!r}; choose from {list(dashboard.VISUALS)}"
        )
    selected_visual = dashboard.VISUALS[visual]
    return selected_visual(
        _load_star_for_visuals(spark, data_dir, [selected_visual], filters), filters
    )


def sliced_kpis(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Filters] = SAVED_SELECTIONS,
) -> DataFrame:
    """Compute the headline KPIs and order count for each filter selection."""
    measures = ["late_rate", "avg_score", "bad_review_rate", "avg_lead_time", "revenue"]
    breakdowns = (
        Breakdown([TOTAL_ORDERS, *measures], filters=f) for f in selections.values()
    )
    star = load_star(spark, data_dir, breakdowns)
    return _cast_amounts_to_double(
        dashboard.compare_selections(star, selections, measures)
    )


def kpi_cards_vs_previous_quarter(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Filters] = SAVED_PERIODS,
) -> DataFrame:
    """Compare each selection's executive KPI cards with the same dates one quarter earlier."""
    measures = dashboard.CARD_COMPARISON_MEASURES
    star = load_star(
        spark, data_dir, (Breakdown(measures, filters=f) for f in selections.values())
    )
    return dashboard.cards_vs_previous_quarter(star, selections)


def slicer_values(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """List the available values of each dashboard filter, with their order counts."""
    star = load_star(
        spark, data_dir, [Breakdown(["orders"], dashboard.SLICERS, filters or {})]
    )
    return dashboard.slicer_values(star, filters=filters)


def sliced_customer_value(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Compute revenue by quarter and customer type. Customer counts ignore date filters."""
    customer_measures = ["customers", "repeat_customers", "repurchase_rate"]
    measures = [
        *customer_measures,
        "revenue",
        "revenue_at_risk",
        "revenue_per_customer",
    ]
    return star_measures(
        spark, data_dir, measures, ["ano_trimestre", "tipo_cliente"], filters
    )


def quarter_over_quarter(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Compare each quarter's late rate and review score with the previous quarter and targets."""
    breakdown = replace(dashboard.QUARTER_OVER_QUARTER, filters=filters or {})
    return dashboard.quarter_over_quarter(
        load_star(spark, data_dir, [breakdown]), filters
    )


def month_vs_previous_quarter(
    spark: SparkSession, data_dir: str, filters: Filters = SAVED_PERIODS["year_2018"]
) -> DataFrame:
    """Compare monthly metrics per state with three months earlier, even across year boundaries."""
    breakdown = replace(dashboard.MONTH_VS_PREVIOUS_QUARTER, filters=filters)
    return dashboard.month_vs_previous_quarter(
        load_star(spark, data_dir, [breakdown]), filters
    )


def state_origin_vs_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's order count, late rate and lead time as destination and as origin."""
    fact = load_fact(
        spark, data_dir, "uf_seller", "uf_cliente", "flag_atraso", "lead_time_dias"
    )
    return dashboard.state_origin_vs_destination(Star(fact))


def revenue_risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and revenue at risk (from late orders) by business segment."""
    star = Star(
        load_fact(spark, data_dir, "categoria_principal", "flag_atraso", "valor_pago")
    )
    measures = ["orders", "revenue", "revenue_at_risk", "revenue_at_risk_rate"]
    return compute_metrics(star, measures, ["segmento"])


def top_revenue_customers_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers and states by revenue and by revenue at risk."""
    levels = {"customer": "customer_unique_id", "state": "uf_cliente"}
    fact = load_reusable_fact(
        spark, data_dir, *levels.values(), "flag_atraso", "valor_pago"
    )
    return dashboard.top_revenue(Star(fact), levels)
