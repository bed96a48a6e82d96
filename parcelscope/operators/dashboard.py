"""Queries for the five dashboard pages, their filters and their comparisons.

Calling a single visual as ``visual(star, filters)`` returns a sorted, wide-format table.
Multiple visuals can also be evaluated in one pass: in long format with :func:`evaluate_page` and
:func:`evaluate_all_pages`, or in wide format with :func:`evaluate_all_visuals`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.columns import first_match, alias_columns
from parcelscope.operators.frames import explode_rows, union_with_label
from parcelscope.operators.measures import TOTAL_ORDERS, Targets
from parcelscope.operators.metrics import (
    Breakdown,
    evaluate_breakdowns,
    compute_metrics,
)
from parcelscope.operators.star import Filters, Star

# The attributes that the filter panel lists values for. Its date range is a filter on "data".
SLICERS = (
    "ano_trimestre",
    "uf_cliente",
    "uf_seller",
    "categoria_principal",
    "tipo_pagamento",
    "situacao_entrega",
    "tipo_cliente",
)

# The measures that visuals show, in the order of the wide table's columns.
COUNTS = ("orders", "reviews", "customers")
FRACTIONS_AND_AMOUNTS = (
    *(
        "late_rate",
        "origin_late_rate",
        "bad_review_rate",
        "promoter_rate",
        "repurchase_rate",
    ),
    *(
        "avg_score",
        "avg_lead_time",
        "avg_delay",
        "avg_promised_days",
        "avg_ticket",
        "avg_freight",
    ),
    *("avg_items", "avg_installments", "avg_distance"),
    *("revenue", "revenue_at_risk", "revenue_per_customer"),
)

_STATUS_COLUMNS = {
    "late_rate": "late_rate_status",
    "bad_review_rate": "bad_review_status",
    "avg_score": "score_status",
}
_PREVIOUS_QUARTER_MEASURES = (
    "late_rate_prev_quarter",
    "avg_score_prev_quarter",
    "late_rate_change",
    "avg_score_change",
)


@dataclass(frozen=True)
class Visual:
    """Measures grouped by one attribute, or a single row of KPI cards if ``by`` is unset.

    Rows are sorted by ``sort_by``, falling back to ``by``, with nulls first. If ``ranked`` is set,
    the first measure is the primary sort key, in descending order.
    ``colour`` names a measure that classifies each row.
    """

    measures: Sequence[str]
    by: str | None = None
    sort_by: str | None = None
    ranked: bool = False
    colour: str | None = None
    show_blank: bool = True

    @property
    def outputs(self) -> list[str]:
        """The displayed measures plus the colour measure, if any."""
        return [*self.measures, *filter(None, [self.colour])]

    def breakdown(self, filters: Filters | None = None) -> Breakdown:
        """Build the breakdown needed to render this visual."""
        return Breakdown(
            self.outputs, list(filter(None, [self.by, self.sort_by])), filters or {}
        )

    def __call__(self, star: Star, filters: Filters | None = None) -> DataFrame:
        df = compute_metrics(star, self.outputs, self.breakdown().by, filters)
        if self.by is None:
            return df
        if not self.show_blank:
            df = df.filter(F.col(self.by).isNotNull())
        rank_keys = [F.desc(self.measures[0])] if self.ranked else []
        return df.orderBy(*rank_keys, self.sort_by or self.by).select(
            self.by, *self.outputs
        )


executive_kpis = Visual(
    ["orders", "late_rate", "avg_score", "avg_lead_time", "bad_review_rate"]
)
monthly_volume_and_delay = Visual(["orders", "late_rate"], "ano_mes")
quarterly_satisfaction = Visual(["avg_score", "bad_review_rate"], "ano_trimestre")
category_delay_ranking = Visual(["late_rate"], "categoria_principal", ranked=True)
review_score_mix = Visual(["orders"], "review_score", show_blank=False)

EXECUTIVE_PAGE = {
    "cards": executive_kpis,
    "month": monthly_volume_and_delay,
    "quarter": quarterly_satisfaction,
    "category": category_delay_ranking,
    "score": review_score_mix,
}

logistics_kpis = Visual(
    ["late_rate", "avg_delay", "avg_lead_time", "avg_promised_days"]
)
score_by_delay_band = Visual(["avg_score"], "faixa_atraso", sort_by="faixa_atraso_ord")
delivery_status_profile = Visual(
    ["avg_ticket", "avg_freight", "avg_items", "avg_installments", "avg_lead_time"],
    "situacao_entrega",
)
weekday_delay = Visual(["late_rate"], "dia_semana_nome", sort_by="dia_semana_compra")
state_freight_vs_lead = Visual(["avg_freight", "avg_lead_time", "orders"], "uf_cliente")
seller_profile_delay = Visual(["late_rate"], "perfil_seller")

LOGISTICS_PAGE = {
    "cards": logistics_kpis,
    "delay_band": score_by_delay_band,
    "delivery_status": delivery_status_profile,
    "weekday": weekday_delay,
    "customer_state": state_freight_vs_lead,
    "seller_profile": seller_profile_delay,
}

satisfaction_kpis = Visual(["avg_score", "bad_review_rate", "promoter_rate", "reviews"])
score_by_delivery_status = Visual(
    ["avg_score"], "situacao_entrega", ranked=True, colour="delivery_class"
)
orders_by_score = Visual(["orders"], "review_score", colour="score_class")
bad_reviews_by_payment = Visual(["bad_review_rate"], "tipo_pagamento")
category_score_ranking = Visual(["avg_score"], "categoria_principal", ranked=True)
bad_reviews_by_delay_band = Visual(
    ["bad_review_rate"], "faixa_atraso", sort_by="faixa_atraso_ord"
)

SATISFACTION_PAGE = {
    "cards": satisfaction_kpis,
    "delivery_status": score_by_delivery_status,
    "score": orders_by_score,
    "payment_type": bad_reviews_by_payment,
    "category": category_score_ranking,
    "delay_band": bad_reviews_by_delay_band,
}

region_origin_vs_destination = Visual(
    ["late_rate", "origin_late_rate"], "regiao", ranked=True
)
state_scorecard = Visual(
    [
        "late_rate",
        "orders",
        "avg_lead_time",
        "avg_delay",
        "avg_freight",
        "avg_distance",
    ],
    "uf_cliente_nome",
)
route_ranking = Visual(["orders", "late_rate"], "rota", ranked=True)
customer_state_ranking = Visual(["late_rate"], "uf_cliente", ranked=True)
seller_state_ranking = Visual(["late_rate"], "uf_seller", ranked=True)

GEOGRAPHY_PAGE = {
    "region": region_origin_vs_destination,
    "state_map": state_scorecard,
    "route": route_ranking,
    "customer_state": customer_state_ranking,
    "seller_state": seller_state_ranking,
}

CUSTOMER_VALUE_KPIS = Visual(
    [
        "customers",
        "repurchase_rate",
        "revenue",
        "revenue_at_risk",
        "revenue_per_customer",
    ]
)
CUSTOMERS_BY_FREQUENCY = Visual(["customers"], "faixa_pedidos")
SCORE_BY_CUSTOMER_EXPERIENCE = Visual(["avg_score"], "situacao_cliente", ranked=True)
QUARTERLY_REVENUE_AT_RISK = Visual(["revenue_at_risk"], "ano_trimestre")
REVENUE_BY_CUSTOMER_TYPE = Visual(["revenue_per_customer"], "tipo_cliente", ranked=True)

CUSTOMER_VALUE_PAGE = {
    "cards": CUSTOMER_VALUE_KPIS,
    "frequency": CUSTOMERS_BY_FREQUENCY,
    "experience": SCORE_BY_CUSTOMER_EXPERIENCE,
    "quarter": QUARTERLY_REVENUE_AT_RISK,
    "customer_type": REVENUE_BY_CUSTOMER_TYPE,
}

PAGES = {
    "executive": EXECUTIVE_PAGE,
    "logistics": LOGISTICS_PAGE,
    "satisfaction": SATISFACTION_PAGE,
    "geography": GEOGRAPHY_PAGE,
    "customer_value": CUSTOMER_VALUE_PAGE,
}

# All visuals, keyed by ``<page>.<visual>``.
VISUALS = {
    f"{name}.{title}": PAGES[name][title] for name in PAGES for title in PAGES[name]
}

CARD_COMPARISON_MEASURES = (
    *executive_kpis.measures,
    *(f"{name}_prev_quarter" for name in executive_kpis.measures),
    *_STATUS_COLUMNS.values(),
)
QUARTER_OVER_QUARTER = Breakdown(
    [
        "orders",
        "late_rate",
        "avg_score",
        "bad_review_rate",
        *_PREVIOUS_QUARTER_MEASURES,
        *_STATUS_COLUMNS.values(),
    ],
    ["ano_trimestre"],
)
MONTH_VS_PREVIOUS_QUARTER = Breakdown(
    [
        "orders",
        "late_rate",
        "avg_score",
        *_PREVIOUS_QUARTER_MEASURES,
        "late_rate_status",
    ],
    ["uf_cliente", "ano_mes"],
)


def _case_by_breakdown(values: Mapping[str, Column]) -> Column:
    return first_match(
        (F.col("breakdown") == name, value) for name, value in values.items()
    )


def _evaluate_visuals(
    star: Star, visuals: Mapping[str, Visual], filters: Filters | None
) -> DataFrame:
    """Evaluate the visuals and add ``label`` and ``colour`` columns."""
    labels = {
        name: F.col(visual.by).cast("string") if visual.by else F.lit("total")
        for name, visual in visuals.items()
    }
    colours = {
        name: F.col(visual.colour) for name, visual in visuals.items() if visual.colour
    }
    df = evaluate_breakdowns(
        star, {name: visual.breakdown(filters) for name, visual in visuals.items()}
    )
    # Filter per visual, not once on the label: planning time doubles per attribute a filter reads.
    for name, visual in visuals.items():
        if not visual.show_blank:
            df = df.filter((F.col("breakdown") != name) | F.col(visual.by).isNotNull())
    return df.withColumns(
        {"label": _case_by_breakdown(labels), "colour": _case_by_breakdown(colours)}
    )


def _split_visual_name(col_name: str) -> list[Column]:
    parts = F.split(col_name, r"\.")
    return [parts[0].alias("page"), parts[1].alias("visual")]


def evaluate_page(
    star: Star, visuals: Mapping[str, Visual], filters: Filters | None = None
) -> DataFrame:
    """Evaluate a page as rows of ``visual``, ``label``, ``measure``, ``value`` and any ``colour``.

    Cards have the label ``total``. No minimum group size or top-N limit is applied.
    """
    measure_maps = {
        name: F.map_from_arrays(
            F.lit(list(visual.measures)),
            F.array(*visual.measures).cast("array<double>"),
        )
        for name, visual in visuals.items()
    }
    return _evaluate_visuals(star, visuals, filters).select(
        F.col("breakdown").alias("visual"),
        "label",
        F.explode(_case_by_breakdown(measure_maps)).alias("measure", "value"),
        *(["colour"] if any(visual.colour for visual in visuals.values()) else []),
    )


def evaluate_all_pages(star: Star, filters: Filters | None = None) -> DataFrame:
    """Evaluate every page in long format with the same filters, as the shared filter panel does."""
    measures_df = evaluate_page(star, VISUALS, filters)
    return measures_df.select(
        *_split_visual_name("visual"), "label", "measure", "value"
    )


def evaluate_all_visuals(star: Star, filters: Filters | None = None) -> DataFrame:
    """Return every visual's rows in wide format with a ``position``; unused measures are null."""

    def mask_measure(measure: str, dtype: str) -> Column:
        visual_names = [
            name for name, visual in VISUALS.items() if measure in visual.measures
        ]
        return F.when(F.col("breakdown").isin(visual_names), F.col(measure).cast(dtype))

    rank_key = _case_by_breakdown(
        {n: F.col(v.measures[0]) for n, v in VISUALS.items() if v.ranked}
    )
    sort_key = _case_by_breakdown(
        {n: F.col(v.sort_by) for n, v in VISUALS.items() if v.sort_by}
    )
    visual_window = Window.partitionBy("breakdown").orderBy(
        rank_key.desc(), sort_key, "label"
    )
    return _evaluate_visuals(star, VISUALS, filters).select(
        *_split_visual_name("breakdown"),
        F.row_number().over(visual_window).alias("position"),
        "label",
        *alias_columns({name: mask_measure(name, "long") for name in COUNTS}),
        *alias_columns(
            {name: mask_measure(name, "double") for name in FRACTIONS_AND_AMOUNTS}
        ),
        "colour",
    )


def slicer_values(
    star: Star, fields: Sequence[str] = SLICERS, filters: Filters | None = None
) -> DataFrame:
    """Return each slicer's distinct values, including null, with their order counts."""
    counts = evaluate_breakdowns(
        star, {name: Breakdown(["orders"], [name], filters or {}) for name in fields}
    )
    value = _case_by_breakdown({name: F.col(name).cast("string") for name in fields})
    return counts.select(
        F.col("breakdown").alias("field"), value.alias("value"), "orders"
    )


def compare_selections(
    star: Star, selections: Mapping[str, Filters], measures: Sequence[str]
) -> DataFrame:
    """Return one row per named filter selection with matching orders, total orders and measures."""
    outputs = ["orders", TOTAL_ORDERS, *measures]
    breakdowns = {
        name: Breakdown(outputs, filters=filters)
        for name, filters in selections.items()
    }
    return evaluate_breakdowns(star, breakdowns).withColumnRenamed(
        "breakdown", "selection"
    )


def cards_vs_previous_quarter(
    star: Star, selections: Mapping[str, Filters], targets: Targets = Targets()
) -> DataFrame:
    """Compare each selection's executive KPIs with targets and the same dates a quarter earlier."""

    def build_card_row(measure: str) -> dict[str, Column]:
        value, previous = (
            F.col(c).cast("double") for c in (measure, f"{measure}_prev_quarter")
        )
        return {
            "measure": F.lit(measure),
            "value": value,
            "previous": previous,
            "change": value - previous,
            "relative_change": F.try_divide(value - previous, previous),
            "status": (
                F.col(_STATUS_COLUMNS[measure])
                if measure in _STATUS_COLUMNS
                else F.lit(None)
            ),
        }

    breakdowns = {
        n: Breakdown(CARD_COMPARISON_MEASURES, filters=f) for n, f in selections.items()
    }
    cards = explode_rows(map(build_card_row, executive_kpis.measures))
    return evaluate_breakdowns(star, breakdowns, targets).select(
        F.col("breakdown").alias("selection"), cards
    )


def quarter_over_quarter(
    star: Star, filters: Filters | None = None, targets: Targets = Targets()
) -> DataFrame:
    """Compare each quarter, even a partial one, with targets and the full previous quarter."""
    breakdown = QUARTER_OVER_QUARTER
    return compute_metrics(
        replace(star, whole_quarters=True),
        breakdown.measures,
        breakdown.by,
        filters,
        targets,
    )


def month_vs_previous_quarter(
    star: Star, filters: Filters | None = None, targets: Targets = Targets()
) -> DataFrame:
    """Compare each destination state's selected months with the same dates a quarter earlier."""
    breakdown = MONTH_VS_PREVIOUS_QUARTER
    return compute_metrics(star, breakdown.measures, breakdown.by, filters, targets)


def state_origin_vs_destination(
    star: Star, filters: Filters | None = None
) -> DataFrame:
    """Compute each state's orders, late rate and lead time as a destination and as an origin."""
    destination = ["orders", "late_rate", "avg_lead_time"]
    origin = ["origin_orders", "origin_late_rate", "origin_lead_time"]
    return compute_metrics(star, [*destination, *origin], ["uf", "regiao"], filters)


def top_revenue(
    star: Star, levels: Mapping[str, str], top: int = 10, filters: Filters | None = None
) -> DataFrame:
    """Return the ``top`` members of each level's attribute by revenue and by revenue at risk."""
    measures = ["revenue", "revenue_at_risk"]
    sort_keys = [F.desc("amount"), "member"]

    def get_top_members(attribute: str) -> DataFrame:
        members = compute_metrics(star, ["orders", *measures], [attribute], filters)
        members = members.withColumnRenamed(attribute, "member")
        rankings = {
            name: members.withColumn("amount", F.col(name)).dropna(
                subset=["member", "amount"]
            )
            for name in measures
        }
        return union_with_label(
            {n: df.orderBy(*sort_keys).limit(top) for n, df in rankings.items()},
            "ranked_by",
        )

    top_df = union_with_label(
        {level: get_top_members(attribute) for level, attribute in levels.items()},
        "level",
    )
    position = F.row_number().over(
        Window.partitionBy("level", "ranked_by").orderBy(*sort_keys)
    )
    return top_df.select(
        "level", "ranked_by", position.alias("position"), "member", "orders", *measures
    )
