"""Dashboard measure definitions, keyed by name. Rates are fractions and values are not rounded."""

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelscope.functions.numbers import from_hundredths


class View(IntEnum):
    """Selects the state and date used to group and filter an order."""

    DESTINATION = 0
    ORIGIN = 1
    A_QUARTER_LATER = 2


@dataclass(frozen=True)
class Measure:
    """An aggregation over ``value``, a row-level SQL expression."""

    aggregate: Callable[[Column], Column]
    value: str
    view: View = View.DESTINATION


@dataclass(frozen=True)
class DerivedMeasure:
    """A measure computed from other measures of the same group."""

    combine: Callable[..., Column]
    inputs: Sequence[str]


@dataclass(frozen=True)
class Targets:
    """Inclusive (green, amber) status thresholds for each KPI."""

    late_rate: tuple[float, float] = (0.08, 0.12)
    bad_review_rate: tuple[float, float] = (0.25, 0.30)
    avg_score: tuple[float, float] = (4.2, 3.8)


def _decimal_total(sql_expr: str) -> Measure:
    """Sum decimals as integer hundredths: as exact as a decimal sum and several times faster."""
    return Measure(
        lambda hundredths: from_hundredths(F.sum(hundredths)),
        f"bigint(100 * {sql_expr})",
    )


def _decimal_mean(sql_expr: str, view: View = View.DESTINATION) -> Measure:
    def aggregate(hundredths: Column) -> Column:
        return F.try_divide(F.sum(hundredths), F.count(hundredths) * 100)

    return Measure(aggregate, _decimal_total(sql_expr).value, view)


def _ratio(part: Column, whole: Column) -> Column:
    """Divide values scaled to integer hundredths so equal fractions give identical doubles."""
    return F.try_divide((100 * part).cast("double"), (100 * whole).cast("double"))


def _colour(lean: Column) -> Column:
    """Return green if a group's only distinct value is positive, red if negative, else grey."""
    unique_value = F.when(F.min(lean) == F.max(lean), F.min(lean))
    return (
        F.when(unique_value > 0, "green")
        .when(unique_value < 0, "red")
        .otherwise("grey")
    )


def _rating(
    compare: Callable, thresholds: tuple[float, float]
) -> Callable[[Column], Column]:
    green_threshold, amber_threshold = thresholds
    return lambda value: (
        F.when(compare(value, green_threshold), "green")
        .when(compare(value, amber_threshold), "amber")
        .when(value.isNotNull(), "red")
    )


ORDER_MEASURES = {
    "orders": Measure(F.count, "1"),
    "late_rate": Measure(F.avg, "flag_atraso"),
    "avg_score": Measure(F.avg, "review_score"),
    "bad_review_rate": Measure(F.avg, "flag_review_ruim"),
    "promoter_rate": Measure(F.avg, "int(review_score = 5)"),
    "reviews": Measure(F.count, "review_score"),
    "avg_lead_time": _decimal_mean("lead_time_dias"),
    "avg_delay": _decimal_mean("if(flag_atraso = 1, atraso_dias, null)"),
    "avg_promised_days": _decimal_mean("prazo_prometido_dias"),
    "avg_ticket": _decimal_mean("valor_pago"),
    "avg_freight": _decimal_mean("frete_total"),
    "avg_weight": Measure(F.avg, "peso_total_g"),
    "avg_items": Measure(F.avg, "qtd_itens"),
    "avg_installments": Measure(F.avg, "max_parcelas"),
    "avg_distance": _decimal_mean("distancia_km"),
    "revenue": _decimal_total("valor_pago"),
    "revenue_at_risk": _decimal_total("if(flag_atraso = 1, valor_pago, null)"),
    "score_class": Measure(_colour, "coalesce(review_score, 3) - 3"),
    "delivery_class": Measure(_colour, "if(flag_atraso = 1, -1, 1)"),
    "origin_orders": Measure(F.count, "1", View.ORIGIN),
    "origin_late_rate": Measure(F.avg, "flag_atraso", View.ORIGIN),
    "origin_lead_time": _decimal_mean("lead_time_dias", View.ORIGIN),
    "orders_prev_quarter": Measure(F.count, "1", View.A_QUARTER_LATER),
    "late_rate_prev_quarter": Measure(F.avg, "flag_atraso", View.A_QUARTER_LATER),
    "avg_score_prev_quarter": Measure(F.avg, "review_score", View.A_QUARTER_LATER),
    "avg_lead_time_prev_quarter": _decimal_mean("lead_time_dias", View.A_QUARTER_LATER),
    "bad_review_rate_prev_quarter": Measure(
        F.avg, "flag_review_ruim", View.A_QUARTER_LATER
    ),
}

# These count rows of the customer dimension, so only customer attributes can group or filter them.
CUSTOMER_MEASURES = {
    "customers": Measure(F.count, "1"),
    "repeat_customers": Measure(F.count_if, "recorrente = 1"),
}

# Fact table row count, ignoring grouping and filters; the denominator of selection_coverage.
TOTAL_ORDERS = "total_orders"


def derived_measures(targets: Targets = Targets()) -> dict[str, DerivedMeasure]:
    """Return the derived measures: ratios, quarter-over-quarter changes and KPI statuses."""
    return {
        "revenue_at_risk_rate": DerivedMeasure(_ratio, ["revenue_at_risk", "revenue"]),
        "repurchase_rate": DerivedMeasure(_ratio, ["repeat_customers", "customers"]),
        "revenue_per_customer": DerivedMeasure(_ratio, ["revenue", "customers"]),
        "selection_coverage": DerivedMeasure(_ratio, ["orders", TOTAL_ORDERS]),
        "late_rate_change": DerivedMeasure(
            operator.sub, ["late_rate", "late_rate_prev_quarter"]
        ),
        "avg_score_change": DerivedMeasure(
            operator.sub, ["avg_score", "avg_score_prev_quarter"]
        ),
        "late_rate_status": DerivedMeasure(
            _rating(operator.le, targets.late_rate), ["late_rate"]
        ),
        "bad_review_status": DerivedMeasure(
            _rating(operator.le, targets.bad_review_rate), ["bad_review_rate"]
        ),
        "score_status": DerivedMeasure(
            _rating(operator.ge, targets.avg_score), ["avg_score"]
        ),
    }


def resolve_base_measures(names: Iterable[str]) -> list[str]:
    """Return the deduplicated base measures needed to compute the named measures."""
    derived = derived_measures()
    base_names = [
        base for n in names for base in (derived[n].inputs if n in derived else [n])
    ]
    known = {*ORDER_MEASURES, *CUSTOMER_MEASURES, TOTAL_ORDERS}
    if unknown := [name for name in base_names if name not in known]:
        raise ValueError(
            f"Unknown measures {unknown}; choose from {sorted({*known, *derived})}"
        )
    return list(dict.fromkeys(base_names))
