"""Evaluate measures on the star schema for any grouping and filters, in one pass over the orders.

Each order is replicated within its task, once per breakdown and view it contributes to. A
partial aggregation then combines the replicated rows, so a whole dashboard page needs one scan
and one small shuffle. Previous-quarter measures add a scan of the earlier months, joined to the
selected calendar dates.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.columns import any_of, alias_columns, value_at_index
from parcelscope.functions.times import period_start
from parcelscope.operators.dimensions import CUSTOMER_ATTRIBUTES
from parcelscope.operators.fact import FACT_COLUMNS
from parcelscope.operators.frames import explode_rows, create_literal_df
from parcelscope.operators.joins import null_safe_join
from parcelscope.operators.measures import (
    CUSTOMER_MEASURES,
    ORDER_MEASURES,
    TOTAL_ORDERS,
    Measure,
    Targets,
    View,
    resolve_base_measures,
    derived_measures,
)
from parcelscope.operators.star import (
    CALENDAR_COLUMNS,
    CUSTOMER_KEY,
    Filters,
    Star,
    dimension_keys,
    matches_filters,
    prune_month_partitions,
    resolve_source_columns,
)

_NUMBER = "_breakdown"
_VIEW = "_view"
_ONLY_FOR = "_only_for"
_CUSTOMER_COLUMNS = {CUSTOMER_KEY, *CUSTOMER_ATTRIBUTES}

# The fact table's geography join key for each view that does not shift the order date.
_ROLES = {View.DESTINATION: "uf_cliente", View.ORIGIN: "uf_seller"}


@dataclass(frozen=True)
class Breakdown:
    """Measures to compute, with their grouping attributes and pre-aggregation filters."""

    measures: Sequence[str]
    by: Sequence[str] = ()
    filters: Filters = field(default_factory=dict)

    @property
    def groups_customers(self) -> bool:
        """Whether this breakdown uses customer measures and groups only by customer columns."""
        return (
            bool(self.aggregates(CUSTOMER_MEASURES))
            and set(self.by) <= _CUSTOMER_COLUMNS
        )

    @property
    def fact_columns(self) -> set[str]:
        """The fact columns this breakdown reads."""
        names = [*self.by, *self.filters]
        for measure in self.aggregates(ORDER_MEASURES).values():
            names += re.findall(r"\w+", measure.value)
            names += _ROLES.values() if measure.view == View.ORIGIN else []
            names += ["data"] if measure.view == View.A_QUARTER_LATER else []
        names += ["recorrente"] if self.aggregates(CUSTOMER_MEASURES) else []
        return resolve_source_columns(names) & set(FACT_COLUMNS)

    @property
    def rereads_fact(self) -> bool:
        """Whether this breakdown rescans the fact table for the calendar, customers or total."""
        names = {*self.by, *self.filters, *resolve_base_measures(self.measures)}
        rescan_names = {*CUSTOMER_ATTRIBUTES, *CUSTOMER_MEASURES, TOTAL_ORDERS}
        return bool(names & rescan_names) or View.A_QUARTER_LATER in _required_views(
            self, ORDER_MEASURES
        )

    def aggregates(self, registry: Mapping[str, Measure]) -> dict[str, Measure]:
        """Return the base measures in ``registry`` that this breakdown needs."""
        return {
            n: registry[n]
            for n in resolve_base_measures(self.measures)
            if n in registry
        }

    def limited_to(self, columns: set[str]) -> "Breakdown":
        """Return a copy with grouping and filters restricted to one dimension's ``columns``."""
        filters = {
            name: allowed for name, allowed in self.filters.items() if name in columns
        }
        return Breakdown(
            self.measures, [name for name in self.by if name in columns], filters
        )


def compute_metrics(
    star: Star,
    measures: Sequence[str],
    by: Sequence[str] = (),
    filters: Filters | None = None,
    targets: Targets = Targets(),
) -> DataFrame:
    """Compute measures for each observed combination of ``by``, or one row if ``by`` is empty.

    ``by`` and ``filters`` may name any fact column, dimension column or order label.
    Previous-quarter measures use the dates three months before those selected by calendar
    attributes (``data``, ``ano_mes``, etc.), even if a filter excludes them. A fully selected
    month maps to the entire earlier month. Origin measures join to geography (``uf``,
    ``regiao``, etc.) on the seller's state.
    """
    breakdown = Breakdown(measures, by, filters or {})
    return evaluate_breakdowns(star, {"": breakdown}, targets).drop("breakdown")


def evaluate_breakdowns(
    star: Star, breakdowns: Mapping[str, Breakdown], targets: Targets = Targets()
) -> DataFrame:
    """Evaluate several breakdowns together, identified by name in the ``breakdown`` column.

    An attribute is null for breakdowns that do not group by it. In each row, only the measures
    requested by that row's breakdown are valid.
    """
    specs = list(breakdowns.values())
    requested_measures = _flatten_distinct(spec.measures for spec in specs)
    base_measures = resolve_base_measures(requested_measures)
    if any(name in CUSTOMER_MEASURES for name in base_measures):
        aggregated = _aggregate_both_grains(star, specs)
    else:
        aggregated = _aggregate(_expand_order_views(star, specs), specs, ORDER_MEASURES)
    if TOTAL_ORDERS in base_measures:
        aggregated = aggregated.withColumn(
            TOTAL_ORDERS, star.fact.agg(F.count("*")).scalar()
        )

    derived = derived_measures(targets)
    columns = {
        name: (
            derived[name].combine(*map(F.col, derived[name].inputs))
            if name in derived
            else F.col(name)
        )
        for name in requested_measures
    }
    name = value_at_index(_NUMBER, list(breakdowns)).alias("breakdown")
    return aggregated.select(
        name, *_flatten_distinct(spec.by for spec in specs), *alias_columns(columns)
    )


def _flatten_distinct(lists: Iterable[Iterable]) -> list:
    return list(dict.fromkeys(item for items in lists for item in items))


def _required_views(spec: Breakdown, registry: Mapping[str, Measure]) -> list[View]:
    return sorted(
        {View.DESTINATION, *(m.view for m in spec.aggregates(registry).values())}
    )


def _expand_order_views(star: Star, specs: Sequence[Breakdown]) -> DataFrame:
    """Replicate each order for every required view and attach that view's attributes."""
    views = _flatten_distinct(_required_views(spec, ORDER_MEASURES) for spec in specs)
    filter_sets = [spec.filters for spec in specs]
    fact = prune_month_partitions(star.fact, filter_sets)
    keys = [
        {_VIEW: F.lit(view.value), **dimension_keys(fact, state_column)}
        for view, state_column in _ROLES.items()
        if view in views
    ]
    orders = (
        fact.withColumns(keys[0])
        if len(keys) == 1
        else fact.select("*", explode_rows(keys))
    )
    if View.A_QUARTER_LATER in views:
        prior_orders = prune_month_partitions(
            star.fact, filter_sets, shift=3
        ).withColumns(keys[0] | {_VIEW: F.lit(View.A_QUARTER_LATER.value)})
        # Safe to broadcast: at most one month of rows per selected date and breakdown.
        date_map = F.broadcast(_map_previous_quarter_dates(star.calendar, specs))
        shifted = (
            prior_orders.withColumnRenamed("data", "earlier")
            .join(date_map, "earlier")
            .drop("earlier")
        )
        orders = orders.unionByName(shifted, allowMissingColumns=True)
    return star.attach(
        orders, _flatten_distinct([*spec.by, *spec.filters] for spec in specs)
    )


def _map_previous_quarter_dates(
    calendar: DataFrame, specs: Sequence[Breakdown]
) -> DataFrame:
    """Map previous-quarter dates (``earlier``) to selected dates, once per breakdown and group.

    ``data`` is a representative selected date, used to give earlier orders the group's attributes.
    """
    specs = [spec.limited_to(CALENDAR_COLUMNS) for spec in specs]
    month = period_start("data", "month")
    prior_date = F.add_months("data", -3)
    breakdown_ids = F.array(
        *(
            F.when(matches_filters(spec.filters), index)
            for index, spec in enumerate(specs)
        )
    )
    group_keys = [F.col(_NUMBER), *_group_keys(specs).values()]
    is_full_month = F.count("*").over(Window.partitionBy(month, *group_keys)) == F.col(
        "days_in_month"
    )
    full_month_dates = F.sequence(
        period_start(prior_date, "month"), F.last_day(prior_date)
    )
    return (
        calendar.withColumn(
            "days_in_month", F.count("*").over(Window.partitionBy(month))
        )
        .withColumn(_NUMBER, F.explode(F.array_compact(breakdown_ids)))
        .withColumn(
            "earlier",
            F.when(is_full_month, full_month_dates).otherwise(F.array(prior_date)),
        )
        .withColumns({"group": F.struct(*group_keys), _ONLY_FOR: F.col(_NUMBER)})
        .withColumn("earlier", F.explode("earlier"))
        .groupBy("group", _ONLY_FOR, "earlier")
        .agg(F.min("data").alias("data"))
        .drop("group")
    )


def _group_keys(specs: Sequence[Breakdown]) -> dict[str, Column]:
    """Return an expression per grouping attribute, null for breakdowns that do not use it."""
    breakdown_ids = {
        name: [index for index, spec in enumerate(specs) if name in spec.by]
        for name in _flatten_distinct(spec.by for spec in specs)
    }
    return {
        name: F.when(F.col(_NUMBER).isin(breakdown_ids[name]), F.col(name))
        for name in breakdown_ids
    }


def _aggregate(
    df: DataFrame,
    specs: Sequence[Breakdown],
    registry: Mapping[str, Measure],
    required_groups: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the requested measures in ``registry`` by breakdown and group.

    Grand total rows are returned even when no input rows match.
    """
    measures = {n: m for spec in specs for n, m in spec.aggregates(registry).items()}
    group_columns = _flatten_distinct(spec.by for spec in specs)
    breakdown_id, view = F.col(_NUMBER), F.col(_VIEW)

    def matches_breakdown(index: int, spec: Breakdown) -> Column:
        views = _required_views(spec, registry)
        matches_view = view.isin([v.value for v in views if v in _ROLES])
        if View.A_QUARTER_LATER in views:
            matches_view |= F.col(_ONLY_FOR).eqNullSafe(index)
        return matches_view & matches_filters(spec.filters)

    predicates = [matches_breakdown(index, spec) for index, spec in enumerate(specs)]
    breakdown_ids = F.array(
        *(F.when(predicate, index) for index, predicate in enumerate(predicates))
    )
    values = {
        n: F.expr(f"if({_VIEW} = {m.view}, {m.value}, null)")
        for n, m in measures.items()
    }
    exploded = (
        df.filter(any_of(predicates))
        .select(
            *group_columns,
            _VIEW,
            *alias_columns(values),
            F.explode(breakdown_ids).alias(_NUMBER),
        )
        .filter(breakdown_id.isNotNull())
    )

    # A placeholder row of null values ensures a group appears without affecting its aggregates.
    grand_total_ids = [index for index, spec in enumerate(specs) if not spec.by]
    if grand_total_ids:
        placeholders = create_literal_df(df.sparkSession, _NUMBER, grand_total_ids)
        exploded = exploded.unionByName(placeholders, allowMissingColumns=True)
    if required_groups is not None:
        exploded = exploded.unionByName(required_groups, allowMissingColumns=True)

    keys = _group_keys(specs)
    agg_exprs = {
        name: measure.aggregate(F.col(name)) for name, measure in measures.items()
    }
    aggregated = exploded.groupBy(_NUMBER, *alias_columns(keys)).agg(
        F.min(_VIEW).alias(_VIEW), *alias_columns(agg_exprs)
    )
    has_only_prior_orders = view.eqNullSafe(View.A_QUARTER_LATER.value)
    return aggregated.filter(
        ~has_only_prior_orders | breakdown_id.isin(grand_total_ids)
    ).drop(_VIEW)


def _aggregate_both_grains(star: Star, specs: Sequence[Breakdown]) -> DataFrame:
    """Aggregate order and customer measures separately, then join them on customer attributes."""
    customer_specs = [spec.limited_to(_CUSTOMER_COLUMNS) for spec in specs]
    join_keys = [_NUMBER, *_flatten_distinct(spec.by for spec in customer_specs)]
    customers = star.customers.withColumn(_VIEW, F.lit(View.DESTINATION.value))
    customer_metrics = _aggregate(customers, customer_specs, CUSTOMER_MEASURES)
    if all(
        spec.groups_customers and not spec.aggregates(ORDER_MEASURES) for spec in specs
    ):
        return customer_metrics

    # Keep customer groups even when the filters exclude all of their orders.
    filtered_ids = [
        index
        for index, spec in enumerate(specs)
        if spec.groups_customers and spec.filters
    ]
    required_groups = (
        customer_metrics.filter(F.col(_NUMBER).isin(filtered_ids)).select(*join_keys)
        if filtered_ids
        else None
    )
    order_metrics = _aggregate(
        _expand_order_views(star, specs), specs, ORDER_MEASURES, required_groups
    )
    return null_safe_join(order_metrics, customer_metrics, join_keys, "left")
