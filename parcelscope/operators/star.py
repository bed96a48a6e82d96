"""Star schema operations: enrich orders with dimension attributes and filter on them."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import labels
from parcelscope.functions.columns import all_of, any_of
from parcelscope.functions.times import period_start
from parcelscope.operators import dimensions
from parcelscope.operators.joins import lookup_join
from parcelscope.sources.store import TableStore

FACT = "fact_orders"
CALENDAR = "dim_date"
CUSTOMERS = "dim_cliente"
CUSTOMER_KEY = "customer_unique_id"

# Maps each dimension table name to the function that builds it from the fact table.
DIMENSIONS = {
    CALENDAR: dimensions.dim_date,
    "dim_geografia": dimensions.dim_geography,
    "dim_categoria": dimensions.dim_category,
    "dim_pagamento": dimensions.dim_payment,
    CUSTOMERS: dimensions.dim_customer,
}

# Dimensions derivable from their key alone, as (key column, attribute derivations).
_KEYED_DIMENSIONS = {
    CALENDAR: ("data", dimensions.calendar_attributes()),
    "dim_geografia": ("uf", dimensions.geography_attributes()),
    "dim_categoria": ("categoria_principal", {"segmento": labels.segment}),
    "dim_pagamento": ("tipo_pagamento", {"descricao": labels.payment_label}),
}
CALENDAR_COLUMNS = {"data", *_KEYED_DIMENSIONS[CALENDAR][1]}
_MONTH_GRAIN_ATTRIBUTES = {"ano", "trimestre", "mes", *dimensions.PERIOD_ATTRIBUTES}

# Source columns of each derived attribute that is not stored in the fact table.
_ATTRIBUTE_SOURCE_COLUMNS = {
    "data": ["purchase_ts"],
    "uf": ["uf_cliente"],
    **{
        name: [key]
        for key, attributes in _KEYED_DIMENSIONS.values()
        for name in attributes
    },
    **dict.fromkeys(
        dimensions.CUSTOMER_ATTRIBUTES, ["order_id", CUSTOMER_KEY, "flag_atraso"]
    ),
    "nota_media": ["n_pedidos", "review_score"],
    "valor_total": ["n_pedidos", "valor_pago"],
    "data_compra": ["purchase_ts"],
    "situacao_entrega": ["flag_atraso"],
    "faixa_atraso": ["atraso_dias"],
    "faixa_atraso_ord": ["atraso_dias"],
    "perfil_seller": ["qtd_sellers"],
    "dia_semana_nome": ["dia_semana_compra"],
    "rota": ["uf_seller", "uf_cliente"],
    "uf_cliente_nome": ["uf_cliente"],
}


@dataclass(frozen=True)
class Between:
    """A range filter with inclusive bounds."""

    low: Any
    high: Any


# Maps each attribute to its allowed value, list of values or range. Entries are combined with AND.
Filters = Mapping[str, Any]


@dataclass(frozen=True)
class Star:
    """A fact table and its dimensions. Missing dimensions are derived from the fact table.

    ``whole_quarters`` extends the date dimension to the end of the last purchase's quarter.
    """

    fact: DataFrame
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    whole_quarters: bool = False

    @classmethod
    def stored(cls, layer: TableStore) -> "Star":
        """Load the fact table and any stored dimensions from a warehouse layer."""
        return cls(
            layer[FACT], {name: layer[name] for name in DIMENSIONS if name in layer}
        )

    @property
    def calendar(self) -> DataFrame:
        """The date dimension, which defines the dates available to filters."""
        stored_dim = self.tables.get(CALENDAR)
        dates = dimensions.dim_date(self.fact) if stored_dim is None else stored_dim
        if not self.whole_quarters:
            return dates
        bounds = F.array("data", F.add_months(period_start("data", "quarter"), 3) - 1)
        return dimensions.dim_date(dates.select(F.explode(bounds).alias("purchase_ts")))

    @property
    def customers(self) -> DataFrame:
        """The customer dimension."""
        stored_dim = self.tables.get(CUSTOMERS)
        return dimensions.dim_customer(self.fact) if stored_dim is None else stored_dim

    def attach(self, orders: DataFrame, attributes: Iterable[str]) -> DataFrame:
        """Add attributes to fact rows that already have the :func:`dimension_keys` join keys.

        Only the required dimensions are joined, and no join drops or duplicates an order.
        """
        existing = set(orders.columns)
        missing = [name for name in dict.fromkeys(attributes) if name not in existing]
        if names := [name for name in missing if name in dimensions.ORDER_ATTRIBUTES]:
            orders = dimensions.enrich_fact(orders, names)
        for table, (key, derivations) in _KEYED_DIMENSIONS.items():
            requested = {
                name: derivations[name] for name in missing if name in derivations
            }
            if requested and table in self.tables:
                lookup = self.tables[table].select(key, *requested)
                orders = lookup_join(orders, lookup, key, "order_id")
            elif requested:
                orders = dimensions.add_key_attributes(orders, key, requested)
        if names := [
            name for name in missing if name in dimensions.CUSTOMER_ATTRIBUTES
        ]:
            lookup = self.customers.select(CUSTOMER_KEY, *names)
            orders = lookup_join(
                orders, lookup, CUSTOMER_KEY, "order_id", keys_like=self.fact
            )
        return orders


def resolve_source_columns(attributes: Iterable[str]) -> set[str]:
    """Return the fact columns required to derive the given attributes."""
    column_sets = (
        (
            resolve_source_columns(_ATTRIBUTE_SOURCE_COLUMNS[name])
            if name in _ATTRIBUTE_SOURCE_COLUMNS
            else {name}
        )
        for name in attributes
    )
    return set().union(*column_sets)


def dimension_keys(
    fact: DataFrame, state_column: str = "uf_cliente"
) -> dict[str, Column]:
    """Return the date (``data``) and geography (``uf``) join keys whose source columns exist.

    Geography is a role-playing dimension: ``uf_cliente`` for destination, ``uf_seller`` for origin.
    """
    keys = {}
    if "purchase_ts" in fact.columns:
        keys["data"] = F.to_date("purchase_ts")
    if state_column in fact.columns:
        keys["uf"] = F.col(state_column)
    return keys


def join_star(
    star: Star, attributes: Iterable[str], state_column: str = "uf_cliente"
) -> DataFrame:
    """Add dimension attributes to the fact table, joining geography on ``state_column``."""
    return star.attach(
        star.fact.withColumns(dimension_keys(star.fact, state_column)), attributes
    )


def matches_filters(filters: Filters) -> Column:
    """Build a predicate for rows matching all filters. Nulls never match a list or range."""
    return all_of(
        _matches_filter(F.col(name), allowed) for name, allowed in filters.items()
    )


def prune_month_partitions(
    fact: DataFrame, selections: Collection[Filters], shift: int = 0
) -> DataFrame:
    """Prune purchase months that cannot match any selection after adding ``shift`` months.

    The predicate uses only the stored fact's partition columns, so pruned months are not scanned.
    """
    date_attributes = _KEYED_DIMENSIONS[CALENDAR][1]

    def build_predicates(filters: Filters) -> Iterable[Column]:
        month_start = F.add_months(
            F.make_date("ano_compra", "mes_compra", F.lit(1)), shift
        )
        for name, allowed in filters.items():
            if name in _MONTH_GRAIN_ATTRIBUTES:
                yield _matches_filter(date_attributes[name](month_start), allowed)
            elif name == "data" and isinstance(allowed, Between):
                yield (month_start <= allowed.high) & (
                    F.last_day(month_start) >= allowed.low
                )

    if not all(selections) or not {"ano_compra", "mes_compra"} <= set(fact.columns):
        return fact
    return fact.filter(
        any_of(all_of(build_predicates(filters)) for filters in selections)
    )


def slice_orders(star: Star, filters: Filters) -> DataFrame:
    """Return the fact rows that match the dashboard filters."""
    orders = prune_month_partitions(star.fact, [filters]).withColumns(
        dimension_keys(star.fact)
    )
    return (
        star.attach(orders, filters)
        .filter(matches_filters(filters))
        .select(*star.fact.columns)
    )


def order_dimension_attributes(star: Star) -> DataFrame:
    """Return each order's date, destination, origin, category, payment and customer attributes."""
    date_cols = ["data_compra", "ano_mes", "ano_trimestre", "fim_de_semana"]
    other_cols = [
        "segmento",
        "descricao",
        "situacao_cliente",
        "faixa_pedidos",
        "tipo_cliente",
    ]
    orders = join_star(star, ["regiao"], "uf_seller").withColumnRenamed(
        "regiao", "regiao_seller"
    )
    orders = orders.withColumns(dimension_keys(star.fact, "uf_cliente"))
    return star.attach(orders, [*date_cols, "regiao", *other_cols]).select(
        "order_id",
        *date_cols,
        F.col("regiao").alias("regiao_cliente"),
        "regiao_seller",
        *other_cols,
    )


def _matches_filter(column: Column, allowed: Any) -> Column:
    if isinstance(allowed, Between):
        return column.between(allowed.low, allowed.high)
    if isinstance(allowed, Collection) and not isinstance(allowed, str):
        return column.isin(list(allowed))
    return column == allowed
