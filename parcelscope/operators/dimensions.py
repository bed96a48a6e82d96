"""The star schema's five dimension tables, and the reporting attributes of each model table."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import geography, labels, times
from parcelscope.functions.columns import value_at_index
from parcelscope.functions.numbers import TWO_PLACES, exact_ratio, percent

# Maps each attribute name to a function that derives it from the dimension key.
Attributes = Mapping[str, Callable[[Column], Column]]

PERIOD_ATTRIBUTES: Attributes = {
    "ano_mes": times.month_label,
    "ano_mes_ord": times.month_number,
    "ano_trimestre": times.quarter_label,
    "ano_trimestre_ord": times.quarter_number,
}

CUSTOMER_ATTRIBUTES = (
    "n_pedidos",
    "teve_atraso",
    "nota_media",
    "valor_total",
    "recorrente",
    "situacao_cliente",
    "faixa_pedidos",
    "tipo_cliente",
)


def _dashboard_delay_band() -> Column:
    return labels.delay_band(F.coalesce("atraso_dias", F.lit(0)))


def _blank_if_null(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit(""))


# Order-level dashboard labels. Unlike the reports, the dashboard treats a null delay as 0.
ORDER_ATTRIBUTES: Mapping[str, Callable[[], Column]] = {
    "data_compra": lambda: F.to_date("purchase_ts"),
    "situacao_entrega": lambda: labels.delivery_status("flag_atraso"),
    "faixa_atraso": lambda: value_at_index(
        _dashboard_delay_band() - 1, labels.DASHBOARD_DELAY_BANDS
    ),
    "faixa_atraso_ord": _dashboard_delay_band,
    "perfil_seller": lambda: labels.seller_profile("qtd_sellers"),
    "dia_semana_nome": lambda: value_at_index(
        "dia_semana_compra", labels.SHORT_WEEKDAY_NAMES
    ),
    "rota": lambda: labels.route(
        _blank_if_null("uf_seller"), _blank_if_null("uf_cliente")
    ),
    "uf_cliente_nome": lambda: geography.state_name("uf_cliente"),
}


def calendar_attributes(
    months: Sequence[str] = labels.MONTH_NAMES,
    weekdays: Sequence[str] = labels.WEEKDAY_NAMES,
) -> Attributes:
    """Return the date dimension attributes. Week numbers follow ISO 8601; Sunday is weekday 0."""
    return {
        "ano": F.year,
        "trimestre": F.quarter,
        "mes": F.month,
        "nome_mes": lambda day: value_at_index(F.month(day) - 1, months),
        "semana_ano": F.weekofyear,
        "dia_semana": times.weekday_number,
        "nome_dia_semana": lambda day: value_at_index(
            times.weekday_number(day), weekdays
        ),
        "dia": F.dayofmonth,
        "fim_de_semana": lambda day: times.weekday_number(day).isin(0, 6),
        **PERIOD_ATTRIBUTES,
    }


def geography_attributes(
    states: Mapping[str, geography.State] = geography.STATES,
) -> Attributes:
    """Return the geography dimension attributes, derived from the state code."""
    return {
        "nome_estado": partial(geography.state_name, states=states),
        "regiao": partial(geography.state_region, states=states),
        "lat": partial(geography.state_field, field="lat", states=states),
        "lng": partial(geography.state_field, field="lng", states=states),
    }


def add_key_attributes(df: DataFrame, key: str, attributes: Attributes) -> DataFrame:
    """Add attributes derived from the ``key`` column."""
    return df.withColumns(
        {name: derive(F.col(key)) for name, derive in attributes.items()}
    )


def enrich_fact(
    fact: DataFrame, names: Collection[str] = tuple(ORDER_ATTRIBUTES)
) -> DataFrame:
    """Add the dashboard labels listed in ``names`` (all by default) to each order."""
    return fact.withColumns({name: ORDER_ATTRIBUTES[name]() for name in names})


def enrich_calendar(calendar: DataFrame) -> DataFrame:
    """Add month and quarter labels and their sort keys."""
    return add_key_attributes(calendar, "data", PERIOD_ATTRIBUTES)


def enrich_customers(customers: DataFrame) -> DataFrame:
    """Add labels for a customer's delivery experience, order frequency and type."""
    has_late_order = F.col("teve_atraso") == 1
    is_repeat = F.col("recorrente") == 1
    return customers.withColumns(
        {
            "situacao_cliente": F.when(has_late_order, "Teve atraso").otherwise(
                "Sempre no prazo"
            ),
            "faixa_pedidos": labels.order_frequency("n_pedidos"),
            "tipo_cliente": F.when(is_repeat, "Recorrente").otherwise("Único"),
        }
    )


def dim_date(
    fact: DataFrame,
    months: Sequence[str] = labels.MONTH_NAMES,
    weekdays: Sequence[str] = labels.WEEKDAY_NAMES,
) -> DataFrame:
    """Build the date dimension from first to last purchase, including days without orders."""
    purchase_date = F.to_date("purchase_ts")
    date_range = fact.agg(
        F.min(purchase_date).alias("first"), F.max(purchase_date).alias("last")
    )
    date_spine = date_range.select(F.explode(F.sequence("first", "last")).alias("data"))
    return add_key_attributes(date_spine, "data", calendar_attributes(months, weekdays))


def dim_geography(
    fact: DataFrame, states: Mapping[str, geography.State] = geography.STATES
) -> DataFrame:
    """Build the dimension of destination and origin states, with name, region and coordinates."""
    state_codes = fact.select(F.explode(F.array("uf_cliente", "uf_seller")).alias("uf"))
    return _build_dimension(state_codes, "uf", geography_attributes(states))


def dim_category(
    fact: DataFrame, rules: Mapping[str, Sequence[str]] = labels.SEGMENT_KEYWORDS
) -> DataFrame:
    """Build the category dimension, mapping each primary category to its business segment."""
    return _build_dimension(
        fact, "categoria_principal", {"segmento": partial(labels.segment, rules=rules)}
    )


def dim_payment(
    fact: DataFrame, names: Mapping[str, str] = labels.PAYMENT_LABELS
) -> DataFrame:
    """Build the payment dimension, mapping each primary payment type to its display name."""
    label_fn = partial(labels.payment_label, labels=names)
    return _build_dimension(fact, "tipo_pagamento", {"descricao": label_fn})


def dim_customer(fact: DataFrame) -> DataFrame:
    """Build the customer dimension: order count, late flag, mean score, spend and repeat status.

    The mean score and spend are omitted if the fact table lacks scores or payments, respectively.
    """
    agg_exprs = [
        F.count("*").alias("n_pedidos"),
        F.max("flag_atraso").alias("teve_atraso"),
    ]
    if "review_score" in fact.columns:
        avg_score = exact_ratio(F.sum("review_score"), F.count("review_score"))
        agg_exprs.append(avg_score.cast(TWO_PLACES).alias("nota_media"))
    if "valor_pago" in fact.columns:
        agg_exprs.append(F.sum("valor_pago").cast(TWO_PLACES).alias("valor_total"))
    customer_orders = fact.filter(F.col("customer_unique_id").isNotNull())
    customers = customer_orders.groupBy("customer_unique_id").agg(*agg_exprs)
    return enrich_customers(
        customers.withColumn("recorrente", labels.flag(F.col("n_pedidos") > 1))
    )


def segment_counts(categories: DataFrame) -> DataFrame:
    """Count the categories per segment in the category dimension, sorted by count descending."""
    counts = categories.groupBy("segmento").agg(F.count("*").alias("categories"))
    return counts.orderBy(F.desc("categories"), "segmento")


def repeat_customer_summary(customers: DataFrame) -> DataFrame:
    """Summarise the customer dimension in one row: total, repeat count and repeat percentage."""
    total_count = F.count("*")
    repeat_count = F.count_if(F.col("recorrente") == 1)
    return customers.agg(
        total_count.alias("all"),
        repeat_count.alias("repeat"),
        percent(repeat_count, total_count, 1).alias("repeat_pct"),
    )


def _build_dimension(df: DataFrame, key: str, attributes: Attributes) -> DataFrame:
    return add_key_attributes(
        df.select(key).distinct().filter(F.col(key).isNotNull()), key, attributes
    )
