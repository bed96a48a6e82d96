"""Twelve standing business reports on the fact, each one aggregation.

Means skip nulls and are rounded from their exact value, half away from zero. Rates are
percentages. Ties in a ranking are broken by the group's key, so every report is repeatable.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions import labels
from parcelscope.functions.columns import ColumnLike, value_at_index
from parcelscope.functions.numbers import rounded_mean
from parcelscope.functions.times import period_start
from parcelscope.operators.frames import union_with_label

# Each figure that a report can show: what it is the mean of, and its decimal places.
REPORT_METRICS = {
    "taxa_atraso_pct": ("100 * flag_atraso", 2),
    "taxa_review_ruim_pct": ("100 * flag_review_ruim", 2),
    "nota_media": ("review_score", 2),
    "lead_time_medio": ("lead_time_dias", 1),
    "lead_time_medio_dias": ("lead_time_dias", 1),
    "ticket_medio": ("valor_pago", 2),
    "frete_medio": ("frete_total", 2),
    "itens_medio": ("qtd_itens", 2),
    "peso_medio_g": ("peso_total_g", 0),
    "parcelas_media": ("max_parcelas", 1),
}


def _summarise(fact: DataFrame, by: list[ColumnLike], figures: list[str]) -> DataFrame:
    means = (
        rounded_mean(F.expr(REPORT_METRICS[n][0]), REPORT_METRICS[n][1]).alias(n)
        for n in figures
    )
    return fact.groupBy(*by).agg(F.count("*").alias("pedidos"), *means)


def _filter_not_null(fact: DataFrame, column: str) -> DataFrame:
    return fact.filter(F.col(column).isNotNull())


def delay_by_customer_state(fact: DataFrame) -> DataFrame:
    """Late rate and lead time per destination state, worst first."""
    states = _summarise(
        fact, ["uf_cliente"], ["taxa_atraso_pct", "lead_time_medio_dias"]
    )
    return states.orderBy(F.desc("taxa_atraso_pct"), F.asc_nulls_last("uf_cliente"))


def satisfaction_by_delivery(fact: DataFrame) -> DataFrame:
    """Score and bad-review rate of scored orders, the late ones first."""
    status = labels.delivery_status("flag_atraso").alias("situacao")
    figures = ["nota_media", "taxa_review_ruim_pct"]
    return _summarise(
        _filter_not_null(fact, "review_score"), [status], figures
    ).orderBy("situacao")


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Ticket, freight, lead time and late rate by month of purchase."""
    month = period_start("purchase_ts", "month").alias("mes")
    figures = ["ticket_medio", "frete_medio", "lead_time_medio_dias", "taxa_atraso_pct"]
    return _summarise(fact, [month], figures).orderBy("mes")


def worst_categories(fact: DataFrame, more_than: int = 200, top: int = 15) -> DataFrame:
    """The categories with the highest late rate, among those with ``more_than`` orders."""
    figures = ["taxa_atraso_pct", "lead_time_medio", "frete_medio", "nota_media"]
    return (
        _summarise(fact, ["categoria_principal"], figures)
        .filter(F.col("pedidos") > more_than)
        .orderBy(F.desc("taxa_atraso_pct"), F.asc_nulls_last("categoria_principal"))
        .limit(top)
    )


def delay_by_seller_state(fact: DataFrame, more_than: int = 100) -> DataFrame:
    """Late rate, lead time and freight of origin states with ``more_than`` orders, worst first."""
    figures = ["taxa_atraso_pct", "lead_time_medio_dias", "frete_medio"]
    return (
        _summarise(_filter_not_null(fact, "uf_seller"), ["uf_seller"], figures)
        .filter(F.col("pedidos") > more_than)
        .orderBy(F.desc("taxa_atraso_pct"), "uf_seller")
    )


def late_order_profile(fact: DataFrame) -> DataFrame:
    """What a typical on-time order looks like, and a typical late one."""
    status = labels.delivery_status("flag_atraso").alias("grupo")
    basket = [
        "ticket_medio",
        "frete_medio",
        "itens_medio",
        "peso_medio_g",
        "parcelas_media",
    ]
    return _summarise(fact, [status], [*basket, "lead_time_medio"]).orderBy(
        F.desc("grupo")
    )


def delay_by_weekday(fact: DataFrame) -> DataFrame:
    """Late rate by weekday of purchase, Sunday first."""
    names = [
        f"{number}-{name}" for number, name in enumerate(labels.SHORT_WEEKDAY_NAMES)
    ]
    weekday = value_at_index("dia_semana_compra", names).alias("dia_semana")
    return _summarise(fact, [weekday], ["taxa_atraso_pct"]).orderBy("dia_semana")


def payment_type_profile(fact: DataFrame) -> DataFrame:
    """Ticket, instalments and both outcome rates per payment type, the most used first."""
    figures = [
        "ticket_medio",
        "parcelas_media",
        "taxa_atraso_pct",
        "taxa_review_ruim_pct",
    ]
    types = _summarise(
        _filter_not_null(fact, "tipo_pagamento"), ["tipo_pagamento"], figures
    )
    return types.orderBy(F.desc("pedidos"), "tipo_pagamento")


def delay_band_impact(fact: DataFrame) -> DataFrame:
    """Score and bad-review rate from very early to very late; no estimate is the last band."""
    band = value_at_index(
        labels.delay_band("atraso_dias") - 1, labels.REPORT_DELAY_BANDS
    )
    figures = ["nota_media", "taxa_review_ruim_pct"]
    bands = _summarise(
        _filter_not_null(fact, "review_score"), [band.alias("faixa_atraso")], figures
    )
    return bands.orderBy("faixa_atraso")


def top_routes(fact: DataFrame, more_than: int = 300, top: int = 10) -> DataFrame:
    """The busiest routes from a known origin state, among those with ``more_than`` orders."""
    ends = ["uf_seller", "uf_cliente"]
    figures = ["taxa_atraso_pct", "lead_time_medio", "frete_medio"]
    return (
        _summarise(_filter_not_null(fact, "uf_seller"), ends, figures)
        .filter(F.col("pedidos") > more_than)
        .select(*ends, labels.route(*ends).alias("rota"), "pedidos", *figures)
        .orderBy(F.desc("pedidos"), "uf_seller", F.asc_nulls_last("uf_cliente"))
        .limit(top)
    )


def quarterly_trend(fact: DataFrame) -> DataFrame:
    """Late rate, score, lead time and ticket by quarter of purchase."""
    quarter = period_start("purchase_ts", "quarter").alias("trimestre")
    figures = ["taxa_atraso_pct", "nota_media", "lead_time_medio", "ticket_medio"]
    return _summarise(fact, [quarter], figures).orderBy("trimestre")


def multi_seller_impact(fact: DataFrame) -> DataFrame:
    """Late rate, lead time and score by the number of sellers in an order."""
    profile = labels.seller_profile("qtd_sellers").alias("perfil_seller")
    figures = ["taxa_atraso_pct", "lead_time_medio", "nota_media"]
    return _summarise(fact, [profile], figures).orderBy("perfil_seller")


REPORTS = (
    delay_by_customer_state,
    satisfaction_by_delivery,
    monthly_trend,
    worst_categories,
    delay_by_seller_state,
    late_order_profile,
    delay_by_weekday,
    payment_type_profile,
    delay_band_impact,
    top_routes,
    quarterly_trend,
    multi_seller_impact,
)


def build_all_reports(fact: DataFrame) -> DataFrame:
    """Every figure of every report as ``report, position, label, measure, value``."""

    def uniform(report: DataFrame) -> DataFrame:
        key, *measures = report.columns[report.columns.index("pedidos") - 1 :]
        figures = F.map_from_arrays(
            F.lit(measures), F.array(*measures).cast("array<double>")
        )
        return report.select(
            # These ids rise along a sorted frame, and so carry the report's own order.
            F.monotonically_increasing_id().alias("place"),
            F.col(key).cast("string").alias("label"),
            figures.alias("figures"),
        )

    rows = union_with_label(
        {report.__name__: uniform(report(fact)) for report in REPORTS}, "report"
    )
    position = F.row_number().over(Window.partitionBy("report").orderBy("place"))
    figures = F.explode("figures").alias("measure", "value")
    return rows.withColumn("position", position).select(
        "report", "position", "label", figures
    )
