"""Business definitions: outcome flags, bands, segments and their Portuguese display labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelscope.functions.columns import (
    ColumnLike,
    any_of,
    as_column,
    first_match,
    translate,
)

UNKNOWN_CATEGORY = "unknown"
MAX_BAD_SCORE = 3

# Calendar names; weeks start on Sunday.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
WEEKDAY_NAMES = ("Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado")
SHORT_WEEKDAY_NAMES = ("Dom", "Seg", "Ter", "Qua", "Qui", "Sex", "Sáb")

# Inclusive upper bounds, in days, of the first six delay bands, followed by the dashboard
# and report labels for all seven.
DELAY_BAND_BOUNDS = (-15, -7, -1, 0, 7, 15)
DASHBOARD_DELAY_BANDS = (
    "Muito adiantado (>15d)",
    "Adiantado (8-15d)",
    "Levemente adiantado (2-7d)",
    "No prazo (0-1d)",
    "Atrasado até 7 dias",
    "Atrasado 8-15 dias",
    "Muito atrasado (>15d)",
)
REPORT_DELAY_BANDS = (
    "1. Muito adiantado (> 15d antes)",
    "2. Adiantado (8-15d antes)",
    "3. Levemente adiantado (2-7d antes)",
    "4. No prazo (0-1d antes)",
    "5. Atrasado até 7 dias",
    "6. Atrasado 8-15 dias",
    "7. Muito atrasado (> 15 dias)",
)

# Business segments in priority order, with the category keywords that each one matches.
SEGMENT_KEYWORDS = {
    "Casa & Móveis": (
        "furniture",
        "bed_bath",
        "home",
        "house",
        "kitchen",
        "garden",
        "office_furn",
        "moveis",
        "decor",
        "construction_tools_garden",
    ),
    "Eletrônicos & Tech": (
        "electronics",
        "computer",
        "telephony",
        "tablet",
        "pc",
        "audio",
        "tv",
        "console",
        "games",
        "informatica",
        "tech",
    ),
    "Moda & Beleza": (
        "fashion",
        "health_beauty",
        "perfum",
        "watches",
        "luggage",
        "shoes",
        "bags",
    ),
    "Lazer & Cultura": (
        "sports",
        "leisure",
        "toys",
        "books",
        "cds",
        "music",
        "art",
        "cine",
        "party",
    ),
    "Alimentos & Bebidas": ("food", "drink"),
    "Bebês & Infantil": ("baby", "diaper"),
    "Ferramentas & Construção": ("construction", "tools", "industry", "industria"),
}
OTHER_SEGMENT = "Outros"

# Display names of the payment types.
PAYMENT_LABELS = {
    "credit_card": "Cartão de crédito",
    "boleto": "Boleto",
    "voucher": "Voucher",
    "debit_card": "Cartão de débito",
    "not_defined": "Não definido",
}


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def bad_review_flag(score: ColumnLike) -> Column:
    """Return 1 if the score is at most ``MAX_BAD_SCORE``, else 0; null for a null score."""
    return (as_column(score) <= MAX_BAD_SCORE).cast("int")


def category_or_unknown(category: ColumnLike) -> Column:
    """Replace a null category with ``UNKNOWN_CATEGORY``."""
    return F.coalesce(category, F.lit(UNKNOWN_CATEGORY))


def delivery_status(late_flag: ColumnLike) -> Column:
    """Map the late flag to a late or on-time display label."""
    return F.when(as_column(late_flag) == 1, "Atrasado").otherwise("No prazo")


def delay_band(delay: ColumnLike, bounds: Sequence[int] = DELAY_BAND_BOUNDS) -> Column:
    """Bucket a delay into a 1-based band by inclusive upper bound; the last band is open-ended."""
    delay = as_column(delay)
    cases = ((delay <= bound, band) for band, bound in enumerate(bounds, start=1))
    return first_match(cases, len(bounds) + 1)


def seller_profile(n_sellers: ColumnLike) -> Column:
    """Label a seller count as 1, 2 or 3+. Orders with no known seller also fall into 3+."""
    n_sellers = as_column(n_sellers)
    return (
        F.when(n_sellers == 1, "1 seller")
        .when(n_sellers == 2, "2 sellers")
        .otherwise("3+ sellers")
    )


def order_frequency(n_orders: ColumnLike) -> Column:
    """Label an order count as 1, 2 or 3+."""
    n_orders = as_column(n_orders)
    return (
        F.when(n_orders == 1, "1 pedido")
        .when(n_orders == 2, "2 pedidos")
        .otherwise("3+ pedidos")
    )


def route(origin: ColumnLike, destination: ColumnLike) -> Column:
    """Format a route label such as ``SP → RJ``; null if either endpoint is null."""
    return F.concat(origin, F.lit(" → "), destination)


def segment(
    category: ColumnLike, rules: Mapping[str, Sequence[str]] = SEGMENT_KEYWORDS
) -> Column:
    """Return the first segment with a keyword in the lowercased category; null for null input."""
    category_lower = F.lower(category)
    cases = (
        (any_of(category_lower.contains(keyword) for keyword in keywords), label)
        for label, keywords in rules.items()
    )
    return F.when(category_lower.isNotNull(), first_match(cases, OTHER_SEGMENT))


def payment_label(
    payment_type: ColumnLike, labels: Mapping[str, str] = PAYMENT_LABELS
) -> Column:
    """Return the payment type's display name, falling back to the raw value if it is unknown."""
    return F.coalesce(translate(payment_type, labels), payment_type)
