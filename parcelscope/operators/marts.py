"""Data marts: denormalized views of the fact table, one per subject area."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from parcelscope.operators.fact import FACT_COLUMNS

_ID_COLUMNS = ("order_id", "customer_unique_id")
_TIMESTAMP_COLUMNS = ("purchase_ts", "estimated_ts", "delivered_ts")
_REVIEW_COLUMNS = ("review_score", "flag_review_ruim")


@dataclass(frozen=True)
class Mart:
    """A view of the fact table, filtered by a SQL ``condition``.

    Columns in ``without`` are excluded, and a purchase date replaces the timestamp columns.
    """

    without: Collection[str]
    condition: str = "true"

    @property
    def fact_columns(self) -> list[str]:
        """The fact columns this mart reads, with IDs first and review columns last."""
        detail_columns = [
            name
            for name in FACT_COLUMNS
            if name not in (*_ID_COLUMNS, *_TIMESTAMP_COLUMNS, *_REVIEW_COLUMNS)
        ]
        return [
            n
            for n in (*_ID_COLUMNS, "purchase_ts", *detail_columns, *_REVIEW_COLUMNS)
            if n not in self.without
        ]

    def __call__(self, fact: DataFrame) -> DataFrame:
        return fact.filter(self.condition).selectExpr(*self._select_list())

    def statement(self, fact_table: str) -> str:
        """Return the SQL query that selects this mart from a persisted fact table."""
        return f"SELECT {', '.join(self._select_list())} FROM {fact_table} WHERE {self.condition}"

    def _select_list(self) -> list[str]:
        purchase_date = "to_date(purchase_ts) AS purchase_date"
        return [
            purchase_date if name == "purchase_ts" else name
            for name in self.fact_columns
        ]


mart_logistics = Mart(without=_REVIEW_COLUMNS)
mart_customer_satisfaction = Mart(
    ("ano_compra", "qtd_sellers"), "review_score IS NOT NULL"
)

MARTS = {
    "mart_logistics": mart_logistics,
    "mart_customer_satisfaction": mart_customer_satisfaction,
}
