"""Builder for synthetic marketplace test data."""

from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from parcelscope.operators.fact import fact_orders
from parcelscope.sources.raw import RawFolder
from parcelscope.sources.schemas import SCHEMAS
from parcelscope.sources.scratch import materialize


def make_order_timestamps(purchase_ts: str, late: float) -> dict[str, str]:
    """Return timestamps for an order due 20 days after purchase, delivered ``late`` days late."""
    purchase = datetime.fromisoformat(purchase_ts)
    estimate = purchase + timedelta(days=20)
    return {
        "order_purchase_timestamp": str(purchase),
        "order_estimated_delivery_date": str(estimate),
        "order_delivered_customer_date": str(
            estimate + timedelta(seconds=round(late * 86_400))
        ),
    }


class Marketplace:
    """Buffers raw table rows; each :meth:`save` appends the pending rows as new Parquet files."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark, self.folder = spark, folder
        self._pending: dict[str, list[dict]] = defaultdict(list)
        self._counter = 0
        self._saves = 0

    def add(self, table: str, *values, **fields) -> None:
        self._pending[table].append(dict(zip(SCHEMAS[table].names, values)) | fields)

    def order(
        self,
        key,
        purchase_ts="2018-03-01",
        late=-5.0,
        *,
        score=None,
        paid=None,
        **fields,
    ):
        """Add a delivered order and a customer row set by ``state``, ``person`` and ``prefix``."""
        unique_id = fields.pop("person", key)
        prefix = fields.pop("prefix", None)
        self.add(
            "raw_customers",
            f"c-{key}",
            unique_id,
            prefix,
            "city",
            fields.pop("state", "SP"),
        )
        row = (
            {"order_status": "delivered"}
            | make_order_timestamps(purchase_ts, late)
            | fields
        )
        self.add("raw_orders", key, f"c-{key}", **row)
        if score is not None:
            self.review(key, score)
        if paid is not None:
            self.payment(key, paid)

    def update(self, key, revision, purchase_ts="2018-03-01", late=-5.0, **fields):
        row = (
            {"order_status": "delivered"}
            | make_order_timestamps(purchase_ts, late)
            | fields
        )
        row |= {
            "revision": revision,
            "exported_at": datetime(2018, 9, 1) + timedelta(revision),
        }
        self.add("raw_order_updates", key, f"c-{key}", **row)

    def item(self, key, price, freight=1.0, product=None, seller=None, position=None):
        self.add(
            "raw_order_items",
            key,
            position or self._next(),
            product,
            seller,
            price,
            freight,
        )

    def payment(self, key, value, method="boleto", instalments=1, position=None):
        self.add(
            "raw_order_payments",
            key,
            position or self._next(),
            method,
            instalments,
            value,
        )

    def review(
        self, key, score, created="2018-04-01 00:00:00", review_id=None, answered=None
    ):
        review_id = review_id or f"r{self._next():04d}"
        self.add(
            "raw_order_reviews", review_id, key, score, None, None, created, answered
        )

    def seller(self, key, state="SP", prefix=None):
        self.add("raw_sellers", key, prefix, "city", state)

    def product(self, key, category=None, english_category=None, weight=None):
        self.add("raw_products", key, category, 1, weight)
        if english_category:
            self.add("raw_category_translation", category, english_category)

    def point(self, prefix, lat, lng, state="SP"):
        self.add("raw_geolocation", prefix, lat, lng, "city", state)

    def save(self) -> RawFolder:
        for name, schema in SCHEMAS.items():
            if name in self._pending or not self._saves:
                folder = self.folder / f"{name}.parquet"
                folder.mkdir(parents=True, exist_ok=True)
                table = pa.Table.from_pylist(
                    self._pending.pop(name, []), to_arrow_schema(schema)
                )
                pq.write_table(table, folder / "_unfinished")
                (folder / "_unfinished").rename(folder / f"part-{self._saves}.parquet")
        self._saves += 1
        return RawFolder(self.spark, self.folder)

    def fact(self) -> DataFrame:
        return materialize(fact_orders(self.save()))

    def _next(self) -> int:
        self._counter += 1
        return self._counter


def add_edge_case_rows(market: Marketplace) -> None:
    """Add nulls, duplicates, ties, orphan keys and malformed timestamps across the raw tables."""
    market.seller("s1", " sp ", 1)
    market.seller("s2", "ZZ", 2)
    market.seller("s3", None)
    market.product("p1", "cozinha", "kitchen_pans", 100.0)
    market.product("p2", "Cozinha ", weight=0.0)
    market.product("p3")
    market.add("raw_category_translation", "sinos", None)
    points = [(1, 0, 0), (1, 0, 0), (1, 3, None), (2, None, 5), (None, 1, 1), (3, 9, 9)]
    for prefix, lat, lng in points:
        market.point(prefix, lat, lng, "sp" if lat else "TO")

    review_dates = ["2018-09-01 00:00:00", "sem data", "2018-09-02 00:00:00"]
    states = ["SP", "rj ", None, "ZZ", "SP", "MG\t"]
    for index, late in enumerate(
        [-15, -7, -1, 0, 0.004, 0.3, 1, 7, 15, 15.01, 90, -19, -3, 2]
    ):
        key = f"o{index}"
        purchase_ts = f"{2017 + index % 2}-{index % 8 + 1:02d}-{index + 10} 10:30:00"
        unique_id = f"u{index % 9}"
        state = states[index % len(states)]
        market.order(
            key,
            purchase_ts,
            late,
            person=unique_id,
            state=state,
            prefix=index % 5 or None,
        )
        for line in range(index % 4):
            price = None if index == 7 else 10.05 * (line % 2 + 1)
            seller = None if index == 9 else f"s{(index + line) % 5}"
            market.item(key, price, 0.35 * index * 2, f"p{index % 5}", seller)
        for line in range(index % 3):
            method = [None, "credit_card", "Boleto", "voucher"][(index + line) % 4]
            market.payment(key, None if index == 4 else 33.33, method, line or None)
        for line in range((index + 1) % 3):
            created = review_dates[(index + line) % 3]
            market.review(
                key, (index + line) % 6 or None, created, answered=purchase_ts
            )

    for _ in range(3):
        market.item("o1", 5.0, 2.0, "p1", "s1", position=900)
        market.payment("o1", 1.1, position=900)
        market.review("o1", 2, review_id="copy")
        market.update("o2", 2, "2017-12-31 23:59:59", late=3)
    market.item("ghost", 1.0)
    market.payment("ghost", 1.0)
    market.review("ghost", 5, review_id="copy")
    market.order("shouted", order_status="DELIVERED", score=1, paid=0.0)
    market.order("spaced", order_status=" delivered")
    market.order("blank", order_status=None)
    market.order("launch", "2016-12-31 23:59:59", score=4)
    market.order(
        "unpromised", order_estimated_delivery_date="0000-00-00 00:00:00", score=3
    )
    market.order("undated", order_delivered_customer_date="2018-02-30 00:00:00")
    market.order("stranger", customer_id="nobody")
    market.order("backwards", late=-30, paid=7.0)
    market.update("o2", 1, order_status="canceled")
    market.update("o5", 1, order_status="canceled")
    market.update("spaced", 3)
    market.update("ghost", 1, customer_id="c-o1")
