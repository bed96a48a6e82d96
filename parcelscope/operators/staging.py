"""Staging layer: cast, normalise and deduplicate raw tables to one row per key."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.labels import category_or_unknown
from parcelscope.functions.times import epoch_seconds, parse_timestamp
from parcelscope.operators.joins import lookup_join
from parcelscope.sources.raw import Tables

PRODUCT_MEASUREMENTS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# Raw order timestamp column -> staged column name.
ORDER_TIMESTAMP_COLUMNS = {
    "order_purchase_timestamp": "purchase_ts",
    "order_approved_at": "approved_ts",
    "order_delivered_carrier_date": "carrier_ts",
    "order_delivered_customer_date": "delivered_ts",
    "order_estimated_delivery_date": "estimated_ts",
}


def stage_orders(orders: DataFrame, *keep: str) -> DataFrame:
    """Lowercase the order status and parse timestamps, passing through the ``keep`` columns."""
    timestamps = (
        parse_timestamp(raw_col).alias(staged_col)
        for raw_col, staged_col in ORDER_TIMESTAMP_COLUMNS.items()
    )
    status = F.lower("order_status").alias("order_status")
    return orders.select("order_id", "customer_id", status, *timestamps, *keep)


def parse_review_timestamps(reviews: DataFrame) -> DataFrame:
    """Return every review with its score and parsed creation timestamp."""
    review_ts = parse_timestamp("review_creation_date").alias("review_ts")
    return reviews.select("order_id", "review_id", "review_score", review_ts)


def latest_review_sort_key() -> Column:
    """Return a struct that sorts the latest review first, or null if there is no review.

    Requires a parsed ``review_ts``. A null timestamp is treated as the latest, and ties are
    broken by the lowest review ID, so the result does not depend on row order.
    """
    negated_epoch = -epoch_seconds("review_ts")
    sort_key = F.struct(
        negated_epoch.alias("age"), "review_id", "review_score", "review_ts"
    )
    return F.when(F.col("review_id").isNotNull(), sort_key)


def stage_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review for each order."""
    latest_df = (
        parse_review_timestamps(reviews)
        .groupBy("order_id")
        .agg(F.min(latest_review_sort_key()).alias("latest"))
    )
    return latest_df.select("order_id", "latest.review_score", "latest.review_ts")


def stage_geolocation(points: DataFrame) -> DataFrame:
    """Return the centroid and alphabetically last state for each postal code prefix.

    Duplicates and outliers are included. Points are pre-aggregated by state because ``max`` on a
    string column forces a sort-based aggregation in Spark.
    """
    coordinate_cols = {"lat": "geolocation_lat", "lng": "geolocation_lng"}
    zip_prefix = F.col("geolocation_zip_code_prefix").alias("zip_prefix")
    per_state_df = points.groupBy(zip_prefix, "geolocation_state").agg(
        *(
            F.sum(column).alias(f"{axis}_total")
            for axis, column in coordinate_cols.items()
        ),
        *(
            F.count(column).alias(f"{axis}_points")
            for axis, column in coordinate_cols.items()
        ),
    )
    return per_state_df.groupBy("zip_prefix").agg(
        *(
            F.try_divide(F.sum(f"{axis}_total"), F.sum(f"{axis}_points")).alias(axis)
            for axis in coordinate_cols
        ),
        F.max("geolocation_state").alias("uf"),
    )


def _normalise_address(prefix: str, suffix: str) -> list[Column]:
    return [
        F.col(f"{prefix}_zip_code_prefix").cast("string").alias("zip_prefix"),
        F.lower(F.trim(f"{prefix}_city")).alias(f"cidade_{suffix}"),
        F.upper(F.trim(f"{prefix}_state")).alias(f"uf_{suffix}"),
    ]


def stage_customers(customers: DataFrame) -> DataFrame:
    """Normalise customer addresses, keeping both the per-order and unique customer IDs."""
    return customers.select(
        "customer_id", "customer_unique_id", *_normalise_address("customer", "cliente")
    )


def stage_sellers(sellers: DataFrame) -> DataFrame:
    """Normalise seller addresses."""
    return sellers.select("seller_id", *_normalise_address("seller", "seller"))


def stage_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Return products with English and Portuguese categories, using a placeholder when missing."""
    translated_df = lookup_join(
        products, translation, "product_category_name", "product_id"
    )
    return translated_df.select(
        "product_id",
        category_or_unknown("product_category_name_english").alias("categoria_en"),
        category_or_unknown("product_category_name").alias("categoria_pt"),
        *PRODUCT_MEASUREMENTS,
    )


# Staged table name -> (staging function, raw source tables).
STAGED_TABLES = {
    "orders": (stage_orders, ["raw_orders"]),
    "order_reviews": (stage_reviews, ["raw_order_reviews"]),
    "geolocation": (stage_geolocation, ["raw_geolocation"]),
    "customers": (stage_customers, ["raw_customers"]),
    "sellers": (stage_sellers, ["raw_sellers"]),
    "products": (stage_products, ["raw_products", "raw_category_translation"]),
}


@dataclass(frozen=True)
class Staging:
    """Staged tables by name, built on demand from raw tables unless precomputed in ``ready``."""

    raw: Tables
    ready: Mapping[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.ready:
            return self.ready[name]
        stage_fn, source_tables = STAGED_TABLES[name]
        return stage_fn(*(self.raw[table] for table in source_tables))
