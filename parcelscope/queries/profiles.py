"""Data profiling queries that describe the raw tables and their data quality issues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators import exploration, profiling, sketches
from parcelscope.operators.frames import union_with_label, union_all
from parcelscope.queries._inputs import load_raw_tables
from parcelscope.sources.schemas import RAW_SCHEMAS

ORDER_DETAIL_TABLES = ("raw_order_items", "raw_order_payments", "raw_order_reviews")

KEY_COLUMNS = {
    "raw_orders": ["order_id", "customer_id"],
    "raw_order_items": ["order_id", "product_id", "seller_id"],
    "raw_order_payments": ["order_id"],
    "raw_order_reviews": ["review_id", "order_id"],
    "raw_customers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix"],
    "raw_geolocation": ["geolocation_zip_code_prefix"],
}

SKEW_PRONE_COLUMNS = {
    "raw_geolocation": ["geolocation_zip_code_prefix"],
    "raw_order_items": ["seller_id", "product_id"],
}

# Each entry is (table, column, referenced table, referenced column).
FOREIGN_KEYS = (
    ("raw_orders", "customer_id", "raw_customers", "customer_id"),
    ("raw_order_items", "order_id", "raw_orders", "order_id"),
    ("raw_order_items", "product_id", "raw_products", "product_id"),
    ("raw_order_items", "seller_id", "raw_sellers", "seller_id"),
    ("raw_order_payments", "order_id", "raw_orders", "order_id"),
    ("raw_order_reviews", "order_id", "raw_orders", "order_id"),
    (
        "raw_customers",
        "customer_zip_code_prefix",
        "raw_geolocation",
        "geolocation_zip_code_prefix",
    ),
    (
        "raw_sellers",
        "seller_zip_code_prefix",
        "raw_geolocation",
        "geolocation_zip_code_prefix",
    ),
    (
        "raw_products",
        "product_category_name",
        "raw_category_translation",
        "product_category_name",
    ),
)


def raw_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, per-column null counts and exact duplicate rows for all nine raw tables."""
    raw = load_raw_tables(spark, data_dir)
    return union_with_label(
        {name: profiling.audit_table(raw[name]) for name in RAW_SCHEMAS}, "table_name"
    )


def exploration_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery completeness, duplicate keys and the class balance of both outcomes."""
    return exploration.data_quality_findings(load_raw_tables(spark, data_dir))


def volume_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by year and month to show seasonality and the low-volume launch period."""
    return exploration.volume_by_period(load_raw_tables(spark, data_dir)["raw_orders"])


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each raw order status and review score."""
    raw = load_raw_tables(spark, data_dir)
    table_by_column = {
        "order_status": "raw_orders",
        "review_score": "raw_order_reviews",
    }
    value_str = F.col("value").cast("string")
    distributions = {
        column: profiling.value_distribution(raw[table], column).withColumn(
            "value", value_str
        )
        for column, table in table_by_column.items()
    }
    return union_with_label(distributions, "column_name")


def fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile join fan-out by counting item, payment and review rows per order."""
    raw = load_raw_tables(spark, data_dir)
    profile = profiling.fanout_profile(
        {n: raw[n] for n in ORDER_DETAIL_TABLES}, "order_id"
    )
    return profile.withColumnRenamed("n_keys", "n_orders")


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched rows and join fan-out for each foreign key in the raw tables."""
    raw = load_raw_tables(spark, data_dir)

    def audit_foreign_key(
        table: str, column: str, ref_table: str, ref_column: str
    ) -> DataFrame:
        ref_keys = raw[ref_table].select(F.col(ref_column).alias(column))
        labels = {"table_name": table, "column_name": column, "points_to": ref_table}
        label_cols = (F.lit(value).alias(name) for name, value in labels.items())
        return profiling.join_expansion(raw[table], ref_keys, column).select(
            *label_cols, "*"
        )

    return union_all(audit_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS)


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product categories missing from the translation table."""
    raw = load_raw_tables(spark, data_dir)
    return profiling.find_unmatched_keys(
        raw["raw_products"], raw["raw_category_translation"], "product_category_name"
    )


def whole_day_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered order's delay in whole days; late here means at least one full day."""
    return exploration.whole_day_delay(load_raw_tables(spark, data_dir)["raw_orders"])


def late_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delays of late orders: count, mean, spread and exact quartiles."""
    return exploration.late_delay_summary(
        load_raw_tables(spark, data_dir)["raw_orders"]
    )


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 60-bin histogram of whole-day delays, clipping outliers to keep it readable."""
    return exploration.delay_histogram(load_raw_tables(spark, data_dir)["raw_orders"])


def best_review_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum score per order, as a simple way to deduplicate reviews."""
    return exploration.best_review_per_order(
        load_raw_tables(spark, data_dir)["raw_order_reviews"]
    )


def delay_vs_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare late and on-time raw orders by mean score, bad-review rate and box-plot stats."""
    raw = load_raw_tables(spark, data_dir)
    return exploration.delay_vs_review(raw["raw_orders"], raw["raw_order_reviews"])


def score_mix_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review score distributions of late and on-time raw orders."""
    raw = load_raw_tables(spark, data_dir)
    return exploration.score_mix_by_delay(raw["raw_orders"], raw["raw_order_reviews"])


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate key cardinality in the large tables, as a cheap check of their grain."""
    raw = load_raw_tables(spark, data_dir)
    estimates = {
        n: sketches.approx_cardinality(raw[n], keys) for n, keys in KEY_COLUMNS.items()
    }
    return union_with_label(estimates, "table_name")


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys (postal prefixes, sellers and products) that could skew a join."""
    raw = load_raw_tables(spark, data_dir)
    return union_all(
        sketches.approx_heavy_keys(raw[name], keys)
        for name, keys in SKEW_PRONE_COLUMNS.items()
    )
