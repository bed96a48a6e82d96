"""Exploratory analysis of the raw exports, across all years and before any cleaning.

The definitions are deliberately coarser than the fact table's: only the exact status ``delivered``
counts, an order is late if delayed by at least one full day, and its highest review score is used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import alias_columns
from parcelscope.functions.labels import bad_review_flag, flag
from parcelscope.functions.numbers import exact_ratio, round_half_even
from parcelscope.functions.times import (
    month_label,
    parse_timestamp,
    whole_days_between,
    year_label,
)
from parcelscope.operators import profiling
from parcelscope.operators.distributions import box_summary, describe, histogram
from parcelscope.operators.frames import union_all
from parcelscope.operators.ranks import value_counts
from parcelscope.sources.raw import Tables


def whole_day_delay(orders: DataFrame) -> DataFrame:
    """Return the delay, floored to whole days, and a late flag for deliveries with both dates."""
    delay = whole_days_between(
        parse_timestamp("order_estimated_delivery_date"),
        parse_timestamp("order_delivered_customer_date"),
    )
    delivered = orders.filter(F.col("order_status") == "delivered")
    delays = delivered.select("order_id", delay.alias("atraso_dias")).dropna(
        subset=["atraso_dias"]
    )
    return delays.withColumn("flag_atraso", flag(F.col("atraso_dias") > 0))


def best_review_per_order(reviews: DataFrame) -> DataFrame:
    """Return the highest review score for each order."""
    return reviews.groupBy("order_id").agg(F.max("review_score").alias("review_score"))


def delivery_completeness(orders: DataFrame) -> DataFrame:
    """Count all orders, delivered orders and delivered orders without a delivery timestamp."""
    is_delivered = F.col("order_status") == "delivered"
    is_date_missing = parse_timestamp("order_delivered_customer_date").isNull()
    return orders.agg(
        F.count("*").alias("orders"),
        F.count_if(is_delivered).alias("delivered"),
        F.count_if(is_delivered & is_date_missing).alias("delivered_without_date"),
    )


def volume_by_period(orders: DataFrame) -> DataFrame:
    """Count orders of any status by purchase year and month, with their share of the total."""
    day = F.to_date(parse_timestamp("order_purchase_timestamp")).alias("day")
    daily_counts = (
        orders.groupBy(day).agg(F.count(day).alias("n")).filter(F.col("n") > 0)
    )
    periods = F.create_map(
        F.lit("year"), year_label("day"), F.lit("month"), month_label("day")
    )
    volumes = (
        daily_counts.select(F.explode(periods).alias("grain", "period"), "n")
        .groupBy("grain", "period")
        .agg(F.sum("n").alias("orders"))
    )
    return volumes.withColumn(
        "share", F.col("orders") / daily_counts.agg(F.sum("n")).scalar()
    )


def late_delay_summary(orders: DataFrame) -> DataFrame:
    """Return one row of delay statistics for late orders, in days rounded to one decimal place."""
    late_orders = whole_day_delay(orders).filter(F.col("flag_atraso") == 1)
    stat_names = ("mean", "std", "min", "q1", "median", "q3", "max")
    return describe(value_counts(late_orders, ["atraso_dias"])).agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("n"),
        *(round_half_even(F.max(name), 1).alias(f"{name}_days") for name in stat_names),
    )


def delay_histogram(
    orders: DataFrame, bins: int = 60, low: int = -30, high: int = 60
) -> DataFrame:
    """Return an equal-width histogram of whole-day delays, clipped to ``[low, high]``."""
    clipped = F.least(F.greatest("atraso_dias", F.lit(low)), F.lit(high)).alias("delay")
    counts = value_counts(whole_day_delay(orders).select(clipped), ["delay"])
    return (
        histogram(counts, {"delay": bins})
        .drop("variable")
        .withColumnRenamed("n", "orders")
    )


def _scored_deliveries(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    scores = best_review_per_order(reviews.filter(F.col("review_score").isNotNull()))
    return whole_day_delay(orders).join(scores, "order_id")


def delay_vs_review(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare late and on-time orders by mean score, bad-review rate and box-plot statistics."""
    counts = value_counts(
        _scored_deliveries(orders, reviews), ["review_score"], ["flag_atraso"]
    )
    weight, order_count = F.col("n"), F.sum("n")
    score_sum = F.sum(weight * F.col("value"))
    bad_review_count = F.sum(weight * bad_review_flag("value"))
    means = counts.groupBy("flag_atraso").agg(
        order_count.alias("n"),
        round_half_even(exact_ratio(score_sum, order_count), 2).alias("mean_score"),
        round_half_even(exact_ratio(bad_review_count * 100, order_count), 1).alias(
            "bad_review_pct"
        ),
    )
    return means.join(
        box_summary(counts, ["flag_atraso"]).drop("variable", "n"), "flag_atraso"
    )


def score_mix_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the review score distribution for late and for on-time orders."""
    scored_orders = _scored_deliveries(orders, reviews)
    distribution = profiling.distribution_by_group(
        scored_orders, "review_score", ["flag_atraso"]
    )
    return distribution.withColumnRenamed("n_rows", "orders")


def data_quality_findings(raw: Tables) -> DataFrame:
    """Return the data quality metrics that inform the cleaning rules, one ``finding`` per row."""
    orders = raw["raw_orders"]
    reviews = raw["raw_order_reviews"]

    def unpivot_metrics(metrics: DataFrame, **source_columns: str) -> DataFrame:
        source_columns = source_columns or {name: name for name in metrics.columns}
        values = {
            finding: F.col(column).cast("double")
            for finding, column in source_columns.items()
        }
        return metrics.unpivot([], alias_columns(values), "finding", "value")

    return union_all(
        [
            unpivot_metrics(delivery_completeness(orders)),
            unpivot_metrics(
                profiling.class_balance(
                    whole_day_delay(orders), F.col("flag_atraso") == 1
                ),
                dated_deliveries="n_rows",
                late="n_positive",
                on_time="n_negative",
                late_pct="positive_pct",
            ),
            unpivot_metrics(
                profiling.join_expansion(orders, raw["raw_customers"], "customer_id"),
                orders_with_customers="rows_after",
            ),
            unpivot_metrics(
                profiling.key_cardinality(reviews, "order_id"),
                review_rows="n_rows",
                reviewed_orders="n_keys",
                surplus_reviews="n_surplus",
            ),
            unpivot_metrics(
                profiling.class_balance(reviews, bad_review_flag("review_score") == 1),
                bad_reviews="n_positive",
                bad_review_pct="positive_pct",
            ),
            unpivot_metrics(
                profiling.key_cardinality(
                    raw["raw_geolocation"], "geolocation_zip_code_prefix"
                ),
                geo_rows="n_rows",
                geo_prefixes="n_keys",
                surplus_geo_rows="n_surplus",
            ),
        ]
    )
