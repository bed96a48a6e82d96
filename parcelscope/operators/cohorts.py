"""Retention analysis of monthly customer cohorts, split by first delivery status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.labels import delivery_status
from parcelscope.functions.numbers import TWO_PLACES
from parcelscope.functions.times import month_label, period_start
from parcelscope.sources.scratch import materialize

COHORT_COLUMNS = (
    "order_id",
    "customer_unique_id",
    "purchase_ts",
    "flag_atraso",
    "valor_pago",
)
_COHORT_KEYS = ["cohort", "first_delivery"]


def retention_cohorts(fact: DataFrame) -> DataFrame:
    """Compute each cohort's size, retention, repurchases, orders and revenue by month since start.

    Customers are assigned to a cohort by the month and delivery status of their earliest order,
    with ties broken by lowest order id. They count as repeat customers from their second order on.
    """
    activity = materialize(_aggregate_monthly_activity(fact))
    activity_month = F.add_months("cohort", "months_since")
    cohort_age = F.months_between(
        activity.agg(F.max(activity_month)).scalar(), F.col("cohort")
    ).cast("int")
    month_spine = activity.filter(F.col("months_since") == 0).select(
        *_COHORT_KEYS,
        F.col("active").alias("customers"),
        F.sequence(F.lit(0), cohort_age).alias("months")
    )
    month_spine = month_spine.withColumn("months_since", F.explode("months"))

    cohort_window = Window.partitionBy(*_COHORT_KEYS).orderBy("months_since")
    active_count = F.coalesce("active", F.lit(0))
    repeat_count = F.sum("returned").over(cohort_window)
    return month_spine.join(activity, [*_COHORT_KEYS, "months_since"], "left").select(
        month_label("cohort").alias("cohort"),
        "first_delivery",
        "months_since",
        "customers",
        active_count.alias("active_customers"),
        repeat_count.alias("repeat_customers"),
        (active_count / F.col("customers")).alias("retention_rate"),
        (repeat_count / F.col("customers")).alias("repurchase_rate"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        "revenue",
    )


def _aggregate_monthly_activity(fact: DataFrame) -> DataFrame:
    """Aggregate cohort activity, grouping by customer and month first to bound the window size."""
    monthly_df = fact.groupBy(
        "customer_unique_id", period_start("purchase_ts", "month").alias("month")
    )
    monthly_df = monthly_df.agg(
        F.count("*").alias("n"),
        F.sum("valor_pago").alias("paid"),
        F.min_by("flag_atraso", F.struct("purchase_ts", "order_id")).alias(
            "began_late"
        ),
    )
    customer_window = Window.partitionBy("customer_unique_id").orderBy("month")
    cumulative_orders = F.sum("n").over(customer_window)
    cohort_df = monthly_df.withColumns(
        {
            "cohort": F.first("month").over(customer_window),
            "first_delivery": delivery_status(
                F.first("began_late").over(customer_window)
            ),
            "returns": (cumulative_orders >= 2) & (cumulative_orders - F.col("n") < 2),
        }
    )
    months_since = F.months_between("month", "cohort").cast("int").alias("months_since")
    return cohort_df.groupBy(*_COHORT_KEYS, months_since).agg(
        F.count("*").alias("active"),
        F.count_if("returns").alias("returned"),
        F.sum("n").alias("orders"),
        F.sum("paid").cast(TWO_PLACES).alias("revenue"),
    )
