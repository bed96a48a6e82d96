"""Lead time breakdown by stage: approval, seller handling and carrier transit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import all_of, alias_columns
from parcelscope.functions.labels import delivery_status
from parcelscope.functions.times import SECONDS_PER_DAY, month_label, seconds_between
from parcelscope.operators.frames import explode_rows
from parcelscope.operators.ranks import quantile, value_counts, with_ranks

STAGES = ("approval", "handling", "transit")

# Each stage is the interval between two consecutive timestamps.
MILESTONES = ("purchase_ts", "approved_ts", "carrier_ts", "delivered_ts")


def stage_breakdown(orders: DataFrame) -> DataFrame:
    """Compute each stage's mean and exact median days and lead time share, by month and status.

    Durations only cover timed orders: those with all four milestones in chronological order.
    """
    durations = dict(zip(STAGES, map(seconds_between, MILESTONES, MILESTONES[1:])))
    is_timed = all_of(duration >= 0 for duration in durations.values())
    by = {
        "ano_mes": month_label("purchase_ts"),
        "situacao_entrega": delivery_status("flag_atraso"),
    }
    variables = {name: F.when(is_timed, value) for name, value in durations.items()}
    # Add a constant as a fourth variable so that untimed orders are counted in the same pass.
    variables["any"] = F.lit(0)
    counts = value_counts(
        orders.select(*alias_columns(by | variables)), list(variables), list(by)
    )
    stage_stats = with_ranks(counts, list(by)).groupBy(*by, "variable")
    stage_stats = stage_stats.agg(
        F.sum("n").alias("orders"),
        F.sum(F.col("n") * F.col("value").cast("decimal(16,0)"))
        .cast("double")
        .alias("seconds"),
        quantile(0.5).cast("double").alias("median"),
    )

    def get_stat(stage: str, stat: str) -> Column:
        return F.max(F.when(F.col("variable") == stage, F.col(stat)))

    return stage_stats.groupBy(*by).agg(
        explode_rows(
            {
                "stage": F.lit(stage),
                "orders": get_stat("any", "orders"),
                "timed_orders": F.coalesce(get_stat(stage, "orders"), F.lit(0)),
                "avg_days": get_stat(stage, "seconds")
                / get_stat(stage, "orders")
                / SECONDS_PER_DAY,
                "median_days": get_stat(stage, "median") / SECONDS_PER_DAY,
                "share": F.try_divide(get_stat(stage, "seconds"), F.sum("seconds")),
            }
            for stage in STAGES
        )
    )
