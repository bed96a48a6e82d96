"""Decompose lead time into seller and destination effects.

A seller's raw mean lead time is confounded by the destinations it ships to. Fitting both effects
jointly separates slow origins from slow destinations::

    minimise  sum((lead time - mean - seller - destination)^2) + penalty * sum(effect^2)

Orders are first aggregated into *lanes*, one row per seller and destination. Given the destination
effects, each seller's effect has a closed form. Substituting it leaves a linear system over the
destinations, solved by preconditioned conjugate gradients. Both sets of effects stay in
DataFrames throughout; each iteration collects only four scalars to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.operators.frames import union_with_label
from parcelscope.operators.joins import (
    is_broadcastable,
    lookup_join,
    get_shuffle_partitions,
)
from parcelscope.sources.files import input_bytes
from parcelscope.sources.scratch import IterationCheckpointer, materialize

MAX_STEPS = 500
MIN_BYTES_PER_TASK = 1024 * 1024


@dataclass(frozen=True)
class _LaneStats:
    """Per-lane order count ``n`` and ``surplus``, the summed deviation from the mean in days."""

    rows: DataFrame
    penalty: float
    grouped_by_seller: bool = False

    def with_destination(self, destinations: DataFrame, column: str) -> DataFrame:
        """Join ``column`` from ``destinations`` onto the lanes."""
        lookup = destinations.select("destination", column)
        return lookup_join(self.rows, lookup, "destination", spread_by="seller")

    def absorbed(self, lanes: DataFrame, days: Column) -> DataFrame:
        """Return the part of ``days`` explained by the optimal seller effects, per destination."""
        if self.grouped_by_seller:
            seller_window = Window.partitionBy("seller")
            effect = F.sum(days).over(seller_window) / (
                F.sum("n").over(seller_window) + self.penalty
            )
            explained = lanes.withColumn("seller_effect", effect)
        else:
            effect = F.sum(days) / (F.sum("n") + self.penalty)
            sellers = lanes.groupBy("seller").agg(effect.alias("seller_effect"))
            explained = lookup_join(
                self.rows, sellers, "seller", spread_by="destination"
            )
        total = F.sum(F.col("n") * F.col("seller_effect"))
        return explained.groupBy("destination").agg(total.alias("absorbed"))


def fit_origin_destination_effects(
    orders: DataFrame, penalty: float = 10.0, tolerance: float = 1e-7
) -> DataFrame:
    """Return the mean lead time plus the fitted effect for each principal seller and postal prefix.

    The ridge ``penalty`` shrinks members with few orders towards the mean, equivalent to adding
    that many average orders. Every effect is within ``tolerance`` days of the optimum.
    """
    lane_keys = {"seller_principal_id": "seller", "customer_zip_prefix": "destination"}
    totals = materialize(
        orders.withColumnsRenamed(lane_keys)
        .dropna(subset=[*lane_keys.values(), "lead_time_dias"])
        .groupBy(*lane_keys.values())
        .agg(
            F.count("*").alias("n"),
            F.sum("lead_time_dias").cast("double").alias("days"),
        )
    )
    mean = totals.agg(F.try_divide(F.sum("days"), F.sum("n"))).first()[0] or 0.0
    surplus = F.col("days") - F.col("n") * mean
    lanes = _LaneStats(totals.withColumn("surplus", surplus).drop("days"), penalty)

    destinations = _fit_destination_effects(lanes, tolerance)
    residual_days = F.sum(F.col("surplus") - F.col("n") * F.col("effect"))
    sellers = (
        lanes.with_destination(destinations, "effect")
        .groupBy("seller")
        .agg(
            F.sum("n").alias("orders"),
            (residual_days / (F.sum("n") + penalty)).alias("effect"),
        )
    )
    adjusted = (F.col("effect") + mean).alias("adjusted_lead_time")
    results_by_role = {
        role: members.select(
            F.col(role).cast("string").alias("member"), "orders", adjusted
        )
        for role, members in {"seller": sellers, "destination": destinations}.items()
    }
    return union_with_label(results_by_role, "role")


def _fit_destination_effects(lanes: _LaneStats, tolerance: float) -> DataFrame:
    """Return each destination's ``orders`` count and fitted ``effect``."""
    destinations = materialize(
        lanes.rows.groupBy("destination").agg(
            F.sum("n").alias("orders"), F.sum("surplus").alias("surplus")
        )
    )
    if not is_broadcastable(destinations):
        return _conjugate_gradients(lanes, destinations, tolerance)

    # A seller has at most one lane per destination, so with few destinations every seller fits in
    # one task. Partition by seller once to avoid reshuffling the lanes on each iteration.
    num_partitions = min(
        get_shuffle_partitions(lanes.rows),
        1 + input_bytes(lanes.rows) // MIN_BYTES_PER_TASK,
    )
    partitioned = (
        lanes.rows.repartition(num_partitions, "seller")
        .sortWithinPartitions("seller")
        .cache()
    )
    try:
        return _conjugate_gradients(
            _LaneStats(partitioned, lanes.penalty, True), destinations, tolerance
        )
    finally:
        partitioned.unpersist()


def _conjugate_gradients(
    lanes: _LaneStats, destinations: DataFrame, tolerance: float
) -> DataFrame:
    preconditioner = F.col("orders") + lanes.penalty
    residual = F.col("residual")
    direction = F.col("direction")
    response = F.col("response")
    checkpointer = IterationCheckpointer()
    state = checkpointer.materialize(
        destinations.join(lanes.absorbed(lanes.rows, F.col("surplus")), "destination")
        .select(
            "destination",
            "orders",
            (F.col("surplus") - F.col("absorbed")).alias("residual"),
        )
        .withColumns({"effect": F.lit(0.0), "direction": residual / preconditioner})
    )
    for _ in range(MAX_STEPS):
        lanes_with_direction = lanes.with_destination(state, "direction")
        state = checkpointer.materialize(
            state.join(
                lanes.absorbed(lanes_with_direction, F.col("n") * direction),
                "destination",
            )
            .withColumn("response", preconditioner * direction - F.col("absorbed"))
            .drop("absorbed")
        )
        # These sums also give the next residual's norm, which saves one pass per iteration.
        max_residual, residual_norm_sq, curvature, response_norm_sq = state.agg(
            F.max(F.abs(residual)),
            F.sum(residual * residual / preconditioner),
            F.sum(direction * response),
            F.sum(response * response / preconditioner),
        ).first()
        # The system is diagonally dominant by at least the penalty, which bounds the error.
        if max_residual is None or max_residual / lanes.penalty <= tolerance:
            return state
        step_size = residual_norm_sq / curvature
        beta = max(step_size * response_norm_sq / curvature - 1, 0.0)
        next_residual = residual - step_size * response
        state = state.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": next_residual,
                "direction": next_residual / preconditioner + beta * direction,
            }
        )
    raise ArithmeticError(f"The effects did not converge in {MAX_STEPS} steps")
