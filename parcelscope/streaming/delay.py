"""Streaming aggregation of monthly order volume, late rate and lead time by destination state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from parcelscope.functions.times import period_start
from parcelscope.operators.changes import KEY, apply_deltas
from parcelscope.operators.fact import delivery_outcomes
from parcelscope.operators.joins import lookup_join
from parcelscope.operators.staging import stage_orders
from parcelscope.sources.raw import RawFolder
from parcelscope.sources.scratch import materialize
from parcelscope.sources.store import TableStore
from parcelscope.streaming.lookups import lookup_customer_states
from parcelscope.streaming.sink import start_foreach_batch

TABLE = "monthly_delay"

_TABLE_SCHEMA = (
    "mes date, uf_cliente string, orders bigint, late_orders bigint, lead_time decimal(28,2),"
    " late_rate double, avg_lead_time double, batch bigint"
)


def track_monthly_delay(
    store: TableStore,
    orders_df: DataFrame,
    raw: RawFolder,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Aggregate a stream of raw orders by month and customer state, looked up in ``raw``.

    Each order must appear only once. The totals store the last batch ID, so replays are skipped.
    """
    month = period_start("purchase_ts", "month").alias("mes")
    delivered_df = delivery_outcomes(stage_orders(orders_df))
    stream_df = delivered_df.select(
        KEY, "customer_id", month, "flag_atraso", "lead_time_dias"
    )
    store.create(TABLE, StructType.fromDDL(_TABLE_SCHEMA))

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df).withColumn("sign", F.lit(1))
        if not store[TABLE].filter(F.col("batch") >= batch_id).isEmpty():
            return
        states_df = lookup_customer_states(store, raw, batch_df)
        enriched_df = lookup_join(batch_df, states_df, "customer_id", KEY, "inner")
        measures = {
            "orders": F.lit(1),
            "late_orders": F.col("flag_atraso"),
            "lead_time": F.col("lead_time_dias"),
        }
        metrics_df = apply_deltas(
            store[TABLE], enriched_df, ["mes", "uf_cliente"], measures
        ).withColumns(
            {
                "late_rate": F.col("late_orders") / F.col("orders"),
                "avg_lead_time": F.col("lead_time").cast("double") / F.col("orders"),
                "batch": F.lit(batch_id).cast("long"),
            }
        )
        store.write(TABLE, metrics_df)
        store.publish()

    return start_foreach_batch(store, TABLE, stream_df, apply_batch, trigger_interval)


def read_monthly_delay(store: TableStore) -> DataFrame:
    """Return the monthly delay metrics as of the latest batch."""
    return store[TABLE].drop("lead_time", "batch")
