"""Monthly satisfaction metrics for late and on-time deliveries, from order and review streams.

A review can arrive before its order or any time after, and a newer review supersedes it. A
stream-stream join cannot retract earlier results, so both streams are upserted into a per-order
ledger, and the metrics are updated by the delta between each order's old and new entry.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from parcelscope.functions.labels import bad_review_flag, delivery_status
from parcelscope.functions.times import period_start
from parcelscope.operators.changes import KEY, apply_deltas, to_signed_rows
from parcelscope.operators.fact import filter_delivered_orders, late_flag
from parcelscope.operators.joins import lookup_join
from parcelscope.operators.staging import (
    parse_review_timestamps,
    latest_review_sort_key,
    stage_orders,
)
from parcelscope.plans.upserts import upsert
from parcelscope.sources.raw import RawFolder
from parcelscope.sources.scratch import materialize
from parcelscope.sources.store import TableStore
from parcelscope.streaming.lookups import lookup_customer_states
from parcelscope.streaming.sink import start_foreach_batch

LEDGER_TABLE = "satisfaction_ledger"
TABLE = "satisfaction_by_delivery"

_GROUP_KEYS = ("mes", "situacao")
_REVIEW_COLUMNS = ("review_id", "review_score", "review_ts")
_LEDGER_SCHEMA = (
    "order_id string, mes date, situacao string,"
    " review_id string, review_score bigint, review_ts timestamp_ntz"
)
_TABLE_SCHEMA = (
    "mes date, situacao string, orders bigint, score_total bigint, bad_reviews bigint,"
    " avg_score double, bad_review_rate double"
)


def track_satisfaction(
    store: TableStore,
    orders_df: DataFrame,
    reviews_df: DataFrame,
    raw: RawFolder,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Match streams of raw orders and raw reviews, and update the satisfaction metrics.

    An order is included only if its customer exists in ``raw`` when the order arrives.
    """
    deliveries_df = filter_delivered_orders(stage_orders(orders_df)).select(
        KEY,
        "customer_id",
        period_start("purchase_ts", "month").alias("mes"),
        delivery_status(late_flag()).alias("situacao"),
    )
    events_df = deliveries_df.unionByName(
        parse_review_timestamps(reviews_df), allowMissingColumns=True
    )
    store.create(LEDGER_TABLE, StructType.fromDDL(_LEDGER_SCHEMA), bucket_by=KEY)
    store.create(TABLE, StructType.fromDDL(_TABLE_SCHEMA))
    return start_foreach_batch(
        store,
        TABLE,
        events_df,
        lambda df, _: _apply_events(store, df, raw),
        trigger_interval,
    )


def satisfaction_by_delivery(store: TableStore) -> DataFrame:
    """Return the satisfaction metrics as of the latest batch."""
    return store[TABLE].drop("score_total", "bad_reviews")


def _apply_events(store: TableStore, events_df: DataFrame, raw: RawFolder) -> None:
    events_df = materialize(events_df)
    is_review = F.col("review_id").isNotNull()
    deliveries_df = events_df.filter(~is_review)
    customers_df = lookup_customer_states(store, raw, deliveries_df)
    matched_df = lookup_join(
        deliveries_df, customers_df, "customer_id", KEY, "left_semi"
    )
    updates_df = matched_df.unionByName(events_df.filter(is_review)).drop("customer_id")

    latest_review = F.min(latest_review_sort_key())
    merged_entry = F.struct(
        KEY,
        *(F.max(name).alias(name) for name in _GROUP_KEYS),
        *(latest_review[name].alias(name) for name in _REVIEW_COLUMNS),
    )
    changes = upsert(store, LEDGER_TABLE, updates_df, merged_entry)
    if changes is None:
        return

    measures = {
        "orders": F.lit(1),
        "score_total": F.col("review_score"),
        "bad_reviews": bad_review_flag("review_score"),
    }
    scored_df = to_signed_rows(changes).dropna(subset=["mes", "review_score"])
    metrics_df = apply_deltas(
        store[TABLE], scored_df, _GROUP_KEYS, measures
    ).withColumns(
        {
            "avg_score": F.col("score_total") / F.col("orders"),
            "bad_review_rate": F.col("bad_reviews") / F.col("orders"),
        }
    )
    store.write(TABLE, metrics_df)
    store.publish()
