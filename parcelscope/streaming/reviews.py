"""Streaming upsert of the latest review per order, handling late and duplicate reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelscope.functions.labels import bad_review_flag
from parcelscope.operators.changes import KEY
from parcelscope.operators.staging import (
    parse_review_timestamps,
    latest_review_sort_key,
)
from parcelscope.plans.upserts import upsert
from parcelscope.sources.scratch import materialize
from parcelscope.sources.store import TableStore
from parcelscope.streaming.sink import start_foreach_batch

TABLE = "latest_review"


def track_latest_review(
    store: TableStore, reviews_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of raw reviews. An older review never replaces a newer one."""
    is_bad = bad_review_flag("review_score").alias("flag_review_ruim")
    stream_df = parse_review_timestamps(reviews_df).select("*", is_bad)
    latest_review = F.min_by(F.struct(*stream_df.columns), latest_review_sort_key())
    store.create(TABLE, stream_df.schema, bucket_by=KEY)

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if upsert(store, TABLE, materialize(batch_df), latest_review) is not None:
            store.publish()

    return start_foreach_batch(store, TABLE, stream_df, apply_batch, trigger_interval)


def read_latest_reviews(store: TableStore) -> DataFrame:
    """Return one row per reviewed order, as of the latest batch."""
    return store[TABLE]
