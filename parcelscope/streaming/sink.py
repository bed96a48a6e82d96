"""A ``foreachBatch`` sink that writes a stream to a table store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from parcelscope.sources.scratch import scratch_scope
from parcelscope.sources.store import TableStore


def start_foreach_batch(
    store: TableStore,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch`` per micro-batch, checkpointed under the store root.

    With a ``trigger_interval`` such as ``"10 minutes"``, the query keeps running; otherwise it
    stops after processing the available data. Spark can replay the last batch on restart, so
    ``apply_batch`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.all_or_nothing(), scratch_scope():
            apply_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
