"""Apply change sets and upserts to stored tables with one row per key.

Only changed rows are written, as a patch. Nothing is published here: the caller publishes once,
so a table and its derived tables are updated atomically.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.changes import KEY, merge_changes
from parcelscope.sources.scratch import materialize
from parcelscope.sources.store import DELETED_COLUMN, TableStore


def apply_changes(
    store: TableStore, table: str, changes: DataFrame, key: str = KEY
) -> DataFrame | None:
    """Apply inserts, updates and deletes. Return the change set, or ``None`` if it is empty."""
    changes = materialize(changes)
    if changes.isEmpty():
        return None
    value_cols = (
        f"new.{column}" for column in changes.select("new.*").columns if column != key
    )
    store.patch(
        table,
        key,
        changes.select(key, *value_cols, F.col("new").isNull().alias(DELETED_COLUMN)),
    )
    store.compact_if_due(table)
    return changes


def upsert(
    store: TableStore, table: str, incoming: DataFrame, merge_expr: Column
) -> DataFrame | None:
    """Upsert incoming rows into a table bucketed by order ID.

    ``merge_expr`` is passed to :func:`merge_changes`. See :func:`apply_changes` for the result.
    """
    changes = merge_changes(store.lookup(table, incoming), incoming, merge_expr)
    return apply_changes(store, table, changes)
