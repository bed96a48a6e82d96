"""Change data capture for tables with one row per order.

A *change set* has one row per changed order: its ``order_id`` and its ``old`` and ``new`` rows as
structs. ``old`` is null for an insert and ``new`` is null for a delete. Input that was already
processed produces an empty change set, which makes replays idempotent.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.frames import explode_rows
from parcelscope.sources.schemas import ORDER_COLUMNS

KEY = "order_id"


def merge_changes(
    existing_df: DataFrame, incoming_df: DataFrame, merge_expr: Column
) -> DataFrame:
    """Return the change set from upserting incoming rows into the stored rows for their orders.

    ``merge_expr`` aggregates an order's existing and incoming rows into the new row, as a struct.
    Its result must not depend on row order or on duplicates.
    """
    old_row = F.max(F.when(F.col("_stored"), F.struct(*existing_df.columns)))
    return _filter_changed_rows(
        existing_df.withColumn("_stored", F.lit(True))
        .unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(KEY)
        .agg(old_row.alias("old"), merge_expr.alias("new"))
    )


def compute_change_set(
    before: DataFrame, after: DataFrame, key: str = KEY
) -> DataFrame:
    """Return the change set between the ``before`` and ``after`` snapshots."""
    row = F.struct(*before.columns)
    old_df = before.select(key, row.alias("old"))
    new_df = after.select(key, row.alias("new"))
    return _filter_changed_rows(old_df.join(new_df, key, "full"))


def to_signed_rows(changes: DataFrame) -> DataFrame:
    """Explode a change set into old rows with ``sign`` -1 and new rows with ``sign`` 1."""
    signed_rows = explode_rows(
        {"row": F.col(name), "sign": F.lit(sign)}
        for name, sign in {"old": -1, "new": 1}.items()
    )
    return (
        changes.select(signed_rows)
        .filter(F.col("row").isNotNull())
        .select("row.*", "sign")
    )


def apply_deltas(
    totals: DataFrame,
    signed_df: DataFrame,
    by: Sequence[str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Incrementally update group totals with each signed row's contribution to ``sums``.

    The first sum must be a row count: groups where it reaches 0 are dropped.
    """
    dtypes = dict(totals.dtypes)
    deltas = signed_df.select(
        *by, *((F.col("sign") * value).alias(c) for c, value in sums.items())
    )
    return (
        totals.select(*by, *sums)
        .unionByName(deltas)
        .groupBy(*by)
        .agg(*(F.sum(name).cast(dtypes[name]).alias(name) for name in sums))
        .filter(F.col(next(iter(sums))) > 0)
    )


def get_latest_revisions(updates: DataFrame) -> DataFrame:
    """Deduplicate updates, keeping the entire row with the highest ``revision`` per order."""
    row = F.struct(*(name for name in ORDER_COLUMNS if name != KEY), "revision")
    return (
        updates.groupBy(KEY)
        .agg(F.max_by(row, "revision").alias("row"))
        .select(KEY, "row.*")
    )


def get_current_orders(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each order's latest revision, or its original row if it has no updates."""
    latest_df = get_latest_revisions(updates).select(*ORDER_COLUMNS)
    return (
        orders.select(*ORDER_COLUMNS)
        .join(latest_df, KEY, "left_anti")
        .unionByName(latest_df)
    )


def _filter_changed_rows(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("old").eqNullSafe(F.col("new")))
