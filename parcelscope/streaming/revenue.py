"""Quarterly revenue and revenue at risk, updated as orders are delivered, redated or cancelled.

A ledger stores each order's latest revision and its contribution to the totals. A newer revision
retracts the old contribution and adds its own. The ledger and metrics are published atomically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from parcelscope.functions.labels import flag
from parcelscope.functions.times import quarter_label
from parcelscope.operators.changes import (
    KEY,
    apply_deltas,
    get_latest_revisions,
    to_signed_rows,
)
from parcelscope.operators.fact import is_delivered, late_flag
from parcelscope.operators.joins import lookup_join
from parcelscope.operators.staging import stage_orders
from parcelscope.plans.upserts import upsert
from parcelscope.sources.raw import RawFolder
from parcelscope.sources.scratch import materialize
from parcelscope.sources.store import TableStore
from parcelscope.streaming.lookups import lookup_amounts_paid, lookup_customer_states
from parcelscope.streaming.sink import start_foreach_batch

LEDGER_TABLE = "revenue_ledger"
TABLE = "revenue_at_risk"

_TABLE_SCHEMA = (
    "ano_trimestre string, orders bigint, late_orders bigint, revenue decimal(18,2),"
    " revenue_at_risk decimal(18,2), paid_orders bigint, paid_late_orders bigint"
)


def track_revenue_at_risk(
    store: TableStore,
    updates_df: DataFrame,
    raw: RawFolder,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply a stream of order revisions on top of the orders, customers and payments in ``raw``.

    The first run backfills the ledger from the raw orders; later runs resume from the ledger.
    """
    if LEDGER_TABLE not in store:
        orders_df = raw["raw_orders"].withColumn("revision", F.lit(0).cast("long"))
        with store.all_or_nothing():
            store.write(
                LEDGER_TABLE,
                _build_ledger_entries(store, raw, orders_df),
                bucket_by=KEY,
            )
            store.create(TABLE, StructType.fromDDL(_TABLE_SCHEMA))
            _apply_ledger_deltas(
                store, store[LEDGER_TABLE].withColumn("sign", F.lit(1))
            )

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        entries_df = _build_ledger_entries(
            store, raw, materialize(get_latest_revisions(batch_df))
        )
        latest_entry = F.max_by(F.struct(*entries_df.columns), "revision")
        changes = upsert(store, LEDGER_TABLE, materialize(entries_df), latest_entry)
        if changes is not None:
            _apply_ledger_deltas(store, to_signed_rows(changes))

    return start_foreach_batch(store, TABLE, updates_df, apply_batch, trigger_interval)


def revenue_at_risk(store: TableStore) -> DataFrame:
    """Return the quarterly revenue metrics as of the latest batch."""
    return store[TABLE].drop("paid_orders", "paid_late_orders")


def _build_ledger_entries(
    store: TableStore, raw: RawFolder, orders_df: DataFrame
) -> DataFrame:
    """Build one ledger entry per order row. Orders excluded from the totals get a null quarter."""
    customers_df = lookup_customer_states(store, raw, orders_df)
    customer_flags_df = customers_df.select(
        "customer_id", F.lit(True).alias("has_customer")
    )
    staged_df = lookup_join(
        stage_orders(orders_df, "revision"), customer_flags_df, "customer_id", KEY
    )
    quarter = F.when(
        is_delivered() & F.col("has_customer"), quarter_label("purchase_ts")
    )
    return staged_df.join(
        lookup_amounts_paid(store, raw, orders_df), KEY, "left"
    ).select(
        KEY,
        "revision",
        quarter.alias("ano_trimestre"),
        late_flag().alias("flag_atraso"),
        "valor_pago",
    )


def _apply_ledger_deltas(store: TableStore, signed_entries_df: DataFrame) -> None:
    """Apply signed ledger entries to the quarterly totals and publish the result."""
    is_late = F.col("flag_atraso") == 1
    amount_paid = F.col("valor_pago")
    measures = {
        "orders": F.lit(1),
        "late_orders": flag(is_late),
        "revenue": amount_paid,
        "revenue_at_risk": F.when(is_late, amount_paid),
        "paid_orders": flag(amount_paid.isNotNull()),
        "paid_late_orders": flag(is_late & amount_paid.isNotNull()),
    }
    eligible_df = signed_entries_df.dropna(subset=["ano_trimestre"])
    # Once its last payment is retracted, an amount reverts to null (unknown) rather than zero.
    metrics_df = apply_deltas(
        store[TABLE], eligible_df, ["ano_trimestre"], measures
    ).withColumns(
        {
            "revenue": F.when(F.col("paid_orders") > 0, F.col("revenue")),
            "revenue_at_risk": F.when(
                F.col("paid_late_orders") > 0, F.col("revenue_at_risk")
            ),
        }
    )
    store.write(TABLE, metrics_df)
    store.publish()
