"""Column-pruned, bucketed lookup tables for enriching order streams.

Each batch ingests only the files added since the previous batch, then looks up its own keys.
The raw table is therefore read once and never reshuffled.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.numbers import TWO_PLACES
from parcelscope.operators.changes import KEY
from parcelscope.operators.rollups import rollup_payments
from parcelscope.operators.staging import stage_customers
from parcelscope.sources.raw import RawFolder
from parcelscope.sources.store import TableStore

CUSTOMER_STATES = "customer_states"
ORDER_PAYMENTS = "order_payments"


def lookup_customer_states(
    store: TableStore, raw: RawFolder, orders_df: DataFrame
) -> DataFrame:
    """Return ``customer_id, uf_cliente`` for the known customers in ``orders_df``."""

    def select_states(customers_df: DataFrame) -> DataFrame:
        return stage_customers(customers_df).select("customer_id", "uf_cliente")

    _sync_lookup_table(
        store, CUSTOMER_STATES, "customer_id", raw["raw_customers"], select_states
    )
    return store.lookup(CUSTOMER_STATES, orders_df)


def lookup_amounts_paid(
    store: TableStore, raw: RawFolder, orders_df: DataFrame
) -> DataFrame:
    """Return ``order_id, valor_pago`` for the orders in ``orders_df`` that have payments."""

    def sum_payments(payments_df: DataFrame) -> DataFrame:
        return rollup_payments(payments_df).select(KEY, "valor_pago")

    _sync_lookup_table(
        store, ORDER_PAYMENTS, KEY, raw["raw_order_payments"], sum_payments
    )
    total = F.sum("valor_pago").cast(TWO_PLACES).alias("valor_pago")
    return store.lookup(ORDER_PAYMENTS, orders_df).groupBy(KEY).agg(total)


def _sync_lookup_table(
    store: TableStore,
    name: str,
    key: str,
    source_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Ingest new source files, or do a full refresh if a previously ingested file is missing."""
    spark = store.spark
    files_table = f"{name}_files"
    source_files = set(source_df.inputFiles())
    ingested_files = (
        set(store[files_table].first().paths.split()) if files_table in store else None
    )
    if ingested_files == source_files:
        return
    if ingested_files is None or ingested_files - source_files:
        store.write(name, transform(source_df), bucket_by=key)
    else:
        new_files = map(unquote, sorted(source_files - ingested_files))
        store.append(
            name, transform(spark.read.schema(source_df.schema).parquet(*new_files))
        )
        store.compact_if_due(name)
    paths = F.lit(" ".join(sorted(source_files))).alias("paths")
    store.write(files_table, spark.range(1, numPartitions=1).select(paths))
