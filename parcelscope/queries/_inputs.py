"""Load query inputs from a warehouse if available, otherwise derive them from raw tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from parcelscope.operators.fact import FACT_COLUMNS, fact_orders
from parcelscope.operators.metrics import Breakdown
from parcelscope.operators.star import FACT, Star
from parcelscope.sources import files
from parcelscope.sources.raw import RawFolder, Tables
from parcelscope.sources.scratch import materialize
from parcelscope.sources.warehouse import Layer, Warehouse


def get_published_layer(spark: SparkSession, data_dir: str, name: str) -> Layer | None:
    """Return the named warehouse layer at ``data_dir``, or ``None`` if it is not published."""
    is_published = files.glob_paths(
        spark, f"{data_dir}/{name}/_releases/*.json", last=1
    )
    return Warehouse.at(spark, data_dir).layer(name) if is_published else None


def load_raw_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Load the warehouse's raw layer, falling back to the Parquet tables in ``data_dir``."""
    return get_published_layer(spark, data_dir, "raw") or RawFolder(spark, data_dir)


def load_fact(
    spark: SparkSession, data_dir: str, *columns: str, reused: bool = False
) -> DataFrame:
    """Load the given fact columns, materializing them if they are derived and ``reused`` is set."""
    analytics = get_published_layer(spark, data_dir, "analytics")
    if analytics and set(columns) <= set(FACT_COLUMNS):
        return analytics[FACT].select(*columns)
    fact = fact_orders(load_raw_tables(spark, data_dir), columns)
    return materialize(fact) if reused else fact


def load_reusable_fact(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the fact table for a query that reads it multiple times."""
    return load_fact(spark, data_dir, *columns, reused=True)


def load_star(
    spark: SparkSession, data_dir: str, breakdowns: Iterable[Breakdown]
) -> Star:
    """Load the stored star schema, or derive one with only the columns the breakdowns require."""
    if analytics := get_published_layer(spark, data_dir, "analytics"):
        return Star.stored(analytics)
    specs = list(breakdowns)
    required_cols = set().union(*(spec.fact_columns for spec in specs)) or {"order_id"}
    columns = [name for name in FACT_COLUMNS if name in required_cols]
    return Star(
        load_fact(spark, data_dir, *columns, reused=any(s.rereads_fact for s in specs))
    )
