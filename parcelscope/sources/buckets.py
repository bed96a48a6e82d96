"""Bucketed Parquet storage for key lookups that do not shuffle the table.

Spark reads bucketing metadata only from its catalog, so the folders are registered as partitions
of an external table. The catalog entry holds only metadata and is recreated if missing.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_buckets(df: DataFrame, folder: str, key: str, num_buckets: int) -> None:
    """Write a new folder with at most one file per bucket, sorted by the key."""
    table = f"default.parcelscope_{uuid.uuid4().hex}"
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(table, format="parquet", path=folder)
    df.sparkSession.sql(f"DROP TABLE {table}")


def read_buckets(
    spark: SparkSession,
    base_path: str,
    load_ids: Sequence[str],
    schema: str,
    key: str,
    num_buckets: int,
) -> DataFrame:
    """Read the partitions ``<base_path>/load=<load_id>``, including the ``load`` column."""
    ddl = (
        f"({schema}, load string) USING parquet PARTITIONED BY (load)"
        f" CLUSTERED BY (`{key}`) INTO {num_buckets} BUCKETS LOCATION '{base_path}'"
    )
    table = f"default.parcelscope_{uuid.uuid5(uuid.NAMESPACE_URL, ddl).hex}"
    partitions = " ".join(f"PARTITION (load = '{load_id}')" for load_id in load_ids)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {ddl}")
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")
    return spark.table(table).filter(F.col("load").isin(list(load_ids)))


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, num_buckets: int
) -> DataFrame:
    """Return the rows of a bucketed table whose key occurs in ``keys_df``.

    With fewer distinct keys than buckets, an IN filter prunes the other buckets and most row
    groups. Otherwise, a semi join shuffles only the keys, repartitioned to match the buckets.
    """
    keys_df = keys_df.select(key).distinct()
    key_rows = keys_df.take(num_buckets)
    if len(key_rows) < num_buckets:
        return df.filter(F.col(key).isin([value for (value,) in key_rows]))
    return df.join(
        keys_df.repartition(num_buckets, key).hint("shuffle_hash"), key, "left_semi"
    )
