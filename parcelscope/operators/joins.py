"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import ColumnLike, all_of
from parcelscope.sources.files import input_bytes, get_conf_bytes

# Samples hundreds of rows per shuffle partition, enough to detect a key that would fill one.
SAMPLE_BYTES_PER_PARTITION = 32 * 1024

# Salts are hashed to partitions, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 8
_SALT_COLUMN = "_salt"


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total input size is known and within the session's broadcast threshold."""
    threshold = get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    size_bytes = input_bytes(df)
    return size_bytes is not None and size_bytes <= threshold


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, key: str) -> list[Any]:
    """Find keys, including null, that would each fill over half of an average shuffle partition.

    Frequencies are estimated from a sample. Sampling error affects balance, never correctness.
    """
    num_partitions = get_shuffle_partitions(df)
    size_bytes = input_bytes(df)
    fraction = (
        SAMPLE_BYTES_PER_PARTITION * num_partitions / size_bytes if size_bytes else 0.01
    )
    sample = df.select(key).sample(min(fraction, 1.0), seed=0)
    counts = sample.rollup(key).agg(
        F.count("*").alias("n"), F.grouping(key).alias("is_total")
    )
    repeated = counts.filter(F.col("n") > 1)
    top_counts = (
        repeated.orderBy(F.desc("is_total"), F.desc("n"))
        .limit(2 * num_partitions + 1)
        .collect()
    )
    return [
        row[key]
        for row in top_counts[1:]
        if row.n * 2 * num_partitions > top_counts[0].n
    ]


def input_split_salt(key: str) -> Column:
    """Return a salt expression for data that may contain exact duplicate rows.

    Duplicates differ only by their input split, which is stable across task retries.
    """
    return F.xxhash64(key, F.spark_partition_id())


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: Sequence[Any],
    spread_by: ColumnLike,
    how: str = "left",
) -> DataFrame:
    """Join on ``key``, salting ``hot_keys`` by ``spread_by`` to spread them across all partitions.

    Only lookup rows for hot keys are replicated, once per salt; all other keys join as usual.
    """
    if not hot_keys:
        return df.join(lookup, key, how)
    num_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df)
    is_hot = F.col(key).isNull() | F.col(key).isin(
        [value for value in hot_keys if value is not None]
    )
    salt = F.when(is_hot, F.pmod(F.xxhash64(spread_by), F.lit(num_salts))).otherwise(0)
    salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    salted = df.withColumn(_SALT_COLUMN, salt.cast("int"))
    replicated_lookup = lookup.withColumn(_SALT_COLUMN, F.explode(salts))
    return salted.join(replicated_lookup, [key, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: ColumnLike,
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, handling skewed join keys.

    A lookup known to be small is broadcast. A larger one is shuffled with hot keys salted.
    AQE skew handling alone is not enough, as it skips joins against an aggregate.

    ``spread_by`` must vary among rows with the same key. ``keys_like`` is sampled instead of
    ``df`` if given; it should have a similar key distribution and be cheaper to read.
    ``how`` is ``left``, ``inner`` or ``left_semi``.
    """
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), key, how)
    if is_broadcastable(df):
        return df.join(lookup, key, how)
    sample_source = df if keys_like is None else keys_like
    # Unmatched rows from an earlier outer join have null keys that sampling keys_like would miss.
    hot_keys = [
        *find_hot_keys(sample_source, key),
        *([None] if how == "left" and keys_like is not None else []),
    ]
    return salted_join(df, lookup, key, hot_keys, spread_by, how)


def semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df``, which has one row per key, to the keys present in ``keys_df``.

    When there are few keys, Spark broadcasts them and filters the large table without a shuffle.
    """
    return df.join(keys_df.select(key).distinct(), key, "left_semi")


def semi_join_details(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Apply a skew-aware :func:`semi_join` to a table with any number of rows per key."""
    return lookup_join(
        df, keys_df.select(key).distinct(), key, input_split_salt(key), "left_semi"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping columns using null-safe equality, so null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())
