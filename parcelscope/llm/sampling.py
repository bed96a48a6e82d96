"""Deterministic, bounded-size sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_hash(df: DataFrame, key: str, limit: int, seed: int = 0) -> DataFrame:
    """Return up to ``limit`` rows with the lowest hashes of ``key``, which must be unique.

    Rows are prefiltered on the hash, so only about ``limit`` of them reach the final sort.
    """
    total = df.count()
    if total <= limit:
        return df
    key_hash = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(total))
    return df.filter(key_hash < 1.1 * limit + 100).orderBy(key_hash, key).limit(limit)
