"""Intermediate tables for jobs whose shuffles are as large as their input."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelscope.sources import scratch

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Keep Arrow batches small: sending one to a Python worker creates several off-heap copies.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete a write's shuffle files when it ends, not at the next garbage collection."""
    return _override_conf(spark, {_SHUFFLE_CLEANUP_KEY: "true"})


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame with zstd compression and clean up its shuffle files."""
    with shuffle_cleanup(df.sparkSession):
        return scratch.materialize(df, folder, compression="zstd")


class BucketedRows:
    """A bucketed scratch table that can be grouped by ``key`` repeatedly without a shuffle.

    Bucketing requires a catalog entry, which is dropped when the scratch scope exits. The table is
    meant for large, precompressed values, so Parquet compression and dictionary encoding are off.
    """

    def __init__(self, spark: SparkSession, schema: StructType, key: str, buckets: int):
        self._spark = spark
        self._name = f"default.parcelscope_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self._name} ({schema.toNullable().toDDL()}) USING parquet"
            " OPTIONS (compression 'none', `parquet.enable.dictionary` 'false',"
            " `parquet.page.size.row.check.min` '1')"
            f" CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS"
            f" LOCATION '{scratch.create_scratch_folder(spark)}'"
        )
        scratch.register_cleanup(lambda: spark.sql(f"DROP TABLE {self._name}"))

    def append(self, df: DataFrame) -> DataFrame:
        """Append a DataFrame, clean up its shuffle files and return the full table."""
        with shuffle_cleanup(self._spark), _override_conf(
            self._spark, _SMALL_BATCH_CONF
        ):
            df.write.insertInto(self._name)
        return self.read()

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self._spark.table(self._name)


@contextmanager
def _override_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
