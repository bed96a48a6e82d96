"""Batch and streaming readers for a folder of raw Parquet tables."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from parcelscope.sources.schemas import SCHEMAS

# Approximate micro-batch size per shuffle partition when a stream processes a backlog.
BATCH_BYTES_PER_PARTITION = 32 * 2**20


class Tables(Protocol):
    """Interface for looking up tables by name, e.g. in a folder, a warehouse layer or a dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class RawFolder:
    """Raw tables stored as ``<folder>/<table>.parquet``, each a file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, **options: str | int) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream.

        ``options`` are passed to the file source and can override the micro-batch size limit.
        """
        if "maxFilesPerTrigger" not in options:
            num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            options.setdefault(
                "maxBytesPerTrigger", BATCH_BYTES_PER_PARTITION * num_partitions
            )
        # Spark streams from a single file only when the path is a glob, hence the braces.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(pattern)
        )
