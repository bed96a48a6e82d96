"""SparkSession setup with tuned defaults, and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only: job results do not depend on these settings.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

MAX_CONCURRENT_JOBS = 8


def get_spark(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``.

    Settings from the cluster or the caller take precedence over ``DEFAULT_SETTINGS``.
    """
    options = STARTUP_SETTINGS | dict(settings or {})
    builder = SparkSession.builder.appName("parcelscope").config(map=options)
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name in DEFAULT_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(name, DEFAULT_SETTINGS[name])
    return spark


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so small tables do not underutilize the cluster.

    Jobs inherit the caller's job group, scheduler pool and scratch scope. Results are returned in
    the order of ``items``.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
