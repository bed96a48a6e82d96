"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from parcelscope.sources import files

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """A new empty folder under ``spark.checkpoint.dir``.

    It lasts as long as the enclosing :func:`scratch_scope`, or else the application. Where no
    checkpoint folder is set it goes under Spark's warehouse folder, which executors share too.
    """
    return _create_folder(spark)[0]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit.

    Use for work that persists its output elsewhere, such as a micro-batch of a long-running stream.
    """
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def register_cleanup(cleanup: Callable[[], object]) -> None:
    """Register ``cleanup`` to run when the enclosing :func:`scratch_scope`, if any, exits."""
    if scope := _scope.get():
        scope.callback(cleanup)


def materialize(df: DataFrame, folder: str | None = None, **options: str) -> DataFrame:
    """Eagerly write a DataFrame to Parquet and read it back, so it is computed only once.

    Unlike ``checkpoint()``, the output is columnar and has size statistics, which enables column
    pruning and automatic broadcast joins downstream. Pass an existing scratch ``folder`` if the
    result must outlive the current scope.
    """
    spark = df.sparkSession
    folder = folder or create_scratch_folder(spark)
    df.write.mode("append").options(**options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


class IterationCheckpointer:
    """Checkpoint an iterative computation, deleting each checkpoint once the next is written."""

    def __init__(self) -> None:
        self._remove_last: Callable[[], None] = lambda: None

    def materialize(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` with :func:`materialize`. The previous result becomes unreadable."""
        with self.next_folder(df.sparkSession) as folder:
            return materialize(df, folder)

    @contextmanager
    def next_folder(self, spark: SparkSession) -> Iterator[str]:
        """Yield a scratch folder for the next checkpoint; delete the previous one on success."""
        folder, cleanup = _create_folder(spark)
        yield folder
        self._remove_last()
        self._remove_last = cleanup


def _create_folder(spark: SparkSession) -> tuple[str, Callable[[], None]]:
    base_path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
    )
    folder = f"{base_path.rstrip('/')}/parcelscope-{uuid.uuid4().hex}"
    cleanup = files.create_temporary_folder(spark, folder)
    register_cleanup(cleanup)
    return folder, cleanup
