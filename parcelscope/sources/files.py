"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# The size Spark reports for a source without statistics.
_UNKNOWN_SIZE = 2**63 - 1


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str, last: int | None = None) -> list[str]:
    """List paths matching a glob pattern, sorted by name. ``last`` keeps only the last N."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    start = 0 if last is None else max(len(matches) - last, 0)
    return [matches[index].getPath().toString() for index in range(start, len(matches))]


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a folder's contents in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(
    spark: SparkSession, path: str, text: str, draft: str
) -> None:
    """Create a small file atomically by writing to the temporary path ``draft`` and renaming it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(spark, draft)
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def create_temporary_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a folder that is deleted on application exit; return a callback to delete it early."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return cleanup


def input_bytes(df: DataFrame) -> int | None:
    """Return a DataFrame's input size in bytes from plan statistics, or ``None`` if unknown."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    size = sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    return size if size < _UNKNOWN_SIZE else None


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return a size setting such as ``10m`` in bytes, or -1 if it is disabled."""
    value = spark.conf.get(name)
    if value.startswith("-"):
        return -1
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(value)
