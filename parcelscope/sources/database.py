"""JDBC access to the SQL database that serves dashboards and analysts."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cache
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.sources.scratch import create_scratch_folder

SETTINGS_PREFIX = "spark.parcelscope.jdbc."

# Added to every published table as the partition column for parallel JDBC reads.
SHARD_COLUMN = "read_shard"
NUM_SHARDS = 1024

MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A database client with a JDBC URL, Spark JDBC options (e.g. user) and a connection limit."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000

    @classmethod
    def from_settings(
        cls, spark: SparkSession, or_embedded: bool = False
    ) -> "Database":
        """The database at ``spark.parcelscope.jdbc.url``, its sibling settings being the options.

        Without that setting, ``or_embedded`` gives a local session a trial database that only this
        process can see. On a cluster the setting is always required.
        """
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" in options:
            return cls(spark, options.pop("url"), options)
        if or_embedded and spark.sparkContext.master.partition("[")[0] == "local":
            return cls(spark, _embedded_url(spark))
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url to a database that every executor can reach."
        )

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table published by :meth:`replace_tables` over parallel connections."""
        partitioning = {
            "partitionColumn": SHARD_COLUMN,
            "lowerBound": 0,
            "upperBound": NUM_SHARDS,
        }
        return self._read(dbtable=name, **partitioning).drop(SHARD_COLUMN)

    def query(self, statement: str) -> DataFrame:
        """Push a query down to the database and read the result over a single connection."""
        return self._read(query=statement)

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Load the data into staging tables, then swap them all in with one transaction.

        With transactional DDL, as in PostgreSQL, the swap is atomic for readers. Otherwise it can
        fail partway, so the staging tables are kept if it does.
        """
        load_id = uuid.uuid4().hex[:8]
        staging_names = {name: f"{name}_{load_id}" for name in tables}
        try:
            for name, df in tables.items():
                self._load(staging_names[name], df)
        except BaseException:
            with self._transaction() as connection:
                for name in staging_names.values():
                    _drop_if_exists(connection, name)
            raise
        with self._transaction() as connection:
            for name in tables:
                _drop_if_exists(connection, name)
                connection.createStatement().execute(
                    self._rename(staging_names[name], name)
                )

    def _jdbc_options(self, **required: str | int) -> dict[str, str | int]:
        defaults = {
            "numPartitions": self.connections,
            "batchsize": self.batch_rows,
            "fetchsize": self.batch_rows,
            "preferTimestampNTZ": "true",
        }
        return {**defaults, **self.options, "url": self.url, **required}

    def _read(self, **required: str | int) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**self._jdbc_options(**required))
            .load()
        )

    def _load(self, name: str, df: DataFrame) -> None:
        """Load a staging table, overwriting it again if the row count does not match.

        A task that is retried after committing inserts duplicate rows.
        """
        sharded = df.withColumn(
            SHARD_COLUMN, F.pmod(F.hash(df.columns[0]), F.lit(NUM_SHARDS))
        )
        writer = sharded.write.format("jdbc").options(
            **self._jdbc_options(dbtable=name)
        )
        expected_count = df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            writer.save(mode="overwrite")
            (loaded_count,) = self.query(f"SELECT COUNT(*) AS n FROM {name}").first()
            if loaded_count == expected_count:
                return
        raise RuntimeError(
            f"{name} received {loaded_count} rows instead of {expected_count}"
        )

    def _rename(self, old_name: str, new_name: str) -> str:
        if self.url.startswith("jdbc:derby:"):
            return f"RENAME TABLE {old_name} TO {new_name}"
        return f"ALTER TABLE {old_name} RENAME TO {new_name}"

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _drop_if_exists(connection, name: str) -> None:
    metadata = connection.getMetaData()
    stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
    matches = metadata.getTables(None, connection.getSchema(), stored_name, None)
    exists = matches.next()
    matches.close()
    if exists:
        connection.createStatement().execute(f"DROP TABLE {name}")


@cache
def _embedded_url(spark: SparkSession) -> str:
    """Return the JDBC URL of an embedded Derby database in the application's scratch folder."""
    folder = urlparse(create_scratch_folder(spark)).path
    spark._jvm.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")
    return f"jdbc:derby:{folder}/star;create=true"
