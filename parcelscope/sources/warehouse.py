"""A file-based warehouse whose layers are registered in the Spark SQL catalog."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from parcelscope.session import map_concurrently
from parcelscope.sources.scratch import create_scratch_folder
from parcelscope.sources.store import TableStore

LAYERS = ("raw", "staging", "analytics", "dashboard")
PREFIX_SETTING = "spark.parcelscope.catalogPrefix"

# Each trial run overwrites the catalog entries with this prefix.
TRIAL_PREFIX = "trial_"


class Layer(TableStore):
    """Tables that are published together and appear as one database in the catalog."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        super().__init__(spark, root)
        self.database = database

    def publish(self) -> None:
        """Commit all pending writes, then update the catalog views."""
        self._claim_database()
        super().publish()
        self.register()

    def register(self) -> None:
        """Create the database if it is missing, and create or replace a view for each table."""
        self._claim_database()
        map_concurrently(
            self.spark,
            lambda name: self.define_view(name, self.select_statement(name)),
            self,
        )

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view in this layer's database."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(name)} AS {query}")

    def sql_name(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view in this layer."""
        return f"`{self.database}`.`{name}`"

    def relation(self, name: str) -> DataFrame:
        """Read a published table or view through the catalog."""
        return self.spark.table(self.sql_name(name))

    def _claim_database(self) -> None:
        """Create the database if missing. Fail if another warehouse owns it, except for trials."""
        # Keep the location separate from the data, since dropping a database deletes its folder.
        location = f"{self.root}/_catalog"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{location}'"
        )
        actual_location = unquote(
            self.spark.catalog.getDatabase(f"`{self.database}`").locationUri
        )
        if actual_location != location and not self.database.startswith(TRIAL_PREFIX):
            raise ValueError(
                f"Database {self.database} belongs to {actual_location}; set {PREFIX_SETTING}"
            )


@dataclass(frozen=True)
class Warehouse:
    """The layers under ``root``. ``prefix`` namespaces warehouses that share a catalog."""

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Open the warehouse at ``root`` or, if None, a trial one scoped to the application."""
        if root is None:
            return cls(spark, create_scratch_folder(spark), TRIAL_PREFIX)
        return cls(spark, str(root), spark.conf.get(PREFIX_SETTING, ""))

    def layer(self, name: str) -> Layer:
        """Open a layer at its latest release."""
        if name not in LAYERS:
            raise ValueError(f"Unknown layer {name!r}; choose from {LAYERS}")
        return Layer(self.spark, f"{self.root}/{name}", self.prefix + name)
