"""Write-audit-publish storage for Parquet tables, so readers never see a partial load.

Overwriting a Parquet folder deletes it first, so an interrupted job loses the table. Instead, each
write goes to a new folder, and a release manifest, written last, lists the current folders::

    <root>/<table>/load=<release>-<id>/[<partition>=<value>/]part-*.parquet
    <root>/_releases/0000000007.json

Tables with a unique key also support merge-on-read patches: an additional folder holds only the
changed rows and delete markers, and is applied with an anti join at read time.
"""

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelscope.sources import files
from parcelscope.sources.buckets import read_buckets, filter_by_keys, write_buckets

# Delete marker: true on patch rows that delete their key.
DELETED_COLUMN = "_deleted"

# Compacting at this ratio costs about four extra writes per changed row, regardless of table size.
MAX_PATCH_RATIO = 0.25
LEAST_BYTES_TO_COMPACT = 64 * 2**20
MAX_LOADS = 200

# Spark would interpret these as glob syntax or SQL quotes and fail to find the files.
_SPECIAL_CHARACTERS = "*?[]{}\\'`"


@dataclass(frozen=True)
class _Table:
    columns: dict[str, str]
    partition_by: Sequence[str]
    folders: Sequence[str] = ()
    key: str | None = None
    buckets: int = 0
    patches: Sequence[str] = ()

    def patched(self, base: str, patches: str) -> str:
        """Build SQL that merges ``patches``, a relation with a ``load`` column, into ``base``."""
        columns = ", ".join(f"`{column}`" for column in self.columns)
        load_ids = ", ".join(f"'{_parse_load_id(folder)}'" for folder in self.patches)
        load_position = f"array_position(array({load_ids}), load)"
        window_spec = f"PARTITION BY `{self.key}` ORDER BY {load_position} DESC"
        return (
            f"SELECT {columns} FROM {base} r LEFT ANTI JOIN {patches} p USING (`{self.key}`)"
            f" UNION ALL SELECT {columns}"
            f" FROM (SELECT *, row_number() OVER ({window_spec}) AS _age FROM {patches})"
            f" WHERE _age = 1 AND NOT {DELETED_COLUMN}"
        )


class TableStore:
    """A collection of tables under one root folder, opened at the latest release.

    Writes are visible through this instance immediately, and to other readers atomically on
    :meth:`publish`. Files are never deleted; see :meth:`unused_folders`. Single writer only.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        if set(self.root) & set(_SPECIAL_CHARACTERS):
            raise ValueError(
                f"{self.root} must not contain any of {_SPECIAL_CHARACTERS}"
            )
        self._number, self._tables = next(self._releases(last=1), (0, {}))
        self._lock = threading.RLock()

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self._current(name, lambda df: df)

    def lookup(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows of a bucketed table matching ``keys_df``, without shuffling the table."""
        key = self._table(name).key
        num_buckets = self._table(name).buckets
        return self._current(
            name, lambda df: filter_by_keys(df, keys_df, key, num_buckets)
        )

    def create(
        self, name: str, schema: StructType, bucket_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        with self._lock:
            self._tables.setdefault(name, self._new_table(schema, (), bucket_by))

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        bucket_by: str | None = None,
    ) -> None:
        """Overwrite a table, optionally either partitioned or bucketed for :meth:`lookup`.

        Partition columns must be non-null integers.
        """
        table = self._new_table(df.schema, partition_by, bucket_by)
        self._tables[name] = replace(table, folders=self._write(name, df, table))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table without rewriting its existing files."""
        table = self._table(name)
        folders = [*table.folders, *self._write(name, df, table)]
        self._tables[name] = replace(table, folders=folders)

    def patch(self, name: str, key: str, changes_df: DataFrame) -> None:
        """Write a patch of one change per key: a delete if ``DELETED_COLUMN``, else an upsert."""
        table = self._table(name)
        new_folders = self._write(name, changes_df, replace(table, partition_by=()))
        self._tables[name] = replace(
            table, key=key, patches=[*table.patches, *new_folders]
        )

    def compact_if_due(self, name: str) -> None:
        """Compact a table if its patch size or load count exceeds the threshold."""
        table = self._table(name)
        base_bytes, patch_bytes = (
            sum(
                files.stored_bytes(self.spark, f"{self.root}/{name}/{folder}")
                for folder in folders
            )
            for folders in (table.folders, table.patches)
        )
        load_ids = {
            _parse_load_id(folder) for folder in (*table.folders, *table.patches)
        }
        if (
            patch_bytes > max(MAX_PATCH_RATIO * base_bytes, LEAST_BYTES_TO_COMPACT)
            or len(load_ids) > MAX_LOADS
        ):
            self.write(
                name,
                self[name],
                table.partition_by,
                table.key if table.buckets else None,
            )

    def forget(self, name: str) -> None:
        """Drop a table from the next release, if it exists."""
        self._tables.pop(name, None)

    def publish(self) -> None:
        """Commit all pending writes atomically. Fails if another writer published first."""
        release_number = self._number + 1
        tables = {name: asdict(table) for name, table in self._tables.items()}
        files.create_text_atomically(
            self.spark,
            f"{self.root}/_releases/{release_number:010d}.json",
            json.dumps({"number": release_number, "tables": tables}, indent=1),
            draft=f"{self.root}/_releases/{uuid.uuid4().hex}.draft",
        )
        self._number = release_number

    @contextmanager
    def all_or_nothing(self) -> Iterator[None]:
        """Forget a block's writes if it fails before publishing them. Blocks take turns."""
        with self._lock:
            release_number = self._number
            snapshot = dict(self._tables)
            try:
                yield
            except BaseException:
                if self._number == release_number:
                    self._tables = snapshot
                raise

    def select_statement(self, name: str) -> str:
        """Build a SELECT over the table's current files, for use as a view definition."""
        table = self._table(name)
        filters_by_load = defaultdict(list)
        for folder in table.folders:
            load, *partition = folder.split("/")
            filters_by_load[load].append(" AND ".join(partition) or "true")
        columns = ", ".join(f"`{column}`" for column in table.columns)
        selects = (
            f"SELECT {columns} FROM parquet.`{self.root}/{name}/{load}` WHERE {' OR '.join(filters)}"
            for load, filters in filters_by_load.items()
        )
        base_sql = " UNION ALL ".join(selects) or _empty_relation_sql(table.columns)
        patches_sql = " UNION ALL ".join(
            f"SELECT {columns}, {DELETED_COLUMN}, '{_parse_load_id(folder)}' AS load"
            f" FROM parquet.`{self.root}/{name}/{folder}`"
            for folder in table.patches
        )
        return (
            table.patched(f"({base_sql})", f"({patches_sql})")
            if patches_sql
            else base_sql
        )

    def unused_folders(self, keep_releases: int = 2) -> list[str]:
        """List data folders that no recent release references, for a retention job to delete.

        Safe to call during a load: folders that may still be published are excluded.
        """
        snapshots = [
            self._tables,
            *(tables for _, tables in self._releases(last=keep_releases)),
        ]
        referenced = {
            f"{self.root}/{name}/load={_parse_load_id(folder)}"
            for tables in snapshots
            for name, table in tables.items()
            for folder in (*table.folders, *table.patches)
        }
        load_paths = files.glob_paths(self.spark, f"{self.root}/*/load=*")
        return [
            p
            for p in load_paths
            if p not in referenced and _parse_target_release(p) <= self._number
        ]

    def _new_table(
        self, schema: StructType, partition_by: Sequence[str], key: str | None
    ) -> _Table:
        num_buckets = (
            int(self.spark.conf.get("spark.sql.shuffle.partitions")) if key else 0
        )
        return _Table(_column_types(schema), partition_by, key=key, buckets=num_buckets)

    def _table(self, name: str) -> _Table:
        if name not in self._tables:
            raise LookupError(f"No table {name} has been published under {self.root}")
        return self._tables[name]

    def _releases(self, last: int) -> Iterator[tuple[int, dict[str, _Table]]]:
        for path in files.glob_paths(self.spark, f"{self.root}/_releases/*.json", last):
            manifest = json.loads(files.read_text(self.spark, path))
            tables = {
                name: _Table(**table) for name, table in manifest["tables"].items()
            }
            yield manifest["number"], tables

    def _current(
        self, name: str, filter_rows: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        table = self._table(name)
        if table.folders:
            base_df = filter_rows(
                self._read(name, table.folders, table.columns)
            ).select(*table.columns)
        else:
            base_df = self.spark.sql(_empty_relation_sql(table.columns))
        if not table.patches:
            return base_df
        patches_df = filter_rows(
            self._read(name, table.patches, table.columns | {DELETED_COLUMN: "boolean"})
        )
        return self.spark.sql(
            table.patched("{rows}", "{patches}"), rows=base_df, patches=patches_df
        )

    def _read(
        self, name: str, folders: Sequence[str], columns: dict[str, str]
    ) -> DataFrame:
        table = self._table(name)
        base_path = f"{self.root}/{name}"
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in columns.items())
        if table.buckets:
            load_ids = [_parse_load_id(folder) for folder in folders]
            return read_buckets(
                self.spark, base_path, load_ids, schema, table.key, table.buckets
            )
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders))

    def _write(self, name: str, df: DataFrame, table: _Table) -> list[str]:
        base_path = f"{self.root}/{name}/"
        partition_by = table.partition_by
        load_path = f"{base_path}load={self._number + 1}-{uuid.uuid4().hex}"
        if partition_by:
            # Rebalance to avoid a small file per task per partition; large partitions still split.
            df = df.hint("rebalance", *partition_by)
        if table.buckets:
            write_buckets(df, load_path, table.key, table.buckets)
        else:
            df.write.partitionBy(*partition_by).parquet(load_path, compression="zstd")
        paths = files.glob_paths(
            self.spark, load_path + "".join(f"/{column}=*" for column in partition_by)
        )
        return [path.removeprefix(base_path) for path in paths]


def _parse_load_id(folder: str) -> str:
    return folder.partition("/")[0].removeprefix("load=")


def _parse_target_release(load_path: str) -> int:
    return int(load_path.rpartition("/load=")[2].partition("-")[0])


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _empty_relation_sql(columns: dict[str, str]) -> str:
    nulls = ", ".join(
        f"CAST(NULL AS {dtype}) `{column}`" for column, dtype in columns.items()
    )
    return f"SELECT {nulls} WHERE false"
