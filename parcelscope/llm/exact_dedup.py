"""Exact deduplication using an extendible hash index on shared storage.

The index stores each distinct text once, in a bucket selected by its hash prefix. A directory maps
prefixes to buckets. An insert splits buckets that would exceed capacity, doubling the directory
when a bucket's local depth equals the global depth. Each affected bucket covers a key range and is
rewritten by a single owner task, which scans its keys in order and resolves hash collisions by
chaining and byte comparison. Other buckets are left unchanged.

Duplicates are pre-aggregated within each input batch before the shuffle, and their ID lists are
never sent to the owner task. This limits skew: even a text that makes up a third of the corpus
sends only one entry per batch to that task.

Texts are compared after lowercasing A-Z, with null treated as empty. The largest ``doc_id`` in each
duplicate group is kept. Every input row is counted and produces an output row, so identical rows
get the same result. A null ID is kept only if its group has no non-null ID. Other columns are
ignored.
"""

import hashlib
import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm import arrays
from parcelscope.llm.scratch import materialize, shuffle_cleanup
from parcelscope.llm.words import utf8
from parcelscope.operators.joins import get_shuffle_partitions
from parcelscope.sources import files
from parcelscope.sources.scratch import create_scratch_folder, scratch_scope

KEY_BITS = 63

# Caps the size of the broadcast directory. Buckets at this depth grow instead of splitting, which
# is safe because owner tasks stream their key range.
MAX_DEPTH = 22

BATCH_BYTES = 32 * 2**20
_MIN_BUCKET_BYTES = 2**17

_GROUP_SCHEMA = (
    "key long, text binary, text_sha256 string, keep_id long, group_size long"
)
_ENTRY_SCHEMA = f"{_GROUP_SCHEMA}, entry long, members array<long>"
_STORED_SCHEMA = f"{_GROUP_SCHEMA}, entries array<long>"


class Bucket(NamedTuple):
    """Size and storage path of the bucket for keys whose first ``depth`` bits equal ``prefix``."""

    prefix: int = 0
    depth: int = 0
    size: int = 0
    path: str | None = None

    def slots(self, global_depth: int) -> slice:
        """Return this bucket's slot range in a directory of the given depth."""
        extra_bits = global_depth - self.depth
        return slice(self.prefix << extra_bits, (self.prefix + 1) << extra_bits)


def text_key(text: bytes) -> int:
    """Compute the default hash key. Collisions add a comparison but never affect results."""
    return xxhash.xxh3_64_intdigest(text) >> (64 - KEY_BITS)


def exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Find exact duplicates by running :meth:`TextIndex.insert` on a new index in scratch space."""
    return TextIndex(
        docs_df.sparkSession, create_scratch_folder(docs_df.sparkSession)
    ).insert(docs_df)


class TextIndex:
    """Index of distinct texts, persisted in a folder. Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_bytes: int = 64 * 2**20,
        key_of: Callable[[bytes], int] = text_key,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.bucket_bytes = bucket_bytes
        self.key_of = key_of

    def buckets(self) -> list[Bucket]:
        """Return the buckets of the latest committed directory, in key order."""
        return self._directory()[1]

    def insert(self, docs_df: DataFrame) -> DataFrame:
        """Upsert ``doc_id, text`` rows and flag duplicates against the entire index.

        Returns ``doc_id, keep_id, group_size, kept, text_sha256``. The new directory is committed
        last, so an interrupted insert leaves the index unchanged.
        """
        (version, old_buckets), results_path = self._directory(), create_scratch_folder(
            self.spark
        )
        generation = f"buckets-{uuid.uuid4().hex}"
        with scratch_scope():
            entries_df = materialize(_deduplicate_within_batches(docs_df, self.key_of))
            unaffected, affected = self._by_touch(old_buckets, entries_df)
            contents_df = entries_df.drop("members")
            if paths := [
                f"{self.folder}/{bucket.path}" for bucket in affected if bucket.path
            ]:
                existing_df = self.spark.read.schema(_GROUP_SCHEMA).parquet(*paths)
                contents_df = contents_df.unionByName(
                    existing_df, allowMissingColumns=True
                )
            target_buckets = self._split_overfull(affected, contents_df)
            self._rewrite(target_buckets, contents_df, f"{self.folder}/{generation}")
            groups_df = self.spark.read.schema(_STORED_SCHEMA).parquet(
                f"{self.folder}/{generation}"
            )
            results_df = materialize(
                _build_dedup_results(entries_df, groups_df), results_path
            )
        rewritten = [
            bucket._replace(
                path=f"{generation}/owner={partition_id}" if bucket.size else None
            )
            for partition_id, bucket in enumerate(target_buckets)
        ]
        new_buckets = sorted(
            unaffected + rewritten, key=lambda bucket: bucket.slots(MAX_DEPTH).start
        )
        commit_path = f"{self.folder}/directory-{version + 1:08d}.json"
        files.create_text_atomically(
            self.spark,
            commit_path,
            json.dumps(new_buckets),
            f"{self.folder}/{generation}.draft",
        )
        return results_df

    def _directory(self) -> tuple[int, list[Bucket]]:
        for path in files.glob_paths(
            self.spark, f"{self.folder}/directory-*.json", last=1
        ):
            version = int(path.removesuffix(".json").rpartition("-")[2])
            return version, [
                Bucket(*row) for row in json.loads(files.read_text(self.spark, path))
            ]
        return 0, [Bucket()]

    @staticmethod
    def _by_touch(
        buckets: list[Bucket], entries_df: DataFrame
    ) -> tuple[list[Bucket], list[Bucket]]:
        """Group buckets into ``(unaffected, affected)`` by whether they receive new entries."""
        depth = max(bucket.depth for bucket in buckets)
        if depth == 0:
            return [], buckets
        is_affected = np.zeros(2**depth, bool)
        is_affected[
            entries_df.select(_key_prefix(depth))
            .distinct()
            .toArrow()["slot"]
            .to_numpy()
        ] = True
        bucket_groups = ([], [])
        for bucket in buckets:
            bucket_groups[bool(is_affected[bucket.slots(depth)].any())].append(bucket)
        return bucket_groups

    def _split_overfull(
        self, buckets: list[Bucket], contents_df: DataFrame
    ) -> list[Bucket]:
        """Recursively split oversized buckets, using sizes aggregated by a longer key prefix."""
        sizes_df = materialize(
            contents_df.groupBy("key").agg(F.max(F.length("text")).alias("size"))
        )
        total_bytes = sizes_df.agg(F.sum("size")).first()[0] or 0
        # Split a small index early so that every core has a bucket to process.
        index_bytes = max(total_bytes, sum(bucket.size for bucket in self.buckets()))
        partition_bytes = max(
            index_bytes // get_shuffle_partitions(sizes_df), _MIN_BUCKET_BYTES
        )
        capacity = min(self.bucket_bytes, partition_bytes)
        keyspace_fraction = sum(0.5**bucket.depth for bucket in buckets) or 1
        target_depth = (
            math.ceil(math.log2(max(total_bytes / keyspace_fraction / capacity, 1))) + 2
        )
        depth = max(
            [min(target_depth, MAX_DEPTH), *(bucket.depth for bucket in buckets)]
        )
        histogram = (
            sizes_df.groupBy(_key_prefix(depth))
            .agg(F.sum("size").alias("size"))
            .toArrow()
        )
        slot_sizes = np.zeros(2**depth, np.int64)
        slot_sizes[histogram["slot"].to_numpy()] = histogram["size"].to_numpy()

        def split_bucket(bucket: Bucket) -> list[Bucket]:
            size = int(slot_sizes[bucket.slots(depth)].sum())
            if size <= capacity or bucket.depth == depth:
                return [Bucket(bucket.prefix, bucket.depth, size)]
            low, high = (
                Bucket(2 * bucket.prefix + bit, bucket.depth + 1) for bit in (0, 1)
            )
            return split_bucket(low) + split_bucket(high)

        return [leaf for bucket in buckets for leaf in split_bucket(bucket)]

    def _rewrite(
        self, buckets: list[Bucket], contents_df: DataFrame, output_path: str
    ) -> None:
        """Repartition existing and new entries by bucket, then rewrite each bucket in one task."""
        depth = max((bucket.depth for bucket in buckets), default=0)
        partition_ids = np.full(2**depth, -1, np.int32)
        for partition_id, bucket in enumerate(buckets):
            partition_ids[bucket.slots(depth)] = partition_id
        slots = pa.table(
            {"slot": np.arange(len(partition_ids)), "owner": partition_ids}
        )
        ddl = f"{_STORED_SCHEMA}, owner int"
        schema = arrays.arrow_schema(ddl)

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            by_key = groupby(arrays.batches_to_rows(batches, "text"), itemgetter("key"))
            groups = (
                group
                for _, entries in by_key
                for group in _build_collision_chain(entries)
            )
            return arrays.rows_to_batches(
                groups, schema, lambda group: len(group["text"])
            )

        directory_df = F.broadcast(self.spark.createDataFrame(slots))
        assigned_df = (
            contents_df.withColumn("slot", _key_prefix(depth))
            .join(directory_df, "slot")
            .drop("slot")
        )
        partitioned_df = assigned_df.repartitionById(max(len(buckets), 1), "owner")
        with shuffle_cleanup(self.spark):
            groups_df = partitioned_df.sortWithinPartitions("key").mapInArrow(
                merge_partition, ddl
            )
            groups_df.write.partitionBy("owner").parquet(output_path)


def _key_prefix(depth: int) -> Column:
    return F.shiftright("key", KEY_BITS - depth).alias("slot")


def _max_doc_id(ids: Iterable[int | None]) -> int | None:
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


def _deduplicate_within_batches(
    docs_df: DataFrame, key_of: Callable[[bytes], int]
) -> DataFrame:
    """Return one entry per distinct text in each input batch, with the text compressed."""
    schema = arrays.arrow_schema(_ENTRY_SCHEMA)

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        compress = zstandard.ZstdCompressor(1).compress
        entry_ids = count(arrays.first_task_id())
        for batch in arrays.split_batches(batches, "text", BATCH_BYTES):
            doc_ids_by_text = {}
            for row in arrays.batches_to_rows([batch], "text"):
                doc_ids_by_text.setdefault(row["text"].lower(), []).append(
                    row["doc_id"]
                )
            for text, doc_ids in doc_ids_by_text.items():
                yield {
                    "key": key_of(text),
                    "text": compress(text),
                    "text_sha256": hashlib.sha256(text).hexdigest(),
                    "keep_id": _max_doc_id(doc_ids),
                    "group_size": len(doc_ids),
                    "entry": next(entry_ids),
                    "members": doc_ids,
                }

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return arrays.rows_to_batches(
            build_entries(batches), schema, lambda entry: len(entry["text"])
        )

    return docs_df.select(F.col("doc_id").cast("long"), utf8("text")).mapInArrow(
        deduplicate_batches, _ENTRY_SCHEMA
    )


def _build_collision_chain(entries: Iterable[dict]) -> list[dict]:
    """Merge entries that share a hash key into one group per distinct text."""

    def is_same_text(a: bytes, b: bytes) -> bool:
        return a == b or zstandard.decompress(a) == zstandard.decompress(b)

    chain = []
    for entry in entries:
        group = next(
            (group for group in chain if is_same_text(group["text"], entry["text"])),
            None,
        )
        if group is None:
            chain.append(group := entry | {"group_size": 0, "entries": []})
        group["keep_id"] = _max_doc_id([group["keep_id"], entry["keep_id"]])
        group["group_size"] += entry["group_size"]
        if entry["entry"] is not None:
            group["entries"].append(entry["entry"])
    return chain


def _build_dedup_results(entries_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    summary_cols = ["keep_id", "group_size", "text_sha256"]
    entry_groups_df = groups_df.select(
        F.explode("entries").alias("entry"), *summary_cols
    )
    joined_df = entries_df.select("entry", "members").join(entry_groups_df, "entry")
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    exploded_df = joined_df.withColumn("doc_id", F.explode("members"))
    return exploded_df.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")
