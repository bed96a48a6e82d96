"""Read and write web pages as sharded, byte-for-byte reproducible WARC archives.

Records are range-partitioned and sorted by page id into shards of roughly equal size. One task
writes each shard, with one gzip member per record, and rolls over to a new file when the compressed
size would exceed a limit. Files are written to a temporary path and then renamed. The manifest is
committed last and readers use only the files it lists, so an interrupted job publishes nothing. A
retried task rewrites identical bytes.

Every input row becomes one record, including duplicates. A null ``html`` becomes an empty payload
and a missing ``url`` becomes ``about:blank``. A page with a null id is always a response and never
a revisit target. An empty table produces an empty manifest. Other columns are ignored.
"""

import hashlib
import io
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm.arrays import (
    SLICE_BYTES,
    arrow_schema,
    rows_to_batches,
    batches_to_rows,
)
from parcelscope.llm.scratch import materialize
from parcelscope.llm.warc_format import Capture, format_record, parse_records
from parcelscope.llm.words import utf8
from parcelscope.operators.joins import lookup_join, get_shuffle_partitions
from parcelscope.sources import files
from parcelscope.sources.scratch import scratch_scope

MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string, first_page_id long, last_page_id long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary, file string"
)

_HEADER_BYTES = 512
_SAMPLES_PER_SHARD = 32


@dataclass(frozen=True)
class ArchiveLayout:
    """Settings that, together with the input pages, fully determine an archive's bytes."""

    date: str = "1970-01-01T00:00:00Z"
    max_file_bytes: int = 2**28
    shard_bytes: int = 2**31
    min_shards: int = 24
    min_revisit_bytes: int = 1000
    compression_level: int = 3


def write_warc(
    pages: DataFrame, archive_dir: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write ``page_id, url, html`` rows to a new archive and return its manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is the response and the others are revisits of it. ``archive_dir`` must not already contain
    an archive. Executors access it through PyArrow.
    """
    spark = pages.sparkSession
    archive_dir = files.qualify_path(spark, archive_dir)
    if files.glob_paths(spark, f"{archive_dir}/manifest/*.parquet"):
        raise FileExistsError(f"{archive_dir} already holds an archive.")
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), utf8("html")
    )
    schema = arrow_schema(MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(
            batches_to_rows(batches, "html"), itemgetter("shard")
        ):
            entries = _write_shard(
                archive_dir,
                shard,
                _iter_gzip_members(rows, layout),
                layout.max_file_bytes,
            )
            yield pa.RecordBatch.from_pylist(list(entries), schema)

    with scratch_scope():
        size = F.length("html").alias("size")
        digest = F.unhex(F.sha2("html", 256)).alias("digest")
        index = materialize(pages.select("page_id", "url", size, digest))
        # Each revisit marker row sorts just before its page, so payloads are shuffled only once.
        revisit_markers = _find_revisit_targets(
            index, layout.min_revisit_bytes
        ).withColumn("html", F.lit(b""))
        rows = pages.unionByName(revisit_markers, allowMissingColumns=True)
        splits = [-math.inf, *_compute_shard_bounds(index, layout), math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol="position", outputCol="shard")
        position = F.coalesce(F.col("page_id").cast("double"), F.lit(-math.inf))
        sharded = bucketizer.transform(rows.withColumn("position", position)).drop(
            "position"
        )
        (
            sharded.withColumn("shard", F.col("shard").cast("int"))
            .repartitionById(len(splits) - 1, "shard")
            .sortWithinPartitions("page_id", F.desc_nulls_last("digest"), "url", "html")
            .mapInArrow(write_partition, MANIFEST_SCHEMA)
            .write.mode("append")
            .parquet(f"{archive_dir}/manifest")
        )
    return read_manifest(spark, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return an archive's committed files with their sizes, checksums and page id ranges."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{archive_dir}/manifest")


def read_warc(
    spark: SparkSession, archive_dir: str, payloads: bool = True
) -> DataFrame:
    """Read an archive as one row per record, validating digests and the manifest's record counts.

    A revisit has the size and digest of the full payload, and a null ``payload``.
    """
    archive_dir, schema = files.qualify_path(spark, archive_dir), arrow_schema(
        RECORD_SCHEMA
    )

    def read_records(entry: dict) -> Iterator[dict]:
        fs, path = _resolve_filesystem(f"{archive_dir}/{entry['file']}")
        count = 0
        overrides = {"file": entry["file"]} | ({} if payloads else {"payload": None})
        with fs.open_input_stream(path, "gzip") as stream:
            for record in parse_records(io.BufferedReader(stream, SLICE_BYTES)):
                count += 1
                yield record | overrides
        if count != entry["records"]:
            raise ValueError(
                f"{path} has {count} records; the manifest says {entry['records']}."
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in batches_to_rows(batches, "file"):
            yield from rows_to_batches(
                read_records(entry), schema, itemgetter("payload_bytes")
            )

    manifest = read_manifest(spark, archive_dir)
    return manifest.repartition(get_shuffle_partitions(manifest), "file").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe=":/@"))


def _find_revisit_targets(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return each duplicate page with the id and URL of the highest-id page sharing its payload."""
    eligible = index.filter((F.col("size") >= min_bytes) & F.col("page_id").isNotNull())
    digest_groups = eligible.groupBy("digest").agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("pages")
    )
    digest_groups = digest_groups.filter(F.col("pages") > 1)
    duplicates = lookup_join(
        eligible.select("page_id", "digest"),
        digest_groups,
        "digest",
        "page_id",
        "inner",
    )
    return duplicates.filter(F.col("page_id") < F.col("original.page_id")).drop("pages")


def _compute_shard_bounds(index: DataFrame, layout: ArchiveLayout) -> list[float]:
    """Compute page id boundaries that split the records into shards of roughly equal size.

    Spark's range partitioning resamples on every run. Here sampling depends only on each page's
    id hash and size, so the bounds are the same for any partitioning of the input.
    """
    record_bytes = F.col("size") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(record_bytes)).first()[0] or 0
    num_shards = max(layout.min_shards, math.ceil(total_bytes / layout.shard_bytes))
    bytes_per_sample = max(total_bytes // (num_shards * _SAMPLES_PER_SHARD), 1)
    sampled = index.filter(
        F.pmod(F.xxhash64("page_id"), F.lit(bytes_per_sample)) < record_bytes
    ).select("page_id")
    ids = np.sort(sampled.dropna().distinct().toArrow()["page_id"].to_numpy()).astype(
        float
    )
    if num_shards == 1 or not len(ids):
        return [2.0**64]
    return np.unique(ids[np.arange(1, num_shards) * len(ids) // num_shards]).tolist()


def _iter_gzip_members(
    rows: Iterable[dict], layout: ArchiveLayout
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each page's id and gzip member from sorted revisit marker and page rows."""
    for page_id, page_rows in groupby(rows, itemgetter("page_id")):
        originals = {}
        for row in page_rows:
            if row["original"]:
                originals[row["digest"]] = Capture(**row["original"])
                continue
            original = (
                originals.get(hashlib.sha256(row["html"]).digest())
                if originals
                else None
            )
            record = format_record(
                Capture(page_id, row["url"]), row["html"], layout.date, original
            )
            yield page_id, zlib.compress(record, layout.compression_level, wbits=31)


def _write_shard(
    archive_dir: str,
    shard: int,
    members: Iterator[tuple[int | None, bytes]],
    max_bytes: int,
) -> Iterator[dict]:
    """Write one shard's files and yield their manifest entries. Records never span files."""
    fs, root = _resolve_filesystem(archive_dir)
    fs.create_dir(root)
    pending, file_idx = next(members, None), 0
    while pending:
        name = f"shard-{shard:06d}-{file_idx:05d}.warc.gz"
        temp_path = f"{root}/{name}.{uuid.uuid4().hex}.open"
        entry = {"file": name, "records": 0, "bytes": 0, "first_page_id": pending[0]}
        checksum = hashlib.sha256()
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=SLICE_BYTES
        ) as out:
            while pending and (
                not entry["bytes"] or entry["bytes"] + len(pending[1]) <= max_bytes
            ):
                entry["last_page_id"], member = pending
                out.write(member)
                checksum.update(member)
                entry["records"] += 1
                entry["bytes"] += len(member)
                pending = next(members, None)
        fs.move(temp_path, f"{root}/{name}")
        file_idx += 1
        yield entry | {"sha256": checksum.hexdigest()}
