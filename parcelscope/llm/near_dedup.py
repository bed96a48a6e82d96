"""Near-duplicate detection with MinHash LSH, Bayesian pruning and exact verification.

1. Documents with the same word sequence are deduplicated to one representative.
2. Representatives that match on a signature band share a bucket. Each is first compared with its
   bucket's leader (the smallest id) only, which links most duplicates in linear time.
3. Some buckets still span several components, and comparing all their pairs would be quadratic.
   Their members are regrouped by their rarest shingles instead, of which any true match must share
   one (the prefix and position filters of Xiao et al., 2008). These groups are compared within
   tasks, in tiles of bounded size. Each member's top candidates are verified first, then the rest.

Candidate pairs are pruned by a sequential test on their signatures, and the remaining pairs are
verified on their full shingle sets. A pair is left untested only if its documents are already
connected or if it provably cannot reach the threshold. No bucket or candidate list is capped.

A null text, or one without words, has no shingles and is its own component. So is a row with a null
id, whose ``component_id`` is null. Rows that share an id are treated as copies of one document;
each gets a result row. Other columns are ignored.
"""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm import arrays
from parcelscope.llm.components import connected_components
from parcelscope.llm.minhash import SIGNATURE_DTYPE, SequentialTest, SimilarityConfig
from parcelscope.llm.scratch import materialize
from parcelscope.llm.subsets import Subset
from parcelscope.llm.words import utf8
from parcelscope.operators.joins import (
    lookup_join,
    input_split_salt,
    get_shuffle_partitions,
)
from parcelscope.sources.files import input_bytes
from parcelscope.sources.scratch import create_scratch_folder, scratch_scope

TILE_ROWS = 512
FIRST_PARTNERS = 16

# Target stored size of a shard: the documents that a task holds in memory at once for comparison.
_SHARD_BYTES = 2**20
_PAIRS_PER_BATCH = 2**16


def find_near_duplicates(
    docs: DataFrame, rules: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each ``doc_id, text`` row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long"), utf8("text"))
    output_dir = create_scratch_folder(docs.sparkSession)
    with scratch_scope():
        sketches = materialize(_compute_signatures(docs, rules))
        by_digest = sketches.filter(F.col("digest").isNotNull()).groupBy("digest")
        min_id = F.min("doc_id").alias("doc_id")
        signature = F.first("signature").alias("signature")
        representatives = materialize(by_digest.agg(min_id, signature))
        components = _cluster_duplicates(docs, representatives.drop("digest"), rules)
        labels = _assign_components(representatives, components).select(
            "digest", "component"
        )
        rows = sketches.select("doc_id", "n_shingles", "digest")
        component = F.coalesce("component", "doc_id")
        result = lookup_join(rows, labels, "digest", input_split_salt("doc_id")).select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return materialize(result, output_dir)


def _compute_signatures(docs: DataFrame, rules: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text"):
            sizes, signatures = rules.sketch(batch["text"])
            digests = [
                (
                    hashlib.sha256(b" ".join(row["text"].lower().split())).digest()
                    if size and row["doc_id"] is not None
                    else None
                )
                for row, size in zip(batch.to_pylist(), sizes)
            ]
            offsets = np.arange(len(batch) + 1) * rules.values
            packed = arrays.binary_array(signatures.ravel(), offsets)
            columns = [batch["doc_id"], sizes, pa.array(digests, pa.binary()), packed]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "digest", "signature"]
            )

    return docs.mapInArrow(
        sketch_batches, "doc_id long, n_shingles long, digest binary, signature binary"
    )


def _cluster_duplicates(
    docs: DataFrame, signatures: DataFrame, rules: SimilarityConfig
) -> DataFrame:
    """Return the connected components of the verified pairs among ``doc_id, signature`` rows."""
    members = materialize(_find_candidate_buckets(signatures, rules))
    candidate_ids = Subset(members.select("doc_id").distinct())
    candidate_docs = materialize(
        candidate_ids.of(signatures).join(candidate_ids.of(docs), "doc_id")
    )
    non_leaders = members.filter(F.col("doc_id") != F.col("leader"))
    leader_pairs = non_leaders.select(
        F.col("leader").alias("a"), F.col("doc_id").alias("b")
    )
    edges = _verify_pairs(
        _prune_candidate_pairs(leader_pairs, candidate_docs, rules),
        candidate_docs,
        rules,
    )
    components = connected_components(edges)

    large_bucket_members = non_leaders.filter(F.col("size") > 2).select(
        "bucket", "doc_id"
    )
    unresolved = candidate_docs.join(
        _filter_multi_component_buckets(large_bucket_members, components),
        "doc_id",
        "left_semi",
    )
    prefixes = materialize(_build_prefix_index(unresolved, rules))
    for max_candidates in (FIRST_PARTNERS, math.inf):
        tiles = _assign_tiles(
            prefixes, components, candidate_docs.select("doc_id", "signature")
        )
        candidate_pairs = materialize(
            _find_candidates_in_tiles(tiles, rules, max_candidates)
        )
        any_truncated = candidate_pairs.agg(F.max("held_back")).first()[0]
        if any_truncated is None:
            break
        edges = materialize(_verify_pairs(candidate_pairs, candidate_docs, rules))
        if not edges.isEmpty():
            components = connected_components(
                components.toDF("a", "b").unionByName(edges)
            )
        if not any_truncated:
            break
    return components


def _assign_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _find_candidate_buckets(
    signatures: DataFrame, rules: SimilarityConfig
) -> DataFrame:
    """Return the members of each non-singleton LSH bucket, with its ``size`` and ``leader``."""
    band_bytes = rules.band_rows * SIGNATURE_DTYPE.itemsize
    bands = signatures.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(rules.bands - 1)))
    )
    band_values = F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    members = bands.select(F.xxhash64("band", band_values).alias("bucket"), "doc_id")
    size = F.count("*").alias("size")
    leader = F.min("doc_id").alias("leader")
    buckets = materialize(
        members.groupBy("bucket").agg(size, leader).filter(F.col("size") > 1)
    )
    return lookup_join(
        members, buckets.hint("shuffle_hash"), "bucket", "doc_id", "inner"
    )


def _prune_candidate_pairs(
    pairs: DataFrame, candidate_docs: DataFrame, rules: SimilarityConfig
) -> DataFrame:
    """Return the pairs that the sequential test does not reject."""
    test = SequentialTest(rules)

    def match_signatures(signature: bytes, others: list[bytes]) -> np.ndarray:
        signatures = np.frombuffer(
            b"".join([*others, signature]), SIGNATURE_DTYPE
        ).reshape(-1, rules.values)
        indices = np.arange(len(others))
        return test.survivors(signatures, indices, np.full_like(indices, len(others)))[
            0
        ]

    return _filter_pairs(pairs, candidate_docs, "signature", bytes, match_signatures)


def _verify_pairs(
    pairs: DataFrame, candidate_docs: DataFrame, rules: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""

    def match_shingles(shingles: set, others: list[set]) -> list[int]:
        return [
            index
            for index, other in enumerate(others)
            if rules.is_reached(shingles, other)
        ]

    return _filter_pairs(pairs, candidate_docs, "text", rules.shingles, match_shingles)


def _filter_pairs(
    pairs: DataFrame,
    candidate_docs: DataFrame,
    column: str,
    preprocess: Callable,
    find_matches: Callable[..., Iterable[int]],
) -> DataFrame:
    """Filter pairs ``a, b`` by comparing a large column, without copying it for each pair.

    Documents are hashed into small shards. Each ``a`` is sent once to each shard that holds one of
    its candidates, so the work for a document with many candidates is spread across shards.
    """
    num_shards = max(
        math.ceil(input_bytes(candidate_docs) / _SHARD_BYTES),
        4 * get_shuffle_partitions(candidate_docs),
    )
    schema = arrays.arrow_schema("a long, b long")

    def assign_shard(id_column: str):
        return F.pmod(F.xxhash64(id_column), F.lit(num_shards)).alias("shard")

    def iter_matching_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, rows in groupby(
            arrays.batches_to_rows(batches, column), itemgetter("shard")
        ):
            payload_by_id, preprocess_cached = {}, lru_cache(preprocess)
            for row in rows:
                if row["partners"] is None:
                    payload_by_id[row["doc_id"]] = row[column]
                    continue
                others = [
                    preprocess_cached(payload_by_id[other_id])
                    for other_id in row["partners"]
                ]
                for index in find_matches(preprocess(row[column]), others):
                    yield {"a": row["doc_id"], "b": row["partners"][index]}

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return arrays.rows_to_batches(
            iter_matching_pairs(batches), schema, lambda pair: 0
        )

    payloads = candidate_docs.select("doc_id", column)
    grouped_pairs = pairs.groupBy(F.col("a").alias("doc_id"), assign_shard("b"))
    probes = grouped_pairs.agg(F.collect_set("b").alias("partners")).join(
        payloads, "doc_id"
    )
    rows = probes.unionByName(
        payloads.select("*", assign_shard("doc_id")), allowMissingColumns=True
    )
    ordered = rows.repartition("shard").sortWithinPartitions(
        "shard", F.col("partners").isNotNull()
    )
    return ordered.mapInArrow(filter_batches, "a long, b long")


def _filter_multi_component_buckets(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of buckets that span multiple components."""
    is_mixed = (F.min("component") < F.max("component")).alias("mixed")
    mixed_buckets = (
        _assign_components(members, components)
        .groupBy("bucket")
        .agg(is_mixed)
        .filter("mixed")
    )
    return lookup_join(members, mixed_buckets, "bucket", "doc_id", "left_semi")


def _build_prefix_index(docs: DataFrame, rules: SimilarityConfig) -> DataFrame:
    """Index each document by every ``shingle`` that could be the rarest it shares with a match.

    Any other shared shingles must then be more frequent, which bounds the size of a match:
    ``reach`` is the largest set ``size`` with which the threshold could still be met.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text"):
            sets = rules.hashed_sets(batch["text"])
            sizes = np.array(list(map(len, sets)))
            columns = [
                np.repeat(column, sizes)
                for column in (batch["doc_id"].to_numpy(), sizes)
            ]
            yield pa.record_batch(
                [*columns, np.concatenate(sets)], ["doc_id", "size", "shingle"]
            )

    schema = "doc_id long, size long, shingle long"
    shingles = materialize(
        docs.select("doc_id", "text").mapInArrow(explode_shingles, schema)
    )
    counts = shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    shared = lookup_join(
        shingles, counts.hint("shuffle_hash"), "shingle", "doc_id", "inner"
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    percent = rules.threshold_percent
    max_match_size = F.expr(f"overlap * {100 + percent} div {percent} - size").alias(
        "reach"
    )
    ranked = shared.withColumn(
        "overlap", F.row_number().over(frequency_window).cast("long")
    )
    prefixes = ranked.filter(100 * F.col("overlap") >= percent * F.col("size"))
    return prefixes.select("shingle", "doc_id", "size", max_match_size)


def _assign_tiles(
    prefixes: DataFrame, components: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Replicate the documents of each shingle group to the tiles they belong to.

    A group's inner members need not be compared with each other: they are in its largest component,
    or the size bound rules out a match with it and with one another. Outer members are hashed into
    the first blocks and inner members into the rest. A tile pairs an outer block with itself or a
    later block.
    """
    labelled = materialize(_assign_components(prefixes, components))
    stats = F.struct(
        F.count("*"), F.col("component").alias("id"), F.min("size").alias("size")
    )
    component_stats = labelled.groupBy("shingle", "component").agg(stats.alias("part"))
    groups = component_stats.groupBy("shingle").agg(
        F.max("part").alias("largest"), F.count("*").alias("n")
    )
    rows = lookup_join(
        labelled, groups.filter(F.col("n") > 1), "shingle", "doc_id", "inner"
    )
    min_size = F.col("largest.size")
    fails_size_bound = (F.col("reach") < min_size) & (min_size <= F.col("size"))
    is_inner = (F.col("component") == F.col("largest.id")) | fails_size_bound
    rows = materialize(rows.select(*labelled.columns, (~is_inner).alias("is_outer")))

    id_hash = F.xxhash64("doc_id")
    is_outer = F.col("is_outer")
    block_counts = rows.groupBy("shingle").agg(
        F.ceil(F.count_if(is_outer) / TILE_ROWS).alias("outer"),
        F.ceil(F.count_if(~is_outer) / TILE_ROWS).alias("inner"),
    )
    rows = lookup_join(
        rows, block_counts.filter(F.col("outer") > 0), "shingle", "doc_id", "inner"
    )
    block = F.when(is_outer, F.pmod(id_hash, "outer")).otherwise(
        F.pmod(id_hash, "inner") + F.col("outer")
    )
    last_block = F.col("outer") + F.when(is_outer, F.col("inner")).otherwise(0) - 1
    replicas = rows.join(signatures, "doc_id").withColumn("block", block)
    replicas = replicas.withColumn("other", F.explode(F.sequence(F.lit(0), last_block)))
    tile = F.xxhash64(
        "shingle", F.least("block", "other"), F.greatest("block", "other")
    )
    side = F.signum(F.col("block") - F.col("other")).cast("int")
    doc_columns = ["doc_id", "component", "size", "reach", "signature"]
    return replicas.select(tile.alias("tile"), side.alias("side"), *doc_columns)


def _find_candidates_in_tiles(
    tiles: DataFrame, rules: SimilarityConfig, max_candidates: float
) -> DataFrame:
    """Return the cross-component pairs ``a, b`` that pass the size bound and the sequential test.

    Each row emits its top ``max_candidates`` pairs per tile, flagged ``held_back`` if it had more.
    """
    test = SequentialTest(rules)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(batches, "tile"):
            tile, side, doc_id, component, size, max_match_size = (
                c.to_numpy() for c in batch.columns[:-1]
            )
            signatures = (
                arrays.flatten_binary_array(batch["signature"])[0]
                .view(SIGNATURE_DTYPE)
                .reshape(len(batch), -1)
            )
            for a, b in _iter_tile_pairs(tile, side):
                within_size_bound = (size[a] <= max_match_size[b]) & (
                    size[b] <= max_match_size[a]
                )
                is_candidate = within_size_bound & (component[a] != component[b])
                a, b, match_counts = test.survivors(
                    signatures, a[is_candidate], b[is_candidate]
                )
                pair_counts = np.unique(a, return_counts=True)[1]
                group, rank = arrays.expand_run_indices(pair_counts)
                top = np.lexsort((-match_counts, a))[rank < max_candidates]
                if len(top):
                    columns = [
                        doc_id[a[top]],
                        doc_id[b[top]],
                        pair_counts[group[top]] > max_candidates,
                    ]
                    yield pa.record_batch(columns, ["a", "b", "held_back"])

    ordered = tiles.repartition("tile").sortWithinPartitions("tile", "side", "doc_id")
    return ordered.mapInArrow(compare_tiles, "a long, b long, held_back boolean")


def _iter_tile_pairs(
    tile: np.ndarray, side: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs in bounded batches: side -1 with side 1, and side 0 with its later rows."""
    starts = np.searchsorted(tile, tile)
    ends = np.searchsorted(tile, tile, "right")
    lower_offsets = arrays.sizes_to_offsets(side < 0)
    upper_starts = starts + lower_offsets[ends] - lower_offsets[starts]
    next_rows = np.arange(len(tile)) + 1
    pair_starts = np.select([side < 0, side == 0], [upper_starts, next_rows], ends)
    for start, stop in arrays.bounded_ranges(ends - pair_starts, _PAIRS_PER_BATCH):
        row, offset = arrays.expand_run_indices((ends - pair_starts)[start:stop])
        yield start + row, pair_starts[start + row] + offset
