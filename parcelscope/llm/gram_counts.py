"""Exact n-gram counts for a corpus, aggregated and looked up with shuffles.

Documents are batched into blocks, and n-grams are partitioned into shards by their 64-bit hash.
Each block pre-aggregates its n-grams, so frequent ones do not become hot keys, and no task holds
more than one block or shard. Because n-grams outnumber tokens, all n-grams exchanged between a
block and a shard are packed into a single compressed row, sorted by hash.

A highest-order n-gram has one count: its number of occurrences. A lower-order n-gram has five: the
number of distinct preceding tokens (its continuation count), the numbers of extensions with a count
of 1, 2 and 3+, and the sum of the 3+ counts.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from parcelscope.llm import arrays, words
from parcelscope.llm.scratch import BucketedRows
from parcelscope.operators.joins import get_shuffle_partitions
from parcelscope.sources.scratch import scratch_scope

TOKEN = np.dtype("<i8")
START, END, FIRST_TOKEN = 1, 2, 3

BLOCK_TOKENS = 2**20
SHARD_TOKENS = 2**21
PASSAGE_TOKENS = 2**15

# Larger corpora are counted in passes over subsets of the shards to limit shuffle data on disk.
PASS_TOKENS = 2**23
MAX_PASSES = 2

_MESSAGE_SCHEMA = "length int, shard int, block long, grams binary, counts binary"
_STAT_COLUMNS = ("total", "distinct", "n1", "n2", "n3", "n4")
_SHARD_SUM_SCHEMA = ", ".join(
    [_MESSAGE_SCHEMA, *(f"`{name}` long" for name in _STAT_COLUMNS)]
)


class NgramStats(NamedTuple):
    """Statistics for one n-gram length: total count, distinct count and counts of counts 1 to 4."""

    total: int
    distinct: int
    rare: tuple[int, ...]


class NgramCounts(NamedTuple):
    """Sharded n-gram counts.

    ``table`` has one row per length and shard. ``tallies`` holds per-length stats, shortest first.
    """

    table: DataFrame
    shards: int
    tallies: list[NgramStats]


class Encoder(NamedTuple):
    """A tokenizer: ``run`` maps document batches to ``schema``, which includes ``tokens``."""

    run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    schema: StructType


class Passage(NamedTuple):
    """A slice of whole documents from a block.

    ``counts`` yields one array per n-gram length, with one column per token.
    """

    tokens: np.ndarray
    starts: np.ndarray
    counts: Iterator[np.ndarray]


class Block:
    """The concatenated ``tokens`` of a batch of documents, each wrapped in ``START`` and ``END``."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.id = row["block"][0].as_py()
        self.docs = row["docs"][0].values
        sizes = self.docs.field("n_tokens").to_numpy()
        offsets = arrays.sizes_to_offsets(sizes)
        vocabulary, codes = (
            arrays.unpack(row[name][0].as_py()) for name in ("words", "codes")
        )
        boundaries = np.repeat(offsets, 2)[1:-1]
        markers = np.tile([START, END], len(sizes))
        self.tokens = np.insert(vocabulary.astype(TOKEN)[codes], boundaries, markers)
        self.starts = arrays.sizes_to_offsets(sizes + 2)[:-1]

    def grams(self, order: int) -> Iterator[np.ndarray]:
        """For each length up to ``order``, yield the hashes of the n-grams ending at each token."""
        token_hashes = keys = words.mix64(self.tokens.view(np.uint64))
        yield keys
        for _ in range(1, order):
            keys = words.mix64(np.roll(keys, 1)) + token_hashes
            keys[self.starts] = token_hashes[self.starts]
            yield keys

    def passages(self, responses: pa.Table, order: int) -> Iterator[Passage]:
        """Yield all documents in slices, with the counts of the n-grams ending at each token.

        The block's counts are kept in narrow dtypes and upcast one slice at a time.
        """
        inverses = [arrays.distinct(keys)[2] for keys in self.grams(order)]
        counts_by_length = [
            _concat_shard_responses(responses, n, _count_width(n, order)).T.copy()
            for n in range(1, order + 1)
        ]

        def slice_counts(span: slice) -> Iterator[np.ndarray]:
            for counts, inverse in zip(counts_by_length, inverses):
                yield counts.take(inverse[span], axis=0).T.astype(np.int64, order="C")

        offsets = np.append(self.starts, len(self.tokens))
        for start, stop in arrays.bounded_ranges(np.diff(offsets), PASSAGE_TOKENS):
            span = slice(offsets[start], offsets[stop])
            yield Passage(
                self.tokens[span], offsets[start:stop] - span.start, slice_counts(span)
            )


def build_blocks(docs: DataFrame, encoder: Encoder | None = None) -> DataFrame:
    """Pack documents into blocks and materialize one row per :class:`Block`.

    Each row's ``docs`` column holds the non-token columns plus ``n_tokens``.

    Without an ``encoder``, the input must have a ``tokens`` column. With one, tokenizing and packing
    run in the same UDF, which avoids a second Python worker per task and serializing the tokens
    through Spark.
    """
    encode, encoded_schema = encoder or Encoder(iter, docs.schema)
    doc_schema = StructType(
        [field for field in encoded_schema if field.name != "tokens"]
    ).add("n_tokens", "long")
    block_schema = StructType.fromDDL(
        "block long, size long, words binary, codes binary"
    )
    arrow_schema = to_arrow_schema(block_schema.add("docs", ArrayType(doc_schema)))

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coalesced = arrays.coalesce_batches(
            encode(batches), "tokens", BLOCK_TOKENS * TOKEN.itemsize
        )
        for block_id, batch in enumerate(coalesced, arrays.first_task_id()):
            data, offsets = arrays.flatten_binary_array(batch["tokens"])
            encoded = pa.array(data.view(TOKEN)).dictionary_encode()
            packed = [
                [arrays.pack(part.to_numpy())]
                for part in (encoded.dictionary, encoded.indices)
            ]
            fields = [
                *batch.drop_columns("tokens").columns,
                np.diff(offsets) // TOKEN.itemsize,
            ]
            doc_structs = pa.StructArray.from_arrays(
                fields, type=arrow_schema.field("docs").type.value_type
            )
            doc_list = pa.ListArray.from_arrays([0, len(doc_structs)], doc_structs)
            yield pa.record_batch(
                [[block_id], [len(encoded) + len(doc_structs)], *packed, doc_list],
                arrow_schema,
            )

    blocks = BucketedRows(
        docs.sparkSession, block_schema, "block", get_shuffle_partitions(docs)
    )
    return blocks.append(docs.mapInArrow(pack_blocks, block_schema))


def count(docs: DataFrame, order: int, encoder: Encoder | None = None) -> NgramCounts:
    """Count all n-grams in ``tokens``, from the highest order to the lowest.

    A shard returns each total to exactly one of the blocks containing the n-gram. That block then
    updates the counts of the n-gram's prefix and suffix, so tokens need not be shuffled with hashes.
    """
    spark, stats = docs.sparkSession, []
    shard_sums = BucketedRows(
        spark,
        StructType.fromDDL(_SHARD_SUM_SCHEMA),
        "shard",
        get_shuffle_partitions(docs),
    )
    with scratch_scope():
        blocks = build_blocks(docs if encoder else docs.select("tokens"), encoder)
        num_tokens = blocks.agg(F.sum("size")).first()[0] or 1
        num_shards = max(
            math.ceil(num_tokens / SHARD_TOKENS), spark.sparkContext.defaultParallelism
        )
        for length in range(order, 0, -1):
            # There are far fewer distinct unigrams than longer n-grams, so one pass is enough.
            num_passes = (
                1
                if length == 1
                else min(math.ceil(num_tokens / PASS_TOKENS), MAX_PASSES)
            )
            for pass_index in range(num_passes):
                responses = shard_sums.read().where(
                    f"length = {length + 1} AND block IS NOT NULL"
                )
                pass_shards = range(pass_index, num_shards, num_passes)
                shard_sums.append(
                    _aggregate_by_shard(
                        _block_counts(blocks, responses, length, order, pass_shards)
                    )
                )
            length_sums = shard_sums.read().where(F.col("length") == length)
            total, distinct, *counts_of_counts = (
                n or 0 for n in length_sums.agg(*map(F.sum, _STAT_COLUMNS)).first()
            )
            stats.insert(0, NgramStats(total, distinct, tuple(counts_of_counts)))
    table = (
        shard_sums.read()
        .where("block IS NULL")
        .select("length", "shard", "grams", "counts")
    )
    return NgramCounts(table, num_shards, stats)


def lookup_counts(blocks: DataFrame, counts: NgramCounts) -> DataFrame:
    """Look up each block's n-gram counts without shuffling the count table.

    Returns responses keyed by ``block``, to be passed to :meth:`Block.passages`.
    """
    order = len(counts.tallies)
    num_shards = counts.shards
    schema = arrays.arrow_schema(_MESSAGE_SCHEMA)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            Block(batch.slice(i, 1)) for batch in batches for i in range(len(batch))
        ):
            for length, keys in enumerate(block.grams(order), 1):
                keys = np.sort(keys)
                keys = keys[np.append(True, keys[1:] != keys[:-1])]
                yield pa.RecordBatch.from_pylist(
                    _partition_by_shard(block, length, keys, range(num_shards)), schema
                )

    def resolve_requests(requests: pa.Table, shard_counts: pa.Table) -> pa.Table:
        responses = []
        for length in pc.unique(requests["length"]).to_pylist():
            known = np.zeros(1, np.uint64)
            values = np.zeros((_count_width(length, order), 1), np.int64)
            for row in _filter_by_length(shard_counts, length):
                known = _unpack_keys(row["grams"])
                values = arrays.unpack(row["counts"]).reshape(-1, len(known))
            rows = _filter_by_length(requests, length)
            sizes = np.array([len(row["grams"]) for row in rows])
            for start, stop in arrays.bounded_ranges(sizes, arrays.SLICE_BYTES):
                responses += _resolve_counts(rows[start:stop], known, values)
        return pa.Table.from_pylist(responses, schema)

    requests_by_shard = blocks.mapInArrow(build_requests, _MESSAGE_SCHEMA).groupBy(
        "shard"
    )
    return requests_by_shard.cogroup(counts.table.groupBy("shard")).applyInArrow(
        resolve_requests, _MESSAGE_SCHEMA
    )


def _resolve_counts(
    rows: list[dict], known: np.ndarray, values: np.ndarray
) -> Iterator[dict]:
    """Replace each row's ``grams`` with their counts, using zeros for keys not in ``known``."""
    keys, _, inverses = _merge_keys(rows)
    indices = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    counts = values.take(indices, axis=1)
    counts *= known[indices] == keys
    for row, inverse in zip(rows, inverses):
        yield row | {"grams": None, "counts": arrays.pack(counts.take(inverse, 1))}


def _block_counts(
    blocks: DataFrame, responses: DataFrame, length: int, order: int, shards: range
) -> DataFrame:
    """Compute each block's partial counts for one n-gram length and the given shards."""
    schema = arrays.arrow_schema(_MESSAGE_SCHEMA)

    def count_block(row: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = Block(row)
        ngrams = islice(block.grams(order), length - 1, None)
        keys, inverse = arrays.distinct(next(ngrams))[::2]

        def count_by_key(
            indices: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return arrays.downcast_integers(np.bincount(indices, weights, len(keys)))

        if length == order:
            values = [count_by_key(np.delete(inverse, block.starts))]
        else:
            (n,) = _concat_shard_responses(block_responses, length + 1, 1)
            ends, n = arrays.distinct(next(ngrams))[1][n > 0], n[n > 0]
            contexts = [inverse[ends[mask] - 1] for mask in (n == 1, n == 2, n > 2)]
            values = [
                count_by_key(inverse[ends]),
                *map(count_by_key, contexts),
                count_by_key(contexts[2], n[n > 2]),
            ]
        return pa.Table.from_pylist(
            _partition_by_shard(block, length, keys, shards, np.stack(values)), schema
        )

    responses = responses.select("length", "shard", "block", "counts").groupBy("block")
    return (
        blocks.groupBy("block")
        .cogroup(responses)
        .applyInArrow(count_block, _MESSAGE_SCHEMA)
    )


def _aggregate_by_shard(partial_counts: DataFrame) -> DataFrame:
    """Sum partial counts by shard.

    Each shard emits one row of totals and stats with a null ``block``, plus one response per block.
    """
    schema = arrays.arrow_schema(_SHARD_SUM_SCHEMA)

    def aggregate_shard(messages: pa.Table) -> pa.Table:
        rows = messages.to_pylist()
        keys, first_indices, inverses = _merge_keys(rows)
        sizes = [len(inverse) for inverse in inverses]
        partials = (
            arrays.unpack(row["counts"]).reshape(-1, n) for row, n in zip(rows, sizes)
        )
        sums = np.stack(
            [_scatter_add(parts, inverses, len(keys)) for parts in zip(*partials)]
        )

        *split_points, num_received = np.cumsum(sizes)
        n = sums[0]
        response_counts = np.zeros(num_received, sums.dtype)
        response_counts[first_indices] = n
        for row, row_counts in zip(rows, np.split(response_counts, split_points)):
            row.update(grams=None, counts=arrays.pack(row_counts))
        stats = [
            n.sum(),
            np.count_nonzero(n),
            *(np.count_nonzero(n == k) for k in range(1, 5)),
        ]
        totals_row = rows[0] | {
            "block": None,
            "grams": _pack_keys(keys),
            "counts": arrays.pack(sums),
        }
        return pa.Table.from_pylist(
            [totals_row | dict(zip(_STAT_COLUMNS, stats)), *rows], schema
        )

    return partial_counts.groupBy("shard").applyInArrow(
        aggregate_shard, _SHARD_SUM_SCHEMA
    )


def _scatter_add(
    parts: Iterable[np.ndarray], indices: list[np.ndarray], size: int
) -> np.ndarray:
    """Sum ``parts`` into an array of length ``size``. Indices must be unique within each part."""
    sums = np.zeros(size, np.int64)
    for part, part_indices in zip(parts, indices):
        sums[part_indices] += part
    return arrays.downcast_integers(sums)


def _partition_by_shard(
    block: Block,
    length: int,
    keys: np.ndarray,
    shards: range,
    values: np.ndarray | None = None,
) -> list[dict]:
    """Range-partition sorted keys into ``shards.stop`` shards.

    Returns one row for each non-empty shard in ``shards``.
    """
    lower_bounds = np.arange(shards.stop, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // shards.stop
    )
    offsets = [*np.searchsorted(keys, lower_bounds).tolist(), len(keys)]
    spans = ((shard, slice(offsets[shard], offsets[shard + 1])) for shard in shards)
    return [
        {
            "length": length,
            "shard": shard,
            "block": block.id,
            "grams": _pack_keys(keys[span]),
            "counts": None if values is None else arrays.pack(values[:, span]),
        }
        for shard, span in spans
        if span.stop > span.start
    ]


def _merge_keys(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Apply :func:`arrays.distinct` to all rows' ``grams``, splitting the inverse indices by row."""
    parts = [_unpack_keys(row["grams"]) for row in rows]
    split_points = np.cumsum([len(part) for part in parts])[:-1]
    keys = np.concatenate(parts)
    parts.clear()
    keys, first_indices, inverse = arrays.distinct(keys)
    return keys, first_indices, np.split(inverse, split_points)


def _concat_shard_responses(responses: pa.Table, length: int, width: int) -> np.ndarray:
    """Concatenate the counts returned to a block by the shards, in n-gram hash order."""
    rows = sorted(_filter_by_length(responses, length), key=lambda row: row["shard"])
    return np.hstack([arrays.unpack(row["counts"]).reshape(width, -1) for row in rows])


def _filter_by_length(rows: pa.Table, length: int) -> list[dict]:
    return rows.filter(pc.equal(rows["length"], length)).to_pylist()


def _count_width(length: int, order: int) -> int:
    return 1 if length == order else 5


def _pack_keys(keys: np.ndarray) -> bytes:
    return arrays.pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(packed: bytes) -> np.ndarray:
    deltas = arrays.unpack(packed).astype(np.int64, copy=False).view(np.uint64)
    return np.cumsum(deltas, out=deltas)
