"""Byte-level BPE encoding and decoding, implemented as per-partition DuckDB queries.

Each batch of texts is pre-tokenized into words, which are deduplicated before encoding. A recursive
CTE holds one row per token position. Each iteration joins adjacent tokens to the merge table and
merges the leftmost lowest-rank pair in each word, until no mergeable pairs remain. Decoding joins
token IDs to the vocabulary and concatenates their bytes in order. Neither requires a shuffle.

Each input row produces one output row, including duplicates and rows with null IDs. Null text is
treated as empty and produces no tokens. Special-token strings are encoded as ordinary text, and
invalid UTF-8 is replaced with U+FFFD. Only the ``carry`` columns are passed through, so other input
columns cannot cause name collisions.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StructField,
    StructType,
)

from parcelscope.llm import arrays
from parcelscope.llm.ranks import SPLIT_PATTERN
from parcelscope.llm.words import utf8

# Each distinct word is encoded once per batch, so larger batches trade memory for speed.
BATCH_BYTES = 32 * 2**20
ROWS_PER_QUERY = 2**18

# The query runs one iteration per merge, so its cost is quadratic in word length. Longer words use
# a heap-based fallback that applies the same merges in the same order.
MAX_QUERY_WORD_LENGTH = 256

BPE_MERGE_SQL = """
WITH RECURSIVE state(word, start, stop, token, settled) AS (
    SELECT word, start, start + 1, token, false FROM positions
    UNION ALL (
        WITH active AS (SELECT * FROM state WHERE NOT settled),
        best AS (
            SELECT l.word, min((m.merged::BIGINT << 32) | (l.start << 16) | r.stop) AS choice
            FROM active l
            JOIN active r ON r.word = l.word AND r.start = l.stop
            JOIN merges m ON m.pair = (l.token::BIGINT << 32) | r.token
            GROUP BY l.word
        ),
        chosen AS (
            SELECT word, (choice >> 32)::INT AS merged,
                   ((choice >> 16) & 65535)::INT AS start, (choice & 65535)::INT AS stop
            FROM best
        )
        SELECT a.word, a.start,
               CASE WHEN a.start = c.start THEN c.stop ELSE a.stop END,
               CASE WHEN a.start = c.start THEN c.merged ELSE a.token END,
               c.word IS NULL
        FROM active a LEFT JOIN chosen c ON c.word = a.word
        WHERE a.stop IS DISTINCT FROM c.stop
    )
)
SELECT word, token FROM state WHERE settled ORDER BY word, start
"""

DECODE_TOKENS_SQL = """
SELECT t.text, unhex(string_agg(v.hex, '' ORDER BY t.place)) AS bytes, count(*) AS known
FROM tokens t JOIN vocabulary v ON v.token = t.token
GROUP BY t.text
"""

_TOKEN_IDS = StructField("token_ids", ArrayType(IntegerType()))
_DECODED = StructField("decoded", BinaryType())


def encode(
    docs_df: DataFrame,
    ranks: Mapping[bytes, int],
    carry: Sequence[str] = ("doc_id",),
    and_decode: bool = False,
) -> DataFrame:
    """Encode ``text`` into ``token_ids``, adding the ``decoded`` bytes if ``and_decode`` is set."""
    tables = _tables(ranks)
    added_fields = [_TOKEN_IDS, _DECODED] if and_decode else [_TOKEN_IDS]
    schema = StructType([*docs_df.select(*carry).schema, *added_fields])

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(_Codec(*tables)) as codec:
            for batch in arrays.split_batches(batches, "text", BATCH_BYTES):
                for start, ids in codec.encode(batch["text"]):
                    passthrough = batch.slice(start, len(ids)).columns[: len(carry)]
                    decoded = [codec.decode(ids)] if and_decode else []
                    yield pa.record_batch([*passthrough, ids, *decoded], schema.names)

    return docs_df.select(*_alias_passthrough_columns(carry), utf8("text")).mapInArrow(
        encode_partition, schema
    )


def decode(
    encoded_df: DataFrame,
    ranks: Mapping[bytes, int],
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's ``token_ids`` into a binary ``decoded`` column.

    A null list decodes to empty bytes. A list containing a null or unknown ID decodes to null.
    """
    tables = _tables(ranks)
    schema = StructType([*encoded_df.select(*carry).schema, _DECODED])

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(_Codec(*tables)) as codec:
            for batch in batches:
                token_counts = pc.list_value_length(batch["token_ids"]).to_numpy()
                for start, stop in arrays.bounded_ranges(token_counts, ROWS_PER_QUERY):
                    *passthrough, ids = batch.slice(start, stop - start).columns
                    yield pa.record_batch(
                        [*passthrough, codec.decode(ids)], schema.names
                    )

    ids_col = (
        F.coalesce("token_ids", F.array()).cast(_TOKEN_IDS.dataType).alias("token_ids")
    )
    return encoded_df.select(*_alias_passthrough_columns(carry), ids_col).mapInArrow(
        decode_partition, schema
    )


def _alias_passthrough_columns(columns: Sequence[str]) -> list:
    return [F.col(name).alias(f"carried_{i}") for i, name in enumerate(columns)]


def _tables(ranks: Mapping[bytes, int]) -> tuple[pa.Table, pa.Table]:
    """Build the vocabulary and the merge table of all token pairs that concatenate to a token."""
    merges = {
        ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    }
    token_ids, merged_ids = (
        pa.array(list(table.values()), pa.int32()) for table in (ranks, merges)
    )
    return (
        pa.table({"bytes": list(ranks), "token": token_ids}),
        pa.table({"pair": pa.array(list(merges), pa.int64()), "merged": merged_ids}),
    )


def _concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists in each range ``bounds[i]:bounds[i + 1]`` into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)


def _split_phrases(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into dictionary-encoded phrases and return them with each text's phrase offsets.

    Texts are split before each space that follows a visible ASCII character. No match of the split
    pattern crosses these boundaries, so the pattern only needs to run on the distinct phrases.
    """
    data, offsets = arrays.flatten_binary_array(texts)
    is_boundary = np.empty(len(data) + 1, bool)
    np.equal(data[1:], ord(" "), out=is_boundary[1:-1])
    is_boundary[1:-1] &= data[:-1].view(np.int8) > ord(" ")
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    return arrays.binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


class _Codec:
    """Per-task BPE codec that holds the vocabulary and merge table in an in-memory DuckDB."""

    def __init__(self, vocabulary: pa.Table, merges: pa.Table):
        self.vocabulary, self.merges = vocabulary, merges
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.byte_tokens = self._whole_tokens(
            pa.array([bytes([byte]) for byte in range(256)])
        )
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self.database.from_arrow(merges).create("merges")
        self.database.from_arrow(vocabulary).select("token, hex(bytes) AS hex").create(
            "vocabulary"
        )

    def close(self) -> None:
        self.database.close()

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, pa.ListArray]]:
        """Encode texts in consecutive chunks, yielding each chunk's start index and token IDs."""
        phrases, bounds = _split_phrases(texts)
        phrase_tokens = self._encode_phrases(phrases.dictionary)
        for start, stop in arrays.bounded_ranges(np.diff(bounds), ROWS_PER_QUERY // 2):
            chunk_tokens = phrase_tokens.take(
                phrases.indices[bounds[start] : bounds[stop]]
            )
            yield start, _concat_lists(
                chunk_tokens, bounds[start : stop + 1] - bounds[start]
            )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        token_counts = pc.list_value_length(ids).to_numpy()
        text_indices, positions = arrays.expand_run_indices(token_counts)
        tokens = {
            "text": text_indices,
            "place": positions.astype(np.int32),
            "token": ids.flatten(),
        }
        result = self._query(DECODE_TOKENS_SQL, "tokens", tokens).to_pydict()
        decoded = [None if token_count else b"" for token_count in token_counts]
        for i, value, matched_count in zip(
            result["text"], result["bytes"], result["known"]
        ):
            if matched_count == token_counts[i]:
                decoded[i] = value
        return pa.array(decoded, pa.binary())

    def _encode_phrases(self, phrases: pa.Array) -> pa.ListArray:
        words, word_counts = [], []
        for chunk in self._parts(phrases):
            matches = [
                self.split(phrase.decode(errors="replace"))
                for phrase in chunk.to_pylist()
            ]
            words.append(pa.array(list(chain.from_iterable(matches)), pa.binary()))
            word_counts.extend(map(len, matches))
        if not words:
            return pa.array([], pa.list_(pa.int32()))
        words = pa.concat_arrays(words).dictionary_encode()
        ids = pa.concat_arrays(
            [self._encode_words(chunk) for chunk in self._parts(words.dictionary)]
        )
        return _concat_lists(
            ids.take(words.indices), arrays.sizes_to_offsets(word_counts)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode in-vocabulary words as single tokens and apply byte-level BPE to the rest."""
        data, offsets = arrays.flatten_binary_array(words)
        sizes = np.diff(offsets)
        vocab_ids = self._whole_tokens(words)
        is_long = (vocab_ids < 0) & (sizes > MAX_QUERY_WORD_LENGTH)
        byte_word_indices, starts = arrays.expand_run_indices(
            np.where((vocab_ids >= 0) | is_long, 0, sizes)
        )
        positions = {
            "word": byte_word_indices.astype(np.int32),
            "start": starts.astype(np.int32),
            "token": self.byte_tokens[data[offsets[byte_word_indices] + starts]],
        }
        merged = self._query(BPE_MERGE_SQL, "positions", positions)
        word_indices = [np.flatnonzero(vocab_ids >= 0), merged["word"].to_numpy()]
        tokens = [vocab_ids[vocab_ids >= 0], merged["token"].to_numpy()]
        if is_long.any():
            merges = dict(
                zip(*(column.to_numpy().tolist() for column in self.merges.columns))
            )
            for i in np.flatnonzero(is_long):
                byte_ids = self.byte_tokens[data[offsets[i] : offsets[i + 1]]]
                tokens.append(
                    np.array(
                        _merge_pairs_with_heap(byte_ids.tolist(), merges), np.int32
                    )
                )
                word_indices.append(np.full(len(tokens[-1]), i))
        word_indices = np.concatenate(word_indices)
        bounds = arrays.sizes_to_offsets(
            np.bincount(word_indices, minlength=len(words))
        ).astype(np.int32)
        ordered_tokens = np.concatenate(tokens)[np.argsort(word_indices, kind="stable")]
        return pa.ListArray.from_arrays(bounds, ordered_tokens)

    def _whole_tokens(self, words: pa.Array) -> np.ndarray:
        vocab_indices = pc.index_in(words, self.vocabulary["bytes"])
        return self.vocabulary["token"].take(vocab_indices).fill_null(-1).to_numpy()

    def _query(self, statement: str, table_name: str, columns: dict) -> pa.Table:
        self.database.register(table_name, pa.table(columns))
        return self.database.sql(statement).to_arrow_table()

    @staticmethod
    def _parts(values: pa.Array) -> Iterator[pa.Array]:
        sizes = pc.binary_length(values).to_numpy()
        return (
            values[start:stop]
            for start, stop in arrays.bounded_ranges(sizes, ROWS_PER_QUERY)
        )


def _merge_pairs_with_heap(tokens: list[int], merges: Mapping[int, int]) -> list[int]:
    """Merge the leftmost lowest-rank pair until no mergeable pairs remain, in O(n log n)."""
    end = len(tokens)
    prev_index = list(range(-1, end))
    next_index = list(range(1, end + 1))

    def get_pair_rank(left: int) -> int | None:
        if left < 0 or tokens[left] < 0 or next_index[left] == end:
            return None
        return merges.get(tokens[left] << 32 | tokens[next_index[left]])

    heap = sorted(
        (rank, left) for left in range(end) if (rank := get_pair_rank(left)) is not None
    )
    while heap:
        rank, left = heapq.heappop(heap)
        if get_pair_rank(left) != rank:
            continue
        right = next_index[left]
        tokens[left], tokens[right] = rank, -1
        next_index[left], prev_index[next_index[right]] = next_index[right], left
        for pair_start in (prev_index[left], left):
            if (rank := get_pair_rank(pair_start)) is not None:
                heapq.heappush(heap, (rank, pair_start))
    return [token for token in tokens if token >= 0]
