r"""Tokenize conversations and build loss masks aligned by byte offset.

Each conversation is rendered in full, as ``<turn>role<say>text</turn>`` per turn, and encoded once.
The byte spans that contribute to the loss are then intersected with the token spans by binary
search. The three markers are special tokens, so no token crosses a text boundary.

Roles and texts are escaped by doubling backslashes and inserting one into each marker, as in
``<\/turn>``. Dropping each backslash and keeping the character after it restores the original.

A typical conversation produces one row, flagged ``whole``. Conversations with turn numbers outside
the first ``SECTION_TURNS``, or with more than ``PIECE_BYTES`` of text, are split at turn boundaries
into rows distributed across tasks. Concatenating these rows in ``section, piece`` order gives
exactly the token IDs and mask of the full conversation.

Turns are ordered by turn number (nulls last), with ties broken by role and then text. Duplicate
rows are preserved. A null role or text is treated as empty. Rows with a null ``conv_id`` form one
conversation. Other columns are ignored.
"""

import hashlib
import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm import arrays
from parcelscope.llm.ranks import SPLIT_PATTERN
from parcelscope.llm.scratch import materialize
from parcelscope.llm.words import utf8

OPEN, SAY, CLOSE = MARKERS = ("<turn>", "<say>", "</turn>")
SECTION_TURNS = 4096
PIECE_BYTES = 2**22

_POSITION_SCHEMA = "conv_id long, section long, piece int, whole boolean"
FORMATTED_SCHEMA = (
    f"{_POSITION_SCHEMA}, text string, token_ids array<int>, loss_mask array<boolean>"
)
_RESTORED_SCHEMA = (
    f"{_POSITION_SCHEMA}, turns array<struct<role string, text string>>, "
    "loss_text string, formatted_chars long"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)

_ESCAPE_PATTERN = re.compile(r"\\|<(?=%s)" % "|".join(marker[1:] for marker in MARKERS))
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(f"{OPEN}(.*?){SAY}(.*?){CLOSE}", re.DOTALL)

# Very long whitespace runs overflow the tokenizer's regex stack, so escaping also splits them.
_MAX_WHITESPACE_RUN = 2**16
_LONG_WHITESPACE_PATTERN = re.compile(rf"(?<!\s)\s{{{_MAX_WHITESPACE_RUN + 1},}}")


def escape(text: str) -> str:
    """Escape text so that it contains no turn markers."""

    def split_whitespace(match: re.Match) -> str:
        starts = range(0, len(match[0]), _MAX_WHITESPACE_RUN)
        return "\\".join(
            match[0][start : start + _MAX_WHITESPACE_RUN] for start in starts
        )

    text = _ESCAPE_PATTERN.sub(r"\g<0>\\", text)
    return (
        _LONG_WHITESPACE_PATTERN.sub(split_whitespace, text)
        if len(text) > _MAX_WHITESPACE_RUN
        else text
    )


def unescape(text: str) -> str:
    """Reverse :func:`escape`. Also works on a concatenation of escaped texts."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def spans_to_token_mask(token_offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a mask of tokens that overlap any of the sorted, non-empty ``[start, end)`` spans."""
    starts = np.searchsorted(token_offsets, spans[:, 0], "right") - 1
    ends = np.searchsorted(token_offsets, spans[:, 1], "left")
    start_counts, end_counts = (
        np.bincount(idx, minlength=len(token_offsets)) for idx in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def format_chats(
    turns: DataFrame,
    ranks: Mapping[bytes, int],
    loss_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Render and tokenize ``conv_id, turn, role, text`` rows into ``FORMATTED_SCHEMA``.

    The markers are assigned the three token IDs after the highest rank.
    """
    schema = arrays.arrow_schema(FORMATTED_SCHEMA)
    vocabulary = _build_vocabulary(ranks)
    token_sizes = np.diff(arrays.flatten_binary_array(vocabulary)[1])
    marker_ids = {
        marker: len(vocabulary) - len(MARKERS) + i for i, marker in enumerate(MARKERS)
    }

    def tokenize_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tokenizer = None
        for key, rows in groupby(
            arrays.batches_to_rows(batches, "text"), itemgetter("conv_id", "section")
        ):
            tokenizer = tokenizer or tiktoken.Encoding(
                "chat",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=dict(ranks),
                special_tokens=marker_ids,
            )
            for piece_index, (is_whole, text, spans) in enumerate(
                _render_section(rows, loss_roles)
            ):
                ids = tokenizer.encode_to_numpy(text, allowed_special="all").astype(
                    np.int32
                )
                mask = spans_to_token_mask(
                    arrays.sizes_to_offsets(token_sizes[ids]), spans
                )
                yield dict(
                    zip(schema.names, (*key, piece_index, is_whole, text, ids, mask))
                )

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return arrays.rows_to_batches(
            tokenize_sections(batches), schema, lambda row: len(row["text"])
        )

    section_col = F.floor(F.col("turn") / SECTION_TURNS).alias("section")
    df = turns.select(
        F.col("conv_id").cast("long"), section_col, "turn", utf8("role"), utf8("text")
    )
    # A null-role sentinel row in section 0 flags conversations that have turns in other sections.
    overflow_df = df.filter(
        F.col("turn").isNull() | ~F.col("turn").between(0, SECTION_TURNS - 1)
    )
    sentinels_df = overflow_df.select(
        "conv_id", F.lit(0).alias("section"), F.lit(b"").alias("text")
    )
    df = df.unionByName(sentinels_df.distinct(), allowMissingColumns=True)
    sort_cols = ["conv_id", "section", "turn", "role", "text"]
    sections_df = df.repartition("conv_id", "section").sortWithinPartitions(sort_cols)
    return sections_df.mapInArrow(format_partition, FORMATTED_SCHEMA)


def decode_chats(formatted_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Reconstruct each row's ``turns`` and ``loss_text`` using only its token IDs and loss mask."""
    schema = arrays.arrow_schema(_RESTORED_SCHEMA)
    vocabulary = _build_vocabulary(ranks)

    def decode(ids: pa.Array) -> str:
        return arrays.flatten_binary_array(vocabulary.take(ids))[0].tobytes().decode()

    def decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            keys = batch.select(["conv_id", "section", "piece", "whole"]).to_pylist()
            for key, ids, mask in zip(keys, batch["token_ids"], batch["loss_mask"]):
                text = decode(ids.values)
                yield key | {
                    "turns": [
                        tuple(map(unescape, turn))
                        for turn in _TURN_PATTERN.findall(text)
                    ],
                    "loss_text": unescape(decode(ids.values.filter(mask.values))),
                    "formatted_chars": len(text),
                }

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return arrays.rows_to_batches(
            decode_rows(batches), schema, itemgetter("formatted_chars")
        )

    return formatted_df.drop("text").mapInArrow(decode_partition, _RESTORED_SCHEMA)


def compute_digests(decoded_df: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests for each conversation returned by :func:`decode_chats`.

    Unsplit conversations are hashed in their current partition to avoid reshuffling their text.
    """

    def hash_if_whole(text: Column) -> Column:
        return F.when(F.col("whole"), F.sha2(text, 256)).otherwise(text)

    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    summary_cols = {
        "n_turns": F.size("turns").cast("long"),
        "said": hash_if_whole(F.array_join(lines, "")),
        "loss_chars": F.length("loss_text").cast("long"),
        "learnt": hash_if_whole(F.col("loss_text")),
    }
    summary_df = materialize(
        decoded_df.withColumns(summary_cols).drop("turns", "loss_text")
    )
    whole_df = summary_df.filter("whole").select(
        "conv_id", *summary_cols, "formatted_chars"
    )
    return _digest_split_conversations(summary_df.filter("NOT whole")).union(whole_df)


def _digest_split_conversations(pieces_df: DataFrame) -> DataFrame:
    """Hash each split conversation in constant memory.

    Hashing is sequential, so a conversation's rows are streamed in order through a single task.
    """
    schema = arrays.arrow_schema(_DIGEST_SCHEMA)

    def hash_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, rows in groupby(
            arrays.batches_to_rows(batches, "said"), itemgetter("conv_id")
        ):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            n_chars = 0
            for row in rows:
                turns_hash.update(row["said"].encode())
                loss_hash.update(row["learnt"].encode())
                n_turns += row["n_turns"]
                loss_chars += row["loss_chars"]
                n_chars += row["formatted_chars"]
            values = (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                n_chars,
            )
            yield dict(zip(schema.names, values))

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return arrays.rows_to_batches(
            hash_conversations(batches), schema, lambda row: 0
        )

    sort_cols = ["conv_id", F.asc_nulls_last("section"), "piece"]
    return (
        pieces_df.repartition("conv_id")
        .sortWithinPartitions(sort_cols)
        .mapInArrow(hash_partition, _DIGEST_SCHEMA)
    )


def _build_vocabulary(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build an array of token bytes indexed by token ID, with the markers appended."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    base_tokens = [tokens_by_id.get(rank, b"") for rank in range(max(tokens_by_id) + 1)]
    return pa.array(
        [*base_tokens, *(marker.encode() for marker in MARKERS)], pa.binary()
    )


def _render_section(
    rows: Iterable[dict], loss_roles: Collection[str]
) -> Iterator[tuple[bool, str, np.ndarray]]:
    """Render a section, yielding each piece's ``whole`` flag, text and loss byte spans."""

    def build_piece() -> tuple[bool, str, np.ndarray]:
        return (
            is_whole,
            rendered.decode(),
            np.array(loss_spans, np.int64).reshape(-1, 2),
        )

    is_whole, rendered, loss_spans = True, bytearray(), []
    for row in rows:
        is_sentinel = row["role"] is None
        is_full = len(rendered) >= PIECE_BYTES
        is_whole = is_whole and row["section"] == 0 and not is_sentinel and not is_full
        if is_sentinel:
            continue
        if is_full:
            yield build_piece()
            rendered, loss_spans = bytearray(), []
        role = row["role"].decode(errors="replace")
        text = row["text"].decode(errors="replace")
        rendered += f"{OPEN}{escape(role)}{SAY}".encode()
        start = len(rendered)
        rendered += escape(text).encode()
        if text and role in loss_roles:
            loss_spans.append((start, len(rendered)))
        rendered += CLOSE.encode()
    if rendered:
        yield build_piece()
