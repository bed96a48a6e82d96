"""Vectorized tokenization and token hashing for batches of UTF-8 texts."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelscope.llm.arrays import (
    expand_run_indices,
    flatten_binary_array,
    sizes_to_offsets,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
NON_ASCII = bytes(range(128, 256))
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode() + NON_ASCII
_SYMBOLS = bytes(range(256)).translate(None, WHITESPACE + _ALPHANUMERIC)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def byte_classes(*classes: bytes) -> bytes:
    """Build a translation table mapping each byte to its 1-based class id, or 0 if it has none."""
    class_ids = {
        byte: class_id
        for class_id, members in enumerate(classes, 1)
        for byte in members
    }
    return bytes(class_ids.get(byte, 0) for byte in range(256))


# A token is a run of consecutive bytes of the same class.
BETWEEN_WHITESPACE = byte_classes(_ALPHANUMERIC + _SYMBOLS)
WORDS_ONLY = byte_classes(_ALPHANUMERIC)
WORDS_SYMBOLS_AND_LINES = byte_classes(_ALPHANUMERIC, _SYMBOLS, b"\n")


class Tokens(NamedTuple):
    """Token ``i`` is ``data[starts[i]:ends[i]]``; text ``d`` has tokens ``bounds[d]:bounds[d + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def utf8(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, keeping its name and treating null as empty."""
    return (
        F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary").alias(column)
    )


def tokenize(texts: pa.Array, class_table: bytes, lower: bool = True) -> Tokens:
    """Split each text into runs of same-class bytes, lowercasing A-Z if ``lower`` is set."""
    data, offsets = flatten_binary_array(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    class_ids = np.frombuffer(raw.translate(class_table), np.uint8)
    is_boundary = np.empty(len(raw) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(class_ids[run_offsets[:-1]] != 0)
    starts = run_offsets[token_runs]
    bounds = np.searchsorted(starts, offsets)
    return Tokens(
        np.frombuffer(raw, np.uint8),
        offsets,
        starts,
        run_offsets[token_runs + 1],
        bounds,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a signed 64-bit hash over all bytes of each span, in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def hash_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = end - start
        content = uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(content + remaining.astype(np.uint64) * _GOLDEN_RATIO)

    hashes = hash_block(starts, ends)
    long_spans = np.flatnonzero(ends - starts > 8)
    if len(long_spans):
        num_tail_blocks = (ends[long_spans] - starts[long_spans] - 1) // 8
        span_idx, block_idx = expand_run_indices(num_tail_blocks)
        tail_hashes = hash_block(
            starts[long_spans][span_idx] + 8 * (block_idx + 1),
            ends[long_spans][span_idx],
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(num_tail_blocks)[:-1]
        )
    return hashes.view(np.int64)


def window_hashes(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield each text's ``width``-token shingle hashes; a shorter non-empty text is one shingle."""
    pad_width = width - 1
    # Zero-pad each text so windows never cross into the next one and short texts fill a window.
    padded = np.insert(hashes.view(np.uint64), np.repeat(bounds[1:], pad_width), 0)
    windows = np.zeros(len(padded) - pad_width, np.uint64)
    for offset in range(width):
        windows *= _GOLDEN_RATIO
        windows += padded[offset : offset + len(windows)]
    windows = mix64(windows).view(np.int64)
    for doc_idx, length in enumerate(np.diff(bounds).tolist()):
        start = bounds[doc_idx] + pad_width * doc_idx
        yield windows[start : start + max(length - pad_width, min(length, 1))]
