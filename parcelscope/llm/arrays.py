"""Arrow and NumPy helpers for code that runs inside Spark tasks."""

import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Text is processed in slices of this size to bound task memory and improve CPU cache locality.
SLICE_BYTES = 2**20
_ROW_BYTES = 256
_PACK_HEADER_FORMAT = "<IB"


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to an Arrow schema. Must be called on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def first_task_id() -> int:
    """Return the start of a range of 2**36 ids unique to this task within the stage."""
    return TaskContext.get().partitionId() << 36


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary array without nulls."""
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, offset_dtype, values.offset + len(values) + 1)[
        values.offset :
    ]
    offsets = offsets.astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets`` (in elements, not bytes)."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_run_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges of total size at most ``limit``, or of one oversized item."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield start, stop
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` in ``column``. An oversized row gets its own batch."""
    for batch in batches:
        for start, stop in bounded_ranges(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, stop - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce batches to about ``target_bytes`` each, assuming ``column`` dominates their size."""
    buffer, buffered_bytes = [], 0
    for batch in split_batches(batches, column):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. Input must be sorted by the integer key."""
    remainder = None
    for batch in filter(len, batches):
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        keys = batch[key].to_numpy()
        split_index = int(np.searchsorted(keys, keys[-1]))
        remainder = batch.slice(split_index)
        if split_index:
            yield batch.slice(0, split_index)
    if remainder is not None:
        yield remainder


def batches_to_rows(
    batches: Iterable[pa.RecordBatch], largest_column: str
) -> Iterator[dict]:
    """Yield rows as dictionaries, converting one slice at a time."""
    for batch in split_batches(batches, largest_column):
        yield from batch.to_pylist()


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, size_fn: Callable[[dict], int]
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches of about ``SLICE_BYTES`` each."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _ROW_BYTES + size_fn(row)
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def find_key_indices(keys: np.ndarray, known_keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``known_keys``, or -1 if it is not found."""
    return pc.index_in(pa.array(keys), pa.array(known_keys)).fill_null(-1).to_numpy()


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique unsigned keys, an input index for each, and the inverse indices."""
    # Sorting values is ten times as fast as argsort, so pack the indices into the keys' low bits.
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed_keys = np.arange(len(keys), dtype=np.uint64)
    packed_keys |= keys & ~index_mask
    packed_keys.sort()
    packed_keys &= index_mask
    order = packed_keys.view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        full_key_order = np.argsort(sorted_keys, kind="stable")
        order = order[full_key_order]
        sorted_keys = sorted_keys[full_key_order]
    is_first = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
    sorted_keys = sorted_keys[is_first]
    inverse_indices = np.empty(len(keys), np.int32)
    inverse_indices[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_keys, order[is_first], inverse_indices


def downcast_integers(counts: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits them all."""
    return counts.astype(_smallest_dtype(_byte_width(counts)))


def pack(values: np.ndarray) -> bytes:
    """Compress integers losslessly with zstd, after splitting them into byte planes."""
    values = np.ravel(values).view(f"<u{values.itemsize}")
    width = _byte_width(values)
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T[:width].ravel()
    header = struct.pack(_PACK_HEADER_FORMAT, len(values), width)
    return header + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """Decode :func:`pack` output to a 1-D array of the smallest dtype. Upcast before arithmetic."""
    count, width = struct.unpack_from(_PACK_HEADER_FORMAT, packed)
    compressed = memoryview(packed)[struct.calcsize(_PACK_HEADER_FORMAT) :]
    planes = pa.decompress(compressed, count * width, "zstd", asbytes=True)
    value_bytes = np.zeros((count, _smallest_dtype(width).itemsize), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(width, count)
    ):
        value_bytes[:, byte_index] = plane
    return value_bytes.view(_smallest_dtype(width)).ravel()


def _byte_width(values: np.ndarray) -> int:
    return max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)


def _smallest_dtype(width: int) -> np.dtype:
    """Return the smallest integer dtype of at least ``width`` bytes. Only the widest is signed."""
    return np.dtype({1: "<u1", 2: "<u2", 3: "<u4", 4: "<u4"}.get(width, "<i8"))
