"""Helpers for functions that Spark runs over Arrow batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about `limit` bytes of text, so that memory stays bounded.

    A longer text comes alone and whole.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(sizes) - sizes) // limit + (sizes > limit).cumsum()
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def pack(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, the lowest byte of each first, then the next byte of each, and so on.

    Neighbours often share their upper bytes, which a block compressor then shrinks to nearly nothing.
    """
    numbers = np.ascontiguousarray(numbers)
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def unpack(data: bytes, dtype: type) -> np.ndarray:
    """The numbers that `pack` was given."""
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(size, -1).T).view(dtype).ravel()


def binary_lists(flat: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Arrow lists over one flat array, `counts[i]` values for the i-th list."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
