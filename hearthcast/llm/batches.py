"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def batch_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`; oversized items get their own."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        limit = end_offsets[start] - sizes[start] + max_size
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, side="right")))
        yield slice(start, stop)
        start = stop


def batch_by_bytes(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[slice]:
    """Yield slices that split `texts` into batches of about `max_bytes` bytes."""
    return batch_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def iter_texts(texts: pa.Array) -> Iterator[str | bytes | None]:
    """Yield the values of a string or binary array, converting in batches to limit memory use."""
    for batch_slice in batch_by_bytes(texts):
        yield from texts[batch_slice].to_pylist()


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a ListArray by splitting `values` into consecutive lists of the given `lengths`."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )
