"""NumPy and Arrow helpers for the work inside a task. Ragged data is a flat array with the size of each row."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_ROW_OVERHEAD_BYTES = 512


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one."""
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values = (values ^ (values >> np.uint64(shift))) * multiplier
    return values ^ (values >> np.uint64(31))


def row_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each row starts in the flat array, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """The row of each element of the flat array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """For each row, `size` consecutive integers from `start`, as one flat array."""
    edges = row_offsets(sizes)
    return np.arange(edges[-1]) + np.repeat(starts - edges[:-1], sizes)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """A flat array as one Arrow list per row."""
    return pa.ListArray.from_arrays(pa.array(row_offsets(sizes), pa.int32()), values)


def slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    """Cut a batch into parts of about `slice_bytes` of whole texts."""
    ends = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    cuts = np.flatnonzero(np.diff(ends // slice_bytes)) + 1
    return [slice(start, stop) for start, stop in pairwise([0, *cuts, len(texts)])]


def map_slices(
    work: Callable[[pa.Array], pa.Array], texts: pa.Array, slice_bytes: int
) -> pa.Array:
    """Apply `work` to one slice of a batch at a time, which bounds the memory that it needs."""
    return pa.concat_arrays(
        [work(texts[part]) for part in slice_by_bytes(texts, slice_bytes)]
    )
