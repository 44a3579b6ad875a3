"""Ragged arrays stored as flat NumPy values and offsets, matching Arrow's list layout."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


@dataclass(frozen=True)
class Ragged:
    """Variable-length lists, where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from a numeric list column, treating null lists as empty."""
        column = to_contiguous_array(column)
        sizes = column.value_lengths().fill_null(0).to_numpy()
        return cls(
            column.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
        )

    @classmethod
    def from_bytes(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from the bytes of a string or binary column, which must not contain nulls."""
        column = to_contiguous_array(column.cast(pa.large_binary()))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes())

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-value ``weights`` within each list."""
        return np.bincount(self.owners(), weights, len(self))

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, indices: np.ndarray) -> "Ragged":
        sizes = self.sizes()[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def distinct(self) -> "Ragged":
        """Return the distinct values of each list in ascending order."""
        sorted_lists = Ragged(self.values.copy(), self.offsets)
        for row in sorted_lists:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
        is_first[self.offsets] = True
        return sorted_lists.where(is_first[:-1])

    def padded(self, before: int, after: int) -> "Ragged":
        """Pad each list with ``before`` leading zeros and ``after`` trailing zeros."""
        offsets = sizes_to_offsets(self.sizes() + before + after)
        values = np.zeros(offsets[-1], self.values.dtype)
        values[concat_ranges(offsets[:-1] + before, self.sizes())] = self.values
        return Ragged(values, offsets)

    def to_matrix(self, width: int, fill_value: int = 0) -> np.ndarray:
        matrix = np.full((len(self), width), fill_value, np.int64)
        matrix[np.arange(width) < self.sizes()[:, None]] = self.values
        return matrix

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.Array:
        """Return each list's raw bytes as one Arrow binary value."""
        data = np.ascontiguousarray(self.values)
        buffers = [None, pa.py_buffer(self.offsets * data.itemsize), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )
