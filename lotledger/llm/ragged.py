"""Ragged arrays backed by one flat NumPy array, for vectorised operations on words and tokens."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

_BYTE = np.dtype(np.uint8)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_batch_slices(lengths: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield non-empty slices of consecutive rows whose lengths sum to roughly ``target_size``."""
    batch_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths)[:-1] // target_size, prepend=-1)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*batch_starts.tolist(), len(lengths)])
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 output function."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows covering all values. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: np.dtype = _BYTE) -> Self:
        """View a string or binary array as rows of ``dtype`` (zero-copy). Nulls are unsupported."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", _BYTE)[offsets[0] : offsets[-1]]
        return cls(values.view(dtype), (offsets - offsets[0]) // dtype.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array) -> Self:
        """Build from an Arrow array of numeric lists. Nulls are unsupported."""
        return cls(
            column.flatten().to_numpy(),
            lengths_to_offsets(column.value_lengths().to_numpy()),
        )

    @classmethod
    def stack(cls, arrays: Sequence[Self]) -> Self:
        """Concatenate the rows of ``arrays`` in order."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> Self:
        """Select rows by index. Arrow copies whole rows; NumPy would need an index per value."""
        return self.of_bytes(self.to_binaries().take(indices), self.values.dtype)

    def astype(self, dtype: np.dtype) -> Self:
        return type(self)(self.values.astype(dtype, copy=False), self.offsets)

    def spell(self, indices: Self) -> Self:
        """For each row of ``indices``, gather the referenced rows and concatenate them."""
        gathered = self.take(indices.values)
        return type(self)(gathered.values, gathered.offsets[indices.offsets])

    def followed_by(self, value: int, times: int = 1) -> Self:
        """Return a new array with ``times`` copies of ``value`` appended to every row."""
        values = np.insert(self.values, np.repeat(self.offsets[1:], times), value)
        return type(self)(values, self.offsets + times * np.arange(len(self.offsets)))

    def to_binaries(self) -> pa.Array:
        """Convert to an Arrow binary array holding each row's raw bytes."""
        offsets = self.offsets * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )
