"""Ragged arrays: variable-length rows in one flat array, used to hold a batch within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class RaggedArray:
    """A flat NumPy or Arrow array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray | pa.Array
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray | pa.Array, lengths: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> Self:
        """Create a zero-copy view of each string's bytes. The input must not contain nulls."""
        _, offsets, data = (binary := strings.cast(pa.large_binary())).buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_code_points(cls, strings: pa.Array) -> Self:
        """Decode UTF-8 strings into rows of code points. The input must not contain nulls."""
        utf32 = str(cls.of_bytes(strings).values, "utf-8").encode("utf-32-le")
        lengths = pc.utf8_length(strings.cast(pa.large_string(), safe=False))
        return cls.of_lengths(np.frombuffer(utf32, "<u4"), lengths.to_numpy())

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        """Convert an Arrow array of numeric lists, treating null lists as empty."""
        lengths = pc.list_value_length(lists).fill_null(0)
        return cls.of_lengths(lists.flatten().to_numpy(), lengths.to_numpy())

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def remaining(self) -> np.ndarray:
        """Return the number of values from each position to the end of its row, inclusive."""
        return np.repeat(self.offsets[1:], self.lengths) - np.arange(len(self.values))

    def sums(self, terms: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Sum ``terms``, which has one element per value, by row."""
        non_empty = self.lengths > 0
        totals = np.zeros(len(self), dtype)
        totals[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def sort_rows(self) -> None:
        for row in self:
            row.sort()

    def repeats(self) -> np.ndarray:
        """Return a mask of the values that equal the previous value in the same row."""
        is_repeat = np.zeros(len(self.values) + 1, bool)
        is_repeat[1:-1] = self.values[1:] == self.values[:-1]
        is_repeat[self.offsets] = False
        return is_repeat[:-1]

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(
            self.values.take(indices), np.searchsorted(indices, self.offsets)
        )

    def cut(self, starts: np.ndarray) -> Self:
        """Split byte rows into strings. ``starts`` must be sorted and include each row's start."""
        segments = RaggedArray(self.values, np.append(starts, len(self.values)))
        return type(self)(segments.to_binary(), np.searchsorted(starts, self.offsets))

    def to_binary(self) -> pa.LargeBinaryArray:
        """Return the raw bytes of each row as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets * self.values.itemsize)]
        buffers.append(pa.py_buffer(np.ascontiguousarray(self.values)))
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def batch_spans(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges totalling at most ``max_size``. An oversized item gets its own range."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        cutoff = np.searchsorted(
            ends, ends[start] - sizes[start] + max_size, side="right"
        )
        stop = max(start + 1, int(cutoff))
        yield start, stop
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed
