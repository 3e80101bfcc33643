"""Ragged arrays: variable-length rows stored in one NumPy array, using Arrow's list and string layout."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row `i` is ``values[offsets[i]:offsets[i + 1]]``. Offsets run from 0 to `len(values)`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | list[int]
    ) -> "Ragged":
        """Split `values` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build from a numeric Arrow list array. Null lists become empty rows and null elements become 0."""
        return cls.of_lengths(
            lists.flatten().fill_null(0).to_numpy(),
            lists.value_lengths().fill_null(0).to_numpy(),
        )

    @classmethod
    def of_bytes(
        cls, strings: pa.Array | pa.ChunkedArray, dtype: type | np.dtype = np.uint8
    ) -> "Ragged":
        """Build from an Arrow string or binary array, viewing its bytes as `dtype`. Nulls become empty rows."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        strings = (
            strings.combine_chunks()
            if isinstance(strings, pa.ChunkedArray)
            else strings
        )
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return self.offsets.size - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        value_indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        value_indices += np.arange(value_indices.size)
        return self.of_lengths(self.values[value_indices], lengths)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets.buffers()[1], data]
        )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(values.size, bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start
