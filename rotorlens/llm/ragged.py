"""Ragged arrays: texts or lists stored in one flat array, so kernels avoid a Python object per word or byte.

`bounds` holds the row offsets and always has one more entry than there are rows: row i is `bounds[i]:bounds[i + 1]`.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
SPAN_LIST_TYPE = "array<struct<start: bigint, end: bigint>>"


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive rows to row bounds."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:], dtype=np.int64)
    return bounds


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of every element, given the lengths of consecutive rows."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1`."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or zero for an empty row."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    non_empty_rows = np.flatnonzero(np.diff(bounds))
    sums[non_empty_rows] = np.add.reduceat(
        values, bounds[non_empty_rows], dtype=sums.dtype
    )
    return sums


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which every column is constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


@cache
def _byte_ranges(members: bytes) -> list[tuple[int, int]]:
    """Group a set of bytes into ranges of consecutive values, as (first value, size) pairs."""
    values = np.array(sorted(set(members)), np.int64)
    bounds = run_bounds(values - np.arange(len(values)))
    return list(
        zip(values[bounds[:-1]].tolist(), np.diff(bounds).tolist(), strict=True)
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list column from flat values and row bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and row bounds of a list column. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_bounds(
        lists.value_lengths().fill_null(0).to_numpy()
    )


@dataclass(frozen=True)
class Spans:
    """Half-open ranges of a flat array, grouped by row."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array, row_bounds: np.ndarray) -> "Spans":
        """Read a column of span lists whose offsets are relative to the start of each row."""
        spans, bounds = from_lists(lists)
        row_starts = np.repeat(row_bounds[:-1], np.diff(bounds))
        return cls(
            row_starts + spans.field("start").to_numpy(),
            row_starts + spans.field("end").to_numpy(),
            bounds,
        )

    @classmethod
    def covering(
        cls, starts: np.ndarray, ends: np.ndarray, row_bounds: np.ndarray
    ) -> "Spans":
        """Merge overlapping or adjacent ranges within each row. Ranges must be non-empty but may be unsorted."""
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        rows = np.searchsorted(row_bounds, starts, "right")
        runs = run_bounds(rows, np.cumsum(starts > np.roll(max_ends, 1)))
        return cls(
            starts[runs[:-1]],
            max_ends[runs[1:] - 1],
            np.searchsorted(starts[runs[:-1]], row_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each row."""
        return np.diff(self.bounds)

    @property
    def covered(self) -> np.ndarray:
        """The total length of each row's spans."""
        return row_sums(self.ends - self.starts, self.bounds)

    def to_arrow(self, row_bounds: np.ndarray) -> pa.Array:
        """Convert to a column of span lists whose offsets are relative to the start of each row."""
        row_starts = np.repeat(row_bounds[:-1], self.counts)
        spans = pa.StructArray.from_arrays(
            [self.starts - row_starts, self.ends - row_starts], ["start", "end"]
        )
        return to_list_array(spans, self.bounds)


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored in one flat byte buffer."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column. Null texts are treated as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary column."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def lowered(self) -> "Texts":
        """Lowercase the ASCII letters A-Z, leaving all other bytes unchanged."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def words(self, separators: bytes = WHITE_SPACE) -> Spans:
        """Tokenize the texts into word spans: maximal runs of non-separator bytes."""
        in_word = np.ones(len(self.data), bool)
        for first, size in _byte_ranges(separators):
            # Bytes below the range wrap around to values above it.
            in_word &= self.data - first >= size
        continues = np.zeros(len(in_word) + 1, bool)
        continues[1:-1] = in_word[1:] & in_word[:-1]
        continues[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues[:-1])
        inclusive_ends = np.flatnonzero(in_word & ~continues[1:])
        return Spans(starts, inclusive_ends + 1, np.searchsorted(starts, self.bounds))

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract one text per byte range."""
        # Arrow copies whole ranges. They may overlap or be out of order, since the gaps between them are never read.
        offsets = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        return Texts.of(
            Texts(self.data, offsets).to_arrow().take(np.arange(1, len(offsets) - 1, 2))
        )

    def without(self, spans: Spans) -> "Texts":
        """Return the texts with the given byte spans removed. The spans must be sorted and disjoint."""
        remaining = self.excerpts(
            np.append(0, spans.ends), np.append(spans.starts, len(self.data))
        )
        return Texts(remaining.data, self.bounds - lengths_to_bounds(spans.covered))

    def without_words(self, words: Spans, spans: Spans) -> "Texts":
        """Return the texts with the given disjoint word spans and their trailing separators removed."""
        next_starts = np.append(words.starts, len(self.data))[spans.ends]
        ends = np.minimum(next_starts, np.repeat(self.bounds[1:], spans.counts))
        return self.without(Spans(words.starts[spans.starts], ends, spans.bounds))
