"""Text columns as flat byte arrays, for vectorised work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WORD_BREAKS = np.zeros(256, dtype=bool)
WORD_BREAKS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a string column; nulls are empty texts."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64, count=len(column) + 1 + column.offset)
    offsets = offsets[column.offset :]
    flat = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes, one row at least, so that the
    arrays derived from a batch stay small whatever the batch holds."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two neighbouring offsets."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """True where a word begins; words never cross rows."""
    inside = ~WORD_BREAKS[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[first] = inside[first]
    return starts


def word_counts(column: pa.Array) -> pa.Array:
    """Number of words of each text (runs of other characters than breaks)."""
    data, offsets = utf8(column)
    counts = [
        row_sums(
            word_starts(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]),
            offsets[a : b + 1] - offsets[a],
        )
        for a, b in slices(offsets)
    ]
    return pa.array(np.concatenate(counts) if counts else np.zeros(0, dtype=np.int64))
