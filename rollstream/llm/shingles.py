"""Sets of word shingles as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rollstream.llm.arrays import WORD_BREAKS, row_sums, slices, utf8, word_starts

WORDS = 5
#: Text hashed at a time, in bytes; the arrays that this takes are many times larger.
SLICE_BYTES = 1 << 19
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _series(seed: int, n: int) -> np.ndarray:
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


BYTES, PLACES, TURNS = _series(1, 256), _series(2, 4096), _series(3, WORDS + 1)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of words of each row."""
    starts = word_starts(data, offsets)
    inside = ~WORD_BREAKS[data]
    first = np.flatnonzero(starts[inside])
    letters = BYTES[LOWER[data[inside]]]
    length = np.diff(first, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(first, length)
    letters *= PLACES[place % len(PLACES)]
    hashes = np.add.reduceat(letters, first) if len(first) else letters
    return mixed(hashes + length.astype(np.uint64)), row_sums(starts, offsets)


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, offsets, hashes)`` for slices of a text column: the
    distinct shingles of each row in ascending order.

    A shingle is five neighbouring words without regard to the case of A to Z;
    a text of fewer words is one shingle, and one without words has none.
    """
    data, offsets = utf8(column)
    for a, b in slices(offsets, SLICE_BYTES):
        words, count = word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        number = np.where(count >= WORDS, count - WORDS + 1, np.minimum(count, 1))
        row = np.repeat(np.arange(b - a), number)
        begin = np.repeat(np.cumsum(count) - count, number)
        start = begin + np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
        padded = np.concatenate([words, np.zeros(WORDS, dtype=np.uint64)])
        used = np.minimum(count, WORDS)[row]
        hashes = TURNS[WORDS] * used.astype(np.uint64)
        for turn in range(WORDS):
            hashes += np.where(turn < used, padded[start + turn] * TURNS[turn], np.uint64(0))
        hashes = mixed(hashes)
        order = np.lexsort((hashes, row))
        row, hashes = row[order], hashes[order]
        new = np.ones(len(row), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
        sizes = np.bincount(row[new], minlength=b - a)
        yield a, np.concatenate([[0], np.cumsum(sizes)]), hashes[new]
