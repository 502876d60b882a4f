"""Packing documents into sequences of fixed length by best fit.

Each task packs its share online: a fixed number of sequences is open, and a
piece goes to the open one that it fills best.  The free spaces in use are
the bits of one integer, so the best fit is its lowest set bit at or above
the piece's length.  If too many sequences are open, the fullest is closed.

Only ids, lengths and checksums move between tasks, never texts or tokens.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.llm.staging import small_batches
from rollstream.tables import read_table

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 16_384
PIECES = "array<struct<piece int, start long, length long, ids_crc32 long>>"


class BestFit:
    """Assigns pieces to sequences of ``size`` tokens."""

    def __init__(self, size: int, most_open: int = OPEN_SEQUENCES):
        self.size, self.most_open = size, most_open
        self.by_space: dict[int, list[int]] = defaultdict(list)
        self.spaces = self.open = self.opened = 0

    def _take(self, space: int) -> int:
        sequences = self.by_space[space]
        sequence = sequences.pop()
        self.open -= 1
        if not sequences:
            self.spaces ^= 1 << space
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """``(sequence, offset)`` of the next piece."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.size, self.opened
            self.opened += 1
        left = space - length
        if left:
            if self.open == self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, space


def cut(text: str | None, size: int, path: str | None = None) -> list[dict]:
    """A document's pieces: its ids and a closing 0, and only if that is
    longer than a sequence, the rest first and then full sequences."""
    from rollstream.llm.tokens import encoder

    ids = encoder(path).encode(text or "") + bytes(4)
    length = len(ids) // 4
    bounds = [0, *range(length % size or size, length + 1, size)]
    return [
        {"piece": n, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a : 4 * b])}
        for n, (a, b) in enumerate(zip(bounds, bounds[1:]))
    ]


def _pack(batches: Iterator[pa.RecordBatch], size: int, most_open: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    from rollstream.llm.packing import BestFit

    fit = BestFit(size, most_open)
    task = TaskContext.get().partitionId() << 40
    for batch in batches:
        lengths = batch["length"].to_numpy()
        sequence, offset = np.zeros((2, len(lengths)), dtype=np.int64)
        for row in np.argsort(-lengths, kind="stable").tolist():
            sequence[row], space = fit.place(int(lengths[row]))
            offset[row] = size - space
        arrays = [*batch.columns, pa.array(sequence + task), pa.array(offset)]
        yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names, "sequence_id", "offset"])


def pack(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    size: int = SEQUENCE_TOKENS,
    most_open: int = OPEN_SEQUENCES,
    tokenizer: str | None = None,
) -> DataFrame:
    """One row per piece with its sequence and its place there.

    Null and empty texts are one closing token.  Rows that repeat an id are
    documents of their own.  An empty table needs no sequences.
    """

    @F.arrow_udf(PIECES)
    def pieces(column: pa.Array) -> pa.Array:
        from rollstream.llm.packing import cut

        of = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
        return pa.array([cut(t.as_py(), size, tokenizer) for t in column], pa.list_(of))

    small_batches(docs.sparkSession)
    rows = docs.select(F.col(id).alias(id), F.explode(pieces(text)).alias("p")).select(id, "p.*")
    # A fixed order within fixed partitions: a task that runs again packs alike.
    dealt = rows.repartition(F.xxhash64(id, "piece", "ids_crc32"))
    ordered = dealt.sortWithinPartitions(F.xxhash64("ids_crc32", id), id, "piece", "length", "ids_crc32")
    schema = f"{id} {dict(docs.dtypes)[id]}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ordered.mapInArrow(lambda batches: _pack(batches, size, most_open), schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack(read_table(spark, data_dir, "documents"))
