"""Hard negatives: vectors of other labels that come close to an anchor.

Anchors meet all other vectors in blocks.  In a block, the vectors are indexed
dimension by dimension, the strongest dimension first; what a vector holds in
its last dimensions is left out of the index where its length there can't lift
any score to the threshold.  Partial scores over the indexed dimensions, plus
the most that the rest can add, leave few vectors to be scored in full.

Thresholds start high and fall until each anchor's windows are full.  Within a
task, what earlier vectors scored is the threshold for later ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollstream.llm.staging import stage

#: Anchors and vectors that a task holds at most, and those it compares at once.
ANCHORS, MOST_ROWS, LEAST_ROWS = 1 << 15, 1 << 17, 1 << 13
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 512, 4096
#: Dimensions that are added to the partial scores in one step.
STEP = 8
#: Each threshold is this share of the one before; below LOWEST of what an
#: anchor can score, it falls to the window's floor.
FALL, LOWEST = 0.6, 0.05
#: Squared length from which integer scores would not be exact.
LONGEST = float(1 << 52)
FOUND = ("anchor", "turn", "id", "score")


class Index:
    """Vectors of a block by dimension, to be searched with a threshold."""

    def __init__(self, rows: np.ndarray):
        self.order = np.argsort(-(rows**2).sum(0), kind="stable")
        self.rows = rows[:, self.order]
        self.rest = self.lengths_from(self.rows)

    @staticmethod
    def lengths_from(rows: np.ndarray) -> np.ndarray:
        """Length of each row's part from every STEP-th dimension on."""
        steps = np.add.reduceat(rows**2, np.arange(0, rows.shape[1], STEP), axis=1)
        left = np.cumsum(steps[:, ::-1], axis=1)[:, ::-1]
        return np.sqrt(np.concatenate([left, np.zeros((len(rows), 1))], axis=1)) * (1 + 1e-9)

    def above(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(anchor, row, score)`` of all pairs that score ``least`` or more,
        which is given for each anchor."""
        anchors = anchors[:, self.order]
        lengths = self.lengths_from(anchors)
        # A row's index ends where the rest alone stays below every threshold.
        indexed = (self.rest[:, :-1] * lengths[:, :-1].max(0) >= least.min()).sum(1)
        by_size = np.argsort(-indexed, kind="stable")
        indexed, rows, rest = indexed[by_size], self.rows[by_size], self.rest[by_size]
        scores = np.zeros((int((indexed > 0).sum()), len(anchors)))
        for step in range(int(indexed.max(initial=0))):
            listed = int((indexed > step).sum())
            part = slice(step * STEP, (step + 1) * STEP)
            scores[:listed] += rows[:listed, part] @ anchors[:, part].T
        size = len(scores)
        at_most = scores + rest[np.arange(size), indexed[:size]][:, None] * lengths[:, indexed[:size]].T
        hopeful = at_most >= least
        some = np.flatnonzero(hopeful.any(1))
        full = rows[some] @ anchors.T
        row, anchor = np.nonzero(hopeful[some] & (full >= least))
        return anchor, by_size[some[row]], full[row, anchor]


class Windows:
    """The best rows found so far for every window of every anchor."""

    def __init__(self, floors: np.ndarray, ceilings: np.ndarray, most: int):
        empty = floors > ceilings
        self.floors, self.ceilings = np.where(empty, np.inf, floors), np.where(empty, -np.inf, ceilings)
        self.most = most
        self.scores = np.full((*floors.shape, most), -np.inf)
        self.ids = np.full((*floors.shape, most), np.iinfo(np.int64).max)

    def add(self, rows: Index, ids: np.ndarray, anchors: np.ndarray, eligible) -> None:
        """Search a block; ``eligible`` tells which (anchor, row) pairs count."""
        lowest = self.floors.min(1)
        reach = np.sqrt((anchors**2).sum(1)) * rows.rest[:, 0].max()
        # Where all windows are full, nothing below their last rows matters.
        last = np.where(self.floors < np.inf, self.scores[:, :, -1], np.inf).min(1)
        least = np.where(last > -np.inf, last, FALL * reach)
        least = np.maximum(np.minimum(least, self.ceilings.max(1)), lowest)
        open_ = np.flatnonzero(lowest < np.inf)
        while len(open_):
            anchor, row, score = rows.above(anchors[open_], least[open_])
            anchor = open_[anchor]
            fits = eligible(anchor, row)
            anchor, row, score = anchor[fits], row[fits], score[fits]
            filled = np.ones(len(anchors), dtype=bool)
            inside = []
            for w in range(self.floors.shape[1]):
                within = (score >= self.floors[anchor, w]) & (score <= self.ceilings[anchor, w])
                inside.append(within)
                count = np.bincount(anchor[within], minlength=len(anchors))
                count += (self.scores[:, w] >= least[:, None]).sum(1)
                filled &= (count >= self.most) | (least <= self.floors[:, w])
            for w, within in enumerate(inside):
                done = within & filled[anchor]
                self._keep(w, anchor[done], ids[row[done]], score[done])
            open_ = open_[~filled[open_]]
            lower = FALL * least[open_]
            lower[lower < LOWEST * reach[open_]] = -np.inf
            least[open_] = np.maximum(lower, lowest[open_])

    def _keep(self, w: int, anchor: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        touched = np.unique(anchor)
        anchor = np.concatenate([anchor, np.repeat(touched, self.most)])
        ids = np.concatenate([ids, self.ids[touched, w].ravel()])
        scores = np.concatenate([scores, self.scores[touched, w].ravel()])
        order = np.lexsort((ids, -scores, anchor))
        anchor, ids, scores = anchor[order], ids[order], scores[order]
        place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        best = place < self.most
        self.ids[anchor[best], w, place[best]] = ids[best]
        self.scores[anchor[best], w, place[best]] = scores[best]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    column = column.combine_chunks()
    rows = np.zeros((len(column), width))
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def _search(width: int, most: int, same: bool, turns: int = 0, low: int = 0, high: int = 0):
    """Best rows of a block for each anchor: of the same label, or for each of
    its positives those of other labels within the window."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(anchors) or not len(rows):
            return pa.table({name: pa.array([], pa.int64()) for name in FOUND})
        found = []
        points, vectors = _matrix(anchors["v"], width), _matrix(rows["v"], width)
        names, ids = anchors["id"].to_numpy(), rows["id"].to_numpy()
        labels, others = anchors["label"].to_numpy(), rows["label"].to_numpy()
        positives = None if same else _matrix(anchors["scores"], width=turns).astype(np.int64)
        parts = [slice(a, a + ROWS_AT_ONCE) for a in range(0, len(ids), ROWS_AT_ONCE)]
        indexes = [(part, Index(vectors[part])) for part in parts]
        for at in range(0, len(names), ANCHORS_AT_ONCE):
            here = slice(at, at + ANCHORS_AT_ONCE)
            if same:
                floors = np.full((len(names[here]), 1), -np.inf)
                ceilings = -floors
            else:
                floors, ceilings = -(-low * positives[here] // 100), high * positives[here] // 100
            windows = Windows(floors, ceilings, most)
            for part, index in indexes:

                def eligible(anchor, row, part=part, here=here):
                    alike = labels[here][anchor] == others[part][row]
                    return alike & (names[here][anchor] != ids[part][row]) if same else ~alike

                windows.add(index, ids[part], points[here], eligible)
            anchor, w, place = np.nonzero(windows.scores > -np.inf)
            found.append((names[here][anchor], w, windows.ids[anchor, w, place], windows.scores[anchor, w, place]))
        columns = [np.concatenate(part) for part in zip(*found)]
        return pa.table(dict(zip(FOUND, [c.astype(np.int64) for c in columns])))

    return search


def _in_blocks(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], search) -> DataFrame:
    """Bring every anchor together with every row, in blocks of bounded size."""
    groups, shares = sizes
    block = "_group", "_share"

    def dealt(side: DataFrame, own: str, n: int, other: str, m: int):
        # Both sides stem from one table; new aliases tell their columns apart.
        side = side.select(
            *[F.col(c).alias(c) for c in side.columns],
            F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other),
        )
        # Blocks are small but much work, so they keep tasks of their own.
        return side.repartition(groups * shares, *block).groupBy(*block)

    left, right = dealt(anchors, "_group", groups, "_share", shares), dealt(rows, "_share", shares, "_group", groups)
    return left.cogroup(right).applyInArrow(search, ", ".join(f"{name} long" for name in FOUND))


def _best(found: DataFrame, most: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    table: DataFrame,
    is_anchor: Column,
    id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score`` for the rows that ``is_anchor`` chooses.

    Scores are inner products of the vectors, whose components are multiplied by
    ``scale`` and rounded down.  An anchor's positives are its best rows of the
    same label.  For each positive follow the best rows of other labels that
    score between ``low`` and ``high`` percent of it.  Ties go to smaller ids.

    Rows with a null id or label, or a vector that is null or holds null or
    non-finite components, take no part, nor do those too long for exact scores.
    Shorter vectors count as filled up with zeros.  Of rows with one id, the one
    with the smallest label and vector counts.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(F.when(finite, F.col(vector)), lambda x: F.floor(x.cast("double") * scale))
    rows = table.select(
        F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("v"), is_anchor.alias("chosen")
    ).where("id IS NOT NULL AND label IS NOT NULL")
    rows = rows.where(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x) < LONGEST)
    one = rows.groupBy("id").agg(F.min(F.struct("label", "v", "chosen")).alias("r"))
    rows = stage(one.select("id", "r.label", "r.v", "r.chosen"), "vectors")
    size = rows.agg(F.count("*").alias("n"), F.count_if("chosen").alias("anchors"), F.max(F.size("v")).alias("width")).first()
    width = max(1, size["width"] or 0)
    share = min(MOST_ROWS, max(LEAST_ROWS, size["n"] // 256))
    sizes = max(1, -(-size["anchors"] // ANCHORS)), max(1, -(-size["n"] // share))

    anchors, rows = rows.where("chosen").drop("chosen"), rows.drop("chosen")
    near = _in_blocks(anchors, rows, sizes, _search(width, positives, same=True))
    near = stage(_best(near, positives, "anchor").drop("turn"), "positives")
    scores = near.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("s"))
    anchors = anchors.join(scores, "id").select("id", "label", "v", F.col("s.score").alias("scores"))
    far = _in_blocks(anchors, rows, sizes, _search(width, negatives, False, positives, low, high))
    far = _best(far, negatives, "anchor", "turn").withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
    near = near.select("anchor", (F.col("rank") - 1).alias("turn"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(near, ["anchor", "turn"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
