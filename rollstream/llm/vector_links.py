"""Links between near-equal vectors by an inverted multi-index.

Each half of the vectors has a codebook of its own, and a pair of codes is a
cell of a grid.  Every vector lies in one cell and looks for neighbours in the
cells nearest to it, in the order of the multi-sequence traversal: by the sum
of the two halves' distances.  How many cells it visits follows from the
target recall.  What is found there is verified in double precision.

A cell or component of any size is cut into blocks, and a block reports only
whom it joined to whom, not its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.llm.components import connected_components
from rollstream.llm.staging import stage
from rollstream.tables import read_table

#: Codes per half grow with the table up to this; the codebooks are fitted on
#: SAMPLE_PER_CODE vectors for each code.
MOST_CODES = 256
SAMPLE_PER_CODE = 64
CELL_ROWS = 64
#: Rows of a block: one block compares so many vectors with as many others.
BLOCK_ROWS = 2048


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of length 1 in double precision, filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < sizes[:, None]] = values
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (rows**2).sum(1)[:, None] - 2 * rows @ codes.T + (codes**2).sum(1)


def _codebook(rows: np.ndarray, codes: int, rng: np.random.Generator) -> np.ndarray:
    """Means of k-means clusters; an empty cluster keeps its mean."""
    means = rows[rng.choice(len(rows), codes, replace=False)]
    for _ in range(8):
        nearest = _distances(rows, means).argmin(1)
        for code in np.unique(nearest):
            means[code] = rows[nearest == code].mean(0)
    return means


class Grid:
    """Two codebooks, and how many cells a vector visits."""

    def __init__(self, sample: np.ndarray, codes: int, similarity: float, recall: float):
        rng = np.random.default_rng(7)
        self.half = (sample.shape[1] + 1) // 2
        codes = max(1, min(codes, len(sample)))
        self.left = _codebook(sample[:, : self.half], codes, rng)
        self.right = _codebook(sample[:, self.half :], codes, rng)
        self.visits = codes * codes
        # Neighbours at the limit of similarity, in random directions: the
        # hardest ones to find.
        rows = sample[rng.permutation(len(sample))[:512]]
        away = rng.normal(size=rows.shape)
        away -= (away * rows).sum(1, keepdims=True) * rows
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
        near = similarity * rows + np.sqrt(1 - similarity**2) * away
        home = self.cells(near, 1)[:, 0]
        left, right = self._to_codes(rows)
        sums = (left[:, :, None] + right[:, None, :]).reshape(len(rows), -1)
        rank = (sums < sums[np.arange(len(rows)), home][:, None]).sum(1)
        self.visits = int(np.quantile(rank, recall, method="higher")) + 1

    def _to_codes(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _distances(rows[:, : self.half], self.left), _distances(rows[:, self.half :], self.right)

    def cells(self, rows: np.ndarray, most: int | None = None) -> np.ndarray:
        """The nearest cells of each row, nearest first.

        A cell that is i-th on the left and j-th on the right has i * j cells
        before it or at its place, so only small products are looked at.
        """
        most = most or self.visits
        left, right = self._to_codes(rows)
        codes = left.shape[1]
        by_left, by_right = (np.argsort(d, axis=1)[:, :most] for d in (left, right))
        i, j = np.divmod(np.arange(by_left.shape[1] * by_right.shape[1]), by_right.shape[1])
        few = (i + 1) * (j + 1) <= most
        i, j = i[few], j[few]
        at = np.arange(len(rows))[:, None]
        sums = left[at, by_left[:, i]] + right[at, by_right[:, j]]
        order = np.argsort(sums, axis=1, kind="stable")[:, :most]
        return np.take_along_axis(by_left[:, i] * codes + by_right[:, j], order, axis=1)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _join_in_block(limit: float, width: int):
    """Links of a block that connect all it joins: each vector with the
    smallest id that its links in the block reach."""

    def join(block: pa.Table) -> pa.Table:
        from rollstream.llm.vector_links import unit_rows

        ids, home = block["id"].to_numpy(), block["home"].to_numpy(zero_copy_only=False)
        rows = unit_rows(block["v"], width)
        near = rows[~home] @ rows[home].T >= limit
        seen, here = ids[~home], ids[home]
        low_seen, low_here = seen.copy(), here.copy()
        far = np.iinfo(np.int64).max
        while near.size:
            new_seen = np.minimum(low_seen, np.where(near, low_here, far).min(1))
            new_here = np.minimum(low_here, np.where(near, new_seen[:, None], far).min(0))
            if (new_seen == low_seen).all() and (new_here == low_here).all():
                break
            low_seen, low_here = new_seen, new_here
        ids, low = np.concatenate([seen, here]), np.concatenate([low_seen, low_here])
        return pa.table({"a": ids[ids != low], "b": low[ids != low]})

    return join


def _count_in_block(limit: float, width: int):
    """For each vector of a block, the rows of the other side it links with."""

    def count(block: pa.Table) -> pa.Table:
        from rollstream.llm.vector_links import unit_rows

        home = block["home"].to_numpy(zero_copy_only=False)
        rows, copies = unit_rows(block["v"], width), block["copies"].to_numpy()
        near = rows[~home] @ rows[home].T >= limit
        return pa.table({"id": block["id"].to_numpy()[~home], "n": near @ copies[home]})

    return count


def _in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Deal the two sides of every ``key`` so that each pair of rows from the
    two sides meets in one group ``(key, _here, _there)`` of bounded size."""
    sizes = rows.groupBy(key).agg(
        *[F.ceil(F.count(F.when(F.col("home") == h, 1)) / BLOCK_ROWS).cast("int").alias(n) for h, n in ((True, "_h"), (False, "_t"))]
    )
    rows = rows.join(sizes.where("_h > 0 and _t > 0"), key)
    own = F.pmod(F.xxhash64("id"), F.when(F.col("home"), F.col("_h")).otherwise(F.col("_t"))).cast("int")
    rows = rows.withColumn("_own", own).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.when(F.col("home"), F.col("_t")).otherwise(F.col("_h")) - 1))
    )
    return rows.withColumns(
        {
            "_here": F.when(F.col("home"), F.col("_own")).otherwise(F.col("_other")),
            "_there": F.when(F.col("home"), F.col("_other")).otherwise(F.col("_own")),
        }
    ).groupBy(key, "_here", "_there")


def link_vectors(
    table: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    similarity: float = 0.95,
    recall: float = 0.97,
) -> DataFrame:
    """One row per row of ``table``: its id, ``n_links``, ``component_id`` and
    ``kept``.

    Vectors that are null, empty, all zero, or hold null or non-finite numbers
    link with nothing.  Shorter vectors count as filled up with zeros.  Rows
    with equal vectors are linked and take part once, under their smallest id.
    ``recall`` is what one side of a pair finds; either side suffices.
    """
    rows = table.select(F.col(id).alias("id"), F.col(vector).alias("v"))
    usable = rows.where(_usable(F.col("v")) & F.col("id").isNotNull())
    distinct = stage(usable.groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    size = distinct.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    n, width = size["n"], size["width"] or 1
    found = table.sparkSession.createDataFrame([], "a long, b long")
    if n > 1:
        codes = int(min(MOST_CODES, max(2, (n / CELL_ROWS) ** 0.5)))
        sample = distinct.orderBy(F.xxhash64("v"), "id").limit(codes * SAMPLE_PER_CODE).select("v").toArrow()
        grid = Grid(unit_rows(sample["v"], width), codes, similarity, recall)

        @F.arrow_udf("array<int>")
        def visit(column: pa.Array) -> pa.Array:
            from rollstream.llm.vector_links import unit_rows

            cells = grid.cells(unit_rows(column, width)).astype(np.int32)
            ends = np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(cells.ravel()))

        visits = distinct.select("id", "v", F.posexplode(visit("v")).alias("turn", "cell"))
        sides = visits.withColumn("home", F.explode(F.when(F.col("turn") == 0, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))))
        found = _in_blocks(sides.drop("turn"), "cell").applyInArrow(_join_in_block(similarity, width), "a long, b long")
    groups = stage(connected_components(found), "components")
    # Links never leave a component, so counting there finds all of them.
    members = distinct.join(groups, "id").withColumn("home", F.explode(F.array(F.lit(True), F.lit(False))))
    counted = _in_blocks(members, "component").applyInArrow(_count_in_block(similarity, width), "id long, n long")
    counted = counted.groupBy("id").agg(F.sum("n").alias("n"))
    groups = groups.join(counted, "id")
    classes = distinct.join(groups, "id", "left").select(
        "v",
        (F.coalesce("n", "copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    alone = rows.where(~_usable(F.col("v")) | F.col("id").isNull()).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")
    )
    joined = usable.join(classes, "v").select("id", "n_links", "component_id")
    return joined.union(alone).select(
        F.col("id").alias(id), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings, whatever their labels."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
