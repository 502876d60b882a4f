"""Clusters of vectors around moving centroids, in exact integers.

Every round builds a vantage-point tree over the centroids and sends it to all
tasks.  A vector walks the tree best first: it takes the branch that can hold
the nearest centroid, and drops the branches that can't.  Sums of each
cluster are combined within tasks, so a round moves a few rows per cluster.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.llm.staging import stage
from rollstream.tables import read_table

#: Centroids that a leaf compares one by one.
LEAF = 4
#: Cells of the table of open branches that are held at once.
CELLS = 1 << 21
#: Longer vectors (scaled) would leave exact arithmetic.
LONGEST = float(1 << 25)


class VantageTree:
    """Finds the nearest of many centroids; of equally near ones, the first.

    A branch is a vantage point and the centroids within and beyond its
    median distance.  ``near`` and ``far`` are the least and the greatest
    distance of a branch's centroids from the vantage point above it.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids.astype(np.int64)
        self.members: list[np.ndarray] = []  # a leaf's centroids, or the vantage point
        self.children: list[tuple[tuple[int, float, float], ...]] = []
        self._grow(np.arange(len(centroids)))

    def _grow(self, numbers: np.ndarray) -> int:
        node = len(self.members)
        if len(numbers) <= LEAF:
            self.members.append(numbers)
            self.children.append(())
            return node
        vantage, rest = numbers[:1], numbers[1:]
        away = np.sqrt(((self.centroids[rest] - self.centroids[vantage]) ** 2).sum(1))
        order = np.argsort(away, kind="stable")
        self.members.append(vantage)
        self.children.append(())
        half = len(rest) // 2
        self.children[node] = tuple(
            (self._grow(np.sort(rest[part])), away[part].min(), away[part].max()) for part in (order[:half], order[half:])
        )
        return node

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and squared distance, per row."""
        step = max(1, CELLS // len(self.members))
        parts = [self._search(rows[at : at + step]) for at in range(0, len(rows), step)]
        return tuple(np.concatenate([part[k] for part in parts]) for k in (0, 1))

    def _search(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best = np.full(len(rows), np.iinfo(np.int64).max)
        number = np.full(len(rows), len(self.centroids))
        # The least distance that each open branch may have to offer.
        bound = np.full((len(rows), len(self.members)), np.inf)
        bound[:, 0] = 0
        walking = np.arange(len(rows))
        while len(walking):
            node = bound[walking].argmin(1)
            least = bound[walking, node]
            # A branch that may hold an equally near centroid stays open.
            open_ = least <= np.sqrt(best[walking].astype(np.float64)) * (1 + 1e-9)
            walking, node, least = walking[open_ & (least < np.inf)], node[open_ & (least < np.inf)], least[open_ & (least < np.inf)]
            bound[walking, node] = np.inf
            for one in np.unique(node):
                here = walking[node == one]
                away = ((rows[here, None, :] - self.centroids[self.members[one]]) ** 2).sum(2)
                first = away.argmin(1)
                found, name = away[np.arange(len(here)), first], self.members[one][first]
                better = (found < best[here]) | ((found == best[here]) & (name < number[here]))
                best[here[better]], number[here[better]] = found[better], name[better]
                for child, near, far in self.children[one]:
                    reach = np.sqrt(away[:, 0].astype(np.float64))
                    least_here = np.maximum(near - reach, reach - far) * (1 - 1e-9) - 1e-6
                    bound[here, child] = np.maximum(np.maximum(least_here, least[node == one]), 0)
        return number, best


def _assigned(centroids: np.ndarray, rows: DataFrame) -> DataFrame:
    """``rows`` with the number of the nearest centroid and the distance."""
    tree = rows.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    @F.arrow_udf("cluster int, distance long")
    def assign(column: pa.Array) -> pa.Array:
        values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        cluster, distance = tree.value.nearest(values.reshape(len(column), -1))
        return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance)], ["cluster", "distance"])

    return rows.withColumn("near", assign("v"))


def scaled(vector: str, width: int, scale: int) -> Column:
    """Components times ``scale``, rounded down; null where the vector is null,
    has another width, or holds something other than finite numbers."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size(vector) == width)
    whole = F.transform(F.when(usable, F.col(vector)), lambda x: F.floor(x.cast("double") * scale))
    length = F.aggregate(whole, F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    return F.when(length < LONGEST**2, whole)


def _moved(centroids: np.ndarray, rows: DataFrame) -> np.ndarray:
    """Means of the clusters, rounded down; an empty one stays."""
    width = centroids.shape[1]
    sums = [F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(width)]
    found = _assigned(centroids, rows).groupBy("near.cluster").agg(F.count("*").alias("n"), *sums).collect()
    centroids = centroids.copy()
    for row in found:
        centroids[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(width)]
    return centroids


def cluster_vectors(
    table: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    clusters: int = 16,
    rounds: int = 3,
    width: int = 64,
    scale: int = 64,
    seed: int = 1,
) -> DataFrame:
    """One row per usable vector: its id, cluster, squared distance, the sums of
    distances over its cluster and over all, and a digest of its centroid.

    Vectors of another width, or with null or non-finite components, take no
    part, nor do those of a length (scaled) of 2^25 and more.  Clusters start
    from the vectors with the smallest hashes of seed and id; rows without an id
    start none.  Fewer vectors than clusters give fewer clusters; no vectors give
    no rows.  Repeated rows count each.
    """
    rows = stage(
        table.select(F.col(id).alias("id"), scaled(vector, width, scale).alias("v")).where("v IS NOT NULL"), "vectors"
    )
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.where("id IS NOT NULL").orderBy(chance, "v").limit(clusters).select("v").collect()
    centroids = np.array([row["v"] for row in first], dtype=np.int64).reshape(-1, width)
    if not first:
        centroids = np.zeros((1, width), dtype=np.int64)
    for _ in range(rounds):
        centroids = _moved(centroids, rows)
    found = stage(_assigned(centroids, rows).select("id", "near.cluster", "near.distance"), "clusters")
    inertia = {r["cluster"]: r["sum(distance)"] for r in found.groupBy("cluster").sum("distance").collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = table.sparkSession.createDataFrame(
        [(k, inertia.get(k, 0), sum(inertia.values()), digest) for k, digest in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of all embeddings."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
