"""Clusters and hard negatives against brute force on small made-up vectors."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollstream.llm import centroids, hard_negatives
from rollstream.llm.centroids import VantageTree, cluster_vectors
from rollstream.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, v int, cluster string"


def vectors(n: int, width: int, seed: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    middles = rng.normal(size=(6, width))
    rows = []
    for k in range(n):
        # Coarse steps and copies make ties.
        near = np.round(4 * (middles[rng.integers(6)] + 0.4 * rng.normal(size=width))) / 4
        rows.append((k, [float(x) for x in near], int(rng.integers(4)), "x", 1, "y"))
    rows += [(n + k, rows[k % 3][1], k % 5, "x", 1, "y") for k in range(40)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0] * (width - 1), [nan] * width, [inf] + [0.0] * (width - 1), [None] * width, [0.0] * width, [3e38] * width]
    rows += [(n + 100 + k, v, 1, "x", 1, "y") for k, v in enumerate(odd)]
    return rows + [(n + 200, rows[0][1], None, "x", 1, "y")]


def usable(rows, width=None):
    return [r for r in rows if r[1] is not None and all(x is not None and abs(x) < 1e30 for x in r[1]) and (width is None or len(r[1]) == width)]


@pytest.mark.parametrize("count", [1, 2, 5, 16, 300])
def test_tree_finds_the_first_of_the_nearest(count):
    rng = np.random.default_rng(count)
    points = rng.integers(-6, 7, size=(count, 3))
    rows = rng.integers(-8, 9, size=(2000, 3))
    away = ((rows[:, None] - points[None]) ** 2).sum(2)
    number, distance = VantageTree(points).nearest(rows)
    assert (number == away.argmin(1)).all() and (distance == away.min(1)).all()


def expected_clusters(rows, width, clusters, rounds):
    rows = [(r[0], np.floor(64 * np.array(r[1])).astype(int)) for r in usable(rows, width)]
    first = sorted(rows, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:clusters]
    means, values = np.array([r[1] for r in first]), np.array([r[1] for r in rows])
    for turn in range(rounds + 1):
        away = ((values[:, None] - means[None]) ** 2).sum(2)
        nearest = away.argmin(1)
        if turn < rounds:
            for k in set(nearest):
                means[k] = values[nearest == k].sum(0) // (nearest == k).sum()
    return {r[0]: (k, d) for r, k, d in zip(rows, nearest.tolist(), away.min(1).tolist())}


def test_clusters_equal_brute_force(spark):
    rows = vectors(400, 8, 1)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = cluster_vectors(table, clusters=9, width=8).collect()
    expected = expected_clusters(rows, 8, 9, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found} == expected and len(found) == len(expected)
    assert {r["inertia"] for r in found} == {sum(d for _, d in expected.values())}
    for r in found:
        assert r["cluster_inertia"] == sum(d for k, d in expected.values() if k == r["cluster"])


def test_few_and_no_vectors(spark):
    rows = vectors(3, 8, 2)[:2]
    assert [r["distance"] for r in cluster_vectors(spark.createDataFrame(rows, SCHEMA), width=8).collect()] == [0, 0]
    empty = spark.createDataFrame([], SCHEMA)
    assert cluster_vectors(empty).collect() == []
    assert mine_hard_negatives(empty, F.col("vec_id") == 0).collect() == []


def expected_negatives(rows, step, width, low=30, high=90):
    rows = [r for r in usable(rows) if r[2] is not None]
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    values = np.array([np.floor(256 * np.array(list(r[1]) + [0.0] * (width - len(r[1])))) for r in rows])
    found = set()
    for a in np.flatnonzero(ids % step == 0):
        scores = (values @ values[a]).astype(int)
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and low * scores[p] <= 100 * scores[i] <= high * scores[p]]
            found |= {(ids[a], ids[p], k + 1, ids[i], scores[p], scores[i]) for k, i in enumerate(fits[:10])}
    return found


@pytest.mark.parametrize("width", [3, 20])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, width):
    # Small blocks, so that anchors and vectors meet in many of them.
    for name, size in {"ANCHORS": 20, "LEAST_ROWS": 150, "ANCHORS_AT_ONCE": 7, "ROWS_AT_ONCE": 64}.items():
        monkeypatch.setattr(hard_negatives, name, size)
    rows = vectors(600, width, 3)
    table = spark.createDataFrame(rows + rows[:9], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    expected = expected_negatives(rows, 10, width)
    assert len(expected) > 500
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_the_index_returns_all_pairs_above_a_threshold():
    rng = np.random.default_rng(4)
    rows, anchors = (np.round(100 * rng.normal(size=(n, 33)) * np.linspace(3, 0.1, 33)) for n in (500, 40))
    index, scores = hard_negatives.Index(rows), anchors @ rows.T
    for share in (0.05, 0.3, 0.9, 1.0):
        least = np.quantile(scores, 1 - share, axis=1)
        anchor, row, score = index.above(anchors, least)
        assert set(zip(anchor, row)) == set(zip(*np.nonzero(scores >= least[:, None])))
        assert (score == scores[anchor, row]).all()


def test_module_limits():
    assert centroids.LONGEST**2 * 4 <= 2**53 and hard_negatives.LONGEST <= 2**53
