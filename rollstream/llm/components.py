"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollstream.llm.staging import stage


def _pairs(u, v) -> tuple:
    return F.col(u).alias("u"), F.col(v).alias("v")


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links``, a table of two columns
    of ids; the component is the smallest id that links reach.

    Large-star and small-star rounds alternate: each node's larger
    neighbours, then its smaller ones, move to its smallest neighbour, until
    every link leads to the smallest id of its component.  The number of links
    never grows, a round is a few joins on node ids, and each round's links
    are written to the shared folder.
    """
    a, b = links.columns
    links = stage(links.where(F.col(a) != F.col(b)).select(*_pairs(a, b)).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(*_pairs("v", "u")))
        least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        stars = both.where("v > u").join(least, "u").select(*_pairs("v", "low")).where("u != v").distinct()
        down = stars.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        least = down.groupBy("u").agg(F.min("v").alias("low"))
        moved = down.join(least, "u").select(*_pairs("v", "low")).where("u != v")
        links = stage(moved.union(least.select(*_pairs("u", "low"))).distinct(), "links")
        found = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == before:
            break
        before = found
    roots = links.select(F.col("v").alias("id")).distinct()
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        roots.select("id", F.col("id").alias("component"))
    )
