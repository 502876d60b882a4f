"""Mixing sources to target weights.

Targets come from capped water-filling: each source gets words in proportion
to its weight; one whose share is above ``max_epochs`` times its size is
clamped there, and the excess goes to the others by weight, until none is
above.  A source then repeats all its documents a whole number of times, and
a seeded choice of them once more for the fraction that is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rollstream.llm.arrays import word_counts
from rollstream.llm.staging import small_batches, stage
from rollstream.tables import read_table

#: Documents of a source that one task decides together.
ROWS_PER_SHARD = 2000


@F.arrow_udf(LongType())
def count_words(text: pa.Array) -> pa.Array:
    return word_counts(text)


def rank_weights(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """``(source, weight)``: weights dealt to the sources in code-point order,
    null last.  ``sources`` has one row per source."""
    ranked = sources.select("source").withColumn(
        "n", F.expr("row_number() over (order by source asc nulls last)")
    )
    deal = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), ((F.col("n") - 1) % len(weights) + 1).cast("int")
    )
    return ranked.select("source", deal.alias("weight"))


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of ``source_size`` and ``weight``.

    Only sums over the sources come to the driver.  The level rises from
    round to round and ends when no further source is clamped.
    """
    cap = F.col("source_size") * float(max_epochs)
    level, clamped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * level
        found = sources.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("used"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("free"),
            F.count(F.when(full, 1)).alias("clamped"),
        ).first()
        if found["clamped"] == clamped or not found["free"]:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level))
        clamped, level = found["clamped"], max(level, (total - found["used"]) / found["free"])


def _choose(group: pa.Table) -> pa.Table:
    """Take documents once more until their words match the fraction.

    Large documents come first, in seeded order within a factor of two; each
    is taken when that leaves the running sum nearer to its goal, so the rest
    that a group ends with is about half of its smallest document.
    """
    epochs = group["epochs"][0].as_py()
    whole = int(epochs)
    size = group["size"].to_numpy()
    words = size * group["copies"].to_numpy()
    scale = np.frexp(size.astype(float))[1]
    repeats = np.full(len(size), whole, dtype=np.int32)
    owed = 0.0
    for row in np.lexsort((group["dice"].to_numpy(), -scale)):
        owed += (epochs - whole) * words[row]
        if words[row] and owed >= words[row] / 2:
            owed -= words[row]
            repeats[row] += 1
    kept = group.select(["id", "source", "size", "copies", "source_size", "target"])
    return kept.append_column("repeats", pa.array(repeats))


def plan_mix(
    sized: DataFrame,
    weights: DataFrame | None = None,
    max_epochs: float = 3,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    ``sized`` has ``id``, ``source`` and ``size``; ``weights`` has ``source``
    and ``weight`` (default: ``rank_weights``).  The words of the mix are as
    many as those of all sources.  Rows that repeat id, source and size are
    decided together and come back as one row with their number in
    ``copies``.  Null is a source of its own; one without words or without a
    weight has the target 0.  An empty table gives an empty plan.
    """
    rows = stage(
        sized.groupBy("id", "source", "size").agg(F.count(F.lit(1)).alias("copies")), "sizes"
    )
    words = F.sum(F.col("size") * F.col("copies"))
    sizes = rows.groupBy("source").agg(words.alias("source_size"), F.count("*").alias("n"))
    sizes = stage(sizes, "sources")
    weights = rank_weights(sizes) if weights is None else weights
    sources = sizes.join(
        weights.select(F.col("source").alias("_source"), "weight"),
        F.col("source").eqNullSafe(F.col("_source")),
        "left",
    ).drop("_source")
    sources = stage(sources.fillna(0.0, ["weight"]), "weighted")
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = water_fill(sources, total, max_epochs).select(
        F.col("source").alias("_source"), "source_size", "target", "n"
    )
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
    dealt = (
        rows.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("epochs", F.coalesce(epochs, F.lit(0.0)))
        .withColumn("dice", F.xxhash64("id", "size", F.lit(seed)))
        .withColumn("shard", F.expr(f"pmod(dice, ceil(n / {ROWS_PER_SHARD}))"))
        .drop("_source", "n")
    )
    kind = dict(rows.dtypes)
    return dealt.groupBy("source", "shard").applyInArrow(
        _choose,
        f"id {kind['id']}, source {kind['source']}, size long, copies long, "
        "source_size long, target double, repeats int",
    )


def _sized(docs: DataFrame, id: str, text: str, source: str) -> DataFrame:
    small_batches(docs.sparkSession)
    return docs.select(
        F.col(id).alias("id"), F.col(source).alias("source"), count_words(text).alias("size")
    )


def mix(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """``docs`` as the mix holds them: rows left out, once, or repeated."""
    plan = plan_mix(_sized(docs, id, text, source), **options).where("repeats > 0")
    plan = plan.select(*[F.col(c).alias(f"_{c}") for c in ("id", "source", "size")], F.sequence(F.lit(1), "repeats").alias("epochs"))
    # Rows travel whole, so their own columns may have any name.
    rows = docs.select(F.struct("*").alias("row"), F.col(id).alias("id"), F.col(source).alias("source"), count_words(text).alias("size"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("id", "source", "size")]
    return rows.join(plan, same).select("row", F.explode("epochs")).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all documents takes from each, with weights 1,
    2 and 3 over the sources and at most three epochs of any source."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(_sized(docs, "doc_id", "text", "source"))
    return plan.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("repeats")).alias("taken"),
    )
