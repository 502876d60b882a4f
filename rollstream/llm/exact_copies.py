"""Exact duplicates by an extendible-hash index of the texts.

The 64-bit hash of a text is its key.  A directory cuts the key range into
buckets: starting from one bucket, it doubles as long as a bucket holds more
text than it may, and every bucket keeps the first depth at which it fits.
Copies are combined before they move, so a text that fills a third of the
table costs its bucket one entry per task.  Entries with one key form a chain
in which whole texts are compared, so two texts with equal hashes stay apart.
The finished index lies in shared files, each with a range of keys.

Everything is a DataFrame expression.  Null texts count as empty.  Rows that
repeat both id and text are copies like any other: one of them stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.llm.staging import stage
from rollstream.tables import read_table

#: The directory never has more than 2 ** MAX_DEPTH entries.
MAX_DEPTH = 16
BUCKET_BYTES = 256 << 20


def _keyed(docs: DataFrame, text: str) -> DataFrame:
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        F.xxhash64(body).alias("_key"),
        body.alias("_text"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
    )


def _cell(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH)


def directory(keyed: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``(_cell, _bucket)``: the bucket of every slice of the key range.

    A bucket is named by its first cell.  One that stays overfull at the
    greatest depth keeps its entries; they only make a longer task.
    """
    entries = keyed.groupBy("_key").agg(F.max(F.octet_length("_text")).alias("n"))
    cells = entries.groupBy(_cell(F.col("_key")).alias("_cell")).agg(F.sum("n").alias("n"))
    depths = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))))
    first = F.expr(f"_cell - pmod(_cell, shiftleft(1L, {MAX_DEPTH} - depth))")
    depths = depths.withColumn("_bucket", first)
    fits = (
        depths.groupBy("depth", "_bucket")
        .agg(F.sum("n").alias("load"))
        .where((F.col("load") <= bucket_bytes) | (F.col("depth") == MAX_DEPTH))
    )
    return (
        depths.join(fits, ["depth", "_bucket"])
        .groupBy("_cell")
        .agg(F.min_by("_bucket", "depth").alias("_bucket"))
    )


def _chains(keyed: DataFrame, bucket_bytes: int):
    """Rows grouped by bucket, key and whole text, combined before they move."""
    # The directory is bounded by 2 ** MAX_DEPTH rows of 16 bytes.
    buckets = F.broadcast(directory(keyed, bucket_bytes))
    return (
        keyed.withColumn("_cell", _cell(F.col("_key")))
        .join(buckets, "_cell")
        .groupBy("_bucket", "_key", "_text")
    )


def find_copies(
    docs: DataFrame, id: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the largest id with
    the same text), ``group_size``, ``kept`` and ``text_sha256``.

    An empty table gives an empty result; other columns are not read.
    """
    keyed = _keyed(docs.select(id, text), text).withColumn("_id", F.col(f"_row.{id}"))
    keyed = keyed.drop("_row")
    index = (
        _chains(keyed, bucket_bytes)
        .agg(F.max("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("_key", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    index = stage(index.repartitionByRange("_key").sortWithinPartitions("_key"), "text-index")
    rows = keyed.groupBy("_id", "_key", F.sha2("_text", 256).alias("text_sha256")).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    return (
        rows.join(index, ["_key", "text_sha256"])
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
        .select(
            F.col("_id").alias(id),
            "keep_id",
            "group_size",
            (F.col("_id").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1)).alias("kept"),
            "text_sha256",
        )
    )


def drop_copies(
    docs: DataFrame, id: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    keyed = _keyed(docs, text)
    order = F.struct(F.col(f"_row.{id}"), F.xxhash64("_row"))
    kept = _chains(keyed, bucket_bytes).agg(F.max_by("_row", order).alias("_row"))
    return kept.select("_row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents, and which row of each group stays."""
    return find_copies(read_table(spark, data_dir, "documents"))
