"""The training corpus: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written as Parquet and read again as the ``docs`` of the next stage.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollstream.llm import exact_copies, language, mixing, packing, shingle_join
from rollstream.llm.staging import stage
from rollstream.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a known language; texts without letters go."""
    return language.with_known_language(docs)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return shingle_join.without_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents left out or repeated until the sources meet their weights."""
    return mixing.mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents and their places in the sequences."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_equal_texts),
    ("near duplicates", one_of_near_duplicates),
    ("mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
