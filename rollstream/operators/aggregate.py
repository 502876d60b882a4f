"""Grouped (one row per key) aggregates.

All of these are ``groupBy().agg()`` with built-in aggregate functions, so
Spark combines partially on the map side before the shuffle: a hot key costs
one partial row per task, not one shuffled row per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollstream.functions.columns import col_of


def exact_sum(value: Column | str, scale: int = 2) -> Column:
    """Sum of non-null values with ``scale`` decimals, computed exactly as a
    long in units of ``10**-scale`` and returned as a double (null if none).
    The result does not depend on partitioning or the order of addition."""
    scaled = F.round(col_of(value) * F.lit(10**scale)).cast("long")
    return F.sum(scaled).cast("double") / F.lit(float(10**scale))


def count_by(df: DataFrame, keys: list[str] | str, name: str = "cnt") -> DataFrame:
    """Rows per key, as BIGINT."""
    keys = [keys] if isinstance(keys, str) else keys
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: list[str] | str, value: str, name: str) -> DataFrame:
    """Grouped sum of a column (the batch word count's ``groupBy(0).sum(1)``)."""
    keys = [keys] if isinstance(keys, str) else keys
    return df.groupBy(*keys).agg(F.sum(value).cast("long").alias(name))


def latest_per_key(
    df: DataFrame, keys: list[str] | str, order: str, fields: list[str]
) -> DataFrame:
    """For each key, the fields of its row with the largest ``order`` value.

    One ``max_by`` per field is a map-side-combinable aggregate, so this costs
    one shuffle of partial results, not a sort of the whole table; with
    fixed-width fields its buffers stay in the hash aggregate.  Rows that tie
    on ``order`` must be copies of each other (as redeliveries are), or the
    fields may come from different rows.
    """
    keys = [keys] if isinstance(keys, str) else keys
    picks = [
        (F.max(order) if f == order else F.max_by(F.col(f), F.col(order))).alias(f) for f in fields
    ]
    return df.groupBy(*keys).agg(*picks)
