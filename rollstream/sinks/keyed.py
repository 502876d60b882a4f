"""A keyed table in a folder: the last write per key wins.

Each batch (or micro-batch) is written to its own ``batch_id=<n>`` folder,
overwriting whatever an earlier attempt of the same batch left, so replaying
a batch leaves the table unchanged.  Reading takes, per key, the row of the
highest batch (and, within a batch, the highest ``order`` value) with one
map-side-combined ``max_by`` aggregation.

It is the stand-in target for keyed sinks (a Redis hash, an index with
document ids, an upserted table) when no such service is reachable, and the
payload written here is exactly what those sinks receive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedFolder:
    """``order_first``: a late row with a lower ``order`` value never replaces
    a newer one, whatever batch brings it."""

    def __init__(self, path: str, keys: list[str], order: str | None = None, order_first: bool = False):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = order
        self.order_first = order_first

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch's rows (idempotent per ``batch_id``)."""
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Current content: one row per key, from its latest write."""
        raw = spark.read.parquet(self.path)
        fields = [c for c in raw.columns if c not in ("batch_id", *self.keys)]
        rank = [F.col("batch_id")] + ([F.col(self.order)] if self.order else [])
        rank = rank[::-1] if self.order_first else rank
        rec = F.struct(*[F.col(c).alias(c) for c in fields])
        latest = raw.groupBy(*self.keys).agg(F.max_by(rec, F.struct(*rank)).alias("_r"))
        return latest.select(*self.keys, *[F.col("_r").getField(c).alias(c) for c in fields])


def latest_in_batch(df: DataFrame, keys: list[str], order: str, fields: list[str]) -> DataFrame:
    """Reduce a batch to the last write per key (in ``order``), so a keyed
    sink receives one write per key instead of one per record."""
    rec = F.struct(*[F.col(c).alias(c) for c in [order, *fields]])
    red = df.groupBy(*keys).agg(F.max_by(rec, F.col(order)).alias("_r"))
    return red.select(*keys, *[F.col("_r").getField(c).alias(c) for c in [order, *fields]])
