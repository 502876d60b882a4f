"""Named records built from positional fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollstream.functions.columns import col_of


def sensor_reading(sensor_id: Column | str, ts: Column | str, temperature: Column | str) -> Column:
    """A ``struct<id string, ts_ms bigint, temperature double>`` from a
    tuple's fields; the timestamp is widened to BIGINT."""
    return F.struct(
        col_of(sensor_id).cast("string").alias("id"),
        col_of(ts).cast("long").alias("ts_ms"),
        col_of(temperature).cast("double").alias("temperature"),
    )
