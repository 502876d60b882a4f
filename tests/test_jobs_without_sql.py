"""Jobs whose result SQL cannot state, checked against brute force in
plain Python over the same tables."""

import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollstream.plans import deliveries, hooks, text_streams


@pytest.fixture(scope="module")
def topic_rows(sf001):
    t = pq.read_table(f"{sf001}/sensor_messages.parquet", columns=["partition", "offset", "value"])
    return [(r["partition"], r["offset"], r["value"]) for r in t.to_pylist()]


@pytest.fixture(scope="module")
def reading_rows(sf001):
    t = pq.read_table(f"{sf001}/readings.parquet", columns=["reading_id", "sensor_id", "ts_ms", "temperature"])
    return t.to_pylist()


def decoded(v):
    return None if v is None else v.decode("utf-8", "replace")


def test_processing_time_stamps(spark, sf001):
    start = int(time.time() * 1000)
    df = text_streams.stamp_processing_time(spark, sf001)
    rows = df.collect()
    end = int(time.time() * 1000)
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    assert sorted(r.line_id for r in rows) == sorted(r.line_id for r in lines.select("line_id").collect())
    assert all(start <= r.stamp_ms <= end for r in rows)


def test_lifecycle_hooks_see_every_row(spark, sf001):
    records = hooks.lifecycle_hooks(spark, sf001).collect()
    assert sum(r.rows for r in records) == spark.read.parquet(f"{sf001}/text_lines.parquet").count()
    assert all(r.closed_ms >= r.opened_ms and r.batch_id >= 0 for r in records)


def test_custom_sink_ends_with_word_totals(spark, sf001):
    from rollstream.plans.words import word_count

    delivered = hooks.udf_custom_sink(spark, sf001)
    last = delivered.groupBy("word").agg(F.max_by("cnt", "epoch").alias("cnt"))
    want = {r.word: r.cnt for r in word_count(spark, sf001).collect()}
    assert {r.word: r.cnt for r in last.collect()} == want


def test_reading_documents_collapse_copies(spark, sf001, reading_rows):
    got = {r.doc_id: dict(r.body) for r in deliveries.readings_index_docs(spark, sf001).collect()}
    want = {}
    for r in reading_rows:
        body = {"sensor_id": r["sensor_id"]}
        if r["ts_ms"] is not None:
            body["ts_ms"] = str(r["ts_ms"])
        if r["temperature"] is not None:
            body["temperature"] = repr(r["temperature"])
        want[str(r["reading_id"])] = body
    assert got == want
