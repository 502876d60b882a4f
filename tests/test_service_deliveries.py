"""Redis and Elasticsearch deliveries, driven against recording clients."""

import pytest
from pyspark.sql import functions as F

from rollstream.plans import deliveries
from rollstream.session import local_path
from rollstream.sinks.services import ElasticsearchIndex, RedisHash, hash_entries, index_documents
from tests.recording_clients import (
    Factory,
    RecordingElasticsearch,
    RecordingRedis,
    RejectingElasticsearch,
    calls,
)


def running_counts(spark):
    rows = [(i, w, n) for i, (w, n) in enumerate([(w, n) for n in range(1, 7) for w in ("hello", "world")])]
    return spark.createDataFrame(rows, "seq bigint, word string, cnt bigint").repartition(3)


def test_redis_hash_gets_last_write_per_field(spark, scratch):
    folder = local_path(scratch)
    payload = hash_entries(running_counts(spark), F.col("word"), F.col("cnt"), F.col("seq"))
    sink = RedisHash(Factory(RecordingRedis, folder), "wordcount", batch=1)
    sink.write_batch(payload, 0)
    sink.write_batch(payload, 0)  # a replayed batch writes the same values again
    hash_state = {}
    for call, name, field, value in calls(folder):
        assert call == "hset" and name == "wordcount"
        hash_state[field] = value
    assert hash_state == {"hello": "6", "world": "6"}


def test_index_bulk_requests_carry_ids_only_when_given(spark, scratch):
    folder = local_path(scratch)
    counts = running_counts(spark)
    body = F.create_map(F.lit("word"), F.col("word"), F.lit("count"), F.col("cnt").cast("string"))
    sink = ElasticsearchIndex(Factory(RecordingElasticsearch, folder), "wordcount", doc_type="_doc", batch=5)
    sink.write_batch(index_documents(counts, body), 0)
    sink.write_batch(index_documents(counts, body, doc_id=F.col("word")), 1)
    actions, docs = [], []
    for call, ops in calls(folder):
        assert call == "bulk" and len(ops) % 2 == 0 and len(ops) <= 10
        actions += ops[0::2]
        docs += ops[1::2]
    assert len(actions) == 24
    assert all(a["index"]["_index"] == "wordcount" and a["index"]["_type"] == "_doc" for a in actions)
    with_ids = [a for a in actions if "_id" in a["index"]]
    assert sorted({a["index"]["_id"] for a in with_ids}) == ["hello", "world"] and len(with_ids) == 12
    assert sorted({d["count"] for d in docs}) == [str(n) for n in range(1, 7)]


def test_rejected_documents_fail_the_batch(spark, scratch):
    docs = index_documents(running_counts(spark), F.create_map(F.lit("word"), F.col("word")))
    sink = ElasticsearchIndex(Factory(RejectingElasticsearch, local_path(scratch)), "wordcount")
    with pytest.raises(Exception, match="rejected 1 documents"):
        sink.write_batch(docs, 0)


def land(spark, folder, part, rows):
    rows = spark.createDataFrame(rows, "reading_id long, sensor_id string, ts_ms long, temperature double, arrival_ts timestamp")
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/readings.parquet")


def test_jobs_send_to_services_and_resume(spark, scratch):
    """A late copy of an old reading leaves the newest temperature in place,
    and a job called again with its folder sends only what changed."""
    data, job, sent = f"{scratch}/data", f"{scratch}/job", local_path(f"{scratch}/sent")
    redis = RedisHash(Factory(RecordingRedis, sent), "latest")
    land(spark, data, 0, [(1, "a", 1, 10.0, None), (2, "a", 2, 20.0, None), (3, "b", 3, 30.0, None)])
    deliveries.sensor_latest_hash(spark, data, job, redis)
    first = len(calls(sent))
    land(spark, data, 1, [(1, "a", 1, 10.0, None), (4, "c", 4, 40.0, None)])
    held = deliveries.sensor_latest_hash(spark, data, job, redis)
    want = {"a": "20.0", "b": "30.0", "c": "40.0"}
    assert {r.field: r.value for r in held.collect()} == want
    state = {}
    for _, name, field, value in calls(sent):
        assert name == "latest" and state.get(field, value) == value
        state[field] = value
    assert state == want and first == 2 and len(calls(sent)) == 4
