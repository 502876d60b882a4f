"""Payload builders and deliveries for external stores.

Each sink is two steps.  The payload step is a pure DataFrame transform
(reduce to one write per key where the store is keyed, render the value);
the delivery step sends a DataFrame's partitions to the store from the
executors, one client per task.  Deliveries take a client factory, so the
client library is imported only on executors that use it.  When no service
is reachable, the folder targets in ``rollstream.sinks.keyed`` and
``rollstream.sinks.files`` receive the same payloads.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollstream.sinks.keyed import latest_in_batch
from rollstream.sources import kafka


# -- hash (Redis HSET) -------------------------------------------------------

def hash_entries(df: DataFrame, field: Column, value: Column, order: Column) -> DataFrame:
    """``(field, value, _order)``: the last write per field in ``order``.

    Writing absolute values per field makes a replayed batch idempotent."""
    staged = df.select(
        field.cast("string").alias("field"), value.cast("string").alias("value"), order.alias("_order")
    )
    return latest_in_batch(staged, ["field"], "_order", ["value"])


class RedisHash:
    """Deliver ``(field, value)`` rows to a Redis hash with pipelined HSETs.

    ``client_factory`` returns a client with ``pipeline()`` (for example
    ``lambda: redis.Redis(host=..., port=...)``)."""

    def __init__(self, client_factory: Callable, name: str, batch: int = 1000):
        self.client_factory = client_factory
        self.name = name
        self.batch = batch

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        factory, name, size = self.client_factory, self.name, self.batch

        def send(rows: Iterable) -> None:
            client = factory()
            try:
                pipe = client.pipeline(transaction=False)
                for i, r in enumerate(rows, 1):
                    if r["value"] is None:  # a hash holds no nulls
                        pipe.hdel(name, r["field"])
                    else:
                        pipe.hset(name, r["field"], r["value"])
                    if i % size == 0:
                        pipe.execute()
                pipe.execute()
            finally:
                client.close()

        df.select("field", "value").foreachPartition(send)


# -- search index (Elasticsearch bulk) ---------------------------------------

def index_documents(df: DataFrame, body: Column, doc_id: Column | None = None) -> DataFrame:
    """``(doc_id, body)`` documents; without ``doc_id`` every row is a new
    document (``doc_id`` null), so reruns add copies."""
    return df.select(
        (doc_id.cast("string") if doc_id is not None else F.lit(None).cast("string")).alias("doc_id"),
        body.alias("body"),
    )


class ElasticsearchIndex:
    """Deliver documents with the bulk API, one request per ``batch`` docs.

    ``client_factory`` returns a client with ``bulk(operations=...)``, as
    version 8 of the client has it.  Servers from version 8 on know only the
    document type ``_doc`` and refuse requests that name one; give
    ``doc_type`` for older servers.  A document that the index rejects fails
    the batch."""

    def __init__(self, client_factory: Callable, index: str, doc_type: str | None = None, batch: int = 500):
        self.client_factory = client_factory
        self.index = index
        self.doc_type = doc_type
        self.batch = batch

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        factory, index, size = self.client_factory, self.index, self.batch
        kind = {"_type": self.doc_type} if self.doc_type else {}

        def bulk(client, ops: list) -> None:
            answer = client.bulk(operations=ops)
            if answer["errors"]:
                failed = [i for item in answer["items"] for i in item.values() if i.get("error")]
                raise RuntimeError(f"index {index} rejected {len(failed)} documents, first: {failed[:1]}")

        def send(rows: Iterable) -> None:
            client = factory()
            ops = []
            try:
                for r in rows:
                    action = {"_index": index, **kind}
                    if r["doc_id"] is not None:
                        action["_id"] = r["doc_id"]
                    ops += [{"index": action}, dict(r["body"])]
                    if len(ops) >= 2 * size:
                        bulk(client, ops)
                        ops = []
                if ops:
                    bulk(client, ops)
            finally:
                client.close()

        df.select("doc_id", "body").foreachPartition(send)


# -- Kafka -------------------------------------------------------------------

def kafka_records(df: DataFrame, value: Column, topic: str, key: Column | None = None) -> DataFrame:
    """``(key, value, topic)`` in the shape Spark's Kafka sink writes."""
    return df.select(
        (key.cast("binary") if key is not None else F.lit(None).cast("binary")).alias("key"),
        value.cast("string").alias("value"),
        F.lit(topic).alias("topic"),
    )


class KafkaTopic:
    """Deliver records through Spark's Kafka sink (needs ``spark-sql-kafka``)."""

    def __init__(self, bootstrap_servers: str, topic: str | None = None):
        self.servers = bootstrap_servers
        self.topic = topic

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        writer = df.write.format(kafka.KAFKA_FORMAT).mode("append").option("kafka.bootstrap.servers", self.servers)
        if self.topic:
            writer = writer.option("topic", self.topic)
        writer.save()
