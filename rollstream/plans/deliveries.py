"""Delivery jobs: running word counts and readings sent to external stores.

Each job is a stream: text lines (file source) or readings (the replay
source) flow in micro-batches; per-record running values continue across
micro-batches from per-key totals in the state store (``BatchFold``), the payload is built with
Column expressions and reduced to one write per key where the store is
keyed, and each micro-batch is handed to its target under its batch id, so a
replayed micro-batch rewrites the same writes.  Targets here are folders
under the shared folder (``KeyedFolder`` for keyed stores, ``RecordFolder``
for append-only ones) and SQLite for the SQL upsert; a job's
``service`` (a ``KafkaTopic``, ``RedisHash`` or ``ElasticsearchIndex``) is sent
each batch from there.  Every job returns what its folder holds afterwards;
called again with the same ``job_dir`` it goes on where it stopped.
"""

from __future__ import annotations

import functools
import os
import sqlite3
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.functions.render import fixed_decimals, record_text, text_of, tuple_text
from rollstream.operators.rolling import running_count, running_sum
from rollstream.operators.tokenize import tokenize_space
from rollstream.plans.sensors import HIGH_THRESHOLD, READING_COLUMNS
from rollstream.plans.streams import readings_stream
from rollstream.plans.text_streams import lines_stream
from rollstream.plans.words import word_count
from rollstream.session import fresh_dir, local_path
from rollstream.sinks.database import KeyedTable, UpsertTable
from rollstream.sinks.dialects import SQLITE, Dialect
from rollstream.sinks.files import Outbox, RecordFolder, write_text_files
from rollstream.sinks.keyed import KeyedFolder, latest_in_batch
from rollstream.sinks.services import hash_entries, index_documents, kafka_records
from rollstream.streaming.batches import BatchFold, fold_each_batch
from rollstream.streaming.run import each_batch
from rollstream.tables import stream_table


def token_order() -> Column:
    """A token's place in the input, ``(line_id, pos)``, as one sortable value."""
    return F.struct("line_id", "pos")


def readings_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings through Spark's file source, for jobs whose result does not
    depend on delivery order: the vectorised Parquet reader, and
    ``maxFilesPerTrigger`` can cap a micro-batch."""
    return stream_table(spark, data_dir, "readings").select(*READING_COLUMNS)


def deliver_running_counts(
    spark: SparkSession, lines: DataFrame, base: str, emit: Callable[[DataFrame, int], None], shared: bool = False
) -> None:
    """Stream running word counts of ``lines`` (space tokens, empty ones
    dropped, in ``(line_id, pos)`` order) and hand each micro-batch's
    ``(line_id, pos, word, cnt)`` rows to ``emit(rows, batch_id)``; ``shared``
    rows are written more than once."""
    tokens = tokenize_space(lines, carry=["line_id"], keep_empty=False)
    fold = BatchFold(spark, f"{base}/state", ["word"], ["line_id", "pos"], {"cnt": running_count()})
    each_batch(tokens, fold_each_batch(fold, emit, shared), f"{base}/checkpoint")


def count_text(word: str = "word", n: str = "cnt") -> Column:
    """``(word,n)``, the way a word-count tuple prints."""
    return tuple_text(word, n)


def word_count_text_files(spark: SparkSession, data_dir: str, num_files: int = 1) -> DataFrame:
    """Final word totals written as ``(word,cnt)`` lines into exactly
    ``num_files`` files of a new folder (an existing folder is refused)."""
    path = fresh_dir(spark, "word-totals-text")
    totals = word_count(spark, data_dir)
    write_text_files(totals.select(count_text().alias("value")), path, num_files)
    return spark.read.option("lineSep", "\n").text(path)


def _keyed_hash(spark, name: str, job_dir: str | None, service) -> Outbox:
    return Outbox(KeyedFolder(job_dir or fresh_dir(spark, name), ["field"], "_order"), service)


def hash_sink_word_totals(
    spark: SparkSession, data_dir: str, job_dir: str | None = None, service=None
) -> DataFrame:
    """Hash keyed by word holding each word's running count; the last
    write per word wins, so the hash ends with every word's total."""
    target = _keyed_hash(spark, "hash-word", job_dir, service)

    def emit(rows: DataFrame, batch_id: int) -> None:
        target.write_batch(hash_entries(rows, F.col("word"), F.col("cnt"), token_order()), batch_id)

    deliver_running_counts(spark, lines_stream(spark, data_dir), target.path + "-job", emit)
    return target.read(spark).select("field", "value")


def redis_hash_word_count(
    spark: SparkSession, data_dir: str, job_dir: str | None = None, service=None
) -> DataFrame:
    """Hash ``wordcount`` with the running count as field and the word as
    value: per count, the word of the last token that reached it."""
    target = _keyed_hash(spark, "hash-count", job_dir, service)

    def emit(rows: DataFrame, batch_id: int) -> None:
        target.write_batch(hash_entries(rows, F.col("cnt"), F.col("word"), token_order()), batch_id)

    deliver_running_counts(spark, lines_stream(spark, data_dir), target.path + "-job", emit)
    return target.read(spark).select("field", "value")


def sensor_latest_hash(
    spark: SparkSession, data_dir: str, job_dir: str | None = None, service=None
) -> DataFrame:
    """Hash keyed by sensor id holding the latest delivered temperature: that
    of the largest reading id so far, whichever micro-batch brought it."""
    target = _keyed_hash(spark, "hash-sensor", job_dir, service)

    latest = readings_files_stream(spark, data_dir).groupBy(F.col("sensor_id").alias("field")).agg(
        F.max_by(text_of("temperature"), "reading_id").alias("value"), F.max("reading_id").alias("_order")
    )
    each_batch(latest, target.write_batch, target.path + "-checkpoint", "update")
    return target.read(spark).select("field", "value")


def count_document(word: str = "word", n: str = "cnt") -> Column:
    """Search document body: word and count, both as strings."""
    return F.create_map(F.lit("word"), F.col(word), F.lit("count"), F.col(n).cast("string"))


def index_word_count_docs(
    spark: SparkSession, data_dir: str, job_dir: str | None = None, service=None
) -> DataFrame:
    """One id-less document per running count in index ``wordcount``."""
    index = Outbox(RecordFolder(job_dir or fresh_dir(spark, "index-wordcount")), service)

    def emit(rows: DataFrame, batch_id: int) -> None:
        index.write_batch(index_documents(rows, count_document()), batch_id)

    deliver_running_counts(spark, lines_stream(spark, data_dir), index.path + "-job", emit)
    return index.read(spark).select(
        F.col("body")["word"].alias("word"), F.col("body")["count"].alias("count")
    )


def index_docs_with_ids(
    spark: SparkSession, data_dir: str, job_dir: str | None = None, service=None
) -> DataFrame:
    """Running counts indexed with the word as document id: one current
    document per word, unchanged by replays and reruns."""
    index = Outbox(KeyedFolder(job_dir or fresh_dir(spark, "index-ids"), ["doc_id"], "_order"), service)

    def emit(rows: DataFrame, batch_id: int) -> None:
        docs = rows.select(
            F.col("word").alias("doc_id"), count_document().alias("body"), token_order().alias("_order")
        )
        index.write_batch(latest_in_batch(docs, ["doc_id"], "_order", ["body"]), batch_id)

    deliver_running_counts(spark, lines_stream(spark, data_dir), index.path + "-job", emit)
    return index.read(spark).select(
        "doc_id", F.col("body")["word"].alias("word"), F.col("body")["count"].alias("count")
    )


def reading_document() -> Column:
    """Reading as a document body of text values; null fields left out."""
    entries = F.array(
        F.struct(F.lit("sensor_id").alias("k"), F.col("sensor_id").alias("v")),
        F.struct(F.lit("ts_ms").alias("k"), F.col("ts_ms").cast("string").alias("v")),
        F.struct(F.lit("temperature").alias("k"), F.col("temperature").cast("string").alias("v")),
    )
    return F.map_from_entries(F.filter(entries, lambda e: e["v"].isNotNull()))


def readings_index_docs(
    spark: SparkSession, data_dir: str, job_dir: str | None = None, service=None
) -> DataFrame:
    """Readings indexed with the reading id as document id, so redelivered
    copies collapse into one document."""
    index = Outbox(KeyedFolder(job_dir or fresh_dir(spark, "index-readings"), ["doc_id"], "_order"), service)

    def emit(batch: DataFrame, batch_id: int) -> None:
        docs = batch.select(
            F.col("reading_id").cast("string").alias("doc_id"),
            reading_document().alias("body"),
            F.col("reading_id").alias("_order"),
        )
        index.write_batch(latest_in_batch(docs, ["doc_id"], "_order", ["body"]), batch_id)

    each_batch(readings_files_stream(spark, data_dir), emit, index.path + "-checkpoint")
    return index.read(spark).select("doc_id", "body")


def kafka_sink_word_count(
    spark: SparkSession, data_dir: str, job_dir: str | None = None, service=None
) -> DataFrame:
    """Every running count as keyless text ``(word,n)`` on topic
    ``wordcount``, also printed as lines."""
    base = job_dir or fresh_dir(spark, "kafka-wordcount")
    topic = Outbox(RecordFolder(f"{base}/topic"), service)
    printed = RecordFolder(f"{base}/printed", text=True)

    def emit(rows: DataFrame, batch_id: int) -> None:
        topic.write_batch(kafka_records(rows, count_text(), "wordcount"), batch_id)
        printed.write_batch(rows.select(count_text()), batch_id)

    deliver_running_counts(spark, lines_stream(spark, data_dir), f"{base}/job", emit, shared=True)
    return topic.read(spark).select("key", "value", "topic")


def kafka_encode_rollups(
    spark: SparkSession, data_dir: str, job_dir: str | None = None, service=None
) -> DataFrame:
    """Per-sensor running roll-ups on a topic as ``(id,ts,sum,cnt)`` text
    keyed by sensor id; the sum is exact with two decimals.  The roll-up
    continues across micro-batches from per-sensor state."""
    base = job_dir or fresh_dir(spark, "kafka-rollups")
    topic = Outbox(RecordFolder(f"{base}/topic"), service)
    fold = BatchFold(
        spark,
        f"{base}/state",
        ["sensor_id"],
        ["reading_id"],
        {"temp_sum": running_sum("temperature", scale=2, as_decimal=True), "cnt": running_count()},
    )

    def emit(rows: DataFrame, batch_id: int) -> None:
        value = tuple_text("sensor_id", "ts_ms", fixed_decimals("temp_sum"), "cnt")
        key = F.encode(F.col("sensor_id"), "UTF-8")
        topic.write_batch(kafka_records(rows, value, "rollups", key=key), batch_id)

    each_batch(readings_stream(spark, data_dir, base), fold_each_batch(fold, emit), f"{base}/checkpoint")
    return topic.read(spark).select("key", "value")


def fan_out_word_counts(
    spark: SparkSession, data_dir: str, job_dir: str | None = None, service=None
) -> DataFrame:
    """Each running count sent to a Kafka topic and to a text folder; each
    micro-batch is computed once and persisted while both sinks write."""
    base = job_dir or fresh_dir(spark, "fan-out")
    topic = Outbox(RecordFolder(f"{base}/kafka"), service)
    text = RecordFolder(f"{base}/text", text=True)

    def emit(rows: DataFrame, batch_id: int) -> None:
        values = rows.select(count_text().alias("value"))
        topic.write_batch(kafka_records(values, F.col("value"), "wordcount"), batch_id)
        text.write_batch(values, batch_id)

    deliver_running_counts(spark, lines_stream(spark, data_dir), f"{base}/job", emit, shared=True)
    return topic.read(spark).select(F.lit("kafka").alias("sink"), "value").unionByName(
        text.read(spark).select(F.lit("text").alias("sink"), "value")
    )


def sensor_alert_routing(spark: SparkSession, data_dir: str, threshold: float = HIGH_THRESHOLD, job_dir: str | None = None, service=None) -> DataFrame:
    """Readings above ``threshold`` go to an alert topic, all others to a
    text archive; each micro-batch is split once and written to both."""
    base = job_dir or fresh_dir(spark, "alerts")
    alerts = Outbox(RecordFolder(f"{base}/alerts"), service)
    archive = RecordFolder(f"{base}/archive", text=True)
    archive_index = RecordFolder(f"{base}/archive-index")
    stream = readings_files_stream(spark, data_dir).select(
        "reading_id",
        record_text("SensorReading", *READING_COLUMNS[1:]).alias("value"),
        F.coalesce(F.col("temperature") > F.lit(threshold), F.lit(False)).alias("high"),
    )

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            high = batch.where("high")
            alerts.write_batch(
                kafka_records(high, F.col("value"), "alerts", key=F.col("reading_id").cast("string")),
                batch_id,
            )
            low = batch.where(~F.col("high"))
            archive.write_batch(low.select("value"), batch_id)
            archive_index.write_batch(low.select("reading_id", "value"), batch_id)
        finally:
            batch.unpersist()

    each_batch(stream, route, f"{base}/checkpoint")
    sent = alerts.read(spark).select(
        F.lit("alerts").alias("sink"), F.col("key").cast("string").cast("bigint").alias("reading_id"), "value"
    )
    kept = archive_index.read(spark).select(F.lit("archive").alias("sink"), "reading_id", "value")
    return sent.unionByName(kept)


def sqlite_connect(path: str) -> functools.partial:
    """A picklable DB-API connection factory for a SQLite file."""
    return functools.partial(sqlite3.connect, local_path(path), timeout=300)


def sensor_totals_table(connect: Callable, dialect: Dialect = SQLITE, key_type: str = "TEXT") -> KeyedTable:
    """The table of current per-sensor totals in a SQL database.  MySQL takes a
    key of bounded length only, such as ``VARCHAR(255)``."""
    values = {"last_ts_ms": "BIGINT", "temp_sum": "DOUBLE PRECISION", "cnt": "BIGINT"}
    return KeyedTable(connect, "sensor_totals", {"sensor_id": key_type}, values, dialect)


def upsert_sensor_totals(readings: DataFrame, target: KeyedTable, checkpoint: str) -> None:
    """Keep ``(sensor_id, last_ts_ms, temp_sum, cnt)`` current in a database
    table: a streaming aggregation in update mode, each micro-batch's changed
    sensors upserted by the executors."""
    totals = readings.groupBy("sensor_id").agg(
        F.max_by("ts_ms", "reading_id").alias("last_ts_ms"),
        (F.sum(F.round(F.col("temperature") * 100).cast("long")).cast("double") / 100.0).alias("temp_sum"),
        F.count(F.lit(1)).alias("cnt"),
    )
    target.create()
    each_batch(totals, target.write_batch, checkpoint, "update")


def jdbc_upsert_sensor_totals(
    spark: SparkSession, data_dir: str, job_dir: str | None = None, target: KeyedTable | None = None
) -> DataFrame:
    """Per-sensor roll-ups kept in a database table by keyed upsert; with the
    ``job_dir`` of an earlier run the job goes on where that stopped.

    Without a ``target`` the table is in a SQLite file in the job's folder, which
    suits one machine."""
    base = job_dir or fresh_dir(spark, "jdbc-sensors")
    if target is None:
        os.makedirs(local_path(base), exist_ok=True)
        target = sensor_totals_table(sqlite_connect(f"{base}/db.sqlite"))
    upsert_sensor_totals(readings_files_stream(spark, data_dir), target, f"{base}/checkpoint")
    columns = "sensor_id string, last_ts_ms bigint, temp_sum double, cnt bigint"
    return UpsertTable(target.connect, target.table, ["sensor_id"], []).read(spark, columns)


def upsert_word_counts(spark: SparkSession, lines: DataFrame, target: UpsertTable, base: str) -> None:
    """Stream running word counts into a word/count table: every row of a
    word is set to its count, missing words inserted, one transaction per
    micro-batch.  Only the last count per word of a micro-batch reaches the
    database (earlier ones would be overwritten in the same transaction);
    every running count is printed as a ``(word,n)`` line."""
    printed = RecordFolder(f"{base}/printed", text=True)

    def emit(rows: DataFrame, batch_id: int) -> None:
        printed.write_batch(rows.select(count_text()), batch_id)
        latest = latest_in_batch(
            rows.select("word", F.col("cnt").cast("int").alias("count"), token_order().alias("_order")),
            ["word"],
            "_order",
            ["count"],
        )
        target.upsert_batch(latest.select("word", "count"), batch_id)

    deliver_running_counts(spark, lines, f"{base}/job", emit, shared=True)
