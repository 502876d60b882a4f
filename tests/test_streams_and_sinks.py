"""Streams equal tables across micro-batches and restarts; keyed sinks are
idempotent under replay."""

import os

import pytest
from pyspark.sql import functions as F
from rollstream.plans.deliveries import sqlite_connect
from rollstream.plans.sensors import rollup_columns
from rollstream.plans.streams import rollup_stream
from rollstream.session import local_path
from rollstream.sinks.database import UpsertTable
from rollstream.sinks.files import write_text_files
from rollstream.sinks.keyed import KeyedFolder
from rollstream.sinks.services import hash_entries
from rollstream.sources.replay import replay_stream, replay_table
from rollstream.streaming.run import to_parquet
from tests.helpers import bag


def land_readings(spark, sf001, folder, lo, hi):
    df = spark.read.parquet(f"{sf001}/readings.parquet").where(
        (F.col("reading_id") >= lo) & (F.col("reading_id") < hi)
    )
    df.select("reading_id", "sensor_id", "ts_ms", "temperature").coalesce(1).write.parquet(
        f"{folder}/wave-{lo}"
    )


def test_replay_stream_rollup_survives_restart(spark, sf001, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    land_readings(spark, sf001, landing, 0, 1_500_000)
    to_parquet(rollup_stream(replay_stream(spark, landing, rows_per_partition=2000)), out, ck)
    land_readings(spark, sf001, landing, 1_500_000, 2_500_000)
    to_parquet(rollup_stream(replay_stream(spark, landing, rows_per_partition=2000)), out, ck)
    land_readings(spark, sf001, landing, 2_500_000, 10**12)
    to_parquet(rollup_stream(replay_stream(spark, landing, rows_per_partition=2000)), out, ck)
    got = spark.read.parquet(out)
    want = rollup_columns(spark.read.parquet(f"{sf001}/readings.parquet"))
    assert bag(got.collect()) == bag(want.select(*got.columns).collect())


def test_replay_stream_reads_files_that_land_long_after_they_were_written(spark, sf001, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    land_readings(spark, sf001, landing, 0, 1_500_000)
    to_parquet(replay_stream(spark, landing), out, ck)
    land_readings(spark, sf001, landing, 1_500_000, 10**12)
    folder = local_path(f"{landing}/wave-1500000")
    for name in os.listdir(folder):
        written = os.stat(f"{folder}/{name}").st_mtime - 2 * 3600
        os.utime(f"{folder}/{name}", (written, written))
    to_parquet(replay_stream(spark, landing), out, ck)
    to_parquet(replay_stream(spark, landing), out, ck)
    got = spark.read.parquet(out)
    want = spark.read.parquet(f"{sf001}/readings.parquet").select(*got.columns)
    assert bag(got.collect()) == bag(want.collect())


def test_replay_table_reads_every_row(spark, sf001):
    got = replay_table(spark, f"{sf001}/readings.parquet", rows_per_partition=5000)
    want = spark.read.parquet(f"{sf001}/readings.parquet").select(*got.columns)
    assert got.rdd.getNumPartitions() > 1
    assert bag(got.collect()) == bag(want.collect())


def test_hash_with_count_as_field_holds_last_word(spark, scratch):
    counts = [(i, w, n) for i, (w, n) in enumerate(
        [(w, n) for n in range(1, 7) for w in ("hello", "world")])]
    df = spark.createDataFrame(counts, "seq bigint, word string, cnt bigint")
    target = KeyedFolder(scratch, ["field"], "_order")
    payload = hash_entries(df, F.col("cnt"), F.col("word"), F.col("seq"))
    target.write_batch(payload, 0)
    target.write_batch(payload, 0)  # replay
    got = {r["field"]: r["value"] for r in target.read(spark).collect()}
    assert got == {str(n): "world" for n in range(1, 7)}
    swapped = hash_entries(df, F.col("word"), F.col("cnt"), F.col("seq"))
    target2 = KeyedFolder(scratch + "-2", ["field"], "_order")
    target2.write_batch(swapped, 0)
    assert {r["field"]: r["value"] for r in target2.read(spark).collect()} == {"hello": "6", "world": "6"}


def test_upsert_updates_duplicates_inserts_missing_and_replays(spark, scratch):
    os.makedirs(local_path(scratch), exist_ok=True)
    t = UpsertTable(sqlite_connect(f"{scratch}/db.sqlite"), "wc", ["word"], ["count"])
    t.create({"word": "TEXT", "count": "INTEGER"})
    t.append(spark.createDataFrame([("hello", 1), ("hello", 2), ("keep", None), ("a ", 5)],
                                   "word string, count int"), ["word", "count"])
    batch = spark.createDataFrame([("hello", 6), ("world", 6), ("a", 1)], "word string, count int")
    t.upsert_batch(batch, 0)
    t.upsert_batch(batch, 0)  # replaying the batch changes nothing
    got = sorted(t.read(spark, "word string, count int").collect(), key=lambda r: (r.word, r["count"] or -1))
    assert [(r.word, r["count"]) for r in got] == [
        ("a", 1), ("a ", 5), ("hello", 6), ("hello", 6), ("keep", None), ("world", 6)
    ]


def test_text_files_exact_count_and_refuse_existing(spark, scratch):
    lines = spark.createDataFrame([(f"({i},1)",) for i in range(50)], "value string")
    write_text_files(lines, scratch, 3)
    parts = [f for f in os.listdir(local_path(scratch)) if f.startswith("part-")]
    assert len(parts) == 3
    assert spark.read.text(scratch).count() == 50
    with pytest.raises(Exception):
        write_text_files(lines, scratch, 3)


def test_streamed_word_hash_over_landings_equals_totals(spark, sf001, scratch):
    """Lines land in three waves; the running-count hash, fed per
    micro-batch with a stop after each wave, ends with every word's total."""
    from rollstream.plans.deliveries import deliver_running_counts, token_order
    from rollstream.plans.text_streams import LINE_SCHEMA
    from rollstream.plans.words import running_word_counts

    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    target = KeyedFolder(f"{scratch}/hash", ["field"], "_order")

    def emit(rows, batch_id):
        target.write_batch(hash_entries(rows, F.col("word"), F.col("cnt"), token_order()), batch_id)

    for i, (lo, hi) in enumerate([(0, 2000), (2000, 4500), (4500, 10**12)]):
        lines.where((F.col("line_id") >= lo) & (F.col("line_id") < hi)).write.parquet(f"{scratch}/landing/w{i}")
        stream = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(
            f"{scratch}/landing"
        )
        deliver_running_counts(spark, stream, f"{scratch}/job", emit)
    got = {r["field"]: r["value"] for r in target.read(spark).collect()}
    totals = running_word_counts(lines).groupBy("word").agg(F.max("cnt").alias("n"))
    assert got == {r["word"]: str(r["n"]) for r in totals.collect()}


def test_restaged_partitions_leave_one_copy(spark, scratch):
    """Tasks that stage their partition again (as after a lost executor)
    replace their rows; the merge then sees each key once."""
    os.makedirs(local_path(scratch), exist_ok=True)
    t = UpsertTable(sqlite_connect(f"{scratch}/db.sqlite"), "wc", ["word"], ["count"])
    t.create({"word": "TEXT", "count": "INTEGER"})
    batch = spark.createDataFrame([(f"w{i}", i) for i in range(40)], "word string, count int").repartition(4)
    t.stage(batch, 3)
    t.stage_partitions(batch, 3)
    t.stage_partitions(batch, 3)
    t.merge(3)
    got = t.read(spark, "word string, count int")
    assert got.count() == 40 and got.select("word").distinct().count() == 40
