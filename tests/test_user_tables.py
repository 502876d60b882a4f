"""User code as table functions in SQL and as targets of whole micro-batches,
and the file log of the replay source."""

import json
import os

import pytest

from rollstream.operators.table_functions import register_selection
from rollstream.plans.sensors import thin_readings_for_archive
from rollstream.session import local_path
from rollstream.sinks.whole_batches import ParquetStore, deliver_whole_batches
from rollstream.sources.replay import replay_stream
from rollstream.streaming.run import to_parquet
from tests.helpers import bag


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_thinned_readings_equal_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = spark.read.parquet(f"{path}/readings.parquet").select("reading_id", "sensor_id", "ts_ms", "temperature")
    last, want = {}, []
    for row in sorted({tuple(r) for r in rows.where("temperature IS NOT NULL AND NOT isnan(temperature)").collect()}, key=lambda r: r[0]):
        if row[1] not in last or abs(row[3] - last[row[1]]) > 1.0:
            last[row[1]] = row[3]
            want.append(row)
    assert want and bag(thin_readings_for_archive(spark, path).collect()) == bag(want)


def test_a_table_function_joins_with_other_tables(spark):
    """Every second row of each group, joined back with names, from SQL alone."""
    register_selection(spark, "rising", lambda last, row: last is None or row["n"] >= last["n"] + 2, "k string, n int")
    spark.createDataFrame([(k, n) for k in "ab" for n in range(5)], "k string, n int").createOrReplaceTempView("steps")
    spark.createDataFrame([("a", "first"), ("b", "second")], "k string, name string").createOrReplaceTempView("names")
    found = spark.sql("SELECT name, n FROM rising(TABLE(steps) PARTITION BY k ORDER BY n) JOIN names USING (k)")
    assert sorted(tuple(r) for r in found.collect()) == [(name, n) for name in ("first", "second") for n in (0, 2, 4)]


class FailsOnBatch(ParquetStore):
    """A store made up for the test: tasks of one micro-batch fail once, after
    they have written rows."""

    def __init__(self, folder, flag):
        super().__init__(folder)
        self.flag = flag

    def write(self, batches):
        token = super().write(batches)
        if os.path.exists(self.flag):
            os.rename(self.flag, self.flag + "-done")
            self.discard([token])
            raise RuntimeError("disk is full")
        return token


def test_nothing_of_a_failed_batch_is_visible(spark, scratch):
    rows = spark.range(300).repartition(1)
    os.makedirs(local_path(f"{scratch}/in"))
    stream = spark.readStream.schema("id long").parquet(f"{scratch}/in")
    flag = local_path(f"{scratch}/flag")
    store = FailsOnBatch(f"{scratch}/store", flag)

    rows.where("id < 100").write.mode("append").parquet(f"{scratch}/in")
    deliver_whole_batches(stream, store, f"{scratch}/checkpoint")
    rows.where("id >= 100").write.mode("append").parquet(f"{scratch}/in")
    open(flag, "w").close()
    with pytest.raises(Exception, match="disk is full"):
        deliver_whole_batches(stream, store, f"{scratch}/checkpoint")
    assert store.read(spark, "id long").count() == 100
    deliver_whole_batches(stream, store, f"{scratch}/checkpoint")
    assert sorted(r["id"] for r in store.read(spark, "id long").collect()) == list(range(300))

    # A finished micro-batch that is delivered again adds nothing and leaves nothing.
    names = {r["name"] for r in store.batches(spark).collect()}
    store.publish(1, [ParquetStore.write(store, iter(spark.range(7).toArrow().to_batches()))])
    assert store.read(spark, "id long").count() == 300
    assert set(os.listdir(local_path(f"{scratch}/store/rows"))) == names


def offsets(checkpoint: str) -> list[str]:
    folder = local_path(f"{checkpoint}/offsets")
    numbers = sorted((n for n in os.listdir(folder) if n.isdigit()), key=int)
    found = []
    for name in numbers:
        with open(f"{folder}/{name}", encoding="utf-8") as file:
            found.append(file.read().splitlines()[-1])
    return found


def test_offsets_stay_small_and_batches_can_be_capped(spark, scratch):
    """Many files land before each run; an offset is one number, and a capped
    micro-batch takes no further files once it has its rows."""
    rows = spark.range(4000).selectExpr("id AS reading_id", "'s' AS sensor_id", "id AS ts_ms", "1.5D AS temperature")
    rows.repartition(40).write.parquet(f"{scratch}/in/1")
    for run in range(1, 9):
        stream = replay_stream(spark, f"{scratch}/in", 300, f"{scratch}/log", rows_per_batch=1000)
        to_parquet(stream, f"{scratch}/out", f"{scratch}/checkpoint")
        if run == 3:
            rows.selectExpr("reading_id + 4000 AS reading_id", "sensor_id", "ts_ms", "temperature").write.parquet(f"{scratch}/in/2")
        seen = spark.read.parquet(f"{scratch}/out").count()
        assert 1000 * run <= seen <= 1000 * run + 600 or seen == 8000
    assert seen == 8000 and spark.read.parquet(f"{scratch}/out").distinct().count() == 8000
    assert all(list(json.loads(offset)) == ["entry"] for offset in offsets(f"{scratch}/checkpoint"))
