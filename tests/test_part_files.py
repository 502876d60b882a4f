"""Streams read a table alike whether it is one file or a folder of part files."""

import os

import pyarrow.parquet as pq
import pytest
from rollstream.plans.streams import replayed_readings
from rollstream.session import local_path
from rollstream.sinks.files import write_text_files
from rollstream.sinks.keyed import KeyedFolder
from rollstream.sources.replay import replay_table
from tests.helpers import bag


@pytest.fixture(scope="module")
def part_files(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("text_lines", "sensor_messages", "readings"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        table.repartition(5).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_late_copy_does_not_replace_the_newest_value(spark, scratch):
    target = KeyedFolder(scratch, ["field"], "_order", order_first=True)
    for batch, (order, value) in enumerate([(5, "new"), (2, "old")]):
        target.write_batch(spark.createDataFrame([("s", value, order)], "field string, value string, _order long"), batch)
    assert target.read(spark).first()["value"] == "new"


def test_replay_reads_files_without_statistics(spark, data_root, tmp_path):
    import pyarrow.parquet as pq

    table = pq.read_table(f"{data_root}/sf0.001/readings.parquet")
    pq.write_table(table, tmp_path / "readings.parquet", write_statistics=False)
    assert replay_table(spark, str(tmp_path / "readings.parquet")).count() == table.num_rows


def test_replay_reads_late_copies_across_landings(spark, sf001, scratch):
    """Readings land in file order, ten slices with a stop after each; copies
    that come again later hold old ids and are read all the same."""
    table = pq.read_table(f"{sf001}/readings.parquet")
    os.makedirs(local_path(f"{scratch}/readings.parquet"))
    size = -(-table.num_rows // 10)
    for n in range(10):
        pq.write_table(table.slice(n * size, size), local_path(f"{scratch}/readings.parquet/{n}.parquet"))
        got = replayed_readings(spark, scratch, f"{scratch}-job")
    names = ["reading_id", "sensor_id", "ts_ms", "temperature"]
    assert bag(got.select(*names).collect()) == bag(spark.read.parquet(f"{sf001}/readings.parquet").select(*names).collect())


def test_text_files_are_exactly_as_many_as_asked_for(spark, scratch):
    write_text_files(spark.createDataFrame([("a",), ("b",)], "value string"), scratch, 5)
    assert sum(name.endswith(".txt") for name in os.listdir(local_path(scratch))) == 5
    assert sorted(r.value for r in spark.read.text(scratch).collect()) == ["a", "b"]
