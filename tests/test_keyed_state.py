"""Keyed state on streams: the same rows as on a table, however the stream is
cut, and across stops."""

import itertools
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollstream.operators.rolling import (
    first_value,
    running_arg_extreme,
    running_count,
    running_max,
    running_min,
    running_sum,
)
from rollstream.operators.udf import ordered_fold
from rollstream.plans.streams import smoothed, smoothed_temperatures, temperature_changes, temperature_jump_alerts
from rollstream.streaming import keyed
from rollstream.streaming.run import drain_to_table
from tests.helpers import bag

CUTS = [0, 900_000, 1_500_000, 2_500_000, 10**12]


def in_landings(spark, folder, scratch, job):
    """Run ``job(stream)`` after each of several landings; every run stops."""
    readings = spark.read.parquet(f"{folder}/readings.parquet")
    for n, (low, high) in enumerate(zip(CUTS, CUTS[1:])):
        part = readings.where((F.col("reading_id") >= low) & (F.col("reading_id") < high))
        part.coalesce(1).write.parquet(f"{scratch}/landing/{n}")
        stream = spark.readStream.schema(readings.schema).option("recursiveFileLookup", "true")
        found = job(stream.parquet(f"{scratch}/landing"))
    return found, readings


def expected_jumps(rows, jump=5.0):
    last, found = {}, []
    for row in sorted({tuple(r) for r in rows if r[3] is not None and not math.isnan(r[3])}):
        reading_id, sensor, ts, temperature = row
        if sensor in last and abs(temperature - last[sensor]) > jump:
            found.append((reading_id, sensor, ts, last[sensor], temperature))
        last[sensor] = temperature
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jumps_equal_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = spark.read.parquet(f"{path}/readings.parquet").select("reading_id", "sensor_id", "ts_ms", "temperature")
    expected = expected_jumps(rows.collect())
    assert expected and bag(temperature_jump_alerts(spark, path).collect()) == bag(expected)


def test_jumps_over_stops_and_restarts(spark, sf001, scratch):
    def job(stream):
        alerts = temperature_changes(stream).where("abs(temperature - previous_temperature) > 5")
        return drain_to_table(spark, alerts, "jumps", f"{scratch}/job")

    found, readings = in_landings(spark, sf001, scratch, job)
    rows = readings.select("reading_id", "sensor_id", "ts_ms", "temperature").collect()
    assert bag(found.collect()) == bag(expected_jumps(rows))


def test_a_user_reducer_gives_the_same_rows_on_streams_and_tables(spark, sf001, scratch):
    found, readings = in_landings(
        spark, sf001, scratch, lambda stream: drain_to_table(spark, smoothed(stream), "smoothed", f"{scratch}/job")
    )
    want = bag(smoothed(readings).collect())
    assert bag(found.collect()) == want
    assert bag(smoothed_temperatures(spark, sf001).collect()) == want
    assert sum(want.values()) == readings.select("reading_id").distinct().count()


def test_smoothing_by_hand(spark):
    rows = [(1, "a", None), (2, "a", 10.0), (2, "a", 10.0), (3, "a", float("nan")), (4, "a", 20.0), (1, "b", 5.0)]
    table = spark.createDataFrame(rows, "reading_id long, sensor_id string, temperature double")
    found = {(r["sensor_id"], r["cnt"]): r["smoothed"] for r in smoothed(table).collect()}
    assert found == {("a", 1): None, ("a", 2): 10.0, ("a", 3): 10.0, ("a", 4): 12.0, ("b", 1): 5.0}


class Kept:
    """The state of one key."""

    value = None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_rows_of_a_busy_key_pass_in_parts_and_are_sorted_on_disk(monkeypatch):
    monkeypatch.setattr(keyed, "SORT_MB", 1)
    state = T.StructType([T.StructField("n", T.LongType()), T.StructField("total", T.LongType())])
    fold = keyed.OrderedReducer(
        ["n"], lambda r: (r["n"],), lambda acc, r: (acc[0] + r["n"],), lambda r, acc: [r["n"], *acc], ["n", "total"], {"n"}, state, True
    )
    fold.state = Kept()
    numbers = [n * 7919 % 100_003 for n in range(100_003)] + [5, 6]
    parts = (pd.DataFrame({"record": [{"n": n} for n in numbers[a : a + 5000]]}) for a in range(0, len(numbers), 5000))
    found = list(fold.handleInputRows(("k",), parts, None))
    assert max(map(len, found)) == keyed.ROWS_A_PART
    rows = pd.concat(found)
    assert rows["n"].tolist() == list(range(100_003))
    assert rows["total"].tolist() == list(itertools.accumulate(range(100_003)))
    assert fold.state.value == (100_002, sum(range(100_003)))


def test_null_and_large_numbers_as_keys_and_values_on_a_stream(spark, scratch):
    big = 2**60 + 1
    rows = [(1, None, big), (2, 7, None), (3, None, None), (4, 7, big + 1), (5, None, big)]
    spark.createDataFrame(rows, "n long, k long, x long").coalesce(1).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("n long, k long, x long").parquet(f"{scratch}/in")
    args = (["k"], ["n"], lambda r: (1,), lambda acc, r: (acc[0] + 1,), ["c"], "n long, k long, x long, c long", ["n", "k", "x"])
    found = drain_to_table(spark, ordered_fold(stream, *args, acc_schema="c long"), "numbers", f"{scratch}/job")
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, None, big, 1), (2, 7, None, 1), (3, None, None, 2), (4, 7, big + 1, 2), (5, None, big, 3)
    ]


def test_a_fold_over_a_stream_needs_the_type_of_its_state(spark, sf001):
    stream = spark.readStream.schema("k string, n long").parquet(f"{sf001}/readings.[p]arquet")
    with pytest.raises(ValueError, match="acc_schema"):
        ordered_fold(stream, ["k"], ["n"], lambda r: (1,), lambda a, r: a, ["x"], "k string, x int", ["k"])


AGGS = {
    "n": running_count(),
    "total": running_sum("x", scale=1),
    "low": running_min("x"),
    "high": running_max("x"),
    "first": first_value("seq", "seq"),
    "best": running_arg_extreme("x", "seq", (("seq", "seq", T.LongType()),), "max"),
}
