"""Jobs that feed several services, replay a topic by day, and write SQL."""

import os

import pytest

from rollstream.plans.deliveries import jdbc_upsert_sensor_totals, sensor_totals_table
from rollstream.session import local_path
from rollstream.sinks.database import UpsertTable
from rollstream.sinks.dialects import MYSQL, POSTGRES, SQLITE
from tests.helpers import bag
from tests.recording_clients import Factory, RecordingDatabase, calls

TOTALS = ["sensor_id", "last_ts_ms", "temp_sum", "cnt"]


def by_target(rows) -> dict:
    found = {}
    for row in rows:
        found.setdefault(row["target"], []).append(tuple(row[c] for c in TOTALS))
    return {name: bag(part) for name, part in found.items()}


def test_statements_of_each_database():
    assert MYSQL.upsert("a`b", ["k"], ["v", "w"]) == (
        "INSERT INTO `a``b` (`k`, `v`, `w`) VALUES (%s, %s, %s) "
        "ON DUPLICATE KEY UPDATE `v` = VALUES(`v`), `w` = VALUES(`w`)"
    )
    assert POSTGRES.upsert("t", ["k", "l"], ["v"]) == (
        'INSERT INTO "t" ("k", "l", "v") VALUES (%s, %s, %s) ON CONFLICT ("k", "l") DO UPDATE SET "v" = excluded."v"'
    )
    assert SQLITE.upsert("t", ["k"], ["v"]).startswith('INSERT INTO "t" ("k", "v") VALUES (?, ?) ON CONFLICT')


def test_mysql_tables(spark, scratch):
    """What MySQL is sent, in order: no double quotes, no CREATE INDEX."""
    keyed, plain = local_path(f"{scratch}/keyed"), local_path(f"{scratch}/plain")
    rows = spark.createDataFrame([("s1", 5, 1.5, 2), ("s2", None, None, 1)], "sensor_id string, last_ts_ms long, temp_sum double, cnt long")
    table = sensor_totals_table(Factory(RecordingDatabase, keyed), MYSQL, "VARCHAR(255)")
    table.create()
    table.write_batch(rows.coalesce(1), 0)
    statements = sorted(calls(keyed), key=lambda c: (c[0] != "execute", c[0]))
    assert statements[0][1] == (
        "CREATE TABLE IF NOT EXISTS `sensor_totals` (`sensor_id` VARCHAR(255), `last_ts_ms` BIGINT, "
        "`temp_sum` DOUBLE PRECISION, `cnt` BIGINT, PRIMARY KEY (`sensor_id`))"
    )
    assert [c for c in statements if c[0] == "executemany"] == [
        ["executemany", MYSQL.upsert("sensor_totals", ["sensor_id"], TOTALS[1:]), [["s1", 5, 1.5, 2], ["s2", None, None, 1]]]
    ]

    counts = UpsertTable(Factory(RecordingDatabase, plain), "wc", ["word"], ["count"], dialect=MYSQL)
    counts.create({"word": "VARCHAR(255)", "count": "INT"})
    counts.merge(3)
    said = [call[1] for call in calls(plain) if len(call) > 1]
    assert "CREATE TABLE IF NOT EXISTS `wc` (`word` VARCHAR(255), `count` INT, INDEX `wc_by_key` (`word`))" in said
    assert len(said) == 5 and not any('"' in sql or "CREATE INDEX" in sql for sql in said)


def test_sensor_table_resumes(spark, sf001, scratch):
    """Readings land in two waves with a stop between them; a third run finds
    nothing new and changes nothing."""
    readings = spark.read.parquet(f"{sf001}/readings.parquet")
    os.makedirs(local_path(f"{scratch}/in"))
    want = bag(jdbc_upsert_sensor_totals(spark, sf001).collect())
    for wave, part in enumerate([readings.where("reading_id < 1500000"), readings.where("reading_id >= 1500000"), None]):
        if part is not None:
            part.write.mode("append").parquet(f"{scratch}/in/readings.parquet")
        found = jdbc_upsert_sensor_totals(spark, f"{scratch}/in", job_dir=f"{scratch}/job")
        assert (bag(found.collect()) == want) == (wave > 0)
