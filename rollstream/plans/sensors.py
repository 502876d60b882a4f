"""Sensor-reading jobs (batch forms).

Readings are ``(reading_id, sensor_id, ts_ms, temperature, arrival_ts)``;
``reading_id`` is the delivery sequence, so "in order" means ascending
``reading_id`` within a sensor.  Ids are compared exactly as stored.
Redelivered copies are identical rows and count like any other row.
Temperatures carry two decimals, so sums are exact (see
``running_sum(scale=2)``) and independent of partitioning.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollstream.operators import udf
from rollstream.operators.aggregate import exact_sum, latest_per_key
from rollstream.operators.rolling import (
    SkewSplit,
    first_value,
    rolling,
    running_arg_extreme,
    running_count,
    running_max,
    running_min,
    running_sum,
)
from rollstream.operators.routing import co_map, select_tagged, tag
from rollstream.operators.table_functions import register_selection
from rollstream.functions.render import tuple_text
from rollstream.session import fresh_dir
from rollstream.sinks.files import print_lines
from rollstream.tables import read_table

READING_COLUMNS = ["reading_id", "sensor_id", "ts_ms", "temperature"]
HIGH_THRESHOLD = 30.0


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def rollup_columns(df: DataFrame, skew: SkewSplit | None = SkewSplit()) -> DataFrame:
    """Per-sensor running roll-up: the row's own ``ts_ms`` (newest arrival,
    not the largest), running ``temp_sum`` of non-null temperatures and
    running ``cnt`` of rows."""
    out = rolling(
        df.select(*READING_COLUMNS),
        "sensor_id",
        "reading_id",
        {"temp_sum": running_sum("temperature", scale=2), "cnt": running_count()},
        skew=skew,
    )
    return out.select("reading_id", "sensor_id", "ts_ms", "temp_sum", "cnt")


def reading_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading flattened to ``(id, ts, temperature, 1)``."""
    return readings(spark, data_dir).select(*READING_COLUMNS, F.lit(1).cast("int").alias("cnt"))


def sensor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouped totals per sensor id: rows, non-null temperatures, their sum,
    minimum and maximum."""
    return (
        readings(spark, data_dir)
        .groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("cnt"),
            F.count("temperature").alias("temp_cnt"),
            exact_sum("temperature").alias("temp_sum"),
            F.min("temperature").alias("temp_min"),
            F.max("temperature").alias("temp_max"),
        )
    )


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently delivered reading of each sensor id."""
    return latest_per_key(
        readings(spark, data_dir), "sensor_id", "reading_id", ["reading_id", "ts_ms", "temperature"]
    )


def sensor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running roll-up of every sensor, one row per reading."""
    return rollup_columns(readings(spark, data_dir))


def sensor_rollup_keyword(spark: SparkSession, data_dir: str, keyword: str = "1") -> DataFrame:
    """The roll-up, keeping sensors whose id contains ``keyword``
    (case-sensitive substring), each record also printed as a
    ``(id,ts,sum,cnt)`` line.  The filter is on the key, so applying it
    before the window gives the same rows and lets it reach the scan.  The
    roll-up is computed once into a folder; the printed lines and the
    returned rows both come from it."""
    df = readings(spark, data_dir).where(F.col("sensor_id").contains(keyword))
    base = fresh_dir(spark, "rollup-keyword")
    rollup_columns(df).write.parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")
    print_lines(rows, tuple_text("sensor_id", "ts_ms", "temp_sum", "cnt"), path=f"{base}/printed")
    return rows


def rolling_sum_carry_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running temperature sum; ``first_ts_ms`` from the sensor's first row."""
    out = rolling(
        readings(spark, data_dir).select(*READING_COLUMNS),
        "sensor_id",
        "reading_id",
        {
            "first_ts_ms": first_value("ts_ms", "reading_id", T.LongType()),
            "temp_sum": running_sum("temperature", scale=2),
        },
    )
    return out.select("reading_id", "sensor_id", "first_ts_ms", "temp_sum")


def _rolling_extreme(spark, data_dir, kind: str) -> DataFrame:
    agg = running_min("temperature") if kind == "min" else running_max("temperature")
    out = rolling(
        readings(spark, data_dir).select(*READING_COLUMNS),
        "sensor_id",
        "reading_id",
        {"first_ts_ms": first_value("ts_ms", "reading_id", T.LongType()), f"temp_{kind}": agg},
    )
    return out.select("reading_id", "sensor_id", "first_ts_ms", f"temp_{kind}")


def rolling_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running minimum temperature; ``first_ts_ms`` from the first row."""
    return _rolling_extreme(spark, data_dir, "min")


def rolling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running maximum temperature; ``first_ts_ms`` from the first row."""
    return _rolling_extreme(spark, data_dir, "max")


def _rolling_arg(spark, data_dir, kind: str) -> DataFrame:
    fields = (
        (f"{kind}_reading_id", "reading_id", T.LongType()),
        (f"{kind}_ts_ms", "ts_ms", T.LongType()),
        (f"{kind}_temperature", "temperature", T.DoubleType()),
    )
    out = rolling(
        readings(spark, data_dir).select(*READING_COLUMNS),
        "sensor_id",
        "reading_id",
        {"_pick": running_arg_extreme("temperature", "reading_id", fields, kind)},
    )
    return out.select(
        "reading_id", "sensor_id", *[F.col("_pick").getField(n).alias(n) for n, _, _ in fields]
    )


def rolling_min_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier-or-current record with the lowest temperature so far."""
    return _rolling_arg(spark, data_dir, "min")


def rolling_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier-or-current record with the highest temperature so far."""
    return _rolling_arg(spark, data_dir, "max")


def rolling_count_by_selector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count keyed by an expression over the record: the id without
    surrounding spaces, lower-cased."""
    df = readings(spark, data_dir).select(
        "reading_id", F.lower(F.trim(F.col("sensor_id"))).alias("key")
    )
    return rolling(df, "key", "reading_id", {"cnt": running_count()})


def _max_and_count_init(rec: dict) -> tuple:
    return (rec["sensor_id"], rec["temperature"], 1)


def _max_and_count(acc: tuple, rec: dict) -> tuple:
    """User reducer: keep the id, the larger non-null temperature, count + 1."""
    sid, best, n = acc
    t = rec["temperature"]
    if best is None or (t is not None and t > best):
        best = t if t is not None else best
    return (sid, best, n + 1)


def _merge_max_and_count(a: tuple, b: tuple) -> tuple:
    """Combine two consecutive runs: larger maximum, counts added."""
    best = a[1] if b[1] is None else (b[1] if a[1] is None else max(a[1], b[1]))
    return (a[0], best, a[2] + b[2])


def udf_ordered_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """An opaque reducer folded per sensor in delivery order; its merge lets
    a hot sensor's rows be folded in parallel blocks."""
    return udf.ordered_fold(
        readings(spark, data_dir).select(*READING_COLUMNS),
        keys=["sensor_id"],
        order_by=["reading_id"],
        init=_max_and_count_init,
        reducer=_max_and_count,
        out_fields=["sensor_id", "temp_max", "cnt"],
        schema="reading_id bigint, sensor_id string, temp_max double, cnt bigint",
        passthrough=["reading_id"],
        merge=_merge_max_and_count,
        acc_schema="sensor_id string, temp_max double, cnt bigint",
    )


class KeywordFilter:
    """User predicate built with a keyword: keep ids containing it
    (case-sensitive).  A null or empty keyword keeps everything."""

    def __init__(self, keyword: str | None):
        self.keyword = keyword

    def __call__(self, ids: pd.Series) -> pd.Series:
        if not self.keyword:
            return pd.Series(True, index=ids.index)
        return ids.fillna("").str.contains(self.keyword, regex=False) & ids.notna()


def udf_predicate(spark: SparkSession, data_dir: str, keyword: str = "1") -> DataFrame:
    """Readings kept by a user predicate over the sensor id."""
    df = readings(spark, data_dir).select(*READING_COLUMNS)
    return udf.filter_rows(df, KeywordFilter(keyword), "sensor_id")


def routing_rules(threshold: float = HIGH_THRESHOLD):
    t = F.col("temperature")
    return [
        ("high", t > F.lit(threshold)),
        ("low", t <= F.lit(threshold)),
        ("untimed", F.col("ts_ms").isNull()),
    ]


def tag_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(reading_id, tags)``: the routing tags of each reading."""
    return tag(readings(spark, data_dir), routing_rules()).select("reading_id", "tags")


def select_tags(
    spark: SparkSession, data_dir: str, wanted: tuple[str, ...] = ("low", "untimed")
) -> DataFrame:
    """Tagged readings carrying at least one requested tag."""
    tagged = tag(readings(spark, data_dir).select(*READING_COLUMNS), routing_rules())
    return select_tagged(tagged, list(wanted))


def route_high_readings(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_THRESHOLD
) -> DataFrame:
    """Split readings into high and low at ``threshold``; select the high."""
    rules = routing_rules(threshold)[:2]
    tagged = tag(readings(spark, data_dir).select(*READING_COLUMNS), rules)
    return select_tagged(tagged, ["high"]).select(*READING_COLUMNS)


def connect_co_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor labels and reading ids connected, each side mapped into one
    tagged string column (``zhongwen`` for labels, ``shuzi`` for ids)."""
    labels = read_table(spark, data_dir, "sensors").select("label")
    ids = readings(spark, data_dir).select("reading_id")
    return co_map(
        {"labels": labels, "ids": ids},
        {
            "labels": lambda d: d.select(F.col("label").alias("value"), F.lit("zhongwen").alias("tag")),
            "ids": lambda d: d.select(
                F.col("reading_id").cast("string").alias("value"), F.lit("shuzi").alias("tag")
            ),
        },
    )


# Values devices send when a probe fails, not temperatures.
DEVICE_ERROR_VALUES = (85.0, -127.0)


def registry_sensor_id(sent: str = "sensor_id"):
    """The registry form of a device-sent id: surrounding spaces removed,
    lower case, and the ``sensor-`` spelling written ``sensor_``."""
    return F.regexp_replace(F.lower(F.trim(F.col(sent))), "^sensor-", "sensor_")


def sensor_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings above their own sensor's registered alert level.

    Device ids are matched to the registry in normalised form; readings of
    unregistered sensors, of sensors with no alert level, outside a sensor's
    service period, and device error values are left out.  Redelivered
    copies raise one alert.  The join is an equi-join on the id: AQE
    broadcasts the registry when it is small at run time and otherwise
    splits the skewed partitions of hot sensors; the copies (identical rows)
    are removed after the filter, where few rows are left, with a
    hash-aggregated ``distinct``.
    """
    r = (
        readings(spark, data_dir)
        .where(F.col("temperature").isNotNull() & ~F.col("temperature").isin(*DEVICE_ERROR_VALUES))
        .select(
            "reading_id", registry_sensor_id().alias("sensor_id"), "ts_ms", "temperature", "arrival_ts"
        )
    )
    s = read_table(spark, data_dir, "sensors").where(F.col("high_threshold").isNotNull()).select(
        "sensor_id", "site", "high_threshold", "installed_at", "retired_at"
    )
    alerts = r.join(s, "sensor_id").where(
        (F.col("temperature") > F.col("high_threshold"))
        & (F.col("arrival_ts") >= F.col("installed_at"))
        & (F.col("retired_at").isNull() | (F.col("arrival_ts") < F.col("retired_at")))
    )
    return alerts.select(
        "reading_id", "sensor_id", "ts_ms", "temperature", "high_threshold", "site"
    ).distinct()


def site_hourly_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature statistics per site and hour of event time.

    Redelivered readings count once.  Readings of unregistered sensors have a
    null site, those without a time a null hour; values that devices send on a
    failed probe are no temperatures.  Readings are summed up per sensor and
    hour before they meet the registry, so a busy sensor is no hot join key;
    temperatures have two decimals and are added without rounding errors."""
    distinct = readings(spark, data_dir).select("reading_id", "sensor_id", "ts_ms", "temperature").distinct()
    measured = ~F.isnan("temperature") & ~F.col("temperature").isin(*DEVICE_ERROR_VALUES)
    hourly = (
        distinct.select(
            registry_sensor_id().alias("sensor_id"),
            F.expr("(ts_ms - pmod(ts_ms, 3600000)) div 3600000").alias("hour"),
            F.when(measured, F.col("temperature")).alias("t"),
        )
        .groupBy("sensor_id", "hour")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("t").alias("known"),
            F.min("t").alias("low"),
            F.max("t").alias("high"),
            F.sum(F.round(F.col("t") * 100).cast("long")).alias("hundredths"),
        )
    )
    sites = read_table(spark, data_dir, "sensors").select("sensor_id", "site")
    return (
        hourly.join(sites, "sensor_id", "left")
        .groupBy("site", "hour")
        .agg(
            F.sum("n").alias("readings"),
            F.sum("known").alias("temp_cnt"),
            F.min("low").alias("temp_min"),
            F.max("high").alias("temp_max"),
            (F.sum("hundredths") / 100 / F.sum("known")).alias("temp_avg"),
        )
    )


def moved_by(step: float):
    """A rule that keeps readings more than ``step`` degrees away from the last
    one kept."""

    def keep(last, reading) -> bool:
        return last is None or abs(reading["temperature"] - last["temperature"]) > step

    return keep


def thin_readings_for_archive(spark: SparkSession, data_dir: str, step: float = 1.0) -> DataFrame:
    """Readings that tell the course of each sensor's temperature to within
    ``step`` degrees, chosen by a user's rule that SQL applies to the whole table.
    Redelivered copies and readings without a temperature are left out.

    The rule sees a sensor's readings one after the other, so they pass through one
    task, which holds one reading at a time."""
    columns = "reading_id long, sensor_id string, ts_ms long, temperature double"
    register_selection(spark, "readings_that_moved", moved_by(step), columns)
    return spark.sql(
        """
        WITH measured AS (
            SELECT DISTINCT reading_id, sensor_id, ts_ms, temperature FROM {readings}
            WHERE temperature IS NOT NULL AND NOT isnan(temperature)
        )
        SELECT * FROM readings_that_moved(TABLE(measured) PARTITION BY sensor_id ORDER BY reading_id)
        """,
        readings=readings(spark, data_dir),
    )
