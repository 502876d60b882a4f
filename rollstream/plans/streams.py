"""Streaming jobs over sensor readings.

Readings arrive through the ``readings_replay`` source in delivery order.
That source cannot cap a micro-batch (the Python streaming source API has
no read limit), so a micro-batch may hold everything landed since the last
one, a hot sensor's rows included.  The roll-ups therefore run per
micro-batch in the JVM (``BatchFold``): the table plan, which splits hot
sensors into blocks, computes the batch, and per-sensor totals in the state
store (never expired) carry the running values across micro-batches and restarts.

What depends on each reading's predecessor, or on a reducer that the user wrote,
goes through each sensor's readings one by one (``ordered_fold``).

Each job runs its stream over the input present at start and returns what its
output holds.  Called again with the same ``job_dir``, it goes on where it
stopped; without one it takes a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollstream.functions.render import record_text
from rollstream.operators.rolling import (
    RunningAgg,
    first_value,
    running_count,
    running_max,
    running_min,
    running_sum,
)
from rollstream.operators.udf import ordered_fold
from rollstream.session import fresh_dir
from rollstream.sinks.files import RecordFolder
from rollstream.sources.replay import replay_stream
from rollstream.streaming.batches import BatchFold, fold_each_batch
from rollstream.streaming.run import drain_to_table, each_batch
from rollstream.streaming.state import rolling_stream
from rollstream.tables import stream_table, table_path

READING_COLUMNS = ["reading_id", "sensor_id", "ts_ms", "temperature"]


def readings_stream(spark: SparkSession, data_dir: str, job_dir: str) -> DataFrame:
    """Readings as they landed; the list of files taken is kept with the job."""
    return replay_stream(spark, table_path(data_dir, "readings"), log=f"{job_dir}/files")


def rollup_aggs() -> dict[str, RunningAgg]:
    """Running temperature sum (exact, two decimals) and row count."""
    return {"temp_sum": running_sum("temperature", scale=2), "cnt": running_count()}


def min_max_aggs() -> dict[str, RunningAgg]:
    """First timestamp, running minimum and maximum temperature."""
    return {
        "first_ts_ms": first_value("ts_ms", "reading_id", T.LongType()),
        "temp_min": running_min("temperature"),
        "temp_max": running_max("temperature"),
    }


def fold_readings(
    spark: SparkSession,
    readings: DataFrame,
    aggs: dict[str, RunningAgg],
    columns: list[str],
    name: str,
    job_dir: str | None = None,
) -> DataFrame:
    """Run per-sensor running aggregates over a readings stream, one
    micro-batch at a time in the JVM, and return every output row."""
    base = job_dir or fresh_dir(spark, name)
    out = RecordFolder(f"{base}/rows")
    fold = BatchFold(spark, f"{base}/state", ["sensor_id"], ["reading_id"], aggs)

    def emit(rows: DataFrame, batch_id: int) -> None:
        out.write_batch(rows.select(*columns), batch_id)

    each_batch(readings.select(*READING_COLUMNS), fold_each_batch(fold, emit), f"{base}/checkpoint")
    return out.read(spark)


def stream_sensor_rollup(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Every reading with its sensor's running roll-up, computed on a stream."""
    job_dir = job_dir or fresh_dir(spark, "sensor-rollup")
    return fold_readings(
        spark,
        readings_stream(spark, data_dir, job_dir),
        rollup_aggs(),
        ["reading_id", "sensor_id", "ts_ms", "temp_sum", "cnt"],
        "sensor-rollup",
        job_dir,
    )


def stream_rolling_min_max(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Every reading with its sensor's running minimum and maximum."""
    job_dir = job_dir or fresh_dir(spark, "min-max")
    return fold_readings(
        spark,
        readings_stream(spark, data_dir, job_dir),
        min_max_aggs(),
        ["reading_id", "sensor_id", "first_ts_ms", "temp_min", "temp_max"],
        "min-max",
        job_dir,
    )


def rollup_stream(readings: DataFrame) -> DataFrame:
    """The per-record roll-up as a streaming DataFrame, for sources that cap
    their micro-batches, such as Kafka with ``maxOffsetsPerTrigger``."""
    return rolling_stream(
        readings, "sensor_id", "reading_id", rollup_aggs(), passthrough=["reading_id", "sensor_id", "ts_ms"]
    )


def replayed_readings(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """All stored readings, delivered through the replay source."""
    job_dir = job_dir or fresh_dir(spark, "replay")
    return drain_to_table(spark, readings_stream(spark, data_dir, job_dir), "replay", job_dir)


def printed_readings(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Replayed readings printed as ``SensorReading(id,ts,temperature)``."""
    job_dir = job_dir or fresh_dir(spark, "printed")
    lines = readings_stream(spark, data_dir, job_dir).select(
        "reading_id", record_text("SensorReading", *READING_COLUMNS[1:]).alias("line")
    )
    return drain_to_table(spark, lines, "printed", job_dir)


def stream_gateway_rollup(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """The running roll-up of every gateway reading.  One sensor may hold a
    third of a micro-batch; its rows are cut into blocks like any hot key."""
    return fold_readings(
        spark,
        stream_table(spark, data_dir, "gateway_readings"),
        rollup_aggs(),
        ["reading_id", "sensor_id", "ts_ms", "temp_sum", "cnt"],
        "gateway-rollup",
        job_dir,
    )


def temperature_changes(readings: DataFrame) -> DataFrame:
    """Every reading with a temperature and that of its sensor's reading before
    (null for the first), on a stream or a table."""
    return ordered_fold(
        readings.select(*READING_COLUMNS).where("temperature IS NOT NULL AND NOT isnan(temperature)"),
        ["sensor_id"],
        ["reading_id"],
        lambda reading: (None, reading["temperature"]),
        lambda last, reading: (last[1], reading["temperature"]),
        ["previous_temperature", "temperature"],
        "reading_id long, sensor_id string, ts_ms long, previous_temperature double, temperature double",
        ["reading_id", "sensor_id", "ts_ms"],
        acc_schema="previous double, latest double",
        once=True,
    )


def temperature_jump_alerts(
    spark: SparkSession, data_dir: str, jump: float = 5.0, job_dir: str | None = None
) -> DataFrame:
    """An alert for every reading that differs from its sensor's reading before
    by more than ``jump`` degrees, however long ago that was.  Redelivered
    copies and readings without a temperature are passed over."""
    changes = temperature_changes(stream_table(spark, data_dir, "readings"))
    alerts = changes.where(F.abs(F.col("temperature") - F.col("previous_temperature")) > jump)
    return drain_to_table(spark, alerts, "jump-alerts", job_dir)


def smoothing(weight: float):
    """``(init, reducer)`` of exponential smoothing with a count of readings.
    Readings without a temperature leave the value as it is."""

    def first(reading: dict) -> tuple:
        return reading["temperature"], 1

    def following(result: tuple, reading: dict) -> tuple:
        smoothed, cnt = result
        temperature = reading["temperature"]
        if smoothed is None or temperature is None:
            return temperature if smoothed is None else smoothed, cnt + 1
        return smoothed + weight * (temperature - smoothed), cnt + 1

    return first, following


def smoothed(readings: DataFrame, reducer=smoothing(0.2)) -> DataFrame:
    """Each sensor's result of a user's reducer after every reading, on a stream
    or a table; redelivered copies count once."""
    return ordered_fold(
        readings.select("reading_id", "sensor_id", "temperature"),
        ["sensor_id"],
        ["reading_id"],
        *reducer,
        ["smoothed", "cnt"],
        "reading_id long, sensor_id string, smoothed double, cnt long",
        ["reading_id", "sensor_id"],
        acc_schema="smoothed double, cnt long",
        once=True,
    )


def smoothed_temperatures(
    spark: SparkSession, data_dir: str, weight: float = 0.2, job_dir: str | None = None
) -> DataFrame:
    """Every reading with its sensor's smoothed temperature, kept on a stream."""
    rows = smoothed(stream_table(spark, data_dir, "readings"), smoothing(weight))
    return drain_to_table(spark, rows, "smoothed", job_dir)
