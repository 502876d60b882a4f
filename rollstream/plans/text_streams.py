"""Streaming jobs over landed text lines.

Lines are read with Spark's file source, so a job consumes landed files
exactly once, bounded per micro-batch by ``max_files_per_trigger``, and
resumes from its checkpoint.  Each job drains the input present at start and
returns what its sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollstream.functions.render import tuple_text
from rollstream.operators.rolling import running_count
from rollstream.operators.tokenize import tokenize_whitespace
from rollstream.session import fresh_dir
from rollstream.sinks.files import RecordFolder
from rollstream.sinks.keyed import KeyedFolder
from rollstream.streaming.batches import BatchFold, fold_each_batch
from rollstream.streaming.run import drain_to_table, each_batch
from rollstream.tables import stream_table

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)


def lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "text_lines")


def landed_lines_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int) -> DataFrame:
    """Lines of files landing in ``landing_dir`` (Parquet files of line
    records), oldest files first, at most ``max_files_per_trigger`` files per
    micro-batch."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def ingest_landed_lines(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, max_files_per_trigger: int = 10
) -> None:
    """Append every landed line to ``out_dir`` exactly once; run again after
    more files land and it continues after the last committed file."""
    from rollstream.streaming.run import to_parquet

    lines = landed_lines_stream(spark, landing_dir, max_files_per_trigger)
    to_parquet(lines.select("line_id", "arrived_at", "value"), out_dir, checkpoint)


def bounded_text_stream(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """The landed text read once as a stream that stops after the last line."""
    lines = lines_stream(spark, data_dir).select("file_path", "line_no", "value")
    return drain_to_table(spark, lines, "bounded-lines", job_dir)


def stamp_processing_time(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Each line stamped with its micro-batch's processing time in epoch
    milliseconds; ``current_timestamp`` is fixed per micro-batch."""
    stamped = lines_stream(spark, data_dir).select(
        "line_id", F.unix_millis(F.current_timestamp()).alias("stamp_ms")
    )
    return drain_to_table(spark, stamped, "stamped", job_dir)


def stream_word_totals(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Current total per word, kept by a streaming aggregation in update
    mode: each micro-batch overwrites the totals of the words it changed."""
    base = job_dir or fresh_dir(spark, "word-totals")
    target = KeyedFolder(f"{base}/table", ["word"])
    tokens = tokenize_whitespace(lines_stream(spark, data_dir), carry=[])
    totals = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    each_batch(totals, lambda b, i: target.write_batch(b, i), f"{base}/checkpoint", "update")
    return target.read(spark).select("word", "cnt")


def stream_word_count_to_text(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Every token's running word count written as ``(word,n)`` to a text
    folder; counts continue across micro-batches from per-word state."""
    base = job_dir or fresh_dir(spark, "stream-word-count")
    out = RecordFolder(f"{base}/text", text=True)
    tokens = tokenize_whitespace(lines_stream(spark, data_dir), carry=["line_id"])
    fold = BatchFold(spark, f"{base}/state", ["word"], ["line_id", "pos"], {"cnt": running_count()})

    def emit(rows: DataFrame, batch_id: int) -> None:
        out.write_batch(rows.select(tuple_text("word", "cnt").alias("value")), batch_id)

    each_batch(tokens, fold_each_batch(fold, emit), f"{base}/checkpoint")
    return out.read(spark)
