"""Text files as lines.

``read_text_files`` reads text files with Spark's text source, one row per
line (blank lines included), and keeps each line's place: the file, the
start of the split it was read from and an id that increases within the
split.  Sorting by ``(file_path, split_start, line_seq)`` gives file order
without any shuffle at read time.

``text_file_stream`` reads the same lines as a stream of files landing in a
folder: with ``available_now`` the query stops after the files present at
start (a bounded stream), otherwise it keeps ingesting new files, at most
``max_files_per_trigger`` per micro-batch, each file exactly once across
restarts (the checkpoint records which files were read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_files(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """``(file_path, split_start, line_seq, value)`` for every line."""
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("line_seq"),
        "value",
    )


def text_file_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, line_sep: str | None = None
) -> DataFrame:
    """``(file_path, value)`` for every line of every file landing in ``folder``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(folder).select(F.col("_metadata.file_path").alias("file_path"), "value")
