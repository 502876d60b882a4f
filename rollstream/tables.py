"""Reading the input tables as batch or streaming DataFrames.

Every table is one Parquet file (or folder) named ``<name>.parquet`` inside a
data folder.  Streams over the same files use the file source with the
table's own schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def table_schema(spark: SparkSession, folder: str, name: str) -> T.StructType:
    return read_table(spark, folder, name).schema


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one table through the file source.

    The table may be one file or a folder of part files.  The file source
    takes a single file only as a pattern, so the path is one that matches
    just the table.
    """
    reader = spark.readStream.schema(table_schema(spark, folder, name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(folder, name).removesuffix("parquet") + "[p]arquet")
