"""File targets: text lines, append-only record folders and labelled output.

Every batch goes to its own ``batch_id=<n>`` folder written in overwrite
mode, so a retried batch replaces its own earlier attempt and nothing else.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from rollstream.functions.render import labelled
from rollstream.session import filesystem_of


def write_text_files(lines: DataFrame, path: str, num_files: int = 1) -> None:
    """Write a one-column DataFrame as text lines into a new folder, as
    exactly ``num_files`` files.  Fails without writing if ``path`` exists.

    Spark writes no file for an empty partition, so where there are fewer
    lines than files, empty ones are added."""
    (col,) = lines.columns
    lines.select(col).repartition(num_files).write.mode("errorifexists").text(path)
    filesystem, folder = filesystem_of(path)
    found = filesystem.get_file_info(fs.FileSelector(folder))
    written = sum(f.base_name.startswith("part-") for f in found)
    for n in range(written, num_files):
        filesystem.open_output_stream(f"{folder}/part-empty-{n:05d}.txt").close()


class RecordFolder:
    """An append-only folder of records (a topic, an index without ids, a
    text archive), one sub-folder per batch."""

    def __init__(self, path: str, text: bool = False):
        self.path = path.rstrip("/")
        self.text = text

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        target = f"{self.path}/batch_id={int(batch_id)}"
        if self.text:
            df.write.mode("overwrite").text(target)
        else:
            df.write.mode("overwrite").parquet(target)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.text:
            # Lines are written with LF; a CR inside a record is data.
            return spark.read.option("lineSep", "\n").text(self.path).drop("batch_id")
        return spark.read.parquet(self.path).drop("batch_id")


def print_lines(df: DataFrame, value, label: str | None = None, path: str | None = None) -> DataFrame:
    """Render records as ``label> record`` lines on the executors.  With a
    ``path`` the lines are written there as text; the rendered lines are
    returned either way (printing to a console is for small debugging runs
    only, since a console lives on the driver)."""
    lines = df.select(labelled(label, value).alias("value"))
    if path:
        lines.write.mode("errorifexists").text(path)
    return lines


class Outbox:
    """A folder of records or a keyed folder, and behind it a live service.

    Each batch is first written to the folder and then sent from there, so it
    is computed once and the folder holds what the service was sent.  Without
    a ``service`` the folder is the target itself."""

    def __init__(self, folder, service=None):
        self.folder = folder
        self.path = folder.path
        self.service = service

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        self.folder.write_batch(df, batch_id)
        if self.service is not None:
            sent = df.sparkSession.read.schema(df.schema).parquet(f"{self.path}/batch_id={int(batch_id)}")
            self.service.write_batch(sent, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.folder.read(spark)
