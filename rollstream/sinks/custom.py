"""User-written sinks: per-task ``open``, per-record ``process``, ``close``.

This is Spark's ``foreach`` writer contract: for every partition of every
micro-batch Spark calls ``open(partition_id, epoch_id)`` (skip the partition
by returning False, for example when that epoch was already delivered),
``process(row)`` per record and ``close(error)`` at the end, also after a
failure.  ``deliver`` attaches such a writer to a stream.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollstream.session import filesystem_of
from rollstream.streaming.run import run_available


class RecordWriter:
    """Base class for user sinks."""

    def open(self, partition_id: int, epoch_id: int) -> bool:
        return True

    def process(self, row) -> None:
        raise NotImplementedError

    def close(self, error) -> None:
        pass


def deliver(df: DataFrame, writer: RecordWriter, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    """Run a stream into a user-written sink over the available input."""
    return run_available(df.writeStream.outputMode(output_mode).foreach(writer), checkpoint)


class JsonLinesWriter(RecordWriter):
    """Example user sink: one JSON-lines file per partition and epoch, on
    any file system pyarrow can open.

    A file is first written under a hidden temporary name and renamed on a
    clean close, so a failed task leaves no partial file and a retried one
    replaces it."""

    def __init__(self, folder: str):
        self.folder = folder

    def open(self, partition_id, epoch_id):
        self.epoch_id, self.partition_id = epoch_id, partition_id
        self.fs, root = filesystem_of(self.folder)
        folder = f"{root.rstrip('/')}/epoch={epoch_id}"
        self.fs.create_dir(folder, recursive=True)
        self.final = f"{folder}/part-{partition_id:05d}.json"
        self.tmp = f"{folder}/.part-{partition_id:05d}.json.inprogress"
        self.stream = self.fs.open_output_stream(self.tmp)
        return True

    def process(self, row):
        rec = row.asDict(recursive=True)
        rec["partition_id"] = self.partition_id
        self.stream.write((json.dumps(rec, ensure_ascii=False, default=str) + "\n").encode("utf-8"))

    def close(self, error):
        self.stream.close()
        if error is None:
            self.fs.move(self.tmp, self.final)
        else:
            self.fs.delete_file(self.tmp)
