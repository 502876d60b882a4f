"""A streaming sink for stores that users write, whole micro-batches only.

The store says how a task writes rows out of sight, how all that the tasks wrote
becomes visible at once, and how it is dropped.  Spark calls the first in every
task, and one of the others when all tasks of the micro-batch are done, or when
one has failed for good.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.streaming import StreamingQuery

from rollstream.session import filesystem_of
from rollstream.streaming.run import run_available


class BatchStore:
    """What a user's store must do.  ``write`` returns whatever the other two need
    to know about a task's rows; it has to be picklable."""

    def write(self, batches: Iterator[pa.RecordBatch]) -> object:
        raise NotImplementedError

    def publish(self, batch_id: int, written: list) -> None:
        """Make a micro-batch visible.  It may be published again after a
        restart, from rows written anew; that must change nothing."""
        raise NotImplementedError

    def discard(self, written: list) -> None:
        """Drop what the tasks of a failed attempt wrote."""
        raise NotImplementedError


@dataclass
class _Written(WriterCommitMessage):
    token: object


class _Writer(DataSourceStreamArrowWriter):
    def __init__(self, store: BatchStore):
        self.store = store

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        return _Written(self.store.write(iterator))

    def commit(self, messages: list, batchId: int) -> None:
        self.store.publish(batchId, [m.token for m in messages if m is not None])

    def abort(self, messages: list, batchId: int) -> None:
        self.store.discard([m.token for m in messages if m is not None])


def deliver_whole_batches(df: DataFrame, store: BatchStore, checkpoint: str) -> StreamingQuery:
    """Run a stream into ``store`` over the available input; with the checkpoint
    of an earlier run it goes on where that stopped."""
    label = f"whole_batches_{uuid.uuid4().hex[:12]}"

    class Sink(DataSource):
        @classmethod
        def name(cls) -> str:
            return label

        def streamWriter(self, schema, overwrite) -> _Writer:
            return _Writer(store)

    df.sparkSession.dataSource.register(Sink)
    return run_available(df.writeStream.format(label).outputMode("append"), checkpoint)


class ParquetStore(BatchStore):
    """A folder of Parquet files and a list of files for each micro-batch.  Readers
    see the files that stand in a list, and a list appears by a rename."""

    def __init__(self, folder: str):
        self.folder = folder

    def _open(self) -> tuple[fs.FileSystem, str]:
        files, root = filesystem_of(self.folder)
        for part in ("rows", "batches"):
            files.create_dir(f"{root}/{part}", recursive=True)
        return files, root

    def write(self, batches: Iterator[pa.RecordBatch]) -> str | None:
        files, root = self._open()
        name, writer = f"{uuid.uuid4().hex}.parquet", None
        try:
            for batch in batches:
                writer = writer or pq.ParquetWriter(f"{root}/rows/{name}", batch.schema, filesystem=files)
                writer.write_batch(batch)
        except BaseException:
            if writer:
                writer.close()
                files.delete_file(f"{root}/rows/{name}")
            raise
        if writer:
            writer.close()
        return name if writer else None

    def publish(self, batch_id: int, written: list) -> None:
        files, root = self._open()
        target = f"{root}/batches/{batch_id:012d}.json"
        if files.get_file_info(target).type != fs.FileType.NotFound:
            self.discard(written)
            return
        unfinished = f"{root}/batches/.{uuid.uuid4().hex}"
        with files.open_output_stream(unfinished) as out:
            out.write(json.dumps([name for name in written if name]).encode())
        files.move(unfinished, target)

    def discard(self, written: list) -> None:
        files, root = self._open()
        for name in filter(None, written):
            files.delete_file(f"{root}/rows/{name}")

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """All rows of the published micro-batches."""
        names = [row["name"] for row in self.batches(spark).select("name").collect()]
        if not names:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*[f"{self.folder}/rows/{name}" for name in names])

    def batches(self, spark: SparkSession) -> DataFrame:
        """``(batch_id, name)`` of the files of every published micro-batch."""
        files, root = self._open()
        lists = [f for f in files.get_file_info(fs.FileSelector(f"{root}/batches")) if f.base_name.endswith(".json")]
        rows = []
        for one in lists:
            with files.open_input_stream(one.path) as file:
                rows += [(int(one.base_name[:-5]), name) for name in json.loads(file.read())]
        return spark.createDataFrame(rows, "batch_id long, name string")
