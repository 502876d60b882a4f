"""A user-defined source that replays stored sensor readings.

Registered under the name ``readings_replay``.  It exposes a folder (or
file) of Parquet readings as a stream.  A micro-batch takes every row of the
files that landed since the last one, whatever ids they hold, so a copy that is
delivered again much later is read like any other row.  Rows are dealt to tasks
by their position in the files, so tasks have equally many, and no rows pass
through the driver.

Which files were taken stands in a log beside the job: one entry for each batch of
files that landed.  An offset is a position in that log, a single number however
long the stream runs.  What counts is whether a file is in the log, not its age:
one that lands long after it was last modified is read like any other.  Restarts
go on after the last committed offset.

The same class serves batch reads (``spark.read.format(...)``).

Options: ``path`` (required), ``log`` (the folder of the log; streams only),
``rows_per_partition`` (default 1,000,000), ``rows_per_batch`` (an entry of the
log takes no further files once it has so many rows, and a micro-batch takes one
entry; by default it takes all that has landed).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from rollstream.session import filesystem_of, shared_root

SOURCE_NAME = "readings_replay"
FOOTERS_AT_ONCE = 32
READING_SCHEMA = "reading_id bigint, sensor_id string, ts_ms bigint, temperature double"


class Rows(InputPartition):
    """Parts of files: ``(file, row group, first row, end)``."""

    def __init__(self, parts: list[tuple[str, int, int, int]]):
        self.parts = parts


def _landed(path: str) -> list:
    """The data files under ``path``, hidden and unfinished ones left out."""
    filesystem, inner = filesystem_of(path)
    found = filesystem.get_file_info(inner)
    if found.type == fs.FileType.File:
        return [found]
    files = filesystem.get_file_info(fs.FileSelector(inner, allow_not_found=True, recursive=True))
    inside = len(found.path.rstrip("/")) + 1
    return [
        f for f in files
        if f.type == fs.FileType.File and not any(part[0] in "_." for part in f.path[inside:].split("/") if part)
    ]


def _row_groups(path: str, files: list[str]) -> list[tuple[str, int, int]]:
    """``(file, row group, rows)`` from the footers, many of them at a time."""
    filesystem = filesystem_of(path)[0]

    def read(name: str) -> list[tuple[str, int, int]]:
        with pq.ParquetFile(name, filesystem=filesystem) as file:
            return [(name, g, file.metadata.row_group(g).num_rows) for g in range(file.metadata.num_row_groups)]

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        return [group for found in pool.map(read, files) for group in found]


def _deal(groups: list[tuple[str, int, int]], rows_per_partition: int) -> list[Rows]:
    """Cut consecutive rows into partitions of ``rows_per_partition`` rows."""
    dealt, free = [], 0
    for file, group, rows in groups:
        at = 0
        while at < rows:
            if not free:
                dealt.append(Rows([]))
                free = rows_per_partition
            end = min(rows, at + free)
            dealt[-1].parts.append((file, group, at, end))
            free -= end - at
            at = end
    return dealt


def _read_rows(path: str, names: list[str], partition: Rows) -> Iterator[pa.RecordBatch]:
    filesystem = filesystem_of(path)[0]
    for name, group, first, end in partition.parts:
        with pq.ParquetFile(name, filesystem=filesystem) as file:
            at = 0
            for batch in file.iter_batches(row_groups=[group], columns=names):
                wanted = batch.slice(max(0, first - at), max(0, min(end, at + len(batch)) - max(first, at)))
                at += len(batch)
                if len(wanted):
                    yield wanted.select(names)
                if at >= end:
                    break


class FileLog:
    """Numbered entries, each a list of files with their row groups."""

    def __init__(self, folder: str):
        self.fs, self.folder = filesystem_of(folder)
        self.fs.create_dir(self.folder, recursive=True)
        found = self.fs.get_file_info(fs.FileSelector(self.folder))
        self.size = sum(f.base_name.endswith(".json") for f in found)
        self.taken = {group[0] for n in range(self.size) for group in self.entry(n)}

    def entry(self, number: int) -> list[tuple[str, int, int]]:
        with self.fs.open_input_stream(f"{self.folder}/{number:012d}.json") as file:
            return [tuple(group) for group in json.loads(file.read())]

    def append(self, groups: list[tuple[str, int, int]]) -> None:
        """The entry appears whole, by a rename."""
        unfinished = f"{self.folder}/.{uuid.uuid4().hex}"
        with self.fs.open_output_stream(unfinished) as file:
            file.write(json.dumps(groups).encode())
        self.fs.move(unfinished, f"{self.folder}/{self.size:012d}.json")
        self.size += 1
        self.taken |= {group[0] for group in groups}


    def reached(self) -> int:
        """How many entries micro-batches have been planned with."""
        path = f"{self.folder}/position"
        if self.fs.get_file_info(path).type == fs.FileType.NotFound:
            return 0
        with self.fs.open_input_stream(path) as file:
            return int(file.read())

    def reach(self, entries: int) -> None:
        with self.fs.open_output_stream(f"{self.folder}/position") as file:
            file.write(str(entries).encode())


class ReplayBatchReader(DataSourceReader):
    def __init__(self, options, names):
        self.path = options["path"]
        self.rows = int(options.get("rows_per_partition", 1_000_000))
        self.names = names

    def partitions(self):
        return _deal(_row_groups(self.path, [f.path for f in _landed(self.path)]), self.rows) or [Rows([])]

    def read(self, partition):
        return _read_rows(self.path, self.names, partition)


class ReplayStreamReader(DataSourceStreamReader):
    def __init__(self, options, names):
        self.path = options["path"]
        self.rows = int(options.get("rows_per_partition", 1_000_000))
        self.most = int(options.get("rows_per_batch", 0))
        self.names = names
        self.log_path = options["log"]
        self.log = None

    def _take(self) -> None:
        """Enter the files that have landed since the last look, oldest first."""
        self.log = self.log or FileLog(self.log_path)
        new = [f for f in _landed(self.path) if f.path not in self.log.taken]
        new.sort(key=lambda f: (f.mtime_ns, f.path))
        entry, rows, last = [], 0, None
        for group in _row_groups(self.path, [f.path for f in new]):
            if self.most and rows >= self.most and group[0] != last:
                self.log.append(entry)
                entry, rows = [], 0
            entry.append(group)
            rows, last = rows + group[2], group[0]
        if entry:
            self.log.append(entry)

    def initialOffset(self):
        return {"entry": 0}

    def latestOffset(self):
        self._take()
        if not self.most:
            return {"entry": self.log.size}
        return {"entry": min(self.log.reached() + 1, self.log.size)}

    def partitions(self, start, end):
        self.log = self.log or FileLog(self.log_path)
        if self.most:
            self.log.reach(end["entry"])
        groups = [group for n in range(start["entry"], end["entry"]) for group in self.log.entry(n)]
        return _deal(groups, self.rows)

    def read(self, partition):
        return _read_rows(self.path, self.names, partition)

    def commit(self, end):
        pass


class ReadingsReplay(DataSource):
    """Replays stored readings in delivery order; see the module docstring."""

    @classmethod
    def name(cls):
        return SOURCE_NAME

    def schema(self):
        return self.options.get("schema", READING_SCHEMA)

    def _names(self, schema):
        return [f.name for f in schema.fields]

    def reader(self, schema):
        return ReplayBatchReader(self.options, self._names(schema))

    def streamReader(self, schema):
        return ReplayStreamReader(self.options, self._names(schema))


def register(spark) -> str:
    """Register the source with the session; returns its format name."""
    spark.dataSource.register(ReadingsReplay)
    return SOURCE_NAME


def replay_stream(
    spark, path: str, rows_per_partition: int = 1_000_000, log: str | None = None, rows_per_batch: int = 0
):
    """Readings under ``path`` as a stream in the order in which they landed.

    Without a ``log`` folder, the log lies in the shared folder under a name that
    follows from ``path``; jobs that run at the same time need one each."""
    register(spark)
    log = log or f"{shared_root(spark)}/rollstream/replay-logs/{sha256(path.encode()).hexdigest()[:16]}"
    reader = spark.readStream.format(SOURCE_NAME).option("path", path).option("log", log)
    return reader.option("rows_per_partition", rows_per_partition).option("rows_per_batch", rows_per_batch).load()


def replay_table(spark, path: str, rows_per_partition: int = 1_000_000):
    """The same readings as a batch DataFrame, read in parallel."""
    register(spark)
    return spark.read.format(SOURCE_NAME).option("path", path).option("rows_per_partition", rows_per_partition).load()
