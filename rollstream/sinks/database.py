"""Keyed upsert into a SQL database, one transaction per batch.

``upsert_batch`` does what a per-record "update, else insert" sink does, but
set-based:

1. executors write the batch's rows (already one per key) into a staging
   table in parallel, with batched ``executemany`` over one connection per
   task; rows are tagged with the batch id and the task's partition, and a
   task first deletes what an earlier attempt of the same partition staged,
   in the same transaction, so a re-run task (a lost executor) replaces its
   rows instead of adding them again;
2. the driver runs one transaction: update every target row whose key
   matches a staged row (all duplicates of a key included), insert staged
   keys with no target row, drop the staged rows, commit.

Counts and totals are written as absolute values, so replaying a batch
leaves the table unchanged.  Any DB-API 2.0 driver works; ``connect`` must
be picklable (a module-level function or ``functools.partial``).  The SQL
is plain standard SQL (correlated ``UPDATE``, ``INSERT ... SELECT ... WHERE
NOT EXISTS``), which also runs on databases without ``MERGE``.

``KeyedTable`` is for tables with a primary key.  The database's own upsert
does the matching there, so the executors write straight into the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from rollstream.sinks.dialects import SQLITE, Dialect


def send_rows(connect: Callable, rows: Iterable, columns: list[str], sql: str, chunk: int) -> None:
    """Run ``sql`` for every row of a partition, in one transaction."""
    con = connect()
    try:
        cur, waiting = con.cursor(), []
        for row in rows:
            waiting.append(tuple(row[c] for c in columns))
            if len(waiting) >= chunk:
                cur.executemany(sql, waiting)
                waiting = []
        if waiting:
            cur.executemany(sql, waiting)
        con.commit()
    finally:
        con.close()


class KeyedTable:
    """A table with a primary key, written by all executors at once.

    A batch holds each key once and carries absolute values, so a task or a
    batch that runs again leaves the same rows."""

    def __init__(
        self,
        connect: Callable,
        table: str,
        keys: dict[str, str],
        values: dict[str, str],
        dialect: Dialect = SQLITE,
        rows_per_statement: int = 1000,
    ):
        self.connect, self.table, self.dialect, self.chunk = connect, table, dialect, rows_per_statement
        #: Names and SQL types of the columns.
        self.keys, self.values = dict(keys), dict(values)

    def create(self) -> None:
        """Create the table if it is missing."""
        name = self.dialect.name
        columns = ", ".join(f"{name(c)} {kind}" for c, kind in {**self.keys, **self.values}.items())
        con = self.connect()
        try:
            con.cursor().execute(
                f"CREATE TABLE IF NOT EXISTS {name(self.table)} "
                f"({columns}, PRIMARY KEY ({self.dialect.names(list(self.keys))}))"
            )
            con.commit()
        finally:
            con.close()

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        connect, chunk, columns = self.connect, self.chunk, [*self.keys, *self.values]
        sql = self.dialect.upsert(self.table, list(self.keys), list(self.values))
        df.select(*columns).foreachPartition(lambda rows: send_rows(connect, rows, columns, sql, chunk))


class UpsertTable:
    def __init__(
        self,
        connect: Callable,
        table: str,
        keys: list[str],
        values: list[str],
        staging: str | None = None,
        dialect: Dialect = SQLITE,
        rows_per_statement: int = 1000,
    ):
        self.connect = connect
        self.dialect = dialect
        self.table = table
        self.keys = list(keys)
        self.values = list(values)
        self.staging = staging or f"{table}_staging"
        self.mark = dialect.mark
        self.chunk = rows_per_statement

    def _q(self, name: str) -> str:
        return self.dialect.name(name)

    def create(self, types: dict[str, str], primary_key: bool = False, extra: str = "") -> None:
        """Create the target (if missing) and the staging table.  ``types``
        maps key and value columns to SQL types; ``extra`` adds further
        target column definitions."""
        cols = ", ".join(f"{self._q(c)} {types[c]}" for c in [*self.keys, *self.values])
        pk = f", PRIMARY KEY ({', '.join(self._q(k) for k in self.keys)})" if primary_key else ""
        more = f", {extra}" if extra else ""
        keys = ", ".join(self._q(k) for k in self.keys)
        # The merge looks staged rows up by (batch, key) and target rows by key;
        # without these indexes it is quadratic.
        indexes = {self.staging: f"batch_id, {keys}"} | ({} if primary_key else {self.table: keys})
        inline = {
            t: f", INDEX {self._q(t + '_by_key')} ({c})" if self.dialect.index_in_table else "" for t, c in indexes.items()
        }
        con = self.connect()
        try:
            cur = con.cursor()
            cur.execute(
                f"CREATE TABLE IF NOT EXISTS {self._q(self.table)} ({cols}{more}{pk}{inline.get(self.table, '')})"
            )
            cur.execute(
                f"CREATE TABLE IF NOT EXISTS {self._q(self.staging)} "
                f"(batch_id BIGINT, part INTEGER, {cols}{inline[self.staging]})"
            )
            if not self.dialect.index_in_table:
                for table, columns in indexes.items():
                    cur.execute(f"CREATE INDEX IF NOT EXISTS {self._q(table + '_by_key')} ON {self._q(table)} ({columns})")
            con.commit()
        finally:
            con.close()

    def append(self, df: DataFrame, columns: list[str]) -> None:
        """Plain inserts of ``columns`` from the executors (no key matching)."""
        connect, chunk, sql = self.connect, self.chunk, self.dialect.insert(self.table, columns)
        df.select(*columns).foreachPartition(lambda rows: send_rows(connect, rows, columns, sql, chunk))

    def stage(self, df: DataFrame, batch_id: int) -> None:
        """Write the batch into the staging table from the executors, after
        dropping whatever an earlier attempt of the batch staged."""
        con = self.connect()
        try:
            con.cursor().execute(f"DELETE FROM {self._q(self.staging)} WHERE batch_id = {int(batch_id)}")
            con.commit()
        finally:
            con.close()
        self.stage_partitions(df, batch_id)

    def stage_partitions(self, df: DataFrame, batch_id: int) -> None:
        """The executor side of ``stage``: each task replaces its own
        partition's staged rows in one transaction, so a task that runs again
        (a lost executor, a speculative copy) leaves one copy of its rows."""
        connect, staging, chunk = self.connect, self._q(self.staging), self.chunk
        cols = [*self.keys, *self.values]
        names = ", ".join(["batch_id", "part", *[self._q(c) for c in cols]])
        marks = ", ".join([self.mark] * (len(cols) + 2))
        sql = f"INSERT INTO {staging} ({names}) VALUES ({marks})"
        mark = self.mark

        def send(rows: Iterable) -> None:
            from pyspark import TaskContext

            part = TaskContext.get().partitionId()
            con = connect()
            try:
                cur = con.cursor()
                cur.execute(
                    f"DELETE FROM {staging} WHERE batch_id = {mark} AND part = {mark}",
                    (int(batch_id), part),
                )
                buf = []
                for r in rows:
                    buf.append((int(batch_id), part, *[r[c] for c in cols]))
                    if len(buf) >= chunk:
                        cur.executemany(sql, buf)
                        buf = []
                if buf:
                    cur.executemany(sql, buf)
                con.commit()
            finally:
                con.close()

        df.select(*cols).foreachPartition(send)

    def merge(self, batch_id: int) -> None:
        """Apply the staged batch to the target in one transaction."""
        t, s = self._q(self.table), self._q(self.staging)
        b = int(batch_id)
        match = " AND ".join(f"s.{self._q(k)} = {t}.{self._q(k)}" for k in self.keys)
        sets = ", ".join(
            f"{self._q(v)} = (SELECT s.{self._q(v)} FROM {s} s WHERE s.batch_id = {b} AND {match})"
            for v in self.values
        )
        cols = ", ".join(self._q(c) for c in [*self.keys, *self.values])
        scols = ", ".join(f"s.{self._q(c)}" for c in [*self.keys, *self.values])
        missing = " AND ".join(f"t.{self._q(k)} = s.{self._q(k)}" for k in self.keys)
        con = self.connect()
        try:
            cur = con.cursor()
            cur.execute(
                f"UPDATE {t} SET {sets} WHERE EXISTS "
                f"(SELECT 1 FROM {s} s WHERE s.batch_id = {b} AND {match})"
            )
            cur.execute(
                f"INSERT INTO {t} ({cols}) SELECT {scols} FROM {s} s WHERE s.batch_id = {b} "
                f"AND NOT EXISTS (SELECT 1 FROM {t} t WHERE {missing})"
            )
            cur.execute(f"DELETE FROM {s} WHERE batch_id = {b}")
            con.commit()
        except BaseException:
            con.rollback()
            raise
        finally:
            con.close()

    def upsert_batch(self, df: DataFrame, batch_id: int) -> None:
        self.stage(df, batch_id)
        self.merge(batch_id)

    def read(self, spark: SparkSession, schema: str, chunks: int = 8) -> DataFrame:
        """Read the target back in parallel: each task reads one slice of
        the table by ``rowid`` ranges' modulo (SQLite-style ``rowid``)."""
        connect, table = self.connect, self._q(self.table)
        cols = [f.strip().split(" ")[0] for f in schema.split(",")]
        select = ", ".join(self._q(c) for c in cols)

        def read_slice(batches):
            import pandas as pd

            for pdf in batches:
                for part in pdf["id"]:
                    con = connect()
                    try:
                        cur = con.cursor()
                        cur.execute(
                            f"SELECT {select} FROM {table} WHERE rowid % {chunks} = {int(part)}"
                        )
                        rows = cur.fetchall()
                    finally:
                        con.close()
                    yield pd.DataFrame.from_records(rows, columns=cols)

        return spark.range(chunks).repartition(chunks).mapInPandas(read_slice, schema)
