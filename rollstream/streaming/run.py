"""Running streaming queries to completion over the data present at start.

``run_available`` starts a query with the ``availableNow`` trigger, so it
consumes every input present when it starts (in as many micro-batches as
the source's limits ask for) and then stops by itself.  The checkpoint makes
a later run resume exactly after the last committed micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rollstream.session import fresh_dir


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start ``writer`` with a checkpoint, let it drain the available input
    however long that takes, and re-raise any failure.

    State goes to RocksDB, on disk; a checkpoint written with another store keeps
    that one."""
    conf = SparkSession.active().conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def to_parquet(df: DataFrame, path: str, checkpoint: str, partitions: int | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder (exactly-once through the file
    sink's metadata log) and run it over the available input."""
    out = df.repartition(partitions) if partitions else df
    writer = out.writeStream.format("parquet").option("path", path).outputMode("append")
    return run_available(writer, checkpoint)


def each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` for every micro-batch."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(handler)
    return run_available(writer, checkpoint)


def drain_to_table(spark, df: DataFrame, name: str, job_dir: str | None = None) -> DataFrame:
    """Run a stream over the available input into a Parquet folder and return
    what the folder holds.  With the ``job_dir`` of an earlier run it goes on
    where that run stopped; else it takes a fresh one in the shared folder."""
    base = job_dir or fresh_dir(spark, name)
    to_parquet(df, f"{base}/data", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/data")
