"""Jobs that run user code with per-task lifecycle hooks on a stream.

* ``lifecycle_hooks``: a row mapping whose setup and teardown run once per
  task and micro-batch; the hooks record what they saw, and the job returns
  those records.
* ``udf_custom_sink``: running word totals delivered to a user-written sink
  (open / process / close per partition and epoch).
"""

from __future__ import annotations

import json
import time

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.operators.tokenize import tokenize_whitespace
from rollstream.operators.udf import LifecycleMap, map_with_lifecycle
from rollstream.plans.text_streams import lines_stream
from rollstream.session import filesystem_of, fresh_dir
from rollstream.sinks.custom import JsonLinesWriter, deliver
from rollstream.streaming.run import to_parquet


class HookRecorder(LifecycleMap):
    """Measures line lengths; its hooks write one record per task: batch,
    partition, attempt, rows seen, and open/close times."""

    def __init__(self, folder: str):
        self.folder = folder

    def open(self, context):
        self.batch_id = int((context.getLocalProperty("streaming.sql.batchId") if context else None) or -1)
        self.partition_id = context.partitionId() if context else -1
        self.attempt = context.attemptNumber() if context else 0
        self.rows = 0
        self.opened_ms = int(time.time() * 1000)

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        self.rows += len(batch)
        return pd.DataFrame({"line_id": batch["line_id"], "n_chars": batch["value"].str.len()})

    def close(self):
        fs, root = filesystem_of(self.folder)
        fs.create_dir(root, recursive=True)
        name = f"batch-{self.batch_id}-part-{self.partition_id}-attempt-{self.attempt}.json"
        rec = {
            "batch_id": self.batch_id,
            "partition_id": self.partition_id,
            "attempt": self.attempt,
            "rows": self.rows,
            "opened_ms": self.opened_ms,
            "closed_ms": int(time.time() * 1000),
        }
        with fs.open_output_stream(f"{root.rstrip('/')}/{name}") as out:
            out.write((json.dumps(rec) + "\n").encode("utf-8"))


def lifecycle_hooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map lines with per-task hooks; return one record per hook run."""
    base = fresh_dir(spark, "hooks")
    mapped = map_with_lifecycle(
        lines_stream(spark, data_dir).select("line_id", "value"),
        HookRecorder(f"{base}/hooks"),
        "line_id bigint, n_chars bigint",
    )
    to_parquet(mapped, f"{base}/rows", f"{base}/checkpoint")
    return spark.read.schema(
        "batch_id bigint, partition_id int, attempt int, rows bigint, opened_ms bigint, closed_ms bigint"
    ).json(f"{base}/hooks")


def udf_custom_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver changed word totals of each micro-batch to a user sink."""
    base = fresh_dir(spark, "custom-sink")
    tokens = tokenize_whitespace(lines_stream(spark, data_dir), carry=[])
    totals = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    deliver(totals, JsonLinesWriter(f"{base}/out"), f"{base}/checkpoint", "update")
    return spark.read.schema("word string, cnt bigint, partition_id int, epoch int").json(f"{base}/out")
