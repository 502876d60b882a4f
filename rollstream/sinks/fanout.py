"""One stream into several stores, each of which goes on by itself.

Every target keeps a record of the micro-batches that it has taken.  If one
fails, the others still get the micro-batch; the job then stops with an error,
and when it runs again, only the target that failed is sent the batch once more.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollstream.session import exists, mark


class Target(NamedTuple):
    """How a row becomes the store's payload, and where that goes: anything
    with ``write_batch(df, batch_id)``."""

    payload: Callable[[DataFrame], DataFrame]
    store: object


class FanOut:
    def __init__(self, progress: str, targets: dict[str, Target]):
        self.progress = progress.rstrip("/")
        self.targets = targets

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Send one micro-batch to all targets that have not taken it yet."""
        spark = df.sparkSession
        df.persist()
        failed = {}
        try:
            for name, target in self.targets.items():
                taken = f"{self.progress}/{name}/{int(batch_id)}"
                if exists(spark, taken):
                    continue
                try:
                    target.store.write_batch(target.payload(df), batch_id)
                    mark(spark, taken)
                except Exception as error:  # the other targets must not wait for this one
                    failed[name] = error
        finally:
            df.unpersist()
        if failed:
            name, error = next(iter(failed.items()))
            raise RuntimeError(f"micro-batch {batch_id} not taken by {', '.join(failed)}; {name}: {error}") from error
