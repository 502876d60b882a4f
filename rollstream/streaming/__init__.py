"""Stream helpers: per-record keyed state (``rolling_stream``), JVM-side
per-micro-batch folds (``BatchFold``) and running a query over the input
present at start (``run_available``, ``drain_to_table``, ``each_batch``)."""
from rollstream.streaming.run import drain_to_table, each_batch, run_available, to_parquet
from rollstream.streaming.state import rolling_stream

__all__ = [
    "drain_to_table",
    "each_batch",
    "run_available",
    "to_parquet",
    "rolling_stream",
]
