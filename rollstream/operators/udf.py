"""Wrappers that run opaque user code over DataFrames.

Built-in Column expressions are always preferred; these exist for logic the
caller can only give as Python.  Everything here is Arrow-batched
(``pandas_udf`` / ``mapInPandas``), never a row-at-a-time UDF, and nothing
collects rows to the driver or holds a whole group in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollstream.operators.rolling import SkewSplit, hot_key_blocks, hot_keys


def map_rows(fn: Callable[..., pd.DataFrame | pd.Series], return_type) -> Callable[..., Column]:
    """One row to one row: ``fn`` takes pandas Series (one per argument
    column) and returns a Series, or a DataFrame for a struct result."""
    rtype = T._parse_datatype_string(return_type) if isinstance(return_type, str) else return_type
    if isinstance(rtype, T.StructType):

        def call_struct(*series: pd.Series) -> pd.DataFrame:
            return fn(*series)

        return F.pandas_udf(call_struct, rtype)

    def call(*series: pd.Series) -> pd.Series:
        return fn(*series)

    return F.pandas_udf(call, rtype)


def filter_rows(df: DataFrame, predicate: Callable[..., pd.Series], *cols: str) -> DataFrame:
    """Keep rows for which the user predicate (Series in, boolean Series out)
    is true.  A null answer drops the row."""
    def call(*series: pd.Series) -> pd.Series:
        return predicate(*series)

    test = F.pandas_udf(call, T.BooleanType())
    return df.where(F.coalesce(test(*[F.col(c) for c in cols]), F.lit(False)))


def flat_map(
    df: DataFrame,
    fn: Callable[..., Iterable[tuple]],
    schema: str | T.StructType,
    args: list[str],
) -> DataFrame:
    """One row to any number of rows: ``fn(*row_values)`` returns an iterable
    of output tuples in ``schema`` order.  Runs per Arrow batch."""
    out_schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    names = out_schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for values in zip(*[pdf[a] for a in args]):
                rows.extend(fn(*[None if _isna(v) else v for v in values]))
            yield pd.DataFrame.from_records(rows, columns=names)

    return df.select(*args).mapInPandas(run, out_schema)


def _isna(v) -> bool:
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


class LifecycleMap:
    """A row mapping with per-task hooks.

    ``open`` runs once per task (one partition of one batch or micro-batch)
    before its first record, ``close`` after its last record, also when the
    task fails.  ``map`` transforms one pandas batch.
    """

    def open(self, context: TaskContext | None) -> None:
        pass

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        return batch

    def close(self) -> None:
        pass


def map_with_lifecycle(df: DataFrame, mapper: LifecycleMap, schema) -> DataFrame:
    """Run ``mapper`` over every partition with its open/close hooks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mapper.open(TaskContext.get())
        try:
            for pdf in batches:
                yield mapper.map(pdf)
        finally:
            mapper.close()

    return df.mapInPandas(run, schema)


def ordered_fold(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    init: Callable[[dict], tuple],
    reducer: Callable[[tuple, dict], tuple],
    out_fields: list[str],
    schema: str | T.StructType,
    passthrough: list[str],
    merge: Callable[[tuple, tuple], tuple] | None = None,
    acc_schema: str | T.StructType | None = None,
    skew: SkewSplit | None = SkewSplit(),
    once: bool = False,
) -> DataFrame:
    """Run an opaque reducer as a running fold per key, on a table or a stream.

    The first record of a key becomes ``init(record)``; each later one
    ``reducer(acc, record)``.  Every record emits ``passthrough`` columns
    plus the accumulator's ``out_fields``.  Rows are hash-partitioned and
    sorted within partitions, then folded while streaming through Arrow
    batches, so no group is ever materialised in memory.  With ``once``, records
    that share a key and a place in the order are copies, and the first counts.

    On a stream the accumulator, typed by ``acc_schema``, lives in the state
    store (``fold_stream``); the rows are the same.

    Without ``merge`` a key's rows stay in one task, since an opaque left
    fold cannot be split.  With ``merge`` (combine the accumulators of two
    consecutive runs of records; ``acc_schema`` types the accumulator) hot
    keys are cut into order blocks, as in ``rolling``:

    1. each block of a hot key is folded on its own to one accumulator;
    2. per key, the block accumulators are prefix-merged in block order into
       the accumulator carried into each block (a small table);
    3. every block is folded again, starting from its carried accumulator,
       which is sorted in front of the block's records as a header row.
    """
    out_schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    acc_type = T._parse_datatype_string(acc_schema) if isinstance(acc_schema, str) else acc_schema
    if df.isStreaming:
        from rollstream.streaming.keyed import fold_stream

        if acc_type is None:
            raise ValueError("a fold over a stream needs acc_schema, the type of its state")
        return fold_stream(df, keys, order_by, init, reducer, out_fields, out_schema, passthrough, acc_type, once)

    cols = list(dict.fromkeys([*keys, *order_by, *passthrough, *df.columns]))
    src = df.select(*cols)
    if once:
        src = src.dropDuplicates([*keys, *order_by])
    names = out_schema.fieldNames()

    def emit_row(rec, acc):
        out = dict(zip(out_fields, acc))
        return [rec[c] if c in passthrough else out[c] for c in names]

    stats = hot_keys(src, keys, F.col(order_by[0]), skew) if merge is not None and skew is not None else None
    if stats is None:
        arranged = src.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys, *order_by)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            current, acc = object(), None
            for pdf in batches:
                rows = []
                for rec in _records(pdf):
                    key = tuple(rec[k] for k in keys)
                    if key != current:
                        current, acc = key, init(rec)
                    else:
                        acc = reducer(acc, rec)
                    rows.append(emit_row(rec, acc))
                yield pd.DataFrame.from_records(rows, columns=names)

        return arranged.mapInPandas(run, out_schema)

    acc_names = acc_type.fieldNames()
    acc_cols = [f"_acc_{n}" for n in acc_names]
    key_fields = [f for f in src.schema.fields if f.name in keys]
    tagged = hot_key_blocks(src, keys, F.col(order_by[0]), stats)

    # 1. one accumulator per block of a hot key
    block_schema = T.StructType(
        key_fields
        + [T.StructField("_blk", T.LongType())]
        + [T.StructField(c, f.dataType) for c, f in zip(acc_cols, acc_type.fields)]
    )

    def fold_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc, out = None, None, []
        for pdf in batches:
            for rec in _records(pdf):
                group = (tuple(rec[k] for k in keys), rec["_blk"])
                if group != current:
                    if current is not None:
                        out.append([*current[0], current[1], *acc])
                    current, acc = group, init(rec)
                else:
                    acc = reducer(acc, rec)
        if current is not None:
            out.append([*current[0], current[1], *acc])
        yield pd.DataFrame.from_records(out, columns=block_schema.fieldNames())

    hot = tagged.where("_hot").repartition(*keys, "_blk").sortWithinPartitions(*keys, "_blk", *order_by)
    blocks = hot.mapInPandas(fold_blocks, block_schema)

    # 2. the accumulator carried into each block: merge of all earlier blocks
    def carry_in(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_blk", kind="stable")
        running, out = None, []
        for rec in _records(pdf):
            acc = tuple(rec[c] for c in acc_cols)
            if running is not None:
                out.append([*(rec[k] for k in keys), rec["_blk"], *running])
            running = acc if running is None else merge(running, acc)
        return pd.DataFrame.from_records(out, columns=block_schema.fieldNames())

    carried = blocks.groupBy(*keys).applyInPandas(carry_in, block_schema)

    # 3. fold every block from its carried accumulator
    rows = tagged.select(*cols, "_blk", F.lit(1).alias("_kind"))
    heads = carried.select(*keys, "_blk", F.lit(0).alias("_kind"), *acc_cols)
    both = rows.unionByName(heads, allowMissingColumns=True)
    arranged = both.repartition(*keys, "_blk").sortWithinPartitions(*keys, "_blk", "_kind", *order_by)

    def run_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc = object(), None
        for pdf in batches:
            out = []
            for rec in _records(pdf):
                group = (tuple(rec[k] for k in keys), rec["_blk"])
                if rec["_kind"] == 0:
                    current, acc = group, tuple(rec[c] for c in acc_cols)
                    continue
                if group != current:
                    current, acc = group, init(rec)
                else:
                    acc = reducer(acc, rec)
                out.append(emit_row(rec, acc))
            yield pd.DataFrame.from_records(out, columns=names)

    return arranged.mapInPandas(run_blocks, out_schema)


def _records(pdf: pd.DataFrame):
    for rec in pdf.to_dict("records"):
        yield {k: (None if _isna(v) else v) for k, v in rec.items()}
