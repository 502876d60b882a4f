"""User reducers over keyed streams, with typed state in Spark's state store.

``fold_stream`` is the streaming form of ``ordered_fold``.  Each key has one
accumulator, which never expires.  Spark stores it, with the place that the key
has reached, and brings it back after a restart.

One key may hold much of a micro-batch.  Its rows come and go in parts, and what
does not fit in memory is sorted on disk.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.shuffle import ExternalSorter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

#: Memory of a Python worker above which a key's rows are sorted on disk.
SORT_MB = 400
#: Rows that leave at a time.
ROWS_A_PART = 10_000


def _plain(record: dict, whole: set[str]) -> dict:
    """The record with null for NaN, as on tables, and ``whole`` numbers as such."""
    return {
        k: None if v is None or (isinstance(v, float) and math.isnan(v)) else int(v) if k in whole else v
        for k, v in record.items()
    }


class OrderedReducer(StatefulProcessor):
    """Folds the rows of a key in order, whatever micro-batches bring them."""

    def __init__(
        self,
        order: list[str],
        init: Callable[[dict], tuple],
        reducer: Callable[[tuple, dict], tuple],
        emit: Callable[[dict, tuple], list],
        columns: list[str],
        whole: set[str],
        state: T.StructType,
        once: bool,
    ):
        self.order, self.reduce_first, self.reducer, self.emit = order, init, reducer, emit
        self.columns, self.whole, self.state_type, self.once = columns, whole, state, once

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("accumulator", self.state_type)

    def _in_order(self, parts: Iterator[pd.DataFrame]) -> Iterator[dict]:
        records = (_plain(record, self.whole) for part in parts for record in part["record"])
        return ExternalSorter(SORT_MB).sorted(records, key=lambda r: [(r[c] is not None, r[c]) for c in self.order])

    def _part(self, rows: list[list]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=self.columns, dtype=object)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        stored = self.state.get()
        at = len(self.order)
        place, acc = (tuple(stored[:at]), tuple(stored[at:])) if stored is not None else (None, None)
        out = []
        for record in self._in_order(rows):
            here = tuple(record[c] for c in self.order)
            if self.once and place is not None and here <= place:
                continue
            acc = self.reduce_first(record) if acc is None else self.reducer(acc, record)
            place = here
            out.append(self.emit(record, acc))
            if len(out) == ROWS_A_PART:
                yield self._part(out)
                out = []
        if out:
            yield self._part(out)
        if acc is not None:
            self.state.update((*place, *acc))

    def close(self) -> None:
        pass


def _key(df: DataFrame, name: str) -> Column:
    """The key as text if it is a number, as pandas has no null numbers."""
    number = isinstance(df.schema[name].dataType, T.NumericType)
    return F.col(name).cast("string").alias(name) if number else F.col(name)


def fold_stream(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    init: Callable[[dict], tuple],
    reducer: Callable[[tuple, dict], tuple],
    out_fields: list[str],
    schema: T.StructType,
    passthrough: list[str],
    acc_schema: T.StructType,
    once: bool = False,
) -> DataFrame:
    """One output row per record of a stream; see ``ordered_fold``.

    A micro-batch's rows of one key are folded by one task, in bounded memory.
    With ``once``, a record whose place in the order was already reached is a copy
    and is passed over.
    """
    names = schema.fieldNames()

    def emit(record: dict, acc: tuple) -> list:
        values = {**dict(zip(out_fields, acc)), **{c: record[c] for c in passthrough}}
        return [values[name] for name in names]

    places = [T.StructField(f"at_{c}", df.schema[c].dataType) for c in order_by]
    state = T.StructType([*places, *acc_schema.fields])
    columns = list(dict.fromkeys([*keys, *order_by, *df.columns]))
    # pandas would round large whole numbers next to nulls.
    whole = {c for c in columns if isinstance(df.schema[c].dataType, T.IntegralType)}
    fields = [F.col(c).cast("decimal(20,0)").alias(c) if c in whole else F.col(c) for c in columns]
    records = df.select(*[_key(df, k) for k in keys], F.struct(*fields).alias("record"))
    return records.groupBy(*keys).transformWithStateInPandas(
        OrderedReducer(order_by, init, reducer, emit, names, whole, state, once), schema, "append", "none"
    )
