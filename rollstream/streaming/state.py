"""Per-record keyed state on streams.

Spark rejects ``OVER`` windows on streams, and update mode emits one row per
changed key, not one per record.  ``rolling_stream`` keeps one accumulator
per key in Spark's state store (``applyInPandasWithState``, no timeout, so
state never expires) and emits one row per input record: within a
micro-batch a key's rows are sorted by ``order_by`` and folded on from the
stored state.  Batches fold in arrival order, so the result equals the table
form whenever micro-batches arrive in ``order_by`` order, however the stream
is cut and across restarts from the checkpoint.

The aggregates are the same ``RunningAgg`` objects the table form uses.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rollstream.operators.rolling import RunningAgg


def rolling_stream(
    df: DataFrame,
    keys: list[str] | str,
    order_by: list[str] | str,
    aggs: dict[str, RunningAgg],
    passthrough: list[str] | None = None,
) -> DataFrame:
    """Append running aggregates to every record of a (streaming) DataFrame.

    Output columns: ``passthrough`` (default: all input columns) followed by
    one column per aggregate.  ``df`` must be a streaming DataFrame; on a
    table use ``rolling``, which gives the same rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    passthrough = list(passthrough or df.columns)
    names = list(aggs)

    inputs, widths = [], []
    for i, n in enumerate(names):
        cols = aggs[n].inputs()
        widths.append(len(cols))
        inputs += [c.alias(f"_r{i}_a{j}") for j, c in enumerate(cols)]
    carried = list(dict.fromkeys([*keys, *order, *passthrough]))
    src = df.select(*[F.col(c) for c in carried], *inputs)

    schema_of = {f.name: f for f in src.schema.fields}
    out_schema = T.StructType(
        [T.StructField(c, schema_of[c].dataType) for c in passthrough]
        + [T.StructField(n, aggs[n].out_type) for n in names]
    )
    state_fields = []
    for i, n in enumerate(names):
        state_fields += aggs[n].state_fields(f"s{i}")
    state_schema = T.StructType(state_fields)
    spans = []
    at = 0
    for i, n in enumerate(names):
        k = len(aggs[n].state_fields(f"s{i}"))
        spans.append((at, at + k))
        at += k

    def fold(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True)
        pdf = pdf.sort_values(order, kind="stable", ignore_index=True)
        stored = tuple(state.get) if state.exists else None
        out = pdf[passthrough].copy()
        new_state = []
        for i, n in enumerate(names):
            a, b = spans[i]
            st = stored[a:b] if stored is not None else aggs[n].empty_state()
            vals = [pdf[f"_r{i}_a{j}"] for j in range(widths[i])]
            res, st2 = aggs[n].fold(vals, tuple(st))
            out[n] = res.array if isinstance(res, pd.Series) else res
            new_state += list(st2)
        state.update(tuple(new_state))
        yield out

    return src.groupBy(*keys).applyInPandasWithState(
        fold, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )
