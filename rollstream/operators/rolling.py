"""Rolling (per-record) aggregates: one output row for every input row.

A rolling aggregate keeps an accumulator per key and emits its value after
each record, in ``order_by`` order within the key.  On a table that is a
cumulative window ``PARTITION BY keys ORDER BY order_by ROWS UNBOUNDED
PRECEDING``.  A plain window sends every row of a key to one task, so a key
holding a third of the data would run in one task.  ``rolling`` therefore
splits hot keys into blocks of the leading order column:

1. a map-side-combined ``groupBy(keys)`` finds keys with more rows than an even
   share of a task, of which there can't be more than tasks; by default this
   runs first as a small job, and with no hot key the plain window is used;
2. rows of a hot key get a block number from their order value, so every
   block is a contiguous order range holding about ``block_rows`` rows;
   other keys form one block;
3. the cumulative window runs per ``(keys, block)``;
4. per-block totals of hot keys are aggregated (small), prefixed over blocks
   with a second window, and joined back on ``(keys, block)``; the big side
   keeps the partitioning of step 3, so only the carry table shuffles.

Every aggregate here is decomposable (sum, count, min, max, first, arg-min,
arg-max), which is what makes step 4 exact.  Opaque user reducers cannot be
split this way; see ``rollstream.operators.udf.ordered_fold``.

Each aggregate also carries a pandas fold step, used by
``rollstream.streaming.state`` to run the same aggregate over a stream with
per-key state.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollstream.functions.columns import col_of
from rollstream.session import fresh_dir


class RunningAgg:
    """A decomposable running aggregate.

    ``within``/``total``/``carry``/``merge``/``finish`` build the table plan;
    ``keep``/``kept`` add up the totals of micro-batches;
    ``state_fields``/``fold`` run the same aggregate over pandas batches.
    """

    out_type: T.DataType

    def inputs(self) -> list[Column]:
        """Columns the aggregate reads; the plan passes them back as ``a``."""
        raise NotImplementedError

    def within(self, a: list[Column], w) -> Column:
        raise NotImplementedError

    def total(self, a: list[Column]) -> Column:
        raise NotImplementedError

    def carry(self, total: Column, w_prev) -> Column:
        raise NotImplementedError

    def merge(self, carry: Column, within: Column, has_prev: Column) -> Column:
        raise NotImplementedError

    def finish(self, c: Column) -> Column:
        return c

    # -- totals of batches, added up in a streaming aggregation ------------
    def keep(self, total: Column, batch: Column) -> Column:
        """Aggregate of the totals of all batches; one buffer field each."""
        raise NotImplementedError

    def kept(self, value: Column) -> Column:
        """The running value that such an aggregate stands for."""
        return value

    # -- pandas fold ------------------------------------------------------
    def state_fields(self, name: str) -> list[T.StructField]:
        raise NotImplementedError

    def fold(self, values: list[pd.Series], state: tuple):
        """Return (output values as a list/Series, new state tuple)."""
        raise NotImplementedError

    def empty_state(self) -> tuple:
        return tuple(None for _ in self.state_fields("x"))


def _both_null_or_sum(carry: Column, within: Column) -> Column:
    return F.when(carry.isNull() & within.isNull(), F.lit(None)).otherwise(
        F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0))
    )


@dataclass
class running_count(RunningAgg):
    """Rows so far (or non-null values of ``expr`` so far)."""

    expr: Column | str | None = None
    out_type = T.LongType()

    def inputs(self):
        return [F.lit(1) if self.expr is None else col_of(self.expr)]

    def within(self, a, w):
        return F.count(a[0]).over(w)

    def total(self, a):
        return F.count(a[0])

    def carry(self, total, w_prev):
        return F.sum(total).over(w_prev)

    def keep(self, total, batch):
        return F.sum(total)

    def merge(self, carry, within, has_prev):
        return F.coalesce(carry, F.lit(0)).cast("long") + within

    def state_fields(self, name):
        return [T.StructField(f"{name}_n", T.LongType())]

    def fold(self, values, state):
        (n,) = state
        n = n or 0
        c = values[0].notna().to_numpy().astype(np.int64).cumsum() + n
        return pd.Series(c, dtype="int64"), (int(c[-1]) if len(c) else n,)


@dataclass
class running_sum(RunningAgg):
    """Sum of non-null values so far; null until the first value.

    ``as_long`` sums integers and returns BIGINT.  With ``scale`` set,
    values are summed exactly as integers in units of ``10**-scale`` (data
    promised to have that many decimals), so the result does not depend on
    partitioning or batching.  ``as_decimal`` returns the exact sum as
    ``DECIMAL(38, scale)`` instead of a double.
    """

    expr: Column | str = "value"
    scale: int | None = None
    as_decimal: bool = False
    as_long: bool = False

    @property
    def out_type(self):
        if self.as_long:
            return T.LongType()
        if self.scale is not None and self.as_decimal:
            return T.DecimalType(38, self.scale)
        return T.DoubleType()

    def inputs(self):
        v = col_of(self.expr)
        if self.as_long:
            return [v.cast("long")]
        if self.scale is None:
            return [v.cast("double")]
        return [F.round(v * F.lit(10 ** self.scale)).cast("long")]

    def within(self, a, w):
        return F.sum(a[0]).over(w)

    def total(self, a):
        return F.sum(a[0])

    def carry(self, total, w_prev):
        return F.sum(total).over(w_prev)

    def keep(self, total, batch):
        return F.sum(total)

    def merge(self, carry, within, has_prev):
        return _both_null_or_sum(carry, within)

    def finish(self, c):
        if self.as_long:
            return c.cast("long")
        if self.scale is None:
            return c.cast("double")
        if self.as_decimal:
            return (c.cast(T.DecimalType(38, 0)) / F.lit(10 ** self.scale)).cast(
                T.DecimalType(38, self.scale)
            )
        return c.cast("double") / F.lit(float(10 ** self.scale))

    def state_fields(self, name):
        t = T.DoubleType() if self.scale is None and not self.as_long else T.LongType()
        return [T.StructField(f"{name}_s", t)]

    def fold(self, values, state):
        (s,) = state
        v = values[0]
        has = v.notna().to_numpy()
        integer = self.as_long or self.scale is not None
        if integer:
            cum = np.cumsum(v.fillna(0).to_numpy(dtype="int64")) + (s or 0)
        else:
            cum = np.cumsum(v.fillna(0.0).to_numpy(dtype="float64")) + (s or 0.0)
        seen = np.logical_or.accumulate(has) | (s is not None)
        new = s
        if len(cum) and seen[-1]:
            new = int(cum[-1]) if integer else float(cum[-1])
        if self.as_long:
            out = pd.array(cum, dtype="Int64")
        elif self.scale is None:
            out = pd.array(cum, dtype="Float64")
        elif self.as_decimal:
            from decimal import Decimal

            out = [Decimal(int(x)).scaleb(-self.scale) for x in cum]
            return [x if ok else None for x, ok in zip(out, seen)], (new,)
        else:
            out = pd.array(cum / float(10**self.scale), dtype="Float64")
        out[~seen] = pd.NA
        return out, (new,)


@dataclass
class _running_extreme(RunningAgg):
    expr: Column | str = "value"
    out_type: T.DataType = T.DoubleType()
    _fn = None
    _np = None

    def inputs(self):
        return [col_of(self.expr)]

    def within(self, a, w):
        return self._fn(a[0]).over(w)

    def total(self, a):
        return self._fn(a[0])

    def carry(self, total, w_prev):
        return self._fn(total).over(w_prev)

    def keep(self, total, batch):
        return self._fn(total)

    def state_fields(self, name):
        return [T.StructField(f"{name}_m", T.DoubleType())]

    def fold(self, values, state):
        (m,) = state
        arr = values[0].to_numpy(dtype="float64", na_value=np.nan)
        if m is not None:
            arr = np.concatenate([[m], arr])
        acc = self._np.accumulate(arr) if len(arr) else arr
        if m is not None:
            acc = acc[1:]
        out = [None if np.isnan(x) else float(x) for x in acc]
        new = m if not len(out) or out[-1] is None else out[-1]
        return out, (new,)


class running_min(_running_extreme):
    """Smallest non-null value so far; null until the first value."""

    _fn = staticmethod(F.min)
    _np = np.fmin

    def merge(self, carry, within, has_prev):
        return F.least(carry, within)


class running_max(_running_extreme):
    """Largest non-null value so far; null until the first value."""

    _fn = staticmethod(F.max)
    _np = np.fmax

    def merge(self, carry, within, has_prev):
        return F.greatest(carry, within)


@dataclass
class first_value(RunningAgg):
    """The value of the key's first record in order (nulls kept)."""

    expr: Column | str = "value"
    order: Column | str = "seq"
    out_type: T.DataType = T.LongType()

    def inputs(self):
        return [col_of(self.expr), col_of(self.order)]

    def within(self, a, w):
        return F.first(a[0], ignorenulls=False).over(w)

    def total(self, a):
        return F.min_by(a[0], a[1])

    def carry(self, total, w_prev):
        return F.first(total, ignorenulls=False).over(w_prev)

    def keep(self, total, batch):
        return F.min(F.struct(batch.alias("batch"), total.alias("first")))

    def kept(self, value):
        return value["first"]

    def merge(self, carry, within, has_prev):
        return F.when(has_prev, carry).otherwise(within)

    def state_fields(self, name):
        return [
            T.StructField(f"{name}_seen", T.BooleanType()),
            T.StructField(f"{name}_v", self.out_type),
        ]

    def fold(self, values, state):
        seen, v = state
        col = values[0]
        if not seen and len(col):
            first = col.iloc[0]
            v = None if pd.isna(first) else first
            seen = True
        if isinstance(v, (np.integer,)):
            v = int(v)
        elif isinstance(v, (np.floating,)):
            v = float(v)
        return [v] * len(col), (seen, v)


@dataclass
class running_arg_extreme(RunningAgg):
    """The whole earlier-or-current record holding the lowest (``kind='min'``)
    or highest (``kind='max'``) non-null ``by`` value so far; the record with
    the smallest ``tie`` value wins ties.  Output is a struct of ``fields``.
    """

    by: str = "value"
    tie: str = "seq"
    fields: tuple[tuple[str, str, T.DataType], ...] = ()  # (out name, column, type)
    kind: str = "min"

    @property
    def out_type(self):
        return T.StructType([T.StructField(n, t) for n, _, t in self.fields])

    def inputs(self):
        by = F.col(self.by)
        tie = F.col(self.tie) if self.kind == "min" else -F.col(self.tie)
        rec = F.struct(
            by.alias("k"), tie.alias("t"), *[F.col(c).alias(n) for n, c, _ in self.fields]
        )
        return [F.when(by.isNotNull(), rec), F.col(self.by), F.col(self.tie)] + [
            F.col(c) for _, c, _ in self.fields
        ]

    def _fn(self, c):
        return F.min(c) if self.kind == "min" else F.max(c)

    def within(self, a, w):
        return self._fn(a[0]).over(w)

    def total(self, a):
        return self._fn(a[0])

    def carry(self, total, w_prev):
        return self._fn(total).over(w_prev)

    def keep(self, total, batch):
        return self._fn(total)

    def merge(self, carry, within, has_prev):
        return F.least(carry, within) if self.kind == "min" else F.greatest(carry, within)

    def finish(self, c):
        return F.when(
            c.isNotNull(), F.struct(*[c.getField(n).alias(n) for n, _, _ in self.fields])
        )

    def state_fields(self, name):
        return [
            T.StructField(f"{name}_k", T.DoubleType()),
            T.StructField(f"{name}_rec", self.out_type),
        ]

    def fold(self, values, state):
        k, rec = state
        by = values[1].to_numpy(dtype="float64", na_value=np.nan)
        n = len(by)
        if n == 0:
            return [], (k, rec)
        acc = np.fmin if self.kind == "min" else np.fmax
        start = np.nan if k is None else float(k)
        running = acc.accumulate(np.concatenate([[start], by]))
        before = running[:-1]
        # A row takes over when it is strictly better than everything before
        # it, so the earliest row wins ties.
        better = by < before if self.kind == "min" else by > before
        takes = ~np.isnan(by) & (np.isnan(before) | better)
        last = np.maximum.accumulate(np.where(takes, np.arange(n), -1))
        fields = pd.DataFrame(
            {name: values[3 + j].reset_index(drop=True) for j, (name, _, _) in enumerate(self.fields)}
        )
        records = [{key: _py(val) for key, val in r.items()} for r in fields.to_dict("records")]
        out = [rec if j < 0 else records[j] for j in last]
        new_k = k if last[-1] < 0 else float(by[last[-1]])
        return out, (new_k, out[-1])


def _py(v):
    if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NA:
        return None
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.floating):
        return float(v)
    return v


@dataclass(frozen=True)
class SkewSplit:
    """How ``rolling`` splits hot keys.

    ``hot_rows``: a key with more rows than this is split.  By default that is
    what a task would have if all rows were dealt evenly, ``LEAST_HOT_ROWS`` at
    least.
    ``block_rows``: target rows per block of the largest key (as many as
    ``hot_rows`` by default); smaller hot keys are cut into as many, smaller blocks.
    ``eager``: look for hot keys with a small job first and use the plain
    window when there are none; otherwise the hot keys stay a lazy part of
    one plan, each cut into ``LAZY_BLOCKS`` blocks.
    """

    hot_rows: int | None = None
    block_rows: int | None = None
    eager: bool = True


#: A task sorts so few rows of one key at once, whatever the others have.
LEAST_HOT_ROWS = 10_000
LAZY_BLOCKS = 100


def _order_cols(order_by) -> list[Column]:
    return [col_of(c) for c in ([order_by] if isinstance(order_by, (str, Column)) else order_by)]


def hot_keys(src: DataFrame, keys: list[str], lead: Column, skew: SkewSplit) -> DataFrame | None:
    """Keys with more rows than ``skew`` allows in one task, with ``_cuts``: the values
    of the leading order column that part their rows into blocks of about
    equal row count, however unevenly the values lie.

    Keys are counted with a map-side-combined aggregation, so a hot key costs
    one partial row per task.  With ``skew.eager`` only the largest count
    comes to the driver; ``None`` means no key is hot, else the keys are
    written to the shared folder, where the planner sees their real size."""
    sizes = src.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    blocks, limit = LAZY_BLOCKS, skew.hot_rows or LEAST_HOT_ROWS
    if skew.eager:
        rows, largest = sizes.agg(F.sum("_n"), F.max("_n")).first()
        tasks = int(src.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        limit = skew.hot_rows or max(LEAST_HOT_ROWS, (rows or 0) // tasks)
        if largest is None or largest <= limit:
            return None
        blocks = max(2, -(-largest // (skew.block_rows or limit)))
    sizes = sizes.where(F.col("_n") > F.lit(limit))
    shares = [i / blocks for i in range(1, blocks)]
    stats = (
        src.select(*keys, lead.alias("_lead"))
        .join(sizes.select(*keys), keys)
        .groupBy(*keys)
        .agg(F.percentile_approx("_lead", shares, max(10_000, 10 * blocks)).alias("_cuts"))
        .withColumn("_is_hot", F.lit(True))
    )
    if not skew.eager:
        return stats
    path = fresh_dir(src.sparkSession, "hot-keys")
    stats.write.parquet(path)
    return src.sparkSession.read.schema(stats.schema).parquet(path)


def hot_key_blocks(src: DataFrame, keys: list[str], lead: Column, stats: DataFrame) -> DataFrame:
    """Add ``_blk`` and ``_hot`` to ``src`` given the hot keys ``stats``.

    Rows of a hot key get the number of cuts below their leading order
    column, so each block is a contiguous order range (nulls first, as block
    -1).  Every other row is in block 0.
    """
    tagged = src.join(stats, on=keys, how="left")
    block = (
        F.when(F.col("_is_hot").isNull(), F.lit(0))
        .when(lead.isNull(), F.lit(-1))
        .otherwise(F.coalesce(F.size(F.filter("_cuts", lambda cut: cut < lead)), F.lit(0)))
        .cast("long")
    )
    return tagged.select(
        *[F.col(c) for c in src.columns],
        block.alias("_blk"),
        F.col("_is_hot").isNotNull().alias("_hot"),
    )


def rolling(
    df: DataFrame,
    keys: list[str] | str,
    order_by,
    aggs: dict[str, RunningAgg],
    skew: SkewSplit | None = SkewSplit(),
    finished: bool = True,
) -> DataFrame:
    """Append one column per aggregate holding its running value.

    ``keys`` are column names; ``order_by`` is a column name or list of them,
    ascending, and should be unique within a key (rows that tie must be
    identical for the result to be deterministic).  ``skew=None`` runs a plain
    cumulative window.  ``finished=False`` returns each aggregate's internal
    running value (before ``finish``), for callers that merge it further.
    """
    done = (lambda a, c: a.finish(c)) if finished else (lambda a, c: c)
    if df.isStreaming:
        raise ValueError("rolling() is for tables; use rollstream.streaming.rolling_stream")
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = _order_cols(order_by)
    base_cols = df.columns
    names = list(aggs)

    # Materialise each aggregate's inputs as plain columns first.
    inputs, refs = [], []
    for i, n in enumerate(names):
        cols = aggs[n].inputs()
        inputs += [c.alias(f"_r{i}_a{j}") for j, c in enumerate(cols)]
        refs.append([F.col(f"_r{i}_a{j}") for j in range(len(cols))])
    src = df.select(*[F.col(c) for c in base_cols], *inputs)

    stats = hot_keys(src, keys, order[0], skew) if skew is not None else None
    if stats is None:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        outs = [done(aggs[n], aggs[n].within(refs[i], w)).alias(n) for i, n in enumerate(names)]
        return src.select(*[F.col(c) for c in base_cols], *outs)

    tagged = hot_key_blocks(src, keys, order[0], stats)

    w_in = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    windowed = tagged.select(
        *[F.col(c) for c in base_cols],
        "_blk",
        *[aggs[n].within(refs[i], w_in).alias(f"_in{i}") for i, n in enumerate(names)],
    )
    totals = (
        tagged.where(F.col("_hot"))
        .groupBy(*keys, "_blk")
        .agg(*[aggs[n].total(refs[i]).alias(f"_t{i}") for i, n in enumerate(names)])
    )
    w_prev = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys,
        "_blk",
        F.count(F.lit(1)).over(w_prev).alias("_prev"),
        *[aggs[n].carry(F.col(f"_t{i}"), w_prev).alias(f"_c{i}") for i, n in enumerate(names)],
    )
    joined = windowed.join(carry, on=[*keys, "_blk"], how="left")
    has_prev = F.coalesce(F.col("_prev"), F.lit(0)) > F.lit(0)
    outs = [
        done(aggs[n], aggs[n].merge(F.col(f"_c{i}"), F.col(f"_in{i}"), has_prev)).alias(n)
        for i, n in enumerate(names)
    ]
    return joined.select(*[F.col(c) for c in base_cols], *outs)
