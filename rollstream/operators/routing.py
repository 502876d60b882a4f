"""Routing records between streams: split by tags, select, connect, union.

Tags live in an ``ARRAY<STRING>`` column, so a record may carry zero, one or
several of them; selecting is an array overlap test.  Connect and union are
``unionByName`` over aligned schemas: they match no rows and shuffle nothing.
All of these work on tables and on streams alike.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def tag(df: DataFrame, rules: list[tuple[str, Column]], name: str = "tags") -> DataFrame:
    """Add ``name``: the tags whose condition holds, in rule order.  A null
    condition counts as false; no rule holding gives an empty array."""
    picked = [F.when(F.coalesce(cond, F.lit(False)), F.lit(t)) for t, cond in rules]
    return df.withColumn(name, F.array_compact(F.array(*picked)))


def select_tagged(df: DataFrame, wanted: list[str], name: str = "tags") -> DataFrame:
    """Keep rows carrying at least one of the ``wanted`` tags (each once)."""
    want = F.array(*[F.lit(t) for t in wanted])
    return df.where(F.coalesce(F.arrays_overlap(F.col(name), want), F.lit(False)))


def connect(sides: dict[str, DataFrame], side_col: str = "side") -> DataFrame:
    """Combine differently typed inputs into one: each input is wrapped as a
    struct column named after its side, the other sides' columns are null,
    and ``side_col`` remembers where a row came from."""
    names = list(sides)
    parts = []
    for n in names:
        d = sides[n]
        cols = [F.lit(n).alias(side_col)]
        for m in names:
            if m == n:
                cols.append(F.struct(*[F.col(c) for c in d.columns]).alias(m))
            else:
                cols.append(F.lit(None).cast(_struct_type(sides[m])).alias(m))
        parts.append(d.select(*cols))
    return functools.reduce(DataFrame.unionByName, parts)


def _struct_type(df: DataFrame) -> T.StructType:
    return T.StructType(list(df.schema.fields))


def co_map(
    sides: dict[str, DataFrame], maps: dict[str, Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Map each connected side with its own function into one common schema
    and merge the results; the mapped schemas must agree exactly."""
    return union_all([maps[name](df) for name, df in sides.items()])


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Merge same-typed inputs, keeping duplicates.  Inputs whose schemas
    differ (names, types or order) are rejected instead of being coerced."""
    first = dfs[0]
    for other in dfs[1:]:
        a = [(f.name, f.dataType) for f in first.schema.fields]
        b = [(f.name, f.dataType) for f in other.schema.fields]
        if a != b:
            raise ValueError(f"union inputs differ in schema: {a} vs {b}")
    return functools.reduce(DataFrame.union, dfs)
