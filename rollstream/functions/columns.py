"""Small helpers shared by the Column builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cols_of(cs) -> list[Column]:
    if isinstance(cs, (str, Column)):
        cs = [cs]
    return [col_of(c) for c in cs]
