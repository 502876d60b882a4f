"""Rendering records as text, the way JVM ``toString`` prints them.

* a tuple prints as ``(a,b,c)`` with no quoting or escaping;
* a named record prints as ``Name(a,b,c)``;
* a double prints as the shortest decimal that reads back to the same value,
  with ``.0`` for whole numbers (Spark's double-to-string cast);
* a null prints as ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollstream.functions.columns import col_of


def text_of(c: Column | str) -> Column:
    """Any scalar as ``toString`` text; null becomes ``'null'``."""
    return F.coalesce(col_of(c).cast("string"), F.lit("null"))


def tuple_text(*cols: Column | str) -> Column:
    """``(a,b,...)`` from the given columns."""
    return F.concat(F.lit("("), F.concat_ws(",", *[text_of(c) for c in cols]), F.lit(")"))


def record_text(name: str, *cols: Column | str) -> Column:
    """``Name(a,b,...)``, as a case class prints."""
    return F.concat(F.lit(name), tuple_text(*cols))


def labelled(label: str | None, text: Column) -> Column:
    """Prefix a printed record with ``label> ``; no task number is added."""
    if not label:
        return text
    return F.concat(F.lit(f"{label}> "), text)


def fixed_decimals(c: Column | str, scale: int = 2) -> Column:
    """A decimal written with exactly ``scale`` decimals; null as ``'null'``."""
    return text_of(col_of(c).cast(T.DecimalType(38, scale)))
