"""Tokenising text lines into one row per token.

``tokenize_space`` follows the JVM's ``split(" ")`` (empty tokens kept except
trailing ones); ``tokenize_whitespace`` splits at every ASCII whitespace
character and keeps only non-empty tokens.  Both are ``posexplode`` over a
Column expression: no Python, no shuffle, and they work on streams too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollstream.functions.text import space_split, whitespace_split


def _explode(df: DataFrame, tokens, carry: list[str], pos: str, word: str) -> DataFrame:
    return df.select(*carry, F.posexplode(tokens).alias(pos, word))


def tokenize_space(
    df: DataFrame,
    value: str = "value",
    carry: list[str] | tuple[str, ...] = ("line_id",),
    keep_empty: bool = True,
    pos: str = "pos",
    word: str = "word",
) -> DataFrame:
    """One row per space token: ``carry`` columns, ``pos`` (0-based index in
    the split) and ``word``.  With ``keep_empty=False`` empty tokens are
    dropped after the split, so ``pos`` keeps its split position."""
    out = _explode(df, space_split(value), list(carry), pos, word)
    if not keep_empty:
        out = out.where(F.col(word) != F.lit(""))
    return out


def tokenize_whitespace(
    df: DataFrame,
    value: str = "value",
    carry: list[str] | tuple[str, ...] = ("line_id",),
    pos: str = "pos",
    word: str = "word",
) -> DataFrame:
    """One row per non-empty ASCII-whitespace token; ``pos`` counts only the
    non-empty tokens of the line."""
    return _explode(df, whitespace_split(value), list(carry), pos, word)


def with_unit_weight(df: DataFrame, name: str = "cnt") -> DataFrame:
    """Pair each record with the weight 1 (an INT column)."""
    return df.withColumn(name, F.lit(1).cast("int"))
