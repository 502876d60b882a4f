"""Tokeniser Column builders.

Both tokenisers are pure Column expressions, so they run inside whole-stage
code generation and push no Python into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollstream.functions.columns import col_of

# Java's regex \s without UNICODE_CHARACTER_CLASS: space, tab, LF, VT, FF, CR.
# U+00A0 and U+3000 are not whitespace here and stay inside tokens.
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]"


def space_split(value: Column | str) -> Column:
    """Split on the single space U+0020 the way the JVM's ``String.split`` does.

    An empty string gives one empty token; a string of spaces only gives no
    token; otherwise trailing empty tokens are dropped while leading and inner
    ones are kept.  Tabs, CR and every other character stay inside tokens.
    ``rtrim`` removes only U+0020, which is exactly the trailing-empty rule.
    """
    v = col_of(value)
    trimmed = F.rtrim(v)
    return (
        F.when(v == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def whitespace_split(value: Column | str) -> Column:
    """Split at every ASCII whitespace character and drop empty tokens."""
    return F.filter(F.split(col_of(value), ASCII_WHITESPACE, -1), lambda t: t != F.lit(""))
