"""Exact token counts of texts and of all their prefixes.

The count of a prefix follows from a shorter one.  At the end of a word it is
the count at the end of the word before, plus the word's own tokens.  Inside a
word, the last token of a prefix is the one that stays apart from the last
token of the shorter prefix before it; the count is that prefix's, plus one.
The table keeps the counts at word ends; its last entry is that of the whole text.
Where a text meets a budget is found by binary search, and within that one word
by the same rule, without encoding the text again.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.llm.staging import small_batches
from rollstream.llm.tokens import GAPS, encoder
from rollstream.tables import read_table

#: White space and the word after it: no token crosses from one to the next.
WORD = re.compile(r"\s*\S+|\s+")
#: Where a space or a line break begins the next word, or the text ends.
WORD_END = re.compile(r"(?=[ \n])|\Z")
#: A word whose every prefix is one piece for the tokenizer.
PLAIN = re.compile(r" ?(?:[A-Za-z]+|[0-9]+)")


class PrefixCounts:
    """Token counts of prefixes under one tokenizer file."""

    def __init__(self, path: str | None = None):
        self.encoder = encoder(path)
        self.apart: dict[tuple[int, int], bool] = {}
        if self.encoder.fast:
            self.ranks = self.encoder.ranks
            self.bytes_of = {n: token for token, n in self.ranks.items()}
            self.longest = max(map(len, self.ranks))

    def table(self, text: str) -> tuple[list[int], list[int]]:
        """``(ends, counts)``: where each word ends, and the count up to there.

        A text with special strings or unusual characters has one entry for each
        token instead, which ends where the next one begins."""
        if not self.encoder.usual(text):
            spans = self.encoder.exact.encode(text, add_special_tokens=False).offsets
            return [*[start for start, _ in spans[1:]], len(text)], list(range(1, len(spans) + 1)) or [0]
        if any(gap in text for gap in GAPS):
            words = WORD.findall(text)
            return list(accumulate(map(len, words))), list(accumulate(len(self.encoder.encode(w)) // 4 for w in words))
        ends = [match.end() for match in WORD_END.finditer(text)] or [0]
        return ends, list(accumulate(len(ids) // 4 for ids in self.encoder.words(text)))

    def _stay_apart(self, left: int, right: int) -> bool:
        pair = (left, right)
        if pair not in self.apart:
            tokens = [t for t in pair if t >= 0]
            joined = b"".join(self.bytes_of[t] for t in tokens).decode()
            self.apart[pair] = self.encoder.fast.encode_ordinary(joined) == tokens
        return self.apart[pair]

    def inside(self, word: str) -> list[int]:
        """The count at every character of one word."""
        if not (self.encoder.fast and PLAIN.fullmatch(word)):
            return [len(self.encoder.encode(word[:end])) // 4 for end in range(1, len(word) + 1)]
        last, counts, data = [-1], [0], word.encode()
        for end in range(1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = self.ranks.get(data[start:end])
                if token is not None and self._stay_apart(last[start], token):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        return counts[1:]

    def fitting(self, text: str, budget: int, table: tuple[list[int], list[int]] | None = None) -> int:
        """Characters of the longest prefix with at most ``budget`` tokens, read
        from the text's table.

        Only the word in which the budget ends is looked at again.  Texts with
        special strings or unusual characters are cut where a token begins."""
        ends, counts = table or self.table(text)
        at = bisect_right(counts, budget)
        length, count = (ends[at - 1], counts[at - 1]) if at else (0, 0)
        if at == len(ends) or not self.encoder.usual(text):
            return length
        inside = self.inside(text[length : ends[at]])
        return length + max((end for end, n in enumerate(inside, 1) if count + n <= budget), default=0)


@lru_cache(maxsize=2)
def prefix_counts(path: str | None = None) -> PrefixCounts:
    """The counts of a tokenizer file, one set for each Python worker."""
    return PrefixCounts(path)


TABLE = pa.struct({"ends": pa.list_(pa.int32()), "counts": pa.list_(pa.int32())})


def prefix_table(text: str, tokenizer: str | None = None) -> Column:
    """Struct column of a text's ``ends`` and ``counts``: how many tokens each of
    its prefixes has that ends with a word.  Null counts as empty."""

    @F.arrow_udf("ends array<int>, counts array<int>")
    def tables(column: pa.Array) -> pa.Array:
        from rollstream.llm.token_counts import TABLE, prefix_counts

        counts = prefix_counts(tokenizer)
        return pa.array([dict(zip(("ends", "counts"), counts.table(t.as_py() or ""))) for t in column], TABLE)

    return tables(text)


def count_tokens(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    limit: int = 512,
    tokenizer: str | None = None,
) -> DataFrame:
    """Bytes and tokens of every whole text, whether it is over ``limit``, and its
    table of ``prefixes``, from which later limits and cuts are answered.

    Null texts count as empty: no bytes, no tokens.  An empty table gives an
    empty result; repeated rows are counted each.
    """
    small_batches(docs.sparkSession)
    found = docs.select(
        F.col(id),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        prefix_table(text, tokenizer).alias("prefixes"),
    )
    tokens = F.element_at("prefixes.counts", -1).cast("long")
    return found.select(id, "n_bytes", tokens.alias("n_tokens"), (tokens > limit).alias("over_limit"), "prefixes")


def cut_to_budget(
    docs: DataFrame, budget: int, text: str = "text", tokenizer: str | None = None, prefixes: str | None = None
) -> DataFrame:
    """``docs`` with every text cut to its longest prefix within ``budget``
    tokens.  Null stays null.  ``prefixes`` names a column with the tables that
    ``prefix_table`` gave, so that no text is encoded again."""

    @F.arrow_udf("string")
    def cut(column: pa.Array, tables: pa.Array) -> pa.Array:
        from rollstream.llm.token_counts import prefix_counts

        counts = prefix_counts(tokenizer)
        rows = zip(column.to_pylist(), tables.to_pylist())
        return pa.array([t and t[: counts.fitting(t, budget, (p["ends"], p["counts"]))] for t, p in rows], pa.string())

    return docs.withColumn(text, cut(text, F.col(prefixes) if prefixes else prefix_table(text, tokenizer)))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with a limit of 512."""
    return count_tokens(read_table(spark, data_dir, "documents")).drop("prefixes")
