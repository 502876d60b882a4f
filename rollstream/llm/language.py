"""Language identification by cross-parsing.

For every language, labelled text becomes a suffix automaton, which knows all
substrings of it.  A document is parsed greedily into the longest phrases that
the automaton knows.  Text in the automaton's language needs few, long
phrases; the language with the fewest phrases, normalised by the amount of
its labelled text, wins.  Letters that its labelled text lacks cost as much as
letters that nothing foretells, so a few labelled words do not win all texts.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.llm.arrays import slices, utf8
from rollstream.llm.staging import small_batches
from rollstream.tables import read_table

UNDETERMINED = "und"
#: Labelled text per language: at most so many bytes, from so many documents.
REFERENCE_BYTES = 40_000
REFERENCE_DOCUMENTS = 400
#: What a byte that the labelled text lacks costs, besides its phrase.
UNKNOWN_BITS = 8
#: Texts are parsed in pieces of so many bytes, all pieces side by side.
PIECE = 512
LETTER = regex.compile(r"\p{L}")

#: Symbols: 0 separates words, then the letters a to z without case, then the
#: bytes of other letters.
SYMBOLS = np.zeros(256, dtype=np.int64)
SYMBOLS[ord("a") : ord("z") + 1] = SYMBOLS[ord("A") : ord("Z") + 1] = np.arange(1, 27)
SYMBOLS[0x80:] = np.arange(27, 27 + 128)
WIDTH = 256


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that knows all substrings."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            to = moves[at][symbol]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = copy
                while at >= 0 and moves[at].get(symbol) == to:
                    moves[at][symbol] = copy
                    at = link[at]
        last = new
    return moves


class Parser:
    """Counts the phrases of many texts at once.

    The automaton is one flat table: entry ``state + symbol`` holds the next
    state (times the row width) doubled, plus one where a phrase ends and the
    symbol begins the next one.
    """

    def __init__(self, reference: bytes):
        symbols = SYMBOLS[np.frombuffer(reference, dtype=np.uint8)]
        used = np.unique(symbols)
        self.width = len(used) + 1  # the last column is for unknown symbols
        self.column = np.full(WIDTH, len(used), dtype=np.int32)
        self.column[used] = np.arange(len(used))
        self.unknown = self.column[SYMBOLS] == len(used)
        moves = suffix_automaton(self.column[symbols].tolist())
        begin = np.ones(self.width, dtype=np.int32)
        for symbol, to in moves[0].items():
            begin[symbol] = 2 * to * self.width + 1
        table = np.tile(begin, (len(moves), 1))
        for state, row in enumerate(moves):
            if row:
                table[state, list(row)] = np.fromiter(row.values(), np.int32) * 2 * self.width
        self.table = table.ravel()
        self.per_phrase = np.log2(max(len(reference), 2))

    def phrases(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Phrases of each piece; ``lengths`` must not increase."""
        symbols = self.column[SYMBOLS[data]]
        state = np.zeros(len(starts), dtype=np.int32)
        count = np.ones(len(starts), dtype=np.int32)
        live = len(starts)
        for step in range(int(lengths[0]) if live else 0):
            while lengths[live - 1] <= step:
                live -= 1
            move = self.table[state[:live] + symbols[starts[:live] + step]]
            count[:live] += move & 1
            state[:live] = move >> 1
        return count


@lru_cache(maxsize=1)
def _parsers(references: tuple[tuple[str, bytes], ...]) -> list[Parser]:
    return [Parser(text) for _, text in references]


def cross_entropies(column: pa.Array, references: tuple[tuple[str, bytes], ...]) -> np.ndarray:
    """Bits per byte, for phrases and unknown bytes: a row for each text, a
    column for each language."""
    data, offsets = utf8(column)
    size = np.diff(offsets)
    out = np.zeros((len(column), len(references)))
    for a, b in slices(offsets):
        pieces = -(-size[a:b] // PIECE)
        row = np.repeat(np.arange(b - a), pieces)
        first = np.repeat(np.cumsum(pieces) - pieces, pieces)
        within = (np.arange(len(row)) - first) * PIECE
        lengths = np.minimum(size[a:b][row] - within, PIECE)
        order = np.argsort(-lengths, kind="stable")
        starts = (offsets[a:b][row] - offsets[a] + within)[order]
        part = data[offsets[a] : offsets[b]]
        for k, parser in enumerate(_parsers(references)):
            found = parser.phrases(part, starts, lengths[order])
            total = np.bincount(row[order], weights=found, minlength=b - a)
            unknown = np.diff(np.searchsorted(np.flatnonzero(parser.unknown[part]), offsets[a : b + 1] - offsets[a]))
            bits = total * parser.per_phrase + unknown * UNKNOWN_BITS
            out[a:b, k] = bits / np.maximum(size[a:b], 1)
    return out


def fit_references(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    most_bytes: int = REFERENCE_BYTES,
    most_documents: int = REFERENCE_DOCUMENTS,
) -> tuple[tuple[str, bytes], ...]:
    """Labelled text per language, from a sample of bounded size.

    Rows are chosen by a hash of their text, at a rate that leaves about
    ``most_documents`` of each language, and share ``most_bytes`` evenly.
    Rows without text or label, or labelled ``und``, teach nothing.
    """
    small_batches(labelled.sparkSession)
    known = labelled.where((F.col(lang) != UNDETERMINED) & (F.length(text) > 0))
    rates = {r[lang]: min(1.0, most_documents / r["count"]) for r in known.groupBy(lang).count().collect()}
    if not rates:
        return ()
    rate = F.create_map(*[F.lit(x) for pair in rates.items() for x in pair])[F.col(lang)]
    dice = F.pmod(F.xxhash64(text), F.lit(1_000_000)) / 1_000_000
    each = max(200, 3 * most_bytes // most_documents)
    # Long texts give a passage from their middle.
    passage = F.substring(F.col(text), (F.greatest(F.lit(0), F.length(text) - each) / 2).cast("int") + 1, F.lit(each))
    sample = known.where(dice < rate).select(lang, passage.alias("passage"), F.xxhash64(text).alias("dice"))
    texts: dict[str, list[bytes]] = {}
    for row in sorted(sample.distinct().collect(), key=lambda r: (r["dice"], r["passage"])):
        texts.setdefault(row[lang], []).append(row["passage"].encode())
    joined = {k: b" ".join(v)[:most_bytes] for k, v in texts.items()}
    return tuple(sorted(joined.items()))


def language_of(text: str, references: tuple[tuple[str, bytes], ...]) -> Column:
    """Struct column of ``lang_pred`` and ``score``.

    A text without letters, or null, is ``und`` with score 0.  Otherwise the
    score is the share of the bits that the winner saves against the next
    language (1 if there is no other).  Ties go to the first language in
    code-point order.
    """
    names = [name for name, _ in references]

    @F.arrow_udf("lang_pred string, score double")
    def predict(column: pa.Array) -> pa.Array:
        from rollstream.llm.language import LETTER, UNDETERMINED, cross_entropies

        known = np.array([bool(t and names and LETTER.search(t)) for t in column.to_pylist()], dtype=bool)
        best, score = np.zeros(len(column), dtype=int), np.ones(len(column))
        if names:
            entropy = cross_entropies(column, references)
            best = entropy.argmin(axis=1)
            if len(names) > 1:
                low = np.partition(entropy, 1, axis=1)
                score = 1 - low[:, 0] / np.maximum(low[:, 1], 1e-12)
        chosen = [names[b] if k else UNDETERMINED for b, k in zip(best, known)]
        return pa.StructArray.from_arrays(
            [pa.array(chosen, pa.string()), pa.array(np.where(known, score, 0.0))], ["lang_pred", "score"]
        )

    return predict(text)


def held_out(id: str = "doc_id") -> Column:
    """A fixed quarter of the rows that no model learns from."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    references = fit_references(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language_of("text", references).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score"
    )


def has_letters(text: str) -> Column:
    """Whether a text holds a letter of any script; false for null."""

    @F.arrow_udf("boolean")
    def search(column: pa.Array) -> pa.Array:
        from rollstream.llm.language import LETTER

        return pa.array([bool(t and LETTER.search(t)) for t in column.to_pylist()], pa.bool_())

    return search(text)


def with_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is in no language: null, or
    without a letter.  ``lang`` becomes the predicted language; it stays as it
    is where no row teaches one."""
    references = fit_references(docs.where(~held_out()))
    if not references:
        return docs.where(has_letters("text"))
    found = docs.select(F.struct("*").alias("row"), language_of("text", references).alias("p"))
    found = found.where(F.col("p.lang_pred") != UNDETERMINED)
    return found.select(F.col("row").withField("lang", F.col("p.lang_pred")).alias("row")).select("row.*")
