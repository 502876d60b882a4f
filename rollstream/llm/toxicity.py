"""Toxicity by a support vector machine over a string kernel.

Two words are as similar as the letter triples that both hold in the same
order, where gaps between the letters are allowed and cost weight.  So
``idxiot`` still looks like ``idiot``.  A set of landmark words, picked from the
labelled texts, spans the kernel's feature space (Nyström); a text is described
by the best match of any of its words to each landmark, and a linear support
vector machine on these features, with a fitted logistic curve, gives the
score.
"""

from __future__ import annotations

import string
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.llm.language import held_out
from rollstream.llm.staging import small_batches
from rollstream.tables import read_table

#: Texts per label that the model learns from, at most.
SAMPLE_TEXTS = 3000
SAMPLE_CHARACTERS = 1 << 25
LONGEST_TEXT = 1 << 18
LANDMARKS = 200
#: Weight that each skipped letter of a triple costs, and the most skipped.
DECAY, MOST_SKIPPED = 0.6, 3
#: Kernel values below this are chance and count as 0.
LEAST_MATCH = 0.5
#: Powers of a kernel are kernels; higher ones set full matches apart, but lose
#: words with an inserted letter, which match by 0.56 or more.
POWER = 1
THRESHOLD = 0.3
#: Words that one Python worker remembers.
MEMO_WORDS = 250_000
BITS = 6
#: Punctuation between letters is often there to hide a word.
CLEAN = str.maketrans("", "", string.punctuation)


def _plain(word: str) -> str:
    return word.translate(CLEAN)


def words_of(text: str | None) -> set[str]:
    return set((text or "").lower().split())


class Kernel:
    """Similarity of words to the landmarks, from 0 to 1.

    Words are kept with what was found for them, so each Python worker looks
    at a word once.
    """

    def __init__(self, landmarks: list[str]):
        self.size = len(landmarks)
        weights = np.zeros((1 << 3 * BITS, self.size), dtype=np.float32)
        code, starts, _ = self._letters(landmarks)
        word = np.repeat(np.arange(self.size), np.diff(starts, append=len(code)))
        for gap, triple, whole in self._triples(code):
            np.add.at(weights, (triple[whole], word[: len(whole)][whole]), DECAY**gap)
        used = np.flatnonzero(weights.any(axis=1))
        self.weights = np.zeros((len(used) + 1, self.size), dtype=np.float32)
        self.weights[1:] = weights[used] / np.maximum(np.linalg.norm(weights, axis=0), 1e-9)
        self.row = np.zeros(len(weights), dtype=np.int32)
        self.row[used] = np.arange(1, len(used) + 1)
        self.best = self.weights.max(axis=1)[self.row]
        self.known: dict[str, int] = {}
        self.rows: list[np.ndarray] = []

    @staticmethod
    def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes of the letters, with a 0 before each word; where the words
        start; and the length of each word's vector of triples."""
        letters = np.frombuffer("".join("\n" + _plain(w) for w in words).encode("utf-32-le"), dtype=np.uint32)
        code = np.where(letters == 10, 0, letters % 61 + 1).astype(np.int32)
        starts = np.flatnonzero(code == 0)
        length = np.diff(starts, append=len(code))
        square = sum(
            (last - 1) * DECAY ** (2 * (last - 2)) * np.maximum(length - last, 0) for last in range(2, 3 + MOST_SKIPPED)
        )
        return code, starts, np.sqrt(np.maximum(square, 1e-9))

    @staticmethod
    def _triples(code: np.ndarray):
        """For each pattern of gaps: letters skipped, the triple that starts at
        each letter, and whether it lies within one word."""
        for last in range(2, 3 + MOST_SKIPPED):
            if len(code) <= last:
                return
            whole = code[1 : len(code) - last + 1] != 0
            for k in range(2, last + 1):
                whole = whole & (code[k : len(code) - last + k] != 0)
            for middle in range(1, last):
                first, second = code[:-last] << 2 * BITS, code[middle : len(code) - last + middle] << BITS
                yield last - 2, first | second | code[last:], whole

    def _learn(self, words: list[str]) -> None:
        """Look at new words; nearly all are like no landmark."""
        code, starts, norm = self._letters(words)
        total = np.zeros(len(code), dtype=np.float32)
        for gap, triple, whole in self._triples(code):
            total[: len(triple)] += self.best[triple] * (whole * np.float32(DECAY**gap))
        likely = np.flatnonzero(np.add.reduceat(total, starts) >= LEAST_MATCH * norm)
        self.known.update(dict.fromkeys(words, -1))
        for a in range(0, len(likely), 1024):  # bounds the rows gathered at once
            chosen = [words[n] for n in likely[a : a + 1024]]
            code, starts, norm = self._letters(chosen)
            word = np.repeat(np.arange(len(chosen)), np.diff(starts, append=len(code)))
            similar = np.zeros((len(chosen), self.size), dtype=np.float32)
            for gap, triple, whole in self._triples(code):
                at = np.flatnonzero(whole & (self.row[triple] > 0))
                if len(at):
                    owner, first = np.unique(word[at], return_index=True)
                    rows = self.weights[self.row[triple[at]]] * np.float32(DECAY**gap)
                    similar[owner] += np.add.reduceat(rows, first)
            similar = np.minimum(similar / norm[:, None], 1)
            similar = np.where(similar < LEAST_MATCH, 0, similar**POWER)
            for n in np.flatnonzero(similar.any(axis=1)):
                self.known[chosen[n]] = len(self.rows)
                self.rows.append(similar[n])

    def describe(self, texts: list[str | None]) -> np.ndarray:
        """For each text, the best match of its words to each landmark."""
        out = np.zeros((len(texts), self.size), dtype=np.float32)
        for a in range(0, len(texts), 256):
            sets = [words_of(t) for t in texts[a : a + 256]]
            if len(self.known) > MEMO_WORDS:
                self.known.clear()
                self.rows.clear()
            new = set().union(*sets).difference(self.known)
            if new:
                self._learn(list(new))
            for n, words in enumerate(sets, a):
                hits = set(map(self.known.__getitem__, words)) - {-1}
                if hits:
                    out[n] = np.max([self.rows[h] for h in hits], axis=0)
        return out


@dataclass
class Model:
    landmarks: list[str]
    weights: np.ndarray
    shift: float


def _evidence(bad: int, good: int, base: float) -> float:
    """How surely a word marks toxic texts: the log-likelihood ratio of its
    toxic share against the usual one, 0 if it is no larger."""
    share = bad / max(bad + good, 1)
    if share <= base:
        return 0.0
    rest = (1 - share) * np.log((1 - share) / (1 - base)) if share < 1 else 0.0
    return (bad + good) * (share * np.log(share / base) + rest)


def _forms(text: str) -> set[str]:
    """The words of a text and their beginnings."""
    return {w[:n] for w in map(_plain, words_of(text)) for n in (4, 5, 6, 7, 12) if len(w) >= min(n, 4)}


def _landmarks(toxic: list[str], clean: list[str], most: int) -> list[str]:
    """Words, or beginnings of words, that mark toxic texts more surely than
    the best of as many random ones would.  Each must mark a text that no
    landmark before it marks, so the other words of a copied text are none."""
    bad = Counter(form for text in toxic for form in _forms(text))
    good = Counter(form for text in clean for form in _forms(text) if form in bad)
    base = len(toxic) / max(len(toxic) + len(clean), 1)
    least = np.log(max(len(bad), 2))
    worth = {form: _evidence(n, good[form], base) for form, n in bad.items()}
    worth = {form: value for form, value in worth.items() if value > least}
    holders: dict[str, set[int]] = {form: set() for form in worth}
    for n, text in enumerate(toxic):
        for form in _forms(text) & worth.keys():
            holders[form].add(n)
    chosen: list[str] = []
    marked: set[int] = set()
    for form in sorted(worth, key=lambda w: (-worth[w], -len(w), w)):
        if len(chosen) < most and not holders[form] <= marked:
            chosen.append(form)
            marked |= holders[form]
    return chosen


def _support_vector_machine(rows: np.ndarray, signs: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps."""
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        inside = signs * (rows @ weights) < 1
        part = rows[inside] * cost[inside, None]
        system = np.eye(len(weights)) + part.T @ rows[inside]
        new = np.linalg.solve(system, part.T @ signs[inside])
        if np.abs(new - weights).max() < 1e-6:
            break
        weights = new
    return weights


def fit(toxic: list[str], clean: list[str], landmarks: int = LANDMARKS) -> Model:
    """Learn from texts with and without toxic sentences."""
    toxic, clean = (sorted(set(filter(None, texts))) for texts in (toxic, clean))
    chosen = _landmarks(toxic, clean, landmarks)
    if not chosen:
        return Model([], np.zeros(0), -3.0)
    kernel = Kernel(chosen)
    rows = kernel.describe([*toxic, *clean]).astype(np.float64)
    # Nyström: the features whose products are the kernel on the landmarks.
    own = kernel.describe(chosen).astype(np.float64)
    values, vectors = np.linalg.eigh((own + own.T) / 2)
    root = vectors / np.sqrt(np.maximum(values, 0.05)) @ vectors.T
    labels = np.repeat([1.0, 0.0], [len(toxic), len(clean)])
    features = np.column_stack([rows @ root, np.ones(len(rows))])
    signs = 2 * labels - 1
    found = _support_vector_machine(features, signs, np.ones(len(rows)))
    margin = features @ found
    # Logistic curve over the margins.
    line = np.column_stack([margin, np.ones(len(margin))])
    curve = np.array([1.0, 0.0])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(line @ curve, -30, 30)))
        slope = line.T @ (chance - labels) + 0.01 * curve
        bend = (line * (chance * (1 - chance))[:, None]).T @ line + 0.01 * np.eye(2)
        curve = curve - np.linalg.solve(bend, slope)
    return Model(chosen, curve[0] * (root @ found[:-1]), float(curve[0] * found[-1] + curve[1]))


def teaching(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with what the choice of a sample needs, ``text_hash`` and
    ``text_length``.  Add it before labels are joined on: then no text moves but
    those of the sample."""
    return docs.withColumns({"text_hash": F.xxhash64(text), "text_length": F.length(text)})


def fit_table(labelled: DataFrame, text: str = "text", label: str = "toxic", most: int = SAMPLE_TEXTS) -> Model:
    """Learn from a table, of at most about ``most`` different texts for each
    label and ``SAMPLE_CHARACTERS`` in all of them, chosen by a hash of their text.
    Longer texts than ``LONGEST_TEXT`` teach nothing, and copies teach once.  Other
    labels than 0 and 1 are left out."""
    small_batches(labelled.sparkSession)
    if "text_hash" not in labelled.columns:
        labelled = teaching(labelled, text)
    known = labelled.where(F.col(label).isin(0, 1) & F.col("text_length").between(1, LONGEST_TEXT))
    different = known.groupBy(label, "text_hash").agg(F.max("text_length").alias("n"))
    sizes = different.groupBy(label).agg(F.count("*").alias("texts"), F.sum("n").alias("characters"))
    rates = {r[label]: min(1.0, most / r["texts"], SAMPLE_CHARACTERS / r["characters"]) for r in sizes.collect()}
    dice = F.pmod("text_hash", F.lit(1_000_000)) / 1_000_000
    texts = {
        value: [
            r[text] for r in known.where((F.col(label) == value) & (dice < rates.get(value, 0.0))).select(text).distinct().collect()
        ]
        for value in (1, 0)
    }
    return fit(texts[1], texts[0])


def toxicity(text: str, model: Model) -> Column:
    """Score from 0 to 1; null and empty texts have that of no match."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        from rollstream.llm.toxicity import kernel_of

        margin = np.full(len(column), model.shift)
        if model.landmarks:
            kernel = kernel_of(tuple(model.landmarks))
            for a in range(0, len(column), 256):
                found = kernel.describe(column[a : a + 256].to_pylist())
                margin[a : a + 256] += found @ model.weights
        return pa.array(1 / (1 + np.exp(-np.clip(margin, -50, 50))))

    return score(text)


@lru_cache(maxsize=1)
def kernel_of(landmarks: tuple[str, ...]) -> Kernel:
    """The kernel of a set of landmarks, one for each Python worker."""
    return Kernel(list(landmarks))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the
    labelled ones.  A document counts as toxic from a score of 0.3 on."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = fit_table(teaching(docs.where(~held_out())).join(labels, "doc_id"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
