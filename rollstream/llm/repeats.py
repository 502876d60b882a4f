"""Long passages that occur more than once, found by sorting suffixes.

A string of ``LENGTH`` bytes that starts at two places is repeated.  Comparing
every suffix of a corpus with every other is not needed: equal strings have
the same smallest hash among their shorter grams.  So neighbouring suffixes
with the same smallest gram form a run, runs meet by that gram, and those that
meet no other are done.  Runs with equal text are settled by their hash alone.
Only one copy of each different text of a gram is sorted, suffix by suffix.

Suffixes are sorted as text.  Polynomial prefix hashes give the hash of any
stretch in one step, so a binary search over lengths finds how far two suffixes
agree, and the byte after that orders them.  A mergesort needs a logarithmic
number of such comparisons for each suffix.  Where a gram has too many texts for
one task, its suffixes meet by hash.  Either way, all that are found equal are
verified byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.llm.arrays import slices, utf8
from rollstream.llm.shingles import mixed
from rollstream.llm.staging import small_batches, stage
from rollstream.tables import read_table

LENGTH = 400
#: Length of the grams, of which each string of LENGTH has SPAN.
GRAM = 128
SPAN = LENGTH - GRAM + 1
#: Text that one task sorts, and different texts of one gram that go to one
#: task.  Where there are more, their suffixes are spread over tasks by hash.
TASK_BYTES = 4 << 20
MOST_TEXTS = 2000

BASE = 0x9E3779B97F4A7C15 | 1
PLACE_BITS = np.uint64(21)
#: Suffixes compared at a time, which bounds the arrays that this takes.
COMPARED = 1 << 18
VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


class PrefixHashes:
    """Hashes of all stretches of a text, modulo 2 ** 64."""

    powers = inverses = np.ones(1, dtype=np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.powers) <= len(data):
            size = len(data) + (1 << 16)
            for name, base in (("powers", BASE), ("inverses", pow(BASE, -1, 1 << 64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(PrefixHashes, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(VALUES[data] * self.powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverses[start])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many of their first LENGTH bytes the suffixes at pairs of places
        share: a binary search, as stretches agree up to there and not beyond."""
        shared = np.zeros(len(a), dtype=np.int64)
        for bit in range(LENGTH.bit_length() - 1, -1, -1):
            more = shared + (1 << bit)
            able = np.flatnonzero(more <= LENGTH)
            x, y, end = a[able], b[able], more[able]
            same = (self.sums[x + end] - self.sums[x]) * self.inverses[x] == (self.sums[y + end] - self.sums[y]) * self.inverses[y]
            shared[able[same]] = end[same]
        return shared

    def all(self, length: int) -> np.ndarray:
        """The hash of every stretch of one length."""
        count = len(self.sums) - length
        if count <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mixed((self.sums[length:] - self.sums[:count]) * self.inverses[:count])


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours: the least to the end of a
    block, or from the start of the next."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    after = np.minimum.accumulate(blocks, axis=1).ravel()
    before = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(before[:count], after[width - 1 : width - 1 + count])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring suffixes whose first LENGTH bytes share their
    smallest gram: ``doc, gram, hull, start, suffixes``.  The hull is the hash
    of all text that the run's strings cover."""
    from rollstream.llm.repeats import GRAM, LENGTH, PLACE_BITS, SPAN, PrefixHashes, _window_minima

    for batch in batches:
        data, offsets = utf8(batch["text"])
        docs = batch["doc"].to_numpy()
        for a, b in slices(offsets):
            part, ends = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            if len(part) < LENGTH:
                continue
            hashes = PrefixHashes(part)
            grams = hashes.all(GRAM)
            place = np.arange(len(grams), dtype=np.uint64) & np.uint64((1 << int(PLACE_BITS)) - 1)
            least = _window_minima((grams >> PLACE_BITS << PLACE_BITS) | place, SPAN)
            row = np.repeat(np.arange(b - a), np.maximum(np.diff(ends) - LENGTH + 1, 0))
            count = np.bincount(row, minlength=b - a)
            valid = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + ends[row]
            least = least[valid]
            new = np.ones(len(valid), dtype=bool)
            new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
            # Places start again at 0 after each ``turn``.  A run across that point
            # could hold equal strings, so each string that crosses it ends its run.
            turn = 1 << int(PLACE_BITS)
            new[1:] |= (valid[:-1] & (turn - 1)) > turn - SPAN
            first = np.flatnonzero(new)
            number = np.diff(first, append=len(valid))
            start = valid[first]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc": docs[a:b][row[first]],
                    "gram": (least[first] >> PLACE_BITS).astype(np.int64),
                    "hull": hashes.of(start, start + number + LENGTH - 1).view(np.int64),
                    "start": (start - ends[row[first]]).astype(np.int64),
                    "suffixes": number.astype(np.int64),
                }
            )


def _suffixes(texts: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes of the texts with at least LENGTH bytes: the joined text,
    and for each suffix its text, its place there and in the joined text."""
    column = texts["text"].combine_chunks() if isinstance(texts, pa.Table) else texts["text"]
    sizes = np.array([len(t) for t in column.to_pylist()], dtype=np.int64)
    data = np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8)
    number = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(sizes)), number)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    return data, owner, within, within + (np.cumsum(sizes) - sizes)[owner]


def _equal(data: np.ndarray, here: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Whether LENGTH bytes are equal at pairs of places.

    A pair that continues the pair before it by one byte needs only its last
    byte compared; the others are compared in full.
    """
    equal = data[here + LENGTH - 1] == data[there + LENGTH - 1]
    new = np.ones(len(here), dtype=bool)
    new[1:] = (np.diff(here) != 1) | (np.diff(there) != 1)
    heads = np.flatnonzero(new)
    for a in range(0, len(heads), 4096):
        part = heads[a : a + 4096]
        span = np.arange(LENGTH)
        equal[part] = (data[here[part, None] + span] == data[there[part, None] + span]).all(axis=1)
    # A stretch that goes wrong stays wrong for the LENGTH pairs after.
    wrong = np.flatnonzero(~equal)
    for n in wrong:
        equal[n : n + LENGTH] = False
    return equal


def _before(hashes: PrefixHashes, data: np.ndarray, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
    """Whether suffix ``a`` comes before suffix ``b``; ``ties`` where they are equal."""
    found = np.empty(len(a), dtype=bool)
    for n in range(0, len(a), COMPARED):
        part = slice(n, n + COMPARED)
        x, y = a[part], b[part]
        shared = hashes.common(x, y)
        last = np.minimum(shared, LENGTH - 1)
        found[part] = np.where(shared == LENGTH, ties[part], data[x + last] < data[y + last])
    return found


def _mergesort(hashes: PrefixHashes, data: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The order of suffixes by their first LENGTH bytes.

    The first 16 bytes are sorted as numbers.  Suffixes that agree so far form a
    segment, in which sorted runs of 1, 2, 4, ... are merged: each suffix goes
    behind all those of the other run that precede it, found by binary search.
    """
    words = np.ndarray(len(data) - 7, dtype=">u8", buffer=np.ascontiguousarray(data), strides=(1,))
    first, second = words[place].astype(np.uint64), words[place + 8].astype(np.uint64)
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
    starts = np.flatnonzero(new)
    sizes = np.diff(starts, append=len(order))
    width = 1
    while width < sizes.max(initial=0):
        left = sizes > width
        starts, sizes = starts[left], sizes[left]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        base, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
        pair = within // (2 * width) * (2 * width)
        is_left = within - pair < width
        # The other run of the pair, which may be short or missing.
        low = np.where(is_left, np.minimum(pair + width, size), pair)
        high = np.where(is_left, np.minimum(pair + 2 * width, size), pair + width)
        other = low.copy()
        mine = place[order[base + within]]
        while len(open := np.flatnonzero(other < high)):
            middle = (other[open] + high[open]) // 2
            theirs = place[order[base[open] + middle]]
            # Of equal suffixes, those of the left run come first.
            behind = _before(hashes, data, theirs, mine[open], ~is_left[open])
            other[open[behind]] = middle[behind] + 1
            high[open[~behind]] = middle[~behind]
        own = np.where(is_left, within, within - width)
        merged = order.copy()
        merged[base + own + other - low] = order[base + within]
        order = merged
        width *= 2
    return order


def _sort_suffixes(texts: pa.Table) -> pa.Table:
    """Stretches of suffixes that have an equal one: ``gram, hull, low, high``."""
    from rollstream.llm.repeats import LENGTH, PrefixHashes, _equal, _mergesort, _suffixes

    data, owner, within, place = _suffixes(texts)
    hashes = PrefixHashes(data)
    order = _mergesort(hashes, data, place)
    keys = hashes.of(place, place + LENGTH)[order]
    same = keys[1:] == keys[:-1]
    group = np.concatenate([[0], np.cumsum(~same)])
    head = np.concatenate([[True], ~same])
    partner = np.empty(len(order), dtype=np.int64)
    partner[order] = order[head][group]  # the first suffix of those that are equal
    other = np.flatnonzero(partner != np.arange(len(order)))
    other = other[_equal(data, place[other], place[partner[other]])]
    found = np.zeros(len(order), dtype=bool)
    found[other] = found[partner[other]] = True
    at = np.flatnonzero(found)
    new = np.ones(len(at), dtype=bool)
    new[1:] = (np.diff(at) != 1) | (owner[at][1:] != owner[at][:-1])
    first = np.flatnonzero(new)
    number = np.diff(first, append=len(at))
    rows = pa.array(owner[at[first]])
    low = within[at[first]]
    return pa.table({"gram": texts["gram"].take(rows), "hull": texts["hull"].take(rows), "low": low, "high": low + number})


def _hash_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each suffix: ``key, gram, hull, low``."""
    from rollstream.llm.repeats import LENGTH, PrefixHashes, _suffixes

    for batch in batches:
        for a in range(0, len(batch), 1000):
            part = batch.slice(a, 1000)
            data, owner, within, place = _suffixes(part)
            keys = PrefixHashes(data).of(place, place + LENGTH).view(np.int64)
            rows = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), part["gram"].take(rows), part["hull"].take(rows), pa.array(within)], ["key", "gram", "hull", "low"]
            )


def _met_by_hash(pieces: DataFrame) -> DataFrame:
    """Suffixes that have an equal one, as ``_sort_suffixes`` gives them, for
    grams with any number of texts.

    Suffixes with one hash meet the first of them.  A text meets few others in
    this way, each with a list of at most SPAN suffixes, and there the bytes are
    compared."""
    hashed = stage(pieces.mapInArrow(_hash_suffixes, "key long, gram long, hull long, low long"), "suffix-hashes")
    first = hashed.groupBy("gram", "key").agg(F.min(F.struct("hull", "low")).alias("first"), F.count(F.lit(1)).alias("n"))
    shift = (F.col("first.low") - F.col("low")).alias("shift")
    met = (
        hashed.join(first.where("n > 1"), ["gram", "key"])
        .where(F.struct("hull", "low") != F.col("first"))
        .groupBy("gram", "hull", F.col("first.hull").alias("hull_b"), shift)
        .agg(F.collect_list("low").alias("lows"))
    )
    others = pieces.select("gram", F.col("hull").alias("hull_b"), F.col("text").alias("text_b"))
    pairs = met.join(pieces.select("gram", "hull", "text"), ["gram", "hull"]).join(others, ["gram", "hull_b"])
    here, there = (f"substring({text}, int({low}) + 1, {LENGTH})" for text, low in (("text", "x"), ("text_b", "x + shift")))
    equal = pairs.withColumn("low", F.explode(F.expr(f"filter(lows, x -> {here} = {there})")))
    both = F.array(F.struct("hull", "low"), F.struct(F.col("hull_b").alias("hull"), (F.col("low") + F.col("shift")).alias("low")))
    found = equal.select("gram", F.explode(both).alias("s")).select("gram", "s.hull", "s.low").distinct()
    return found.withColumn("high", F.col("low") + 1)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``(doc, spans)`` for rows of ``doc`` and ``text``: the stretches of
    bytes that repeated strings cover, unsorted and overlapping."""
    runs = stage(texts.mapInArrow(_runs, "doc long, gram long, hull long, start long, suffixes long"), "runs")
    kinds = runs.groupBy("gram", "hull").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.struct("doc", "start")).alias("at"),
        F.max("suffixes").alias("suffixes"),
    )
    kinds = stage(kinds, "run-kinds")
    shared = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    wanted = kinds.join(shared, "gram").select("gram", "hull", "texts", "suffixes", F.col("at.doc").alias("doc"), "at.start")
    body = F.expr(f"substring(cast(text as binary), cast(start as int) + 1, cast(suffixes as int) + {LENGTH - 1})")
    pieces = texts.join(wanted, "doc").select("gram", "hull", "texts", body.alias("text"))
    pieces = stage(pieces, "run-texts")
    size = pieces.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = int(size // TASK_BYTES) + 1
    marks = "gram long, hull long, low long, high long"
    few, many = (pieces.where(F.col("texts") <= MOST_TEXTS), pieces.where(F.col("texts") > MOST_TEXTS))
    sorted_few = few.groupBy(F.pmod("gram", F.lit(tasks)).alias("task")).applyInArrow(_sort_suffixes, marks)
    whole = kinds.where("copies > 1").select("gram", "hull", F.lit(0).cast("long").alias("low"), F.col("suffixes").alias("high"))
    found = runs.join(whole.union(sorted_few).union(_met_by_hash(many)), ["gram", "hull"])
    span = F.struct((F.col("start") + F.col("low")).alias("a"), (F.col("start") + F.col("high") + LENGTH - 1).alias("b"))
    return found.groupBy("doc").agg(F.collect_set(span).alias("spans"))


def _cut(text: bytes, spans: list[dict] | None) -> dict:
    kept, removed, number, end = [], 0, 0, 0
    open_from = -1
    for span in sorted(spans or [], key=lambda s: (s["a"], s["b"])):
        if span["a"] > end or open_from < 0:
            if open_from >= 0:
                removed += end - open_from
            kept.append(text[end if open_from >= 0 else 0 : span["a"]])
            open_from, end = span["a"], span["b"]
            number += 1
        end = max(end, span["b"])
    removed += end - open_from if open_from >= 0 else 0
    kept.append(text[end:])
    return {"kept": b"".join(kept), "n_removed": removed, "n_spans": number}


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (stretches removed) and ``kept``, the bytes that are left.

    Every byte covered by a string of LENGTH bytes that also starts elsewhere
    is removed, in all its places.  Null texts count as empty, and texts
    shorter than LENGTH stay whole.  Repeated rows are repeated text.
    """
    small_batches(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id).alias("id"), F.xxhash64(F.lit(1), body, id).alias("doc"), body.alias("text"))
    long = rows.where(F.octet_length("text") >= LENGTH).select("doc", "text")
    spans = repeated_spans(long)

    @F.arrow_udf("struct<kept binary, n_removed long, n_spans long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        from rollstream.llm.repeats import _cut

        of = pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
        return pa.array([_cut(t.as_py().encode(), s.as_py()) for t, s in zip(texts, spans)], of)

    found = rows.join(spans, "doc", "left").select("id", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "spans").alias("c"))
    return found.select(F.col("id").alias(id), "n_bytes", "c.n_removed", "c.n_spans", "c.kept")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages of 400 bytes that occur twice."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
