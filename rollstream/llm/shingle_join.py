"""Near-duplicate documents: a Jaccard join with adaptive prefixes.

Shingles have one global order, rare ones first.  Two documents that are
similar enough share at least k shingles within their first
``n - ceil(t * n) + k`` ones, for every k.  Each document picks its own k: where
the shortest prefix would meet many others, a longer one with more required
matches leaves fewer candidates.  A pair is held to the smaller k of the two.

Candidates are verified exactly, in three rounds, so that a large group of near
copies does not cost the square of its size.

1. Every document is compared with one document of each shingle's list, the one
   with the most shared shingles.  Its close neighbours are its family.
2. Within a family, sets are told apart by what they lack and add against that
   first document.  Two of them can be similar, without being linked through it,
   only if they share much of that difference.  So a second prefix join, over the
   differences alone, finds all such pairs.
3. Between families, all candidate pairs are compared, except within a component,
   where a further link would change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollstream.llm.components import connected_components
from rollstream.llm.staging import small_batches, stage
from rollstream.tables import read_table

#: Counters for the frequencies of shingles, one for BYTES_COUNTED of text.  With
#: more text than the greatest number covers (4 bytes a counter on each worker),
#: rarer shingles count as frequent later, which costs candidates, not links.
FEWEST_COUNTERS, MOST_COUNTERS = 1 << 20, 1 << 22
BYTES_COUNTED = 128
SLICE = 1 << 12
#: Most shared prefix shingles that a pair may be held to.
MOST_MATCHES = 4
PERCENT = 80
#: Rows without an id are told apart by numbers from here on.
UNNAMED = 1 << 62
PREFIXES = "id long, n long, low long, high long, matches int, shingles array<long>, levels array<int>"


def _slot(hashes: np.ndarray, counters: int) -> np.ndarray:
    """The counter of each hash; their number is a power of two."""
    return (hashes >> np.uint64(65 - counters.bit_length())).astype(np.int64)


def _count(counters: int):
    """Occurrences for each counter, in slices of 4-byte numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from rollstream.llm.shingles import shingle_sets

        counts = np.zeros(counters, dtype=np.uint32)
        for batch in batches:
            for _, _, hashes in shingle_sets(batch["text"]):
                slots, number = np.unique(_slot(hashes, counters), return_counts=True)
                counts[slots] += number.astype(np.uint32)
        for part in np.flatnonzero(counts.reshape(-1, SLICE).any(axis=1)).tolist():
            yield pa.RecordBatch.from_pydict({"part": [part], "counts": [counts[part * SLICE : (part + 1) * SLICE].tobytes()]})

    return count


def _add(parts: pa.Table) -> pa.Table:
    total = np.zeros(SLICE, dtype=np.float64)
    for counts in parts["counts"]:
        total += np.frombuffer(counts.as_buffer(), dtype=np.uint32)
    return pa.table({"part": parts["part"][:1], "counts": [total.astype(np.float32).tobytes()]})


def frequencies(docs: DataFrame) -> np.ndarray:
    """For every counter, how many more documents than usual hold a shingle
    that it counts; 0 where that may be chance."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counters = min(max(1 << (size // BYTES_COUNTED).bit_length(), FEWEST_COUNTERS), MOST_COUNTERS)
    schema = "part long, counts binary"
    rows = docs.select("text").mapInArrow(_count(counters), schema).groupBy("part").applyInArrow(_add, schema)
    counts = np.zeros((counters // SLICE, SLICE), dtype=np.float32)
    for row in rows.collect():
        counts[row["part"]] = np.frombuffer(row["counts"], dtype=np.float32)
    usual = np.median(counts)
    above = counts.ravel() - usual
    return np.where(above > 4 * np.sqrt(usual) + 1, above, 0).astype(np.float32)


def _prefixes(frequent: np.ndarray, percent: int):
    """Rows of ``PREFIXES`` for batches of ``id`` and ``text``."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from rollstream.llm.shingles import mixed, shingle_sets

        for batch in batches:
            for first, offsets, hashes in shingle_sets(batch["text"]):
                n = np.diff(offsets)
                row = np.repeat(np.arange(len(n)), n)
                often = frequent[_slot(hashes, len(frequent))]
                order = np.lexsort((hashes, often, row))
                place = np.arange(len(row)) - offsets[row]
                least = -(-percent * n // 100)
                shortest = n - least + 1
                # Partners met by prefixes for 1, 2, ... matches, each of which
                # takes that many of the meetings.
                met = np.concatenate([[0.0], np.cumsum(often[order], dtype=np.float64)])
                cost = np.full((MOST_MATCHES, len(n)), np.inf)
                for k in range(MOST_MATCHES):
                    able = least > k
                    end = np.minimum(offsets[:-1] + shortest + k, offsets[1:])
                    cost[k, able] = ((met[end] - met[offsets[:-1]]) / (k + 1))[able]
                matches = cost.argmin(axis=0) + 1
                level = np.maximum(place - shortest[row] + 2, 1)
                used = level <= matches[row]
                sizes = np.bincount(row[used], minlength=len(n))
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                sums = np.zeros((2, len(n)), dtype=np.uint64)
                some = n > 0
                for k, values in enumerate((mixed(hashes), mixed(hashes + np.uint64(1)))):
                    if len(values):
                        sums[k, some] = np.add.reduceat(values, offsets[:-1][some])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(first, len(n)),
                        pa.array(n),
                        pa.array(sums[0].view(np.int64)),
                        pa.array(sums[1].view(np.int64)),
                        pa.array(matches.astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[order][used].view(np.int64))),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(level[used].astype(np.int32))),
                    ],
                    ["id", "n", "low", "high", "matches", "shingles", "levels"],
                )

    return prefixes


def _sets(column: pa.Array) -> pa.Array:
    """Whole sets, each shingle as half of its hash.  Two documents of 500
    shingles then share one by chance in one of 17,000 pairs, which tells only
    if they also lie exactly at the limit."""
    from rollstream.llm.shingles import shingle_sets

    ends, values = [np.zeros(1, dtype=np.int64)], []
    for _, offsets, hashes in shingle_sets(column):
        ends.append(offsets[1:] + ends[-1][-1])
        values.append(hashes.astype(np.uint32).view(np.int32))
    flat = np.concatenate(values) if values else np.zeros(0, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(flat))


def _near(a: Column, b: Column, percent: int) -> Column:
    """Sizes between which the similarity can be reached."""
    return (a * 100 >= b * percent) & (b * 100 >= a * percent)


def _with_partner(entries: DataFrame, percent: int) -> DataFrame:
    """Entries with another document of fitting size in their shingle's list.

    In the order of sizes, the nearest neighbours tell.  Most shingles occur
    once, so this single exchange leaves few rows.
    """
    by_size = Window.partitionBy("shingle").orderBy("about", "id")
    n = F.floor(F.col("about") / 64)
    entries = entries.select(
        "shingle",
        "id",
        n.alias("n"),
        F.floor(F.col("about") / 8 % 8).alias("matches"),
        (F.col("about") % 8).alias("level"),
        F.lag(n).over(by_size).alias("before"),
        F.lead(n).over(by_size).alias("after"),
    )
    near = _near(F.col("n"), F.col("before"), percent), _near(F.col("n"), F.col("after"), percent)
    return entries.where(F.coalesce(near[0], F.lit(False)) | F.coalesce(near[1], F.lit(False))).drop("before", "after")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` with both sets and ``i``, the size of what they share."""
    left = sets.select(F.col("id").alias("a"), F.col("set").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("set").alias("set_b"))
    return pairs.join(right, "b").join(left, "a").withColumn("i", F.size(F.array_intersect("set_a", "set_b")))


def _similar(percent: int) -> Column:
    """Whether a compared pair is similar enough."""
    return F.col("i") * 100 >= (F.size("set_a") + F.size("set_b") - F.col("i")) * percent


def _families(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every document with the heads of its lists, as far as the two share a
    quarter of all that they hold.

    ``gone`` and ``new`` are what the document lacks and adds against the head,
    and ``excess`` is how far that is above what a link allows, in percent of a
    shingle."""
    shared = entries.groupBy("id").agg(F.count(F.lit(1)).alias("listed"))
    entries = entries.join(shared, "id")
    lists = entries.groupBy("shingle").agg(
        F.max_by(F.struct("id", "n", "listed"), F.struct("listed", -F.col("id"))).alias("head")
    )
    heads = (
        entries.join(lists, "shingle")
        .where((F.col("id") != F.col("head.id")) & _near(F.col("n"), F.col("head.n"), percent))
        .select(F.col("head.id").alias("a"), F.col("id").alias("b"), "head.listed")
        .distinct()
    )
    close = F.col("i") * 4 >= F.size("set_a") + F.size("set_b") - F.col("i")
    gone, new = F.array_except("set_a", "set_b"), F.array_except("set_b", "set_a")
    return (
        _compared(heads, sets)
        .where(close)
        .select(
            F.col("b").alias("id"),
            F.col("a").alias("head"),
            "listed",
            _similar(percent).alias("linked"),
            (F.size(gone) * 100 + F.size(new) * percent - F.size("set_a") * (100 - percent)).alias("excess"),
            F.size("set_a").alias("n_head"),
            gone.alias("gone"),
            new.alias("new"),
        )
    )


def _pairs_in_families(members: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs ``(a, b)`` of documents with the same head, of which one at
    least is not linked to it.

    With g and n the sizes of what is gone and new, let w = g + t * n.  Then two
    members are similar if and only if they share (w + w' - (1 - t) * head) /
    (1 + t) of their differences, and a member is linked to the head if and only if
    w <= (1 - t) * head.  So against a member that is not linked, any member must
    share more than w / (1 + t); and one that is not linked must share its excess,
    w - (1 - t) * head, with any other.  Differences that are rare in the family
    come first, and those that occur once only take up places."""
    apart = members.where("NOT linked").select("head").distinct()
    # Even numbers are gone, odd ones are new.
    signed = F.concat(
        F.transform("gone", lambda x: x.cast("long") * 2), F.transform("new", lambda x: x.cast("long") * 2 + 1)
    )
    w = F.col("excess") + F.col("n_head") * (100 - percent)
    size = F.size("gone") + F.size("new")
    parts = members.join(apart, "head").select(
        "head",
        "id",
        "component",
        "linked",
        (size - F.floor(w / (100 + percent))).alias("short"),
        F.when(~F.col("linked"), size - F.greatest(F.lit(1), F.ceil(F.col("excess") / 100)) + 1).alias("long"),
        size.alias("size"),
        F.explode(signed).alias("part"),
    )
    often = parts.groupBy("head", "part").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    parts = parts.join(often, ["head", "part"])
    from_last = Window.partitionBy("head", "id").orderBy(F.desc("often"), F.desc("part"))
    parts = parts.withColumn("place", F.col("size") - F.row_number().over(from_last) + 1)
    parts = parts.where(F.col("place") <= F.greatest("short", F.coalesce("long", F.lit(0))))
    parts = stage(parts.select("head", "part", "id", "component", "linked", "place", "short", "long"), "differences")
    one, other = (parts.select("head", "part", *[F.col(c).alias(f"{c}_{s}") for c in parts.columns[2:]]) for s in "ab")
    both = one.where("NOT linked_a").join(other, ["head", "part"]).where("component_a <> component_b")
    reach = F.when(F.col("linked_b"), F.col("long_a")).otherwise(F.col("short_a"))
    return both.where((F.col("place_a") <= reach) & (F.col("place_b") <= F.col("short_b"))).select(
        F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")
    )


def _meeting_families(entries: DataFrame, percent: int) -> DataFrame:
    """``(shingle, family_a, family_b)`` where members of two families and two
    components may be candidates, by the ranges of their sizes and levels."""
    ranges = {"x": F.min("component"), "y": F.max("component"), "least": F.min("n"), "most": F.max("n")}
    ranges |= {"level": F.min("level"), "matches": F.max("matches")}
    lists = entries.groupBy("shingle", "family").agg(*[column.alias(name) for name, column in ranges.items()])
    first, second = (lists.select("shingle", *[F.col(c).alias(f"{c}_{s}") for c in lists.columns[1:]]) for s in "ab")
    able = (
        (F.col("family_a") < F.col("family_b"))
        & ((F.col("x_a") != F.col("y_b")) | (F.col("y_a") != F.col("x_b")))
        & (F.col("most_a") * 100 >= F.col("least_b") * percent)
        & (F.col("most_b") * 100 >= F.col("least_a") * percent)
        & (F.col("level_a") <= F.col("matches_b"))
        & (F.col("level_b") <= F.col("matches_a"))
    )
    return first.join(second, "shingle").where(able).select("shingle", "family_a", "family_b")


def _pairs_between_families(entries: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs ``(a, b)`` of different families and components that share
    enough of their prefixes.  Families meet first, then their members, so that
    no two members of one family do."""
    met = _meeting_families(entries, percent)
    one, other = (
        entries.select("shingle", *[F.col(c).alias(f"{c}_{s}") for c in ("family", "id", "n", "matches", "level", "component")])
        for s in "ab"
    )
    needed = F.least("matches_a", "matches_b")
    # What two documents share is in both prefixes or after one of them.
    both = F.ceil((F.col("n_a") + F.col("n_b")) * percent / (100 + percent) - 1e-9)
    after = F.ceil(F.greatest("n_a", "n_b") * percent / 100 - 1e-9) - needed
    return (
        one.join(met, ["shingle", "family_a"])
        .join(other, ["shingle", "family_b"])
        .where("component_a <> component_b")
        .where(_near(F.col("n_a"), F.col("n_b"), percent) & (F.greatest("level_a", "level_b") <= needed))
        .groupBy(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))
        .agg(F.count(F.lit(1)).alias("shared"), F.min(F.greatest(needed, both - after)).alias("needed"))
        .where("shared >= needed")
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = PERCENT
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and
    ``component_id``, the smallest id that links reach.

    Null texts and texts without words have no shingles and link with nothing.
    Rows with equal sets are linked.  Rows that share an id are one document.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    frequent = frequencies(texts)
    rows = stage(texts.mapInArrow(_prefixes(frequent, percent), PREFIXES), "prefixes")
    of_set = ["n", "low", "high"]
    classes = stage(rows.where("n > 0").groupBy(of_set).agg(F.min("id").alias("first")), "sets")
    entries = (
        rows.join(classes, of_set)
        .where("id = first")
        .select("id", "n", "matches", F.explode(F.arrays_zip("shingles", "levels")).alias("s"))
        # One number for three keeps the rows that move small.
        .select("id", F.expr("(n * 8 + matches) * 8 + s.levels").alias("about"), F.col("s.shingles").alias("shingle"))
    )
    entries = stage(_with_partner(entries, percent), "entries")
    members = entries.select("id").distinct()
    sets = texts.join(members, "id", "left_semi").select("id", F.arrow_udf(_sets, "array<int>")("text").alias("set"))
    sets = stage(sets, "shingle-sets")

    families = stage(_families(entries, sets, percent), "families")
    links = families.where("linked").select(F.col("head").alias("a"), F.col("id").alias("b"))
    groups = stage(connected_components(links), "groups")
    own = families.groupBy("id").agg(F.max_by("head", F.struct("listed", -F.col("head"))).alias("head"))
    component = F.coalesce("component", "id").alias("component")
    within = families.join(own, ["id", "head"]).join(groups, "id", "left").select(*families.columns, component)
    between = (
        entries.join(groups, "id", "left")
        .join(own, "id", "left")
        .select(*entries.columns, F.coalesce("head", "id").alias("family"), component)
    )
    rest = _pairs_in_families(within, percent).union(_pairs_between_families(between, percent)).distinct()
    links = links.union(_compared(rest, sets).where(_similar(percent)).select("a", "b"))
    groups = stage(connected_components(links), "groups")
    found = classes.join(groups, F.col("first") == F.col("id"), "left").select(
        *of_set, F.coalesce("component", "first").alias("component")
    )
    return rows.join(found, of_set, "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate documents: five-word shingles, similarity 0.8."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def without_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one
    with the smallest id.

    Rows without an id take part as well: each stands under a hash of the whole
    row, above all usual ids, so of a group a row with an id stays.
    """
    stand_in = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).bitwiseAND(F.lit(UNNAMED - 1)) + F.lit(UNNAMED)
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(id), stand_in).alias("id"), F.col(text).alias("text"))
    groups = near_duplicates(keyed, "id", "text").where(F.col("id") == F.col("component_id"))
    return keyed.join(groups.select("id"), "id", "left_semi").select("row.*")
