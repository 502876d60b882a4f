"""Exact copies, repeated passages, near duplicates and vector links, each
against a brute-force version."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rollstream.llm import exact_copies, repeats, shingle_join, vector_links
from rollstream.llm.components import connected_components
from rollstream.llm.shingles import shingle_sets
from tests.llm.conftest import sentence


def components(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_exact_copies(odd_docs, odd_rows):
    groups = defaultdict(list)
    for row in odd_rows:
        groups[row[1] or ""].append(row[0])
    found = exact_copies.find_copies(odd_docs, bucket_bytes=2000).collect()
    want = Counter(
        (r[0], max(groups[r[1] or ""]), len(groups[r[1] or ""]), hashlib.sha256((r[1] or "").encode()).hexdigest())
        for r in odd_rows
    )
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
    assert sum(r.kept for r in found) == len(groups) and all(r.doc_id == r.keep_id for r in found if r.kept)


def test_dropping_copies_keeps_columns(odd_docs, odd_rows):
    kept = exact_copies.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    last = {r[1] or "": r[0] for r in sorted(odd_rows, key=lambda r: r[0])}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(last.values())


@pytest.mark.parametrize("most_texts", [1, 2000])
def test_repeated_passages(odd_docs, odd_rows, monkeypatch, most_texts):
    monkeypatch.setattr(repeats, "MOST_TEXTS", most_texts)
    size = repeats.LENGTH
    texts = [(r[0], (r[1] or "").encode()) for r in odd_rows]
    starts = Counter(t[n : n + size] for _, t in texts for n in range(len(t) - size + 1))
    want = Counter()
    for id, text in texts:
        gone = bytearray(len(text))
        for n in range(len(text) - size + 1):
            if starts[text[n : n + size]] > 1:
                gone[n : n + size] = b"\1" * size
        kept = bytes(c for c, g in zip(text, gone) if not g)
        want[id, len(text), sum(gone), len(re.findall(b"\1+", gone)), kept] += 1
    found = repeats.remove_repeats(odd_docs).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == want


def test_a_repeat_far_into_a_long_text(spark):
    """401 dashes across the 2 MiB mark hold the same 400 bytes twice."""
    letters = "".join(random.Random(8).choices("abcdefghij", k=(1 << 21) + 1000))
    start = (1 << 21) - 200
    text = letters[:start] + "-" * 401 + letters[start:]
    found = repeats.remove_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (found.n_bytes, found.n_removed, found.n_spans) == (len(text), 401, 1)
    assert bytes(found.kept) == letters.encode()


def test_suffixes_are_sorted_as_text():
    pick = random.Random(5)
    passage = bytes(pick.choices(b"ab", k=900))
    texts = [passage[n : n + 450 + n] for n in range(0, 300, 7)] + [b"a" * 700, b"\xff" * 410, passage, passage]
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    place = np.concatenate([np.arange(end - len(t), end - repeats.LENGTH + 1) for t, end in zip(texts, ends)])
    order = repeats._mergesort(repeats.PrefixHashes(data), data, place)
    suffixes = [data[n : n + repeats.LENGTH].tobytes() for n in place]
    assert sorted(order.tolist()) == list(range(len(place)))
    assert [suffixes[n] for n in order] == sorted(suffixes)


def one_hash_for_all(batches):
    """Suffixes whose hashes all collide."""
    for batch in repeats._hash_suffixes(batches):
        yield batch.set_column(0, "key", pa.array(np.zeros(len(batch), dtype=np.int64)))


def test_suffixes_that_only_share_a_hash_stay(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_hash_suffixes", one_hash_for_all)
    one, two = (sentence(n, 90).encode()[:400] for n in (71, 72))
    pieces = spark.createDataFrame([(1, 1, one), (1, 2, two)], "gram long, hull long, text binary")
    assert {tuple(r) for r in repeats._met_by_hash(pieces).collect()} == set()
    pieces = spark.createDataFrame([(1, 1, two), (1, 2, one), (1, 3, two)], "gram long, hull long, text binary")
    assert {tuple(r) for r in repeats._met_by_hash(pieces).collect()} == {(1, 1, 0, 1), (1, 3, 0, 1)}


def shingles(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(odd_docs, odd_rows):
    sets = [(r[0], shingles(r[1])) for r in odd_rows]
    links = [
        (a, b) for a, x in sets for b, y in sets if a < b and x and y and 100 * len(x & y) >= 80 * len(x | y)
    ]
    group = components({r[0] for r in odd_rows}, links)
    found = shingle_join.near_duplicates(odd_docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == Counter(
        (id, len(s), group[id]) for id, s in sets
    )
    assert len(set(group.values())) < len(group)


def test_near_duplicates_without_an_id(spark):
    one, two, three = (sentence(n) for n in (501, 502, 503))
    rows = [(None, one), (None, one + " end"), (None, two), (5, three), (None, three + " end"), (None, None)]
    kept = shingle_join.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    found = [tuple(r) for r in kept.collect()]
    assert len(found) == 4 and {(None, two), (5, three), (None, None)} < set(found)
    assert len({(None, one), (None, one + " end")} & set(found)) == 1


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(40)] + [(100, 99), (5, 5)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {n: 0 for n in range(41)} | {99: 99, 100: 99}


def test_vector_links(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(300, 16))
    rows[100:160] = rows[0] + 0.05 * rng.normal(size=(60, 16))
    rows[160:170] = rows[1]
    vectors = [[float(np.float32(x)) for x in row] for row in rows]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = components(range(306), np.argwhere(near).tolist())
    found = {r.vec_id: r for r in vector_links.link_vectors(table).collect()}
    assert len(found) == 306 and all(found[n].n_links == 0 and found[n].kept for n in range(300, 306))
    right = [found[n].n_links == near[n].sum() - 1 and found[n].component_id == group[n] for n in range(300)]
    assert np.mean(right) >= 0.9


def test_empty_tables(spark, no_docs):
    assert exact_copies.find_copies(no_docs).count() == 0
    assert repeats.remove_repeats(no_docs).count() == 0
    assert shingle_join.near_duplicates(no_docs).count() == 0
    assert vector_links.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def family(seed: int, copies: int, edits: tuple[int, int], words: int = 200) -> list[str]:
    """Made-up near copies: one text with words replaced in each copy."""
    pick = random.Random(seed)
    text = [f"w{pick.randrange(10**6)}" for _ in range(words)]
    found = []
    for _ in range(copies):
        copy = list(text)
        for place in pick.sample(range(words), pick.randint(*edits)):
            copy[place] = f"x{pick.randrange(10**6)}"
        found.append(" ".join(copy))
    return found


def test_groups_of_near_copies_equal_brute_force(spark):
    """Copies around the limit of similarity, some of which are linked only to
    copies of copies; families that share a passage; and a chain of edits."""
    texts = family(1, 60, (0, 12)) + family(2, 40, (3, 9))
    texts += [f"{t} {texts[0][:400]}" for t in family(3, 25, (0, 8))]
    for n in range(12):  # copies of an edited copy
        texts.append(" ".join(w if k % 37 != n else f"y{n}" for k, w in enumerate(texts[5].split())))
    pick, chain = random.Random(9), [f"c{n}" for n in range(150)]
    for n in range(25):
        chain[pick.randrange(150)] = f"d{n}"
        texts.append(" ".join(chain))
    rows = list(enumerate(texts))
    sets = [(n, shingles(t)) for n, t in rows]
    links = [(a, b) for a, s in sets for b, t in sets if a < b and 100 * len(s & t) >= 80 * len(s | t)]
    expected = components([n for n, _ in rows], links)
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in shingle_join.near_duplicates(table).collect()}
    assert found == {n: expected[n] for n, _ in rows}
    assert 20 < len(set(found.values())) < 120


def test_candidates_grow_with_the_group(spark, monkeypatch):
    """Twice as many near copies give about twice as many pairs to compare."""
    compared = []
    verify = shingle_join._compared

    def counting(pairs, sets):
        compared.append(pairs.count())
        return verify(pairs, sets)

    monkeypatch.setattr(shingle_join, "_compared", counting)
    counts = []
    for copies in (300, 600):
        compared.clear()
        rows = list(enumerate(family(4, copies, (0, 9))))
        shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).count()
        counts.append(sum(compared))
    assert counts[1] < 3 * counts[0] and counts[1] < 6000, counts


def test_shingles_of_many_texts_take_little_memory_at_a_time():
    texts = pa.array([" ".join(str(n * k) for n in range(8000)) for k in range(1, 129)])
    tracemalloc.start()
    try:
        found = sum(len(hashes) for _, _, hashes in shingle_sets(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 128 * 7996
    assert peak < 48 << 20
