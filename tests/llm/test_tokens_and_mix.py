"""Packing, token counts and mixing."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pyspark.sql import functions as F

from rollstream.llm import mixing, packing, token_counts
from rollstream.llm.tokens import default_tokenizer, encoder

ODD = ["it's we'll  x\n\n y ", "a  b   c\t\td", "a<|endoftext|> b", "'''s  \n", "x\x0b\x0cy \x1c z", "日本語 🙂", "", " ", "a\nb\n"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def ids(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, dtype="<u4")


def test_encoder_equals_the_library(tokenizer, odd_rows):
    for text in ODD + [r[1] or "" for r in odd_rows]:
        assert encoder().encode(text) == ids(tokenizer, text).tobytes()


def test_packed_pieces(odd_docs, odd_rows, tokenizer):
    found = packing.pack(odd_docs, size=256).collect()
    whole = defaultdict(list)
    for r in odd_rows:
        whole[r[0]].append(np.append(ids(tokenizer, r[1]), np.uint32(0)).astype("<u4"))
    assert sum(p.length for p in found) == sum(len(i) for each in whole.values() for i in each)
    sequences = defaultdict(list)
    for p in found:
        assert any(zlib.crc32(i[p.start : p.start + p.length]) == p.ids_crc32 for i in whole[p.doc_id])
        assert p.length == 256 or p.piece == 0
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= sum(p.length for p in found) / 256 * 1.1 + 1


def test_the_fullest_sequence_closes_first():
    fit = packing.BestFit(10, most_open=2)
    assert [fit.place(n) for n in (6, 7, 5)] == [(0, 10), (1, 10), (2, 10)]
    assert fit.place(3) == (0, 4)  # sequence 1, with 3 free, was closed


def test_counts_and_limit(odd_docs, odd_rows, tokenizer):
    want = sorted((r[0], len((r[1] or "").encode()), len(ids(tokenizer, r[1]))) for r in odd_rows)
    found = token_counts.count_tokens(odd_docs).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == want
    assert all(r.over_limit == (r.n_tokens > 512) for r in found)


def test_longest_prefix_within_a_budget(spark, tokenizer):
    counts = token_counts.prefix_counts()
    for text in ["Unbelievably interesting things, again", *ODD[:2]]:
        exact = [len(ids(tokenizer, text[:n])) for n in range(len(text) + 1)]
        for budget in range(12):
            assert counts.fitting(text, budget) == max(n for n, c in enumerate(exact) if c <= budget)
        ends, table = counts.table(text)
        assert ends[-1] == len(text) and table[-1] == exact[-1]
        if counts.encoder.usual(text):
            assert table == [exact[end] for end in ends]
    cut = token_counts.cut_to_budget(spark.createDataFrame([("a b c",), (None,)], "text string"), 2)
    assert [r.text for r in cut.collect()] == ["a b", None]


def test_stored_tables_answer_every_budget(odd_docs, odd_rows, tokenizer):
    """Cuts come from the stored table, whatever white space a text begins with."""
    docs = odd_docs.unionByName(odd_docs.withColumn("text", F.concat(F.lit(" \n a\nb"), "text")))
    stored = docs.withColumn("prefixes", token_counts.prefix_table("text"))
    for budget in (0, 3, 40):
        for before, after in zip(docs.collect(), token_counts.cut_to_budget(stored, budget, prefixes="prefixes").collect()):
            if before["text"] is None:
                assert after["text"] is None
            else:
                assert before["text"].startswith(after["text"]) and len(ids(tokenizer, after["text"])) <= budget


def test_targets_stop_at_three_epochs(spark):
    sized = spark.createDataFrame(
        [(n, s, 10 + n % 7) for s, many in (("a", 400), ("b", 300), ("c", 5), (None, 300)) for n in range(many)],
        "id long, source string, size long",
    )
    plan = mixing.plan_mix(sized).toPandas()
    sizes = plan.groupby("source", dropna=False).agg(size=("source_size", "first"), target=("target", "first"))
    assert sizes.target["c"] == 3 * sizes["size"]["c"]
    assert sizes.target.sum() == pytest.approx(sizes["size"].sum())
    assert sizes.target["b"] == pytest.approx(2 * sizes.target["a"])
    taken = (plan["size"] * plan.repeats).groupby(plan.source, dropna=False).sum()
    assert np.allclose(taken, sizes.target, rtol=0.02) and plan.repeats.max() <= 3
    again = mixing.plan_mix(sized).toPandas()
    order = ["source", "id"]
    assert plan.sort_values(order).repeats.tolist() == again.sort_values(order).repeats.tolist()


def test_mix_returns_documents(odd_docs):
    mixed = mixing.mix(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() > 0


def test_empty_tables(no_docs):
    assert packing.pack(no_docs).count() == token_counts.count_tokens(no_docs).count() == mixing.mix(no_docs).count() == 0
