"""The corpus pipeline over odd rows, over no rows, and with columns of its own
names in the table."""

import corpus_pipeline
from rollstream.llm import language, mixing, shingle_join


def test_odd_rows_and_clashing_columns(spark, odd_docs, odd_rows, scratch):
    docs = odd_docs
    for name in ("id", "_id", "_words", "_p", "row", "source_size", "component"):
        docs = docs.selectExpr("*", f"'{name}' AS `{name}`")
    for stage in (language.with_known_language, shingle_join.without_near_duplicates, mixing.mix):
        kept = stage(docs)
        assert kept.columns == docs.columns
        found = kept.collect()
        assert found and all(r["_id"] == "_id" and r["_words"] == "_words" and r["_p"] == "_p" for r in found)
        assert {(r["doc_id"], r["text"]) for r in found} <= {(r[0], r[1]) for r in odd_rows}

    docs.write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {p["doc_id"] for p in pieces} <= {r[0] for r in odd_rows} and len(pieces) > 30
    # Pieces fill their sequences without gaps.
    ends = {}
    for piece in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert piece["offset"] == ends.get(piece["sequence_id"], 0)
        ends[piece["sequence_id"]] = piece["offset"] + piece["length"]
    assert max(ends.values()) <= 2048


def test_an_empty_table(spark, no_docs, scratch):
    no_docs.write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
