"""Language and toxicity by held-out accuracy, archives by round trip."""

import gzip
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollstream.llm import language, toxicity, warc
from rollstream.session import local_path


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.1"


def test_languages_of_held_out_documents(spark, sf01):
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, sf01).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99


def test_texts_without_letters_have_no_language(odd_docs, no_docs):
    references = language.fit_references(odd_docs)
    found = {r.text: r.p for r in odd_docs.select("text", language.language_of("text", references).alias("p")).collect()}
    assert found[None].lang_pred == found[""].lang_pred == found[" \t\n"].lang_pred == "und"
    assert found["one"].lang_pred == "en" and 0 <= found["one"].score <= 1
    assert language.with_known_language(odd_docs).columns == odd_docs.columns
    assert language.with_known_language(no_docs).count() == 0


@pytest.mark.parametrize("label", [None, "und"])
def test_documents_stay_where_no_language_is_known(odd_docs, odd_rows, label):
    docs = odd_docs.withColumn("lang", F.lit(label).cast("string"))
    kept = language.with_known_language(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(r[0] for r in odd_rows if r[1] and r[1].strip())
    assert {r.lang for r in kept} == {label}


def test_a_language_of_one_word_does_not_win(sf01):
    docs = pq.read_table(f"{sf01}/documents.parquet", columns=["text", "lang"], filters=[("lang", "=", "en")])
    texts = [t for t in docs["text"].to_pylist() if t]
    references = (("en", " ".join(t[:300] for t in texts[:100]).encode()), ("xx", b"ok"))
    assert (language.cross_entropies(pa.array(texts[100:160]), references).argmin(axis=1) == 0).all()


def test_toxicity_of_held_out_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "toxic")
    found = toxicity.document_toxicity(spark, sf01).where("held_out").join(labels, "doc_id").toPandas()
    assert found.predicted[found.toxic == 1].mean() > 0.6
    assert found.toxic[found.predicted == 1].mean() > 0.75


def test_one_insult_with_an_inserted_letter_is_toxic(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "toxic")
    docs = spark.read.parquet(f"{sf01}/documents.parquet").join(labels, "doc_id")
    model = toxicity.fit_table(docs.where(~language.held_out()))
    # Insults made up for this test, each added to harmless texts.
    altered = F.array(*map(F.lit, ["idxiot", "traxsh", "stuxpid", "losxer", "patxhetic", "clowxn", "worthlexss"]))
    texts = docs.where(language.held_out() & (F.col("toxic") == 0) & F.col("text").isNotNull())
    texts = texts.select(F.concat_ws(" ", "text", altered[F.col("doc_id") % 7]).alias("text"))
    scores = [r[0] for r in texts.select(toxicity.toxicity("text", model)).collect()]
    assert sum(s >= toxicity.THRESHOLD for s in scores) > 0.6 * len(scores)


def test_gapped_words_match():
    kernel = toxicity.Kernel(["idiot", "stupid"])
    whole, gapped, dotted, other = kernel.describe(["an idiot", "an idixot", "an i.d.i.o.t", "an apple"])
    assert whole[0] == pytest.approx(1) and dotted[0] == pytest.approx(1)
    assert 0 < gapped[0] < 1 and not other.any()


def test_toxicity_without_labels(spark, odd_docs):
    model = toxicity.fit([], [])
    scores = {r[0] for r in odd_docs.select(toxicity.toxicity("text", model)).collect()}
    assert len(scores) == 1 and max(scores) < toxicity.THRESHOLD


def test_archive_round_trip(spark, scratch):
    warc.register(spark)
    long = "<p>é</p>" * 300
    rows = [(1, "http://a/\r\nx", long), (5, None, long), (3, "u", long), (2, "u", "short"), (4, "u", "short"), (6, "u", None), (None, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.page_records(pages).write.format("warc").mode("append").save(scratch)
    read = spark.read.format("warc").load(scratch)
    found = {r.record_id: r for r in read.collect()}
    assert len(found) == 7
    assert found["<urn:page:5>"].record_type == "response" and found["<urn:page:5>"].payload.decode() == long
    for n in (1, 3):
        again = found[f"<urn:page:{n}>"]
        assert (again.record_type, again.refers_to, again.payload_length) == ("revisit", "<urn:page:5>", len(long.encode()))
    assert found["<urn:page:4>"].record_type == found["<urn:page:2>"].record_type == "response"
    some = read.where("record_type = 'revisit'")
    assert some.count() == 2 and "EqualTo" not in some._jdf.queryExecution().executedPlan().toString()
    folder = local_path(scratch)
    names = [n for n in os.listdir(folder) if n.endswith(".gz")]
    text = b"".join(gzip.open(f"{folder}/{n}").read() for n in names)
    assert text.count(b"WARC/1.1\r\n") == 7
    # An archive that no manifest names belongs to a task that did not finish.
    with open(f"{folder}/lost.warc.gz", "wb") as file:
        file.write(b"unfinished")
    assert spark.read.format("warc").load(scratch).count() == 7
