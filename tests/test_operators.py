"""Operator tests on small inputs built here, odd rows included."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollstream.operators.aggregate import sum_by
from rollstream.operators.rolling import (
    SkewSplit,
    first_value,
    rolling,
    running_arg_extreme,
    running_count,
    running_max,
    running_min,
    running_sum,
)
from rollstream.operators.routing import connect, select_tagged, tag, union_all
from rollstream.operators.tokenize import tokenize_space, tokenize_whitespace, with_unit_weight
from rollstream.streaming.run import drain_to_table
from rollstream.streaming.state import rolling_stream
from tests.helpers import bag


def lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id bigint, value string")


def tokens_of(df):
    out = {}
    for r in df.orderBy("line_id", "pos").collect():
        out.setdefault(r["line_id"], []).append(r["word"])
    return out


@pytest.mark.parametrize(
    "value,expected",
    [
        ("", [""]),
        ("  ", []),
        (" a", ["", "a"]),
        ("a  b", ["a", "", "b"]),
        ("a b ", ["a", "b"]),
        ("a\tb", ["a\tb"]),
        ("a b\r", ["a", "b\r"]),
    ],
)
def test_space_tokens_follow_jvm_split(spark, value, expected):
    got = tokens_of(tokenize_space(lines(spark, [value])))
    assert got.get(0, []) == expected


def test_whitespace_tokens_keep_unicode_spaces(spark):
    df = lines(spark, ["a\x0bb\x0cc\r", "x y　z", " \t ", "one  two"])
    got = tokens_of(tokenize_whitespace(df))
    assert got == {0: ["a", "b", "c"], 1: ["x y　z"], 3: ["one", "two"]}
    pos = [r["pos"] for r in tokenize_whitespace(df).where("line_id = 3").orderBy("pos").collect()]
    assert pos == [0, 1]


def test_batch_word_count_counts_the_blank_line(spark):
    df = lines(spark, ["hello world"] * 6 + [""])
    pairs = with_unit_weight(tokenize_space(df, carry=[]))
    got = {r["word"]: r["cnt"] for r in sum_by(pairs, "word", "cnt", "cnt").collect()}
    assert got == {"hello": 6, "world": 6, "": 1}


def test_rolling_word_count_emits_every_step(spark):
    df = lines(spark, ["hello world"] * 6 + [""])
    toks = tokenize_space(df, keep_empty=False)
    out = rolling(toks, "word", ["line_id", "pos"], {"cnt": running_count()})
    assert sorted((r["word"], r["cnt"]) for r in out.collect()) == sorted(
        [(w, n) for n in range(1, 7) for w in ("hello", "world")]
    )


# One key: (seq, ts_ms, value) with ties and a late row carrying an old timestamp.
TIES = [(1, 1000, 20.0), (2, 2000, 10.0), (3, 3000, 10.0), (4, 4000, 30.0), (5, 500, 30.0)]


def tie_frame(spark):
    return spark.createDataFrame([("k", s, t, v) for s, t, v in TIES], "id string, seq bigint, ts bigint, v double")


FIELDS = (("ts", "ts", T.LongType()), ("v", "v", T.DoubleType()))


def tie_aggs():
    return {
        "first_ts": first_value("ts", "seq", T.LongType()),
        "vmin": running_min("v"),
        "vmax": running_max("v"),
        "minby": running_arg_extreme("v", "seq", FIELDS, "min"),
        "maxby": running_arg_extreme("v", "seq", FIELDS, "max"),
        "vsum": running_sum("v", scale=2),
        "cnt": running_count(),
    }


EXPECTED_TIES = {
    1: (1000, 20.0, 20.0, (1000, 20.0), (1000, 20.0), 20.0, 1),
    2: (1000, 10.0, 20.0, (2000, 10.0), (1000, 20.0), 30.0, 2),
    3: (1000, 10.0, 20.0, (2000, 10.0), (1000, 20.0), 40.0, 3),
    4: (1000, 10.0, 30.0, (2000, 10.0), (4000, 30.0), 70.0, 4),
    5: (1000, 10.0, 30.0, (2000, 10.0), (4000, 30.0), 100.0, 5),
}


def _tie_rows(df):
    out = {}
    for r in df.collect():
        out[r["seq"]] = (
            r["first_ts"], r["vmin"], r["vmax"],
            (r["minby"]["ts"], r["minby"]["v"]), (r["maxby"]["ts"], r["maxby"]["v"]),
            r["vsum"], r["cnt"],
        )
    return out


@pytest.mark.parametrize(
    "skew",
    [None, SkewSplit(), SkewSplit(hot_rows=1, block_rows=2), SkewSplit(hot_rows=1, block_rows=2, eager=False)],
)
def test_rolling_ties_and_carried_fields(spark, skew):
    out = rolling(tie_frame(spark), "id", "seq", tie_aggs(), skew=skew)
    assert _tie_rows(out) == EXPECTED_TIES


def as_stream(spark, df, folder):
    df.write.parquet(folder)
    return spark.readStream.schema(df.schema).parquet(folder)


def test_stream_fold_matches_ties(spark, scratch):
    stream = as_stream(spark, tie_frame(spark), f"{scratch}/in")
    out = drain_to_table(spark, rolling_stream(stream, "id", "seq", tie_aggs(), passthrough=["id", "seq", "ts"]), "ties")
    assert _tie_rows(out) == EXPECTED_TIES


def random_readings(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", " a", None])
        temp = None if rnd.random() < 0.1 else round(rnd.uniform(-30, 90), 2)
        ts = None if rnd.random() < 0.05 else rnd.randint(0, 10**6)
        rows.append((i, key, ts, temp))
        if rnd.random() < 0.05:  # a redelivered copy
            rows.append((i, key, ts, temp))
    return spark.createDataFrame(rows, "seq bigint, id string, ts bigint, v double")


def test_hot_key_split_equals_plain_window(spark):
    df = random_readings(spark)
    aggs = {k: v for k, v in tie_aggs().items()}
    plain = rolling(df, "id", "seq", aggs, skew=None)
    split = rolling(df, "id", "seq", aggs, skew=SkewSplit(hot_rows=100, block_rows=97))
    lazy = rolling(df, "id", "seq", aggs, skew=SkewSplit(hot_rows=100, block_rows=97, eager=False))
    assert bag(plain.collect()) == bag(split.collect()) == bag(lazy.collect())
    assert split.count() == df.count()


def test_rolling_laws(spark):
    """Row count equals input; the last row per key equals the grouped
    aggregate; repartitioning the input changes nothing."""
    df = random_readings(spark, seed=11)
    out = rolling(df, "id", "seq", {"cnt": running_count(), "s": running_sum("v", scale=2)})
    assert out.count() == df.count()
    last = out.groupBy("id").agg(F.max("cnt").alias("n"), F.max_by("s", "cnt").alias("s"))
    grouped = df.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum(F.round(F.col("v") * 100).cast("long")) / 100.0).alias("s"),
    )
    assert bag(last.collect()) == bag(grouped.collect())
    again = rolling(df.repartition(5), "id", "seq", {"cnt": running_count(), "s": running_sum("v", scale=2)})
    assert bag(out.collect()) == bag(again.collect())


def test_stream_fold_equals_table_on_random_input(spark, scratch):
    df = random_readings(spark, seed=3)
    aggs = tie_aggs()
    table = rolling(df, "id", "seq", aggs, skew=None)
    fold = drain_to_table(spark, rolling_stream(as_stream(spark, df, f"{scratch}/in"), "id", "seq", aggs), "rand")
    assert bag(table.collect()) == bag(fold.select(*table.columns).collect())


def test_empty_input(spark):
    df = spark.createDataFrame([], "seq bigint, id string, ts bigint, v double")
    assert rolling(df, "id", "seq", tie_aggs()).count() == 0


def test_tags_zero_one_or_several(spark):
    df = spark.createDataFrame(
        [(1, 40.0, 5), (2, 10.0, None), (3, None, 7), (4, None, None)], "id int, t double, ts int"
    )
    rules = [("high", F.col("t") > 30), ("low", F.col("t") <= 30), ("untimed", F.col("ts").isNull())]
    got = {r["id"]: r["tags"] for r in tag(df, rules).collect()}
    assert got == {1: ["high"], 2: ["low", "untimed"], 3: [], 4: ["untimed"]}
    picked = [r["id"] for r in select_tagged(tag(df, rules), ["low", "untimed"]).collect()]
    assert sorted(picked) == [2, 4]


def test_split_select_and_co_map_of_small_demo_inputs(spark):
    nums = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 5, 6, 67] + [8] * 7], "value int")
    tagged = tag(nums, [(">2", F.col("value") > 2), ("<=2", F.col("value") <= 2)])
    assert select_tagged(tagged, [">2"]).count() == 12
    assert select_tagged(tagged, ["<=2"]).count() == 2
    # Made-up placeholder names for the test.
    names = spark.createDataFrame([(n,) for n in ["小张", "李四", "王五", "赵六"]], "value string")
    both = connect({"names": names, "nums": nums})
    mapped = both.select(
        F.coalesce(F.col("names.value"), F.col("nums.value").cast("string")).alias("value"),
        F.when(F.col("side") == "names", "zhongwen").otherwise("shuzi").alias("tag"),
    )
    counts = {r["tag"]: r["count"] for r in mapped.groupBy("tag").count().collect()}
    assert counts == {"zhongwen": 4, "shuzi": 14}
    doubled = union_all([nums, nums])
    assert doubled.count() == 28 and doubled.where("value = 8").count() == 14


def test_union_rejects_different_schemas(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([("1",)], "x string")
    with pytest.raises(ValueError):
        union_all([a, b])


def _init(rec):
    return (rec["id"], rec["v"], 1)


def _reduce(acc, rec):
    best = acc[1] if rec["v"] is None or (acc[1] is not None and acc[1] >= rec["v"]) else rec["v"]
    return (acc[0], best, acc[2] + 1)


def _merge(a, b):
    best = a[1] if b[1] is None else (b[1] if a[1] is None else max(a[1], b[1]))
    return (a[0], best, a[2] + b[2])


def test_ordered_fold_split_equals_single_task_fold(spark):
    from rollstream.operators.udf import ordered_fold

    df = random_readings(spark, seed=5)
    common = dict(
        keys=["id"], order_by=["seq"], init=_init, reducer=_reduce,
        out_fields=["id", "vmax", "cnt"], schema="seq bigint, id string, vmax double, cnt bigint",
        passthrough=["seq"],
    )
    single = ordered_fold(df, **common)
    split = ordered_fold(
        df, **common, merge=_merge, acc_schema="id string, vmax double, cnt bigint",
        skew=SkewSplit(hot_rows=100, block_rows=80),
    )
    want = rolling(df, "id", "seq", {"vmax": running_max("v"), "cnt": running_count()}, skew=None)
    assert bag(single.collect()) == bag(want.select("seq", "id", "vmax", "cnt").collect())
    assert bag(split.collect()) == bag(single.collect())


def test_hot_key_split_with_null_order_values(spark):
    """Rows of a hot key with a null order value sort first (block -1); the
    split gives the plain window's rows."""
    rows = [(None if i % 17 == 0 else i, "hot" if i % 3 else "cold", float(i % 50)) for i in range(600)]
    df = spark.createDataFrame(rows, "seq bigint, id string, v double")
    aggs = {"n": running_count(), "m": running_max("v")}
    plain = rolling(df, "id", "seq", aggs, skew=None).collect()
    split = rolling(df, "id", "seq", aggs, skew=SkewSplit(hot_rows=50, block_rows=40)).collect()
    # rows tied on a null order value may take either place; compare per key the
    # multiset of outputs for non-null orders and the counts overall
    assert len(plain) == len(split) == 600
    assert bag(r for r in plain if r.seq is not None) == bag(r for r in split if r.seq is not None)
