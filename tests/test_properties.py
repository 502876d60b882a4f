"""Property tests: each Hypothesis example is a whole batch of generated
rows, checked in one Spark job against plain Python."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollstream.operators.rolling import SkewSplit, rolling, running_count, running_max, running_sum
from rollstream.operators.tokenize import tokenize_space, tokenize_whitespace
from tests.helpers import bag

LINES = st.lists(st.text(alphabet=" ab\t\r\x0b\x0c\n　 é", max_size=12), min_size=1, max_size=60)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def jvm_space_split(value: str) -> list[str]:
    if value == "":
        return [""]
    trimmed = value.rstrip(" ")
    return trimmed.split(" ") if trimmed else []


def ascii_whitespace_split(value: str) -> list[str]:
    return [t for t in re.split(r"[ \t\n\x0b\x0c\r]", value) if t]


@SETTINGS
@given(values=LINES)
def test_space_tokens_match_python(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "line_id bigint, value string")
    got = bag(tokenize_space(df).collect())
    want = bag((i, p, w) for i, v in enumerate(values) for p, w in enumerate(jvm_space_split(v)))
    assert got == want


@SETTINGS
@given(values=LINES)
def test_whitespace_tokens_match_python(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "line_id bigint, value string")
    got = bag(tokenize_whitespace(df).collect())
    want = bag((i, p, w) for i, v in enumerate(values) for p, w in enumerate(ascii_whitespace_split(v)))
    assert got == want


ROWS = st.lists(
    st.tuples(
        st.sampled_from(["k1", "k2", "k3", None]),
        st.one_of(st.none(), st.integers(-5000, 5000).map(lambda c: c / 100)),
    ),
    min_size=0,
    max_size=150,
)


@SETTINGS
@given(rows=ROWS)
def test_rolling_laws(spark, rows):
    data = [(i, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, key string, v double")
    aggs = {"n": running_count(), "s": running_sum("v", scale=2), "m": running_max("v")}
    plain = rolling(df, "key", "seq", aggs, skew=None).collect()
    split = rolling(df, "key", "seq", aggs, skew=SkewSplit(hot_rows=5, block_rows=7)).collect()
    assert bag(plain) == bag(split)
    assert len(plain) == len(data)
    # the last running value of each key equals the grouped aggregate
    last = {}
    for r in plain:
        if r.key not in last or r.seq > last[r.key].seq:
            last[r.key] = r
    for key, r in last.items():
        vals = [v for _, k, v in data if k == key]
        nonnull = [v for v in vals if v is not None]
        assert r.n == len(vals)
        assert r.m == (max(nonnull) if nonnull else None)
        assert r.s == (round(sum(round(v * 100) for v in nonnull) / 100, 2) if nonnull else None)


PIECES = st.sampled_from(
    [b"sensor_1", b" ", b",", b"-", b"+", b".", b"1", b"42", b"0.5", b"\r\n", b"\n", b";", b"e", b"n/a",
     b"\xff", b"\xc3", b"\xe2\x82", "传".encode(), b"99999999999999999999", b""]
)
VALUES = st.lists(
    st.one_of(st.none(), st.lists(PIECES, min_size=0, max_size=8).map(b"".join)),
    min_size=1,
    max_size=80,
)
