"""Physical-plan properties that matter at scale: filters and column pruning
reach the Parquet scan, table roll-ups stay in the JVM, and hot keys are cut
evenly."""

from pyspark.sql import functions as F

from rollstream.operators.rolling import SkewSplit, hot_key_blocks, hot_keys, rolling, running_count
from rollstream.plans import sensors, words
from rollstream.plans.sensors import readings, rollup_columns


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyword_filter_and_pruning_reach_the_scan(spark, sf001):
    df = rollup_columns(readings(spark, sf001).where(F.col("sensor_id").contains("1")))
    plan = plan_text(df)
    assert "StringContains(sensor_id,1)" in plan
    assert "arrival_ts" not in plan


def test_table_rollups_run_without_python(spark, sf001):
    for job in (sensors.sensor_rollup, sensors.rolling_min_by, words.rolling_word_count, words.word_count):
        plan = plan_text(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_word_count_combines_before_the_shuffle(spark, sf001):
    plan = plan_text(words.word_count(spark, sf001))
    assert "partial_count" in plan


def test_hot_keys_are_all_cut_into_even_blocks(spark):
    """One far-off order value must not put all other rows into one block."""
    seq = F.when(F.col("id") == 4999, F.lit(10**15)).otherwise(F.col("id"))
    df = spark.range(5000).select((F.col("id") % 5).cast("string").alias("k"), seq.alias("seq"))
    skew = SkewSplit(hot_rows=10, block_rows=100)
    found = hot_keys(df, ["k"], F.col("seq"), skew)
    assert found.count() == 5
    blocks = hot_key_blocks(df, ["k"], F.col("seq"), found).groupBy("k", "_blk").count().collect()
    assert len(blocks) == 50 and {90 <= b["count"] <= 110 for b in blocks} == {True}
    out = rolling(df, "k", "seq", {"n": running_count()}, skew=skew)
    last = out.groupBy("k").agg(F.max("n").alias("n"), F.countDistinct("n").alias("d"))
    assert {(r.n, r.d) for r in last.collect()} == {(1000, 1000)}
