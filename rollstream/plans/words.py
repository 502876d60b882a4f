"""Word-count jobs over landed text lines (batch forms).

Input is a table of lines ``(line_id, file_path, line_no, value,
arrived_at)``; ``line_id`` orders lines, and a token's place in the input is
``(line_id, pos)``.  Every job here is a function ``(spark, data_dir)`` that
reads ``<data_dir>/text_lines.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollstream.functions.render import tuple_text
from rollstream.operators import udf
from rollstream.operators.aggregate import count_by, sum_by
from rollstream.operators.rolling import SkewSplit, rolling, running_count, running_sum
from rollstream.operators.tokenize import tokenize_space, tokenize_whitespace, with_unit_weight
from rollstream.session import fresh_dir
from rollstream.sinks.files import print_lines
from rollstream.tables import read_table


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def running_word_counts(
    lines: DataFrame, keep_empty: bool = False, skew: SkewSplit | None = SkewSplit()
) -> DataFrame:
    """``(line_id, pos, word, cnt)``: for each space token in ``(line_id,
    pos)`` order, how many tokens of its word came up to and including it."""
    tokens = tokenize_space(lines, carry=["line_id"], keep_empty=keep_empty)
    return rolling(tokens, "word", ["line_id", "pos"], {"cnt": running_count()}, skew=skew)


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line, blank ones included, unchanged."""
    return text_lines(spark, data_dir).select("line_id", "value")


def space_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, pos, word)`` per space token, empty tokens kept."""
    return tokenize_space(text_lines(spark, data_dir).select("line_id", "value"))


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, pos, word)`` per non-empty ASCII-whitespace token."""
    return tokenize_whitespace(text_lines(spark, data_dir).select("line_id", "value"))


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty space tokens paired with the weight 1."""
    tokens = tokenize_space(text_lines(spark, data_dir), keep_empty=False)
    return with_unit_weight(tokens)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, cnt)`` totals of non-empty ASCII-whitespace tokens."""
    return count_by(tokenize_whitespace(text_lines(spark, data_dir), carry=[]), "word")


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, cnt)`` totals of space tokens, the empty token included:
    tokenise, pair with 1, sum per word."""
    pairs = with_unit_weight(tokenize_space(text_lines(spark, data_dir), carry=[]))
    return sum_by(pairs, "word", "cnt", "cnt")


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file_path, word, cnt)``: totals keyed by the pair of fields."""
    tokens = tokenize_whitespace(text_lines(spark, data_dir), carry=["file_path"])
    return count_by(tokens, ["file_path", "word"])


def rolling_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, pos, word, cnt)``: the running count of each word."""
    return running_word_counts(text_lines(spark, data_dir))


def labelled_word_counts(spark: SparkSession, data_dir: str, label: str = "stream") -> DataFrame:
    """Each running count printed as a line ``label> (word,n)`` of a text
    folder; returns the lines that it holds."""
    counts = running_word_counts(text_lines(spark, data_dir))
    path = fresh_dir(spark, "labelled-counts")
    print_lines(counts, tuple_text("word", "cnt"), label, path)
    return spark.read.option("lineSep", "\n").text(path)


def word_to_pair(words):
    """User function for ``udf_scalar_map``: a token becomes ``(word, 1)``,
    an empty token becomes null."""
    import pandas as pd

    keep = words != ""
    return pd.DataFrame(
        {
            "word": words.where(keep, None),
            "cnt": pd.Series(1, index=words.index, dtype="Int32").where(keep, pd.NA),
        }
    )


def scalar_map_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space tokens mapped one-to-one by an opaque user function."""
    tokens = tokenize_space(text_lines(spark, data_dir))
    pair = udf.map_rows(word_to_pair, "word string, cnt int")(F.col("word"))
    return tokens.select("line_id", "pos", pair.getField("word").alias("word"),
                         pair.getField("cnt").alias("cnt"))


def split_on_spaces(line_id: int, value: str):
    """User table function for ``udf_flat_map``: the JVM-style space split."""
    if value == "":
        parts = [""]
    else:
        parts = value.rstrip(" ").split(" ") if value.rstrip(" ") else []
    return [(line_id, i, w) for i, w in enumerate(parts)]


def flat_map_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space tokens produced by an opaque user table function."""
    lines = text_lines(spark, data_dir).select("line_id", "value")
    return udf.flat_map(
        lines, split_on_spaces, "line_id bigint, pos int, word string", ["line_id", "value"]
    )


class PairWithOne(udf.LifecycleMap):
    """User map with setup and teardown hooks: a token becomes ``(word, 1)``."""

    def map(self, batch):
        return batch.assign(cnt=1)


def lifecycle_rolling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space tokens (empty kept) pass a map with per-task hooks, then fold
    running counts per word.  The mapped rows are written once, as the
    roll-up may read them more often than the user's map should run."""
    tokens = tokenize_space(text_lines(spark, data_dir))
    path = fresh_dir(spark, "mapped-words")
    schema = "line_id bigint, pos int, word string, cnt int"
    udf.map_with_lifecycle(tokens, PairWithOne(), schema).write.parquet(path)
    paired = spark.read.schema(schema).parquet(path)
    out = rolling(
        paired.withColumnRenamed("cnt", "one"),
        "word",
        ["line_id", "pos"],
        {"cnt": running_sum("one", as_long=True)},
    )
    return out.select("line_id", "pos", "word", "cnt")


def top_words_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each day's landed lines (UTC days),
    ranked from 1; equal counts are ranked by word."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("arrived_at") / 86_400_000_000).cast("int"))
    tokens = tokenize_whitespace(text_lines(spark, data_dir).withColumn("day", day), carry=["day"])
    order = Window.partitionBy("day").orderBy(F.desc("cnt"), "word")
    ranked = count_by(tokens, ["day", "word"]).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "word", "cnt")


def word_totals_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored word totals with totals recounted from the text.

    One row per word of either side, with its occurrences, its stored rows and
    a status: ``missing`` (no row), ``unknown`` (not in the text), ``stale``
    (a row with another count), ``repeated`` (several right rows) or ``right``."""
    counted = count_by(tokenize_space(text_lines(spark, data_dir), carry=[], keep_empty=False), "word")
    stored = read_table(spark, data_dir, "word_totals").groupBy("word").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("count").alias("known"),
        F.min("count").alias("low"),
        F.max("count").alias("high"),
    )
    right = (F.col("known") == F.col("rows")) & (F.col("low") == F.col("cnt")) & (F.col("high") == F.col("cnt"))
    status = (
        F.when(F.col("rows").isNull(), "missing")
        .when(F.col("cnt").isNull(), "unknown")
        .when(~F.coalesce(right, F.lit(False)), "stale")
        .when(F.col("rows") > 1, "repeated")
        .otherwise("right")
    )
    return counted.join(stored, "word", "full").select(
        "word",
        F.coalesce("cnt", F.lit(0)).alias("text_cnt"),
        F.coalesce("rows", F.lit(0)).alias("row_cnt"),
        status.alias("status"),
    )
