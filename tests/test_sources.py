"""Text-file and in-code sources."""

import os

from pyspark.sql import functions as F

from rollstream.functions.records import sensor_reading
from rollstream.functions.render import record_text
from rollstream.session import local_path
from rollstream.sources.collection import from_rows
from rollstream.sources.text import read_text_files, text_file_stream
from rollstream.streaming.run import drain_to_table


def write_files(folder, files):
    root = local_path(folder)
    os.makedirs(root, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)


def test_text_files_keep_blank_lines_and_order(spark, scratch):
    write_files(scratch, {"a.txt": "hello world\n" * 6 + "\n", "b.txt": "x\n\ny z\n"})
    df = read_text_files(spark, scratch)
    assert df.count() == 10
    ordered = [r.value for r in df.where(F.col("file_path").endswith("a.txt"))
               .orderBy("split_start", "line_seq").collect()]
    assert ordered == ["hello world"] * 6 + [""]


def test_text_stream_reads_each_file_once_across_restarts(spark, scratch):
    from rollstream.streaming.run import to_parquet

    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    write_files(landing, {"1.txt": "a b\nc\n"})
    to_parquet(text_file_stream(spark, landing, max_files_per_trigger=1), out, ck)
    write_files(landing, {"2.txt": "d\n", "3.txt": "e f\n\n"})
    to_parquet(text_file_stream(spark, landing, max_files_per_trigger=1), out, ck)
    got = sorted(r.value for r in spark.read.parquet(out).collect())
    assert got == ["", "a b", "c", "d", "e f"]


def test_bounded_stream_stops_by_itself(spark, scratch):
    write_files(scratch + "/in", {"1.txt": "one\ntwo\n"})
    got = drain_to_table(spark, text_file_stream(spark, scratch + "/in"), "bounded")
    assert sorted(r.value for r in got.collect()) == ["one", "two"]


def test_rows_from_code_print_as_records(spark):
    rows = [("1", 12345, 11.1), ("2", 123456, 22.1), ("3", 123457, 33.1)]
    df = from_rows(spark, rows, "id string, ts int, temperature double")
    rec = df.select("seq", sensor_reading("id", "ts", "temperature").alias("r"))
    assert rec.schema["r"].dataType.simpleString() == "struct<id:string,ts_ms:bigint,temperature:double>"
    lines = [r.line for r in rec.select("seq", record_text("SensorReading", "r.id", "r.ts_ms", "r.temperature").alias("line")).orderBy("seq").collect()]
    assert lines == ["SensorReading(1,12345,11.1)", "SensorReading(2,123456,22.1)", "SensorReading(3,123457,33.1)"]
    nums = from_rows(spark, [1, 2, 3, 4, 5, 6, 67] + [8] * 7, "value int")
    assert [r.value for r in nums.orderBy("seq").collect()][-1] == 8 and nums.count() == 14
