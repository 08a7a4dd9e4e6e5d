"""Sources and sinks: text streams, rolling text files, topic records, CSV tables."""

import datetime
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventide.operators.words import tokenize, word_counts
from eventide.plans import messages
from eventide.sinks.csv_table import SchemaMismatch, append_csv, read_csv_table
from eventide.sinks.rolling_text import read_lines as rolling_lines
from eventide.sinks.rolling_text import start_rolling_lines, write_lines
from eventide.sources.kafka import decode_values, to_records
from eventide.sources.text import read_lines, stream_lines
from eventide.streaming.jobs import word_counts_stream
from eventide.streaming.upsert import run_bounded
from eventide.plans.sensors import CSV_SCHEMA
from tests.helpers import rows, write_tables


def _scratch():
    return tempfile.mkdtemp(prefix="eventide-io-", dir="/tmp")


def test_text_files_read_as_lines_batch_and_stream(spark):
    folder = os.path.join(_scratch(), "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("x y\n\n  \nx\tz \n")
    with open(os.path.join(folder, "b.txt"), "w") as f:
        f.write("y x\n")
    batch = sorted(tuple(r) for r in word_counts(tokenize(read_lines(spark, folder))).collect())
    assert batch == [("", 1), ("x", 2), ("x\tz", 1), ("y", 2)]
    q = word_counts_stream(stream_lines(spark, folder, max_files_per_trigger=1)).writeStream.outputMode(
        "complete").format("memory").queryName("text_stream_counts").start()
    q.processAllAvailable()
    q.stop()
    assert sorted(tuple(r) for r in spark.table("text_stream_counts").collect()) == batch


def test_rolling_lines_land_in_hourly_folders_once(spark, sf0001):
    root = _scratch()
    lines = messages.click_log_lines(spark, sf0001)
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    src = os.path.join(root, "src")
    lines.write.parquet(src)
    # A restart with nothing new neither loses nor repeats a line.
    for _ in range(2):
        stream = spark.readStream.schema(lines.schema).parquet(src)
        run_bounded(start_rolling_lines(stream, out, ckpt, max_file_bytes=5000, available_now=True))
    expected = rows(lines, "bucket", "line")
    assert rows(rolling_lines(spark, out), "bucket", "line") == expected
    batch_out = os.path.join(root, "batch")
    write_lines(lines, batch_out)
    assert rows(rolling_lines(spark, batch_out), "bucket", "line") == expected


def test_log_files_are_closed_at_the_size_limit(spark):
    """Short lines and lines beyond the limit, made up for the test, fill files up to it."""
    long = "x" * 3000
    given = [(i, "h", "short") for i in range(1000)] + [(1000 + i, "h", long) for i in range(5)] + [(0, "g", "other")]
    out = _scratch() + "/out"
    write_lines(spark.createDataFrame(given, "seq long, bucket string, line string"), out, max_file_bytes=2000)
    folders = sorted(glob.glob(f"{out}/bucket=h/file=*"))
    assert all(len(glob.glob(f"{f}/*.txt")) == 1 for f in folders)
    texts = {int(f.rsplit("=", 1)[1]): open(glob.glob(f"{f}/*.txt")[0]).read() for f in folders}
    assert all(abs(len(texts[i]) - 2000) <= 6 for i in (0, 1))
    assert "".join(texts[i] for i in sorted(texts)) == "short\n" * 1000 + (long + "\n") * 5
    assert max(t.count("x") for t in texts.values()) == 3000


def test_log_lines_with_line_breaks_stay_whole(spark, tmp_path):
    """Names and pages made up for the test."""
    day = datetime.datetime(2026, 3, 1, 5)
    values = ["two\nlines /a\nb 0", "back\\slash \\n 0", "\\\n \\\\n\n 0", "plain / 0"]
    data = write_tables(spark, {"click_messages": [(i, v, day) for i, v in enumerate(values)]})
    found = messages.click_log_rolling_files(spark, data, str(tmp_path))
    wanted = [(i, "2026-03-01--05", "".join(v.split(" ")[:2]) + "1970-01-01 00:00:00") for i, v in enumerate(values)]
    assert rows(found, "seq", "bucket", "line") == wanted
    assert rows(rolling_lines(spark, f"{tmp_path}/files"), "line") == sorted((line,) for *_, line in wanted)


def test_topic_records_round_trip_utf8(spark):
    # Lines made up for the test, including an empty one and non-ASCII text.
    df = spark.createDataFrame([("a b c",), ("",), ("niveau é 水位",)], "line string")
    records = to_records(df, "line")
    assert records.schema["key"].dataType.simpleString() == "binary"
    assert sorted(r.value for r in decode_values(records).collect()) == sorted(["a b c", "", "niveau é 水位"])
    tombstone = spark.createDataFrame([(None, None)], "key binary, value binary")
    assert decode_values(tombstone).count() == 0


def test_csv_table_checks_schema_and_round_trips_nulls(spark):
    path = os.path.join(_scratch(), "table")
    rows = spark.createDataFrame([("s", 1, None), ("s", None, 3)], CSV_SCHEMA)
    append_csv(rows, path, CSV_SCHEMA)
    append_csv(rows, path, CSV_SCHEMA)
    back = sorted((tuple(r) for r in read_csv_table(spark, path, CSV_SCHEMA).collect()), key=repr)
    assert back == sorted([("s", 1, None), ("s", None, 3)] * 2, key=repr)
    with pytest.raises(SchemaMismatch):
        append_csv(rows.withColumn("vc", F.col("vc").cast("string")), path, CSV_SCHEMA)


def test_stream_appends_to_csv_table(spark, sf0001):
    from eventide.plans import sensors
    from eventide.sinks.csv_table import start_csv_append
    from eventide.sources.tables import stream_table
    from eventide.streaming.jobs import rows_for_id_stream

    root = _scratch()
    rows = rows_for_id_stream(stream_table(spark, sf0001, "sensor_readings"), sensors.DEFAULT_SENSOR, view="csv_in")
    run_bounded(start_csv_append(rows.select("id", "ts", "vc"), os.path.join(root, "t"), os.path.join(root, "c"),
                                 CSV_SCHEMA, available_now=True))
    back = sorted((tuple(r) for r in read_csv_table(spark, os.path.join(root, "t"), CSV_SCHEMA).collect()), key=repr)
    expect = sorted((tuple(r) for r in sensors.sensor_filter_csv_insert(spark, sf0001).collect()), key=repr)
    assert back == expect


def test_store_of_an_empty_topic_is_empty(spark):
    data = write_tables(spark, {"click_messages": []})
    assert messages.click_kv_upsert(spark, data).count() == 0
    assert messages.click_log_rolling_files(spark, data).count() == 0


def test_replayed_upserts_leave_the_same_store(spark, sf0001, tmp_path):
    first = {tuple(r) for r in messages.click_kv_upsert(spark, sf0001, str(tmp_path)).collect()}
    again = {tuple(r) for r in messages.click_kv_upsert(spark, sf0001, str(tmp_path)).collect()}
    assert again == first and first
