"""Sources and sinks: real writes read back."""

import contextlib
import glob
import io
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidewater.operators.relational import add_audit_columns, preview, project_rename, sql_over_views
from tidewater.sinks.files import sink_parquet, sink_single_file, sink_snapshot, sink_text
from tidewater.sinks.tables import write_clustered
from tidewater.sources.files import scan_csv, scan_csv_raw, scan_json_inferred, scan_text


def test_raw_csv_keeps_header_names_and_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "quotes.csv")
    # A made-up quote delivery for the test.
    with open(path, "w") as fh:
        fh.write('Currency,Date,Open,Volume,Market Cap\nAAA,"Sep 22, 2017",1.5,"1,000",-\n')
    raw = scan_csv_raw(spark, path)
    assert raw.columns == ["Currency", "Date", "Open", "Volume", "Market Cap"]
    assert all(t == "string" for _, t in raw.dtypes)
    assert raw.first()["Market Cap"] == "-"
    typed = scan_csv(spark, path)
    assert dict(typed.dtypes)["Open"] == "double"


def test_text_and_inferred_json(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines.json")
    with open(path, "w") as fh:
        fh.write('{"a": 1, "b": "x"}\n{"a": 2.5}\n')
    lines = scan_text(spark, path)
    assert lines.count() == 2 and lines.first().file_name.endswith("lines.json")
    inferred = scan_json_inferred(spark, path)
    assert dict(inferred.dtypes) == {"a": "double", "b": "string"}


def test_single_file_report_refuses_overwrite(spark, scratch_dir):
    df = spark.range(100).withColumn("g", F.col("id") % 7).repartition(5)
    out = os.path.join(scratch_dir, "report")
    sink_single_file(df, out, sort_by=[F.col("id").desc()])
    assert len(glob.glob(os.path.join(out, "*.parquet"))) == 1
    assert [r.id for r in spark.read.parquet(out).limit(3).collect()] == [99, 98, 97]
    with pytest.raises(Exception):
        sink_single_file(df, out)


def test_snapshot_folder_is_stamped_and_glob_safe(spark, scratch_dir):
    as_of = datetime(2020, 1, 1, 10, 11, 12)
    path = sink_snapshot(spark.range(3), scratch_dir, as_of)
    assert path.endswith("snapshot=20200101T101112")
    assert spark.read.parquet(os.path.join(scratch_dir, "snapshot=*")).count() == 3


def test_text_sink_and_parquet_sink(spark, scratch_dir):
    sink_text(spark.createDataFrame([("a\nb",), ("c",)], "v string"), "v",
              os.path.join(scratch_dir, "t"))
    text = "".join(open(p).read() for p in sorted(glob.glob(os.path.join(scratch_dir, "t", "part-*"))))
    assert sorted(text.split("\n")) == sorted(["a", "b", "c", ""])
    sink_parquet(spark.range(4), os.path.join(scratch_dir, "p"), partition_by=None)
    assert spark.read.parquet(os.path.join(scratch_dir, "p")).count() == 4


def test_bucketed_tables_join_without_shuffle(spark, scratch_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        a = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") % 3).alias("v"))
        write_clustered(a, "bucket_a", os.path.join(scratch_dir, "a"), ["k"], 8, ["k"])
        write_clustered(a, "bucket_b", os.path.join(scratch_dir, "b"), ["k"], 8, ["k"])
        joined = spark.table("bucket_a").join(spark.table("bucket_b"), "k")
        buffer = io.StringIO()
        with contextlib.redirect_stdout(buffer):
            joined.explain()
        plan = buffer.getvalue()
        assert "Exchange" not in plan
        assert joined.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "x int, y string")
    assert project_rename(df, {"y": "label"}).columns == ["label"]
    out = sql_over_views(spark, {"t_small": df}, "SELECT count(*) AS n FROM t_small WHERE x > 1")
    assert out.first().n == 2
    stamped = add_audit_columns(df, "FILE_CSV", datetime(2020, 1, 1))
    assert {r.source for r in stamped.collect()} == {"FILE_CSV"}
    assert [r.x for r in preview(df, 2, [F.col("x").desc()]).collect()] == [3, 2]


def test_appended_columns_are_readable_with_merge_schema(spark, scratch_dir):
    path = os.path.join(scratch_dir, "evolving")
    spark.createDataFrame([(1, "a")], "id int, v string").write.parquet(path)
    spark.createDataFrame([(2, "b", 3.5)], "id int, v string, extra double").write.mode("append").parquet(path)
    merged = spark.read.option("mergeSchema", True).parquet(path)
    assert merged.columns == ["id", "v", "extra"]
    assert sorted((r.id, r.extra) for r in merged.collect()) == [(1, None), (2, 3.5)]


def test_numbered_lines_across_splits(spark, scratch_dir):
    from tidewater.sources.files import scan_numbered_lines
    folder = os.path.join(scratch_dir, "reviews")
    os.makedirs(folder)
    expected = {}
    for f in range(3):
        name = os.path.join(folder, f"part-{f}.jsonl")
        # Made-up review lines, including empty ones.
        lines = [("" if i % 17 == 0 else '{"id": %d, "title": "t%d"}' % (i, i)) for i in range(500 + f * 300)]
        with open(name, "w") as fh:
            fh.write("\n".join(lines) + "\n")
        for i, line in enumerate(lines, start=1):
            expected[(os.path.basename(name), i)] = line
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = scan_numbered_lines(spark, folder)
        assert df.select("file_name").distinct().count() == 3
        got = {(os.path.basename(r.file_name), r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected
