"""Loads write what they promise; empty files, null keys and changed inputs do no harm."""

import datetime as dt

from pyspark.sql import functions as F

from fundline.operators.ordering import ordered_scan
from fundline.plans import load_jobs
from fundline.plans.feeds import LoadJob
from fundline.plans.snapshot import latest_snapshot
from fundline.sources.delimited import DelimitedFormat, read_delimited

HEADER = "inst_code,price_date,close_price,currency,source,volume\n"
FILES_SCHEMA = "path string, modified timestamp, content string"


def files(spark, *contents):
    """Made-up price files."""
    when = dt.datetime(2026, 1, 2, 3, 4, 5)
    return spark.createDataFrame([(f"landing/pricing/prod/eod_prices_{i}.csv", when, c) for i, c in enumerate(contents)], FILES_SCHEMA)


def test_load_writes_report_rows_archive_and_log(spark, tmp_dir):
    table = files(spark, HEADER + "A,d,1,EUR,x,1\nA,d,2,EUR,x,1\nB,d,3,EUR,x,1\n", "", HEADER)
    rows = load_jobs.load_files(table, tmp_dir)
    assert sorted((r.inst_code, r.close_price) for r in rows.collect()) == [("A", "1"), ("B", "3")]
    report = spark.read.parquet(f"{tmp_dir}/report").collect()
    assert [(r.original_index, r.reason) for r in report] == [(1, "Primary Key Validation: Duplicate Value")]
    assert spark.read.parquet(f"{tmp_dir}/aside").count() == 1
    assert spark.read.parquet(f"{tmp_dir}/archive").where("archive_name = 'eod_prices_0_2026-01-02_03-04-05.csv'").count() == 1
    states = {r.return_status for r in spark.read.parquet(f"{tmp_dir}/run_log").collect()}
    assert states == {"PROCESSING", "SUCCESS"}


def test_load_of_no_files_delivers_nothing(spark, tmp_dir):
    assert load_jobs.load_files(files(spark, HEADER).where("false"), tmp_dir, LoadJob()).count() == 0


def test_headerless_width_is_that_of_the_longest_line(spark):
    table = files(spark, "1 2\n3 4 5\n")
    rows = read_delimited(table, DelimitedFormat(sep=" ", header_line=None))
    assert [r["2"] for r in rows.orderBy("line_no").collect()] == [None, "5"]


def test_null_keys_are_scanned_like_others(spark):
    df = spark.createDataFrame([(None, i, 1) for i in range(50)] + [("a", i, 1) for i in range(50)], "k string, o int, v int")
    out = ordered_scan(df, [F.col("o")], ("k",), "n", "v", "s").collect()
    assert all(r.n == r.o and r.s == r.o + 1 for r in out)


def test_snapshot_follows_a_replaced_file(spark, sf001, tmp_dir):
    path = f"{tmp_dir}/positions"
    rows = spark.read.parquet(f"{sf001}/positions.parquet")
    old = latest_snapshot(rows).agg(F.max("position_date")).first()[0]
    rows.write.parquet(path)
    latest_snapshot(spark.read.parquet(path)).count()
    later = rows.withColumn("position_date", F.date_add("position_date", 30))
    later.write.mode("overwrite").parquet(path)
    assert latest_snapshot(spark.read.parquet(path)).agg(F.max("position_date")).first()[0] == old + dt.timedelta(days=30)
