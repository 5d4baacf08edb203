"""Feed parsing and validation against a plain-Python reading of the same files."""

import csv
import io
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fundline.operators import quality
from fundline.plans import feed_jobs
from fundline.sources.delimited import DEFAULT_NULL_TOKENS, DelimitedFormat, read_delimited


def py_lines(content):
    parts = content.split("\n")
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return parts


def py_fields(line, sep):
    """Fields of one line; an unquoted empty field is None, a quoted one ''."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            j = line.find(sep, i)
            out.append("".join(buf) + (line[i:] if j < 0 else line[i:j]))
            if j < 0:
                return out
            i = j + len(sep)
        else:
            j = line.find(sep, i)
            val = line[i:] if j < 0 else line[i:j]
            out.append(val if val != "" else None)
            if j < 0:
                return out
            i = j + len(sep)


def py_read(files, sep, header_line, width, tokens=()):
    rows = []
    for path, content in files:
        for no, line in enumerate(py_lines(content)):
            if header_line is not None and no <= header_line:
                continue
            f = py_fields(line, sep)[:width] if line != "" else [None]
            f = f + [None] * (width - len(f))
            f = [None if (v is not None and v in tokens) else v for v in f]
            rows.append((path, no, *f))
    return rows


def feed_files(root, prefix):
    t = pq.read_table(f"{root}/feed_files.parquet").to_pylist()
    return [(r["path"], r["content"]) for r in t if r["path"].rsplit("/", 1)[-1].startswith(prefix)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_text_rows_match_plain_reader(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = Counter(tuple(r) for r in feed_jobs.price_text_rows(spark, root).collect())
    want = Counter(py_read(feed_files(root, "eod_prices_"), ",", 0, 6))
    assert got == want


def test_null_tokens_match_plain_reader(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = Counter(tuple(r) for r in feed_jobs.price_rows_null_tokens(spark, root).collect())
    want = Counter(py_read(feed_files(root, "eod_prices_"), ",", 0, 6, set(DEFAULT_NULL_TOKENS)))
    assert got == want


def test_rate_rows_skip_lines_before_header(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = Counter(tuple(r) for r in feed_jobs.rate_rows(spark, root).collect())
    want = Counter(py_read(feed_files(root, "fx_rates_"), "|", 2, 4))
    assert got == want


def test_quoting_rules(spark):
    # Made-up file content for the test: quotes, doubled quotes, spaces, short and long lines.
    content = 'a,b,c\n"x, y",,""\n"q""t",z \n1\n1,2,3,4\n NA ,NULL,\n'
    files = spark.createDataFrame([("landing/t/prod/f_1.csv", content)], "path string, content string")
    rows = read_delimited(files, DelimitedFormat(",", 0)).orderBy("line_no").collect()
    assert [tuple(r)[2:] for r in rows] == [
        ("x, y", None, ""),
        ('q"t', "z ", None),
        ("1", None, None),
        ("1", "2", "3"),
        (" NA ", "NULL", None),
    ]


def test_primary_key_edge_cases(spark):
    # Keys A, B, A, null, null in one file: duplicates at 2 and 4, nulls at 3 and 4.
    rows = [("f", i, k) for i, k in enumerate(["A", "B", "A", None, None])]
    df = spark.createDataFrame(rows, "path string, original_index long, k string")
    flagged = quality.flag_violations(df, [quality.PrimaryKey(("k",))])
    report = quality.violation_report(flagged).select("original_index", "reason").collect()
    assert sorted((r[0], r[1]) for r in report) == [
        (2, quality.REASON_DUPLICATE),
        (3, quality.REASON_NULL),
        (4, quality.REASON_NULL),
        (4, quality.REASON_DUPLICATE),
    ]
    assert sorted(r[0] for r in quality.clean_rows(flagged).select("original_index").collect()) == [0, 1]


def test_primary_key_columns_checked_separately(spark):
    df = spark.createDataFrame([("f", 0, 1, "x"), ("f", 1, 1, "y")], "path string, original_index long, a int, b string")
    single = quality.violation_details(quality.flag_violations(df, [quality.PrimaryKey(("a", "b"))])).collect()
    assert [(r["original_index"], r["column_name"]) for r in single] == [(1, "a")]
    composite = quality.flag_violations(df, [quality.PrimaryKey(("a", "b"), composite=True)])
    assert quality.violation_report(composite).count() == 0


def test_clean_input_does_not_abort(spark):
    df = spark.createDataFrame([("f", 0, "A"), ("f", 1, "B")], "path string, original_index long, k string")
    verdicts = quality.group_verdicts(quality.flag_violations(df, [quality.PrimaryKey(("k",))]))
    quality.raise_if_aborted(verdicts)
    bad = spark.createDataFrame([("f", 0, "A"), ("f", 1, "A")], "path string, original_index long, k string")
    with pytest.raises(quality.ValidationAbort):
        quality.raise_if_aborted(quality.group_verdicts(quality.flag_violations(bad, [quality.PrimaryKey(("k",))])))


def test_quarantine_partitions_the_input(spark, data_root):
    root = f"{data_root}/odd"
    all_rows = feed_jobs.price_rows_report_only(spark, root).count()
    kept = feed_jobs.price_rows_quarantined(spark, root).count()
    flagged = quality.flag_violations(
        feed_jobs.price_text_rows(spark, root).withColumn("original_index", F.col("line_no") - 1),
        feed_jobs.PK_INST,
    )
    assert kept + quality.flagged_rows(flagged).count() == all_rows


def test_feed_summary_adds_up(spark, data_root):
    for r in feed_jobs.price_quality_summary(spark, f"{data_root}/sf0.01").collect():
        flagged = r["data_rows"] - r["clean_rows"]
        assert flagged <= r["duplicate_rows"] + r["null_rows"] <= r["report_rows"]


def test_typed_read_drops_failed_files(spark):
    # Made-up price files: the second has a 20-digit volume and must not load.
    good = "inst_code,price_date,close_price,currency,source,volume\nS1,2024-01-02,1.5,AAA,M,10\n"
    bad = "inst_code,price_date,close_price,currency,source,volume\nS2,2024-01-02,2.5,AAA,M,99999999999999999999\n"
    files = spark.createDataFrame(
        [("landing/p/prod/eod_prices_1.csv", good), ("landing/p/prod/eod_prices_2.csv", bad)],
        "path string, content string",
    )
    from fundline.sources.delimited import apply_declared_types_per_file

    text = read_delimited(files, feed_jobs.PRICE_TYPED)
    read = apply_declared_types_per_file(text, feed_jobs.PRICE_DECLARED, list(feed_jobs.PRICE_COLUMNS))
    assert [r["code"] for r in read.rows.collect()] == ["S1"]
    fail = read.failures.collect()
    assert [(r["path"], r["column_name"]) for r in fail] == [("landing/p/prod/eod_prices_2.csv", "vol")]
