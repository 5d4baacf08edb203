"""Feed jobs on a few files whose right results are written out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundline.operators.render import group_reports, pack_envelopes
from fundline.operators.shape import column_value_counts, drop_all_null_columns
from fundline.plans import delivery_jobs, feed_jobs
from fundline.sinks.fanout import Sink, fan_out
from fundline.sources.delimited import apply_declared_types_strict
from fundline.sources.json_records import flatten_records

A, B, C = (f"landing/pricing/prod/eod_prices_2024010{i}.csv" for i in (1, 2, 3))
RATES, BLOTTER, BODY = "landing/fx/prod/fx_rates_1.csv", "landing/desk/prod/trade_blotter_1.txt", "landing/custody/prod/holdings_api_1.json"
HEADER = "inst_code,price_date,close_price,currency,source,volume\n"

# made-up files for the test: a repeated key, null keys, null tokens, an empty line and a volume beyond 64 bits
FILES = {
    A: HEADER + "S1,2024-01-01,1.5,AAA,M,10\nS1,2024-01-01,NaN,AAA,M,10\n,2024-01-01,2,AAA,M,NULL\nS1,2024-01-01,NaN,AAA,M,10\n\n",
    B: HEADER + "S2,2024-01-02,3,BBB,<x>,99999999999999999999\n",
    C: HEADER,
    RATES: "# made up\n# rates\nfrom_ccy|to_ccy|rate|rate_date\nAAA|BBB|1.25|2024-01-01\n",
    BLOTTER: "7 1.5 buy\n8 2 NA\n",
    BODY: '{"data": [{"fund": "F1", "instrument": {"code": "S1", "isin": null}, "qty": 5, "value": {"amount": 1.50, "ccy": "AAA"}}, {"fund": "F2"}]}',
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("feeds"))
    rows = [(p, dt.datetime(2024, 1, 5), len(c), c) for p, c in FILES.items()]
    spark.createDataFrame(rows, "path string, modified timestamp, size_bytes long, content string").write.parquet(f"{root}/feed_files.parquet")
    return root


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_types_are_inferred_over_all_files(spark, folder):
    out = feed_jobs.price_rows_inferred(spark, folder)
    assert dict(out.dtypes) == {"path": "string", "line_no": "bigint", "inst_code": "string", "price_date": "string", "close_price": "double", "currency": "string", "source": "string", "volume": "string"}
    assert rows(out.where("inst_code is not null"), "line_no", "close_price", "volume") == [(1, 1.5, "10"), (1, 3.0, "99999999999999999999"), (2, None, "10"), (4, None, "10")]


def test_headerless_files_name_columns_by_position(spark, folder):
    out = feed_jobs.blotter_rows(spark, folder)
    values = out.drop("path", "line_no")
    assert [t for _, t in values.dtypes] == ["bigint", "double", "string"]
    assert rows(values) == [(7, 1.5, "buy"), (8, 2.0, None)]


def test_overflow_and_empty_files(spark, folder):
    assert rows(feed_jobs.price_overflow_fallback(spark, folder), "path", "fallback", "rows") == [(A, False, 5), (B, True, 1), (C, False, 0)]
    assert rows(feed_jobs.price_no_data(spark, folder), "path", "rows", "no_data") == [(A, 5, False), (B, 1, False), (C, 0, True)]


def test_offending_rows_appear_once_and_rule_reports_stack(spark, folder):
    # lines 2 and 4 are equal and repeat line 1's key; lines 3 and 5 have none
    assert rows(feed_jobs.price_violating_rows(spark, folder), "path", "inst_code", "close_price") == [(A, "S1", "NaN"), (A, None, "2"), (A, None, None)]
    stacked = rows(feed_jobs.stacked_rule_reports(spark, folder), "line_no", "inst_code", "column_name")
    assert stacked == sorted([(2, "S1", None), (4, "S1", None), (5, None, None), (3, None, "inst_code"), (5, None, "inst_code"), (5, None, "close_price")], key=str)


def test_columns_are_added_renamed_picked_and_typed(spark, folder):
    added = feed_jobs.price_rows_with_constants(spark, folder)
    assert added.columns[:5] == ["feed_name", "path", "line_no", "load_batch", "inst_code"] and dict(added.dtypes)["load_batch"] == "bigint"
    assert rows(added.where(F.col("path") == B), "feed_name", "load_batch", "inst_code") == [("eod_prices", 20260630, "S2")]
    renamed = feed_jobs.price_rows_renamed(spark, folder)
    assert renamed.columns == ["file", "line", "code", "px_date", "px", "ccy", "src", "vol"]
    assert rows(renamed.where(F.col("file") == B), "code", "src") == [("S2", "<x>")]
    mapped = feed_jobs.price_rows_mapped(spark, folder)
    assert mapped.columns == ["file", "line", "security_code", "as_of_date", "px"]
    assert rows(mapped.where(F.col("file") == B)) == [(B, 1, "S2", "2024-01-02", "3")]
    typed = feed_jobs.rate_rows_typed(spark, folder)
    assert [(r["from_ccy"], r["to_ccy"], float(r["rate"])) for r in typed.collect()] == [("AAA", "BBB", 1.25)]
    bad = spark.createDataFrame([("AAA", "one")], "from_ccy string, rate string")
    with pytest.raises(Exception, match="one|rate"):
        apply_declared_types_strict(bad, {"from_ccy": "String", "rate": "float"}).collect()


def test_nan_and_empty_rows(spark, folder):
    assert rows(feed_jobs.close_prices_without_nan(spark, folder).where(F.col("path") == A), "line_no", "close_px") == [(1, 1.5), (2, None), (3, 2.0), (4, None), (5, None)]
    assert rows(feed_jobs.price_rows_not_empty(spark, folder).where(F.col("path") == A), "line_no") == [(1,), (2,), (3,), (4,)]


def test_columns_without_any_value_are_dropped(spark):
    df = spark.createDataFrame([(1, None, ""), (None, None, None)], "a int, b string, c string")
    assert drop_all_null_columns(df, column_value_counts(df)).columns == ["a", "c"]


def test_messages_and_envelopes(spark, folder):
    assert rows(feed_jobs.price_messages(spark, folder).where(F.col("path") == B), "message") == [('<price code="S2" date="2024-01-02">3 BBB</price>',)]
    messages = spark.createDataFrame([(i, f"<m{i}/>") for i in range(5)], "i int, message string")
    packed = rows(pack_envelopes(messages, [F.col("i")], 2), "batch_id", "messages", "envelope")
    assert [(b, n) for b, n, _ in packed] == [(0, 2), (1, 2), (2, 1)]
    assert "<m2/><m3/>" in packed[1][2] and "<m4/>" in packed[2][2]


def test_group_report_counts_all_rows_but_shows_the_first(spark):
    df = spark.createDataFrame([("F", i) for i in (3, 1, 2)] + [("G", 9)], "fund string, v int")
    out = group_reports(df, "fund", [F.col("v")], "[", F.concat(F.col("v").cast("string"), F.lit(";")), "]", 2)
    assert rows(out) == [("F", 3, "[1;2;]"), ("G", 1, "[9;]")]


def test_json_bodies_give_one_row_per_record(spark, folder):
    got = [{k: v for k, v in r.asDict().items() if k != "path"} for r in feed_jobs.holdings_api_records(spark, folder).orderBy("fund").collect()]
    assert [(r["fund"], r["instrument.code"], r["qty"], r["value.ccy"]) for r in got] == [("F1", "S1", 5, "AAA"), ("F2", None, None, None)]
    assert float(got[0]["value.amount"]) == 1.5
    # a made-up record with a list inside: lists stay whole, only objects are flattened
    bodies = spark.createDataFrame([('{"data": [{"id": 1, "at": {"lots": [{"n": 2}, {"n": 3}]}}]}',), ("not json",), (None,)], "body string")
    flat = flatten_records(bodies, "body", "id int, at struct<lots: array<struct<n: int>>>")
    assert [(r["id"], [x["n"] for x in r["at.lots"]]) for r in flat.collect()] == [(1, [2, 3])]


def test_fan_out_computes_its_rows_once(spark, tmp_dir):
    runs = spark.sparkContext.accumulator(0)

    def seen(batches):
        for b in batches:
            runs.add(b.num_rows)
            yield b

    got = []
    sinks = [Sink(n, lambda d: got.append(rows(d))) for n in ("first", "second")]
    report = fan_out(spark, spark.range(7).mapInArrow(seen, "id long"), sinks)
    assert rows(report) == [(0, "first", 7, "SUCCESS"), (1, "second", 7, "SUCCESS")]
    assert runs.value == 7 and got[0] == got[1] == [(i,) for i in range(7)]
    assert rows(fan_out(spark, spark.range(0), sinks[:1])) == [(0, "first", 0, "SUCCESS")]


def test_file_names_of_funds_with_special_characters(spark, tmp_dir):
    # Spark escapes these characters in the names of partition folders
    names = ["a%b", 'q"x', "s t", "u/v", "w:x", "y=z", "%2F"]
    spark.createDataFrame([(n, "line") for n in names], "name string, line string").write.partitionBy("name").text(f"{tmp_dir}/parts")
    folders = [n for n in delivery_jobs.fs.list_names(spark, f"{tmp_dir}/parts") if n.startswith("name=")]
    assert sorted(delivery_jobs.file_name(n.removeprefix("name=")) for n in folders) == sorted(["a%b", 'q"x', "s t", "u%2Fv", "w%3Ax", "y=z", "%2F"])
