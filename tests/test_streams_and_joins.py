"""Landing folders, routes by layout, joins that keep a small right side, and chains of steps."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fundline.operators import audit
from fundline.operators.joins import JoinSpec, configured_join, join_keeping_right, run_steps
from fundline.operators.ordering import ordered_scan
from fundline.plans import stream_jobs
from fundline.streaming import ingest

HEADER = "inst_code,price_date,close_price,currency,source,volume\n"


def put(landing, name, text):
    path = os.path.join(landing, "pricing", "prod", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def below(folder):
    return sorted(name for _, _, names in os.walk(folder) for name in names if not name.endswith(".crc"))


def test_landing_files_are_loaded_and_moved_once(spark, tmp_dir):
    """Made-up price files, one without rows and one without any bytes, arrive before and between two starts."""
    landing, archive, out = f"{tmp_dir}/landing", f"{tmp_dir}/archive", ingest.IngestOutputs(f"{tmp_dir}/out")
    put(landing, "eod_prices_1 a+b.csv", HEADER + "A,d,1,EUR,x,1\n")
    put(landing, "eod_prices_2.csv", HEADER)
    put(landing, "eod_prices_4.csv", "")
    put(landing, "fx_rates_1.csv", "left for another job\n")
    ingest.load_landing_folder(spark, landing, archive, out, max_files_per_trigger=1)
    put(landing, "eod_prices_3.csv", HEADER + "A,d,2,EUR,x,1\n")
    for _ in range(2):
        ingest.load_landing_folder(spark, landing, archive, out, max_files_per_trigger=1)
    assert sorted(r.close_price for r in spark.read.parquet(out.clean).collect()) == ["1", "2"]
    assert below(landing) == ["eod_prices_4.csv", "fx_rates_1.csv"]
    assert below(f"{archive}/pricing/prod") == ["eod_prices_1 a+b.csv", "eod_prices_2.csv", "eod_prices_3.csv"]
    states = audit.run_states(spark.read.parquet(out.run_log).drop("batch")).collect()
    assert sorted((r.process_id, r.status, r.events) for r in states) == [
        (f"landing/pricing/prod/{name}", "SUCCESS", 2) for name in ("eod_prices_1 a+b.csv", "eod_prices_2.csv", "eod_prices_3.csv")
    ]


def test_failed_batch_is_logged_and_its_files_stay(spark, tmp_dir, monkeypatch):
    landing, archive, out = f"{tmp_dir}/landing", f"{tmp_dir}/archive", ingest.IngestOutputs(f"{tmp_dir}/out")
    put(landing, "eod_prices_1.csv", HEADER + "A,d,1,EUR,x,1\n")

    def fail(*_):
        raise RuntimeError("made-up failure")

    with monkeypatch.context() as patched:
        patched.setattr(ingest, "run_load", fail)
        with pytest.raises(Exception, match="made-up failure"):
            ingest.load_landing_folder(spark, landing, archive, out)
    assert below(landing) == ["eod_prices_1.csv"]
    ingest.load_landing_folder(spark, landing, archive, out)
    assert below(landing) == [] and spark.read.parquet(out.clean).count() == 1
    log = spark.read.parquet(out.run_log).orderBy("update_timestamp").collect()
    assert [r.return_status for r in log] == ["PROCESSING", "FAILURE", "PROCESSING", "SUCCESS"]


def put_parts(spark, folder):
    """Made-up price files in a table that is a folder of part files, and in one appended beside it; returns their paths."""
    rows = [(f"landing/pricing/prod/eod_prices_{n}.csv", HEADER + f"A{n},2024-01-02,{n},EUR,x,1\n") for n in range(4)]
    files = spark.createDataFrame(rows, "path string, content string").withColumn("modified", F.lit("2024-01-02").cast("timestamp_ntz"))
    files.where(F.col("path") < rows[3][0]).repartition(3).write.parquet(f"{folder}/feed_files.parquet")
    files.where(F.col("path") == rows[3][0]).write.parquet(f"{folder}/feed_files_2.parquet")
    return [path for path, _ in rows]


def test_files_of_a_table_in_parts_are_archived_and_routed(spark, tmp_dir):
    names = put_parts(spark, tmp_dir)
    assert sorted(r.path for r in stream_jobs.streamed_archive_moves(spark, tmp_dir).collect()) == names
    assert sorted(r.path for r in stream_jobs.streamed_routes(spark, tmp_dir).collect()) == names


def test_prices_of_a_table_in_parts_are_loaded_once(spark, tmp_dir):
    put_parts(spark, tmp_dir)
    assert sorted(r.close_price for r in stream_jobs.streamed_price_load_rows(spark, tmp_dir).collect()) == ["0", "1", "2", "3"]
    assert stream_jobs.streamed_latest_prices(spark, tmp_dir).count() == 4


def test_routes_name_every_file_once_with_its_records(spark, sf001):
    files = {r.path: r.content for r in spark.read.parquet(f"{sf001}/feed_files.parquet").collect()}
    routes = stream_jobs.streamed_routes(spark, sf001).collect()
    assert Counter(r.path for r in routes) == Counter(files.keys())
    for r in routes:
        if r.job in ("eod_prices", "trade_blotter"):
            lines = files[r.path].removesuffix("\n").split("\n") if files[r.path] else []
            assert r.records == max(len(lines) - (r.job == "eod_prices"), 0)


@pytest.mark.parametrize("how", ["right", "outer"])
def test_join_keeping_right_equals_the_plain_join(spark, how):
    left = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("x", 4)], "k string, v int")
    right = spark.createDataFrame([("a", "A"), ("b", "B"), ("b", "B"), (None, "N")], "k string, w string")
    for null_safe in (True, False):
        args = (left, right, [("k", "k")], how, null_safe)
        assert Counter(map(tuple, join_keeping_right(*args).collect())) == Counter(map(tuple, configured_join(*args).collect()))


def test_steps_build_on_each_other(spark):
    data = {
        "trades": spark.createDataFrame([(1, "a"), (2, "b")], "id int, code string"),
        "names": spark.createDataFrame([("a", "Alpha", "X")], "code string, name string, area string"),
        "areas": spark.createDataFrame([("X", "North")], "area string, label string"),
    }
    steps = [
        ("named", JoinSpec("trades", "names", "left", (("code", "code"),), ("id", "name", "area"))),
        ("named", {"area": "area_code"}),
        ("full", JoinSpec("named", "areas", "left", (("area_code", "area"),), ("id", "name", "label"))),
    ]
    assert sorted(map(tuple, run_steps(data, steps, "full").collect())) == [(1, "Alpha", "North"), (2, None, None)]


def test_ordinals_shuffle_the_rows_once(spark):
    out = ordered_scan(spark.range(1000).withColumn("id", 999 - F.col("id")), [F.col("id")], (), "n")
    assert [r.n for r in out.collect() if r.n != r.id] == []
    assert "Window" not in out._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
