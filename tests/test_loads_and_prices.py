"""Price loads that fall back to text or stop files, and latest prices in any order of arrival.

All files here are made up for the tests.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fundline.operators.quality import ValidationAbort
from fundline.plans import load_jobs
from fundline.plans.feeds import LoadJob
from fundline.streaming import latest_prices
from fundline.streaming.ingest import IngestOutputs, ingest_batch

HEADER = "inst_code,price_date,close_price,currency,source,volume\n"
SCHEMA = "path string, modified timestamp, size_bytes long, content string"


def price_files(spark, *contents):
    start = dt.datetime(2026, 1, 2)
    rows = [(f"landing/pricing/prod/eod_prices_{i}.csv", start + dt.timedelta(days=i), len(c), HEADER + c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, SCHEMA)


def test_severity_3_stops_a_file(spark, tmp_dir):
    files = price_files(spark, "A,d,1,EUR,x,1\nA,d,2,EUR,x,1\n", "B,d,3,EUR,x,1\n")
    job = LoadJob(severity=3)
    with pytest.raises(ValidationAbort, match="eod_prices_0"):
        load_jobs.load_files(files, f"{tmp_dir}/batch", job)
    assert [r.inst_code for r in spark.read.parquet(f"{tmp_dir}/batch/delivered").collect()] == ["B"]
    assert [r.path[-5] for r in spark.read.parquet(f"{tmp_dir}/batch/archive").collect()] == ["1"]
    assert {r.return_status for r in spark.read.parquet(f"{tmp_dir}/batch/run_log").collect()} == {"PROCESSING", "FAILURE"}
    out = IngestOutputs(f"{tmp_dir}/stream")
    ingest_batch(files, 0, out, job)
    log = spark.read.parquet(out.run_log).where("return_status <> 'PROCESSING'").collect()
    assert {(r.process_id[-5], r.return_status) for r in log} == {("0", "FAILURE"), ("1", "SUCCESS")}
    assert [r.path[-5] for r in spark.read.parquet(out.archived).collect()] == ["1"]


def expected_prices(days):
    best = {}
    for i, rows in enumerate(days):
        for code, day, price in rows:
            if day != "2026-02-30" and price.replace(".", "", 1).isdigit():
                best[code] = max(best.get(code, ()), (day, i, price))
    return {c: (d, p) for c, (d, _, p) in best.items()}


def test_latest_prices_in_any_order_with_restarts(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(latest_prices, "COMPACT_EVERY", 3)
    rng = random.Random(5)
    days = [[(f"I{c}", rng.choice(["2026-01-05", "2026-01-06", "2026-01-07", "2026-02-30"]), rng.choice(["1.5", "2", "x", "3.25"])) for c in range(6)] for _ in range(8)]
    files = price_files(spark, *["".join(f"{c},{d},{p},EUR,s,1\n" for c, d, p in rows) for rows in days])
    for turn in range(2):
        root, order = f"{tmp_dir}/{turn}", rng.sample(range(8), 8)
        schema = files.schema
        for n, i in enumerate(order):
            files.where(F.col("path").endswith(f"_{i}.csv")).coalesce(1).write.mode("append").parquet(f"{root}/in")
            if n % 3 == turn:  # each start goes on where the one before ended
                source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1 + turn).parquet(f"{root}/in")
                latest_prices.start_latest_prices(source, root).awaitTermination()
        source = spark.readStream.schema(schema).parquet(f"{root}/in")
        latest_prices.start_latest_prices(source, root).awaitTermination()
        found = {r.inst_code: (str(r.price_date), r.close_price) for r in latest_prices.latest_prices(spark, root).collect()}
        assert found == expected_prices(days)
        store = latest_prices.price_store(root)
        store.compact(spark, latest_prices.BEST_PRICE)
        store.compact(spark, latest_prices.BEST_PRICE)
        assert {r.inst_code: (str(r.price_date), r.close_price) for r in latest_prices.latest_prices(spark, root).collect()} == found
        assert len(store._parts(spark)[0]) == 1
