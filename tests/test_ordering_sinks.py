"""Ordered scans, sinks and streams: brute-force checks and exact round trips."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fundline.operators.ordering import ordered_scan
from fundline.plans import delivery_jobs, stream_jobs, trade_jobs
from fundline.sinks.fanout import FanoutFailed, Sink, fan_out, keyed_update
from fundline.sinks.messages import DeliveryFailed, deliver_envelopes


def test_running_pnl_example(spark):
    trades = spark.createDataFrame(
        [(1, 10, "5.00", None), (2, 0, "7.00", None), (3, -4, "6.00", "adj")],
        "trade_seq bigint, qty bigint, price string, memo string",
    ).withColumn("price", F.col("price").cast("decimal(18,2)"))
    rows = trade_jobs.running_pnl(trades).orderBy("trade_seq").collect()
    assert [None if r["daily_pnl"] is None else float(r["daily_pnl"]) for r in rows] == [50.0, None, -24.0]
    assert [None if r["running_pnl"] is None else float(r["running_pnl"]) for r in rows] == [50.0, None, 26.0]


@pytest.mark.parametrize("blocks", [1, 3, 16])
def test_running_sum_matches_pandas_for_any_block_count(spark, sf001, blocks):
    tx = spark.read.parquet(f"{sf001}/fund_transactions.parquet").select("id", "fund", "gross_amount")
    got = ordered_scan(tx, [F.col("id").asc()], ["fund"], "ord", "gross_amount", "run", blocks=blocks).toPandas()
    pdf = tx.toPandas().sort_values("id")
    pdf["g"] = pdf["gross_amount"].astype(float)
    pdf["want"] = pdf.groupby("fund")["g"].cumsum()
    pdf.loc[pdf["g"].isna(), "want"] = None
    pdf["want_ord"] = pdf.groupby("fund").cumcount()
    m = got.merge(pdf, on="id")
    assert (m["ord"] == m["want_ord"]).all()
    a = m["run"].astype(float)
    assert ((a - m["want"]).abs().fillna(0) < 1e-6).all()
    assert (a.isna() == m["want"].isna()).all()


def test_csv_sink_round_trip_keeps_values(spark, sf001):
    got = {r["id"]: tuple(r)[1:] for r in delivery_jobs.instruments_csv_round_trip(spark, sf001).collect()}
    inst = spark.read.parquet(f"{sf001}/instruments.parquet").collect()
    assert len(got) == len(inst)
    for r in inst:
        assert got[str(r["instrument_id"])] == tuple(r)[1:]


def test_indexed_csv_files_in_name_order_give_index_order(spark, sf001):
    out = delivery_jobs.trades_csv_indexed(spark, sf001)
    rows = out.collect()
    idx = sorted(int(r["index"]) for r in rows)
    assert idx == list(range(len(rows)))
    seq = {int(r["index"]): int(r["trade_seq"]) for r in rows}
    assert all(seq[i] < seq[i + 1] for i in range(len(rows) - 1))


def test_fanout_stops_after_first_failure(spark, tmp_dir):
    df = spark.range(5)

    def boom(_):
        raise OSError("target down")

    sinks = [Sink("a", lambda d: d.write.parquet(os.path.join(tmp_dir, "a"))), Sink("b", boom), Sink("c", lambda d: None)]
    with pytest.raises(FanoutFailed) as err:
        fan_out(spark, df, sinks)
    assert [tuple(r) for r in err.value.report.orderBy("sink_order").collect()] == [
        (0, "a", 5, "SUCCESS"),
        (1, "b", 0, "FAILURE"),
        (2, "c", 0, "SKIPPED"),
    ]


def test_keyed_update_sets_null_and_inserts_nothing(spark):
    target = spark.createDataFrame([(1, "old")], "k int, v string")
    changes = spark.createDataFrame([(1, 1, "a"), (2, 1, None), (3, 9, "z")], "seq int, k int, v string")
    out = keyed_update(target, changes, "k", {"v": "v"}, "seq").collect()
    assert [tuple(r) for r in out] == [(1, None)]


def reject_all(batch_id, envelope):
    return "REJECTED"


def test_message_delivery_fails_on_non_success(spark, tmp_dir):
    env = spark.createDataFrame([(0, 2, "<envelope/>")], "batch_id long, messages long, envelope string")
    with pytest.raises(DeliveryFailed):
        deliver_envelopes(env, reject_all, os.path.join(tmp_dir, "replies"))
    assert spark.read.parquet(os.path.join(tmp_dir, "replies")).count() == 1


def test_positions_delivery_files_have_header_rows_and_trailer(spark, sf001, tmp_dir):
    out = delivery_jobs.deliver_positions_reports(spark, sf001, tmp_dir)
    files = {r["name"]: r for r in out.collect()}
    folder = os.path.join(tmp_dir, "version=2026-06-30_06-00-00")
    for name, r in files.items():
        lines = open(os.path.join(folder, name)).read().splitlines()
        assert lines[0].startswith("position_date,fund")
        assert lines[-1] == f"TRAILER,{r['rows']}"
        assert len(lines) == r["rows"] + 2
        assert name.endswith("_20260629.csv")


def test_stream_ingest_survives_restart(spark, data_root, tmp_dir):
    """Files arriving in two waves, with a restart between them, load each clean row once."""
    from fundline.plans.feed_jobs import price_load_clean_rows
    from fundline.streaming import ingest

    src = spark.read.parquet(f"{data_root}/sf0.01/feed_files.parquet")
    landing = os.path.join(tmp_dir, "landing")
    paths = sorted(r[0] for r in src.select("path").collect())
    half = set(paths[: len(paths) // 2])
    src.filter(F.col("path").isin(list(half))).write.mode("append").parquet(landing)
    out = ingest.IngestOutputs(os.path.join(tmp_dir, "out"))

    def stream():
        return ingest.table_file_stream(spark, landing, schema=src.schema, glob="*.parquet")

    ingest.start_feed_ingest(stream(), out).awaitTermination()
    src.filter(~F.col("path").isin(list(half))).write.mode("append").parquet(landing)
    ingest.start_feed_ingest(stream(), out).awaitTermination()
    ingest.start_feed_ingest(stream(), out).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out.clean).drop("batch").collect())
    want = sorted(tuple(r) for r in price_load_clean_rows(spark, f"{data_root}/sf0.01").collect())
    assert got == want


def test_stream_run_status_equals_batch(spark, sf001):
    from fundline.plans.trade_jobs import run_current_states

    got = sorted(tuple(r) for r in stream_jobs.streamed_run_states(spark, sf001).collect())
    want = sorted(tuple(r) for r in run_current_states(spark, sf001).collect())
    assert got == want
