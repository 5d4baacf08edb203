"""Prices and rates looked up by date, run states stored in parts, files read in splits. All rows written here are made up for the tests."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from fundline.functions.columns import exact_amount
from fundline.plans import load_jobs, report_jobs, stream_jobs, trade_jobs, valuation_jobs
from fundline.sources.line_files import numbered_lines
from fundline.sources.tables import Tables
from fundline.streaming import run_status
from fundline.streaming.latest_prices import price_candidates

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_prices_of_holdings_equal_a_search_by_hand(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    prices = defaultdict(dict)
    for r in price_candidates(t.feed_files).collect():
        day = r.best.price_date
        prices[r.inst_code][day] = max(prices[r.inst_code].get(day, ()), (r.best.modified, r.best.path.encode(), r.best.close_price))
    want = Counter()
    for r in t.positions.where("secid <> 'CASH'").select("fund", "instrument_id", "secid", "position_date", "price").collect():
        day = max((d for d in prices[r.secid] if d <= r.position_date), default=None)
        price = prices[r.secid][day][2] if day else None
        ratio = round(float(r.price) / float(price), 9) if day and r.price is not None and float(price) else None
        want[(r.fund, r.instrument_id, r.secid, r.position_date, price, day, (r.position_date - day).days if day else None, ratio)] += 1
    found = valuation_jobs.holdings_against_feed_prices(spark, f"{data_root}/{folder}")
    columns = ["fund", "instrument_id", "secid", "position_date", "feed_price", "feed_date", "age_days"]
    assert Counter((*[r[c] for c in columns], None if r.ratio is None else round(r.ratio, 9)) for r in found.collect()) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_group_assets_equal_sums_by_hand(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    t = Tables(spark, tables)
    rates = valuation_jobs.latest_rates(valuation_jobs.rate_rows(spark, tables), t.feed_files, "QDL", dt.date(2026, 6, 30))
    rates = {r.base_ccy: r.rate for r in rates.collect()}
    aum = defaultdict(list)
    for r in report_jobs.fund_aum_report(spark, tables).collect():
        aum[r.fund].append(r)
    groups = defaultdict(dict)
    for f in t.funds.collect():
        for code in f.group_codes or []:
            only = aum[f.fund][0] if len(aum[f.fund]) == 1 else None
            known = only is not None and only.aum is not None and only.base_ccy in rates
            if code is not None:
                groups[code][f.fund] = (only.aum * rates[only.base_ccy]).quantize(Decimal("0.01"), ROUND_HALF_UP) if known else None
    want = {(c, len(v), list(v.values()).count(None), sum(x for x in v.values() if x is not None) if any(x is not None for x in v.values()) else None) for c, v in groups.items()}
    assert set(map(tuple, valuation_jobs.assets_of_fund_groups(spark, tables).collect())) == want


def test_latest_rate_by_date_file_and_line(spark):
    files = spark.createDataFrame([("a", dt.datetime(2026, 1, 1)), ("b", dt.datetime(2026, 1, 2)), ("c", dt.datetime(2026, 1, 2))], "path string, modified timestamp")
    lines = [
        ("c", 3, "X", "QDL", "1.5", "2026-01-05"), ("c", 4, "X", "QDL", "2.5", "2026-01-05"), ("b", 9, "X", "QDL", "3", "2026-01-05"), ("a", 3, "X", "QDL", "9", "2026-07-01"),
        ("c", 5, "Y", "QDL", "1e3", "2026-01-05"), ("a", 4, "Y", "QDL", "4", "2026-01-01"), ("c", 6, "Y", "QDL", "5", "2026-02-30"), ("c", 7, "QDL", "QDL", "7", "2026-01-05"), ("c", 8, "Z", "X", "8", "2026-01-05"),
    ]
    text = spark.createDataFrame(lines, "path string, line_no long, from_ccy string, to_ccy string, rate string, rate_date string")
    assert {r.base_ccy: float(r.rate) for r in valuation_jobs.latest_rates(text, files, "QDL", dt.date(2026, 6, 30)).collect()} == {"X": 2.5, "Y": 4, "QDL": 1}


def test_amounts_round_once(spark):
    cases = [("1.0000", "0.005000"), ("-1.0000", "0.005000"), ("123456789012.3457", "0.004999"), ("99999999999999999999.0000", "2.000000"), (None, "1.000000")]
    df = spark.createDataFrame([(q and Decimal(q), Decimal(p)) for q, p in cases], "q decimal(28,4), p decimal(18,6)")
    want = [q and (Decimal(q) * Decimal(p)).quantize(Decimal("0.01"), ROUND_HALF_UP) for q, p in cases]
    assert [r[0] for r in df.select(exact_amount(F.col("q"), F.col("p"))).collect()] == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_run_states_equal_those_of_the_whole_log(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert rows(stream_jobs.compacted_run_states(spark, tables)) == rows(trade_jobs.run_current_states(spark, tables))


def test_compaction_may_happen_at_any_time(spark, tmp_dir):
    start = dt.datetime(2026, 1, 1)
    events = [(i % 5, "p", "l", "t", "SUCCESS" if i % 3 else "PROCESSING", None if i % 2 else str(i), start + dt.timedelta(hours=9 * (i % 11))) for i in range(40)]
    log = spark.createDataFrame(events, "run_id long, process_id string, logger string, trigger_type string, return_status string, return_message string, update_timestamp timestamp_ntz")
    early = F.col("update_timestamp") < "2026-01-03"
    run_status.store_days(log.where(early), tmp_dir)
    run_status.compact_run_states(spark, tmp_dir)
    run_status.store_days(log.where(early), tmp_dir)  # stored before, so nothing counts twice
    run_status.store_days(log.where(~early), tmp_dir)
    want = rows(run_status.audit.run_states(log))
    assert rows(run_status.current_run_states(spark, tmp_dir)) == want
    log.sparkSession.range(3).write.parquet(f"{tmp_dir}/runs/merged/999999999")  # a compaction that broke off leaves no marker
    os.remove(f"{tmp_dir}/runs/merged/999999999/_SUCCESS")
    assert rows(run_status.current_run_states(spark, tmp_dir)) == want
    for _ in range(2):
        run_status.compact_run_states(spark, tmp_dir)
        assert rows(run_status.current_run_states(spark, tmp_dir)) == want
        assert len(run_status.run_store(tmp_dir)._parts(spark)[0]) == 1


def test_lines_keep_their_numbers_however_a_file_is_split(spark, tmp_dir):
    texts = [f"{i}|" + "é" * (i * 7 % 50) if i % 9 else "" for i in range(3000)]
    with open(f"{tmp_dir}/big.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(texts) + "\n")
    try:
        for size in ("700", "10000", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            lines = numbered_lines(spark, f"{tmp_dir}/big.txt")
            assert [r.line for r in lines.orderBy("line_no").collect()] == texts
            assert lines.agg(F.min("line_no"), F.max("line_no")).first()[:] == (0, 2999)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_ledger_export_keeps_null_and_empty_text(spark, tmp_dir):
    with open(f"{tmp_dir}/ledger.txt", "w", encoding="utf-8") as fh:
        fh.write("# made up\n# for the test\n" + "|".join(load_jobs.LEDGER_TYPES) + "\n")
        fh.write('7|7| F |1||""|"a|b"|"say ""x"""|2026-01-02||-1.50|0.000001|EUR\n')
    (row,) = load_jobs.load_ledger_export(spark, f"{tmp_dir}/ledger.txt").collect()
    assert tuple(row) == (3, 7, 7, " F ", 1, None, "", "a|b", 'say "x"', dt.date(2026, 1, 2), None, Decimal("-1.50"), Decimal("0.000001"), "EUR")
