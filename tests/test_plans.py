"""Plan shape: no cartesian products, no row-at-a-time Python, snapshot rows never shuffled."""

import pytest
from pyspark.sql import functions as F

from fundline.plans import feed_jobs, report_jobs, trade_jobs


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PLANNED = [
    report_jobs.portfolio_positions_report,
    report_jobs.fund_aum_report,
    report_jobs.dividend_history_report,
    report_jobs.holding_weights,
    report_jobs.running_fund_amounts,
    feed_jobs.price_load_clean_rows,
    feed_jobs.price_violation_report,
    feed_jobs.price_rows_inferred,
    trade_jobs.instruments_countries_outer,
    trade_jobs.run_current_states,
]


@pytest.mark.parametrize("fn", PLANNED, ids=lambda f: f.__name__)
def test_no_cartesian_and_no_python_udf(spark, sf001, fn):
    plan = physical_plan(fn(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_snapshot_join_is_broadcast(spark, sf001):
    plan = physical_plan(report_jobs.latest_snapshot_rows(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_price_scan_reads_only_needed_columns(spark, sf001):
    df = feed_jobs.price_no_data(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "size_bytes" not in plan.split("ReadSchema")[-1].split("\n")[0]


@pytest.mark.parametrize("fn", [report_jobs.portfolio_positions_report, feed_jobs.price_load_clean_rows, report_jobs.running_fund_amounts], ids=lambda f: f.__name__)
def test_same_result_for_any_partition_count(spark, sf001, fn):
    results = []
    for n in ("1", "16"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append(sorted(tuple(map(str, r)) for r in fn(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_weights_sum_to_about_100(spark, sf001):
    df = report_jobs.portfolio_positions_report(spark, sf001)
    sums = df.groupBy("fund").agg(F.sum("weight").alias("w"), F.count("weight").alias("n")).collect()
    assert sums
    for r in sums:
        if r["w"] is not None:
            assert abs(float(r["w"]) - 100) <= 0.0005 * r["n"] + 1e-9
