"""Jobs that write: staged extract file, run status events, load report and archive records."""

import os

from pyspark.sql import functions as F

from fundline.operators import audit, quality
from fundline.plans import delivery_jobs
from fundline.plans.feed_jobs import price_load_clean_rows
from fundline.streaming import ingest


def test_extract_job_stages_one_file_and_logs_its_run(spark, sf001, tmp_dir):
    target = delivery_jobs.run_extract_job(spark, sf001, tmp_dir)
    assert os.path.basename(target) == "instruments_extract_20260630060000.csv"
    lines = open(target, encoding="utf-8").read().splitlines()
    assert lines[0] == "source,instrument_id,issuer_name,issue_name,ccy,country,country_iso3,isin,sedol"
    assert sum(1 for line in lines if line.startswith("source,")) == 1
    n = delivery_jobs.extract_security_master(spark, sf001).count()
    assert len(spark.read.options(header="true", multiLine="true", escape='"').csv(target).collect()) == n
    states = audit.run_states(spark.read.parquet(os.path.join(tmp_dir, "run_log"))).collect()
    assert [(r["process_id"], r["status"], r["events"]) for r in states] == [("instruments_extract", "SUCCESS", 2)]


def test_load_batch_writes_report_clean_rows_and_archive(spark, sf001, tmp_dir):
    files = spark.read.parquet(f"{sf001}/feed_files.parquet")
    out = ingest.IngestOutputs(tmp_dir)
    ingest.ingest_batch(files, 7, out)
    clean = spark.read.parquet(out.clean).drop("batch").collect()
    assert sorted(map(tuple, clean)) == sorted(map(tuple, price_load_clean_rows(spark, sf001).collect()))
    report = spark.read.parquet(out.report)
    reasons = {r[0] for r in report.select("reason").distinct().collect()}
    assert reasons <= {quality.REASON_DUPLICATE, quality.REASON_NULL}
    assert "original_index" in report.columns
    archived = spark.read.parquet(out.archived).collect()
    assert all(r["archive_path"].startswith("archive/") for r in archived)
    assert spark.read.parquet(out.run_log).filter(F.col("return_status") == "SUCCESS").count() == len(archived)
    # Replaying the same batch id replaces its output instead of adding to it.
    ingest.ingest_batch(files, 7, out)
    assert spark.read.parquet(out.clean).count() == len(clean)
