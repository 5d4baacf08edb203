"""Extract and delivery jobs over a folder of tables: each takes ``(spark, tables_dir)``.

Jobs that write place their output in a fresh run folder under the session's shared
checkpoint folder and return what they wrote (read back) or a per-target summary.
"""

from __future__ import annotations

import datetime as dt
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundline.functions.columns import plain_text, xml_escape
from fundline.operators.joins import configured_join
from fundline.operators.ordering import ordered_scan
from fundline.operators.render import group_reports
from fundline.operators.shape import ConstantColumn, add_constant_columns, column_value_counts, drop_all_null_columns, rename_positional
from fundline.plans import portfolio as pf
from fundline.plans.feed_jobs import price_load_clean_rows, price_envelopes
from fundline.plans.snapshot import latest_snapshot
from fundline.session import work_dir
from fundline.sinks import files as fsink
from fundline.sinks import fs
from fundline.sinks.fanout import Sink, fan_out, keyed_update
from fundline.sinks.messages import always_success, deliver_envelopes
from fundline.sinks.runlog import logged_run
from fundline.sources.tables import Tables

RUN_TS = dt.datetime(2026, 6, 30, 6, 0, 0)
EXTRACT_SOURCE = "SECMASTER"
EXTRACT_COLUMNS = ("instrument_id", "issuer", "issue", "currency", "country_code", "iso3", "isin", "sedol")
EXTRACT_NAMES = "instrument_id, issuer_name, issue_name, ccy, country, country_iso3, isin, sedol"


def security_master_extract(instruments: DataFrame, countries: DataFrame, source_name: str = EXTRACT_SOURCE) -> DataFrame:
    """Instruments left-joined to countries (null keys match), renamed, source first."""
    joined = configured_join(instruments, countries.select("country_code", "iso3"), [("country_code", "country_code")], "left")
    renamed = rename_positional(joined.select(*EXTRACT_COLUMNS), EXTRACT_NAMES)
    return add_constant_columns(renamed, [ConstantColumn("source", source_name, "String", 0)])


def extract_security_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract job's rows: security master with country ISO code and source."""
    t = Tables(spark, tables_dir)
    return security_master_extract(t.instruments, t.countries)


def run_extract_job(spark: SparkSession, tables_dir: str, out_root: str, run_ts: dt.datetime = RUN_TS) -> str:
    """Stage the extract as one delimited file ``instruments_extract_<UTC stamp>.csv``."""
    with logged_run(spark, f"{out_root}/run_log", "instruments_extract", "extract"):
        rows = extract_security_master(spark, tables_dir)
        name = fsink.staged_name(spark, "instruments_extract.csv", run_ts)
        target = f"{out_root}/staged/{name}"
        fsink.write_single_csv(fsink.as_text(rows), target, order=[F.col("instrument_id").cast("long")])
    return target


def staged_security_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the extract job and read its staged file back."""
    target = run_extract_job(spark, tables_dir, work_dir(spark, "extract"))
    schema = extract_security_master(spark, tables_dir).schema
    text = fsink.read_csv_text(spark, target, schema.names)
    return text.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


FOOTER = {"source": "TRAILER", "issuer_name": "END"}


def extract_with_footer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract rows as text with their ordinal, then one trailer row."""
    rows = extract_security_master(spark, tables_dir)
    ordered = ordered_scan(rows, [F.col("instrument_id").asc()], (), "ordinal")
    return fsink.with_footer(ordered, FOOTER)


def extract_file_with_footer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the extract with its trailer as the last line of one file, and read the file back."""
    rows = extract_with_footer(spark, tables_dir)
    target = f"{work_dir(spark, 'footer')}/instruments_extract.csv"
    fsink.write_single_csv(rows, target, order=[F.col("ordinal")])
    return fsink.read_csv_text(spark, target, rows.columns).withColumn("ordinal", F.col("ordinal").cast("long"))


INSTRUMENT_NAMES = ("id", "issuer", "issue", "ccy", "country", "sedol", "isin", "ric")


def instruments_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instruments written as delimited text with declared names, read back as text."""
    inst = fsink.as_text(Tables(spark, tables_dir).instruments)
    path = f"{work_dir(spark, 'csv_sink')}/instruments"
    opts = fsink.CsvOptions(names=INSTRUMENT_NAMES)
    fsink.write_csv(inst, path, opts)
    return fsink.read_csv_text(spark, path, INSTRUMENT_NAMES, opts)


TRADE_TEXT_COLUMNS = ("index", "trade_seq", "qty", "price", "memo")


def trades_csv_indexed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade lines written with their 0-based index first, read back as text."""
    tr = Tables(spark, tables_dir).trades
    indexed = ordered_scan(tr, [F.col("trade_seq").asc()], (), "index")
    out = indexed.select("index", "trade_seq", "qty", "price", "memo").orderBy("index")
    path = f"{work_dir(spark, 'csv_sink_indexed')}/trades"
    fsink.write_csv(fsink.as_text(out), path)
    return fsink.read_csv_text(spark, path, TRADE_TEXT_COLUMNS)


def positions_parquet_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions staged as Parquet and read back."""
    path = f"{work_dir(spark, 'parquet_sink')}/positions"
    fsink.write_parquet(Tables(spark, tables_dir).positions, path)
    return spark.read.parquet(path)


def dated_snapshot_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest snapshot written as positions_<day before run>_prod.csv; rows written per name."""
    rows = fsink.as_text(latest_snapshot(Tables(spark, tables_dir).positions))
    root = work_dir(spark, "dated_output")
    name, _ = fsink.write_dated(rows, root, "positions_[datetime]_[env].csv", RUN_TS, "yyyyMMdd", -1, "prod")
    written = fsink.read_csv_text(spark, f"{root}/{name}", rows.columns)
    return written.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("name"), "rows")


PUBLISH_TIMES = (dt.datetime(2026, 6, 29, 6, 0, 0), dt.datetime(2026, 6, 30, 6, 0, 0))


def published_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract published twice; both versions kept, stamped with their run time."""
    rows = extract_security_master(spark, tables_dir)
    root = work_dir(spark, "versioned")
    for ts in PUBLISH_TIMES:
        fsink.publish_version(rows, root, ts)
    out = fsink.read_all_versions(spark, root, rows.schema)
    return out.select("version", *rows.columns)


def clean_price_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean price rows delivered to a table, a delimited file with trailer and Parquet."""
    root = work_dir(spark, "fanout")
    clean = price_load_clean_rows(spark, tables_dir)

    def to_table(df: DataFrame) -> None:
        df.write.mode("append").parquet(f"{root}/table/prices")

    def to_csv(df: DataFrame) -> None:
        ordered = ordered_scan(df, [F.col("path").asc(), F.col("line_no").asc()], (), "ordinal")
        with_trailer = fsink.with_footer(ordered, {"feed_name": "TRAILER"})
        fsink.write_single_csv(with_trailer.orderBy("ordinal").drop("ordinal"), f"{root}/csv/prices.csv")

    def to_parquet(df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{root}/parquet/prices")

    return fan_out(spark, clean, [Sink("table", to_table), Sink("csv", to_csv), Sink("parquet", to_parquet)])


def trades_column_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null count per trades column; the trimmed table is written without empty columns."""
    tr = Tables(spark, tables_dir).trades
    counts = column_value_counts(tr)
    fsink.write_parquet(drop_all_null_columns(tr, counts), f"{work_dir(spark, 'trimmed')}/trades")
    return counts


def instruments_after_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instruments after applying issuer and currency changes from transactions."""
    t = Tables(spark, tables_dir)
    changes = t.fund_transactions.select("id", "instrument_id", "issuer", "price_ccy")
    return keyed_update(t.instruments, changes, "instrument_id", {"issuer": "issuer", "currency": "price_ccy"}, "id")


REPORT_HEADER = "<table><tr><th>Stock</th><th>Value</th><th>Weight</th></tr>"
REPORT_FOOTER = "</table>"


def fund_report_bodies(spark: SparkSession, tables_dir: str, max_rows: int = 50) -> DataFrame:
    """One HTML table body per fund from its positions report, first 50 rows."""
    t = Tables(spark, tables_dir)
    rows = pf.portfolio_positions(
        t.positions, t.instruments, t.countries, t.instrument_classes, t.instrument_synonyms, t.cash_components,
        ordered=False,
    )
    line = F.concat(
        F.lit("<tr><td>"), xml_escape("stock_name"),
        F.lit("</td><td>"), xml_escape(plain_text("market_value")),
        F.lit("</td><td>"), xml_escape(plain_text("weight")),
        F.lit("</td></tr>"),
    )
    order = pf.report_order()[1:]
    return group_reports(rows, "fund", order, REPORT_HEADER, line, REPORT_FOOTER, max_rows)


def price_message_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies to the price envelopes, each sent once through a sender that accepts everything."""
    return deliver_envelopes(price_envelopes(spark, tables_dir), always_success, f"{work_dir(spark, 'messages')}/replies")


def file_name(escaped: str) -> str:
    """The name that Spark has escaped for a partition folder; only ``/`` and ``:``, which no file name can hold, stay escaped."""
    return re.sub("%(?!2F|3A)[0-9A-F]{2}", lambda m: unquote(m[0]), escaped)


def deliver_positions_reports(
    spark: SparkSession,
    tables_dir: str,
    out_root: str,
    run_ts: dt.datetime = RUN_TS,
    offset_days: int = -1,
) -> DataFrame:
    """One delimited file per fund (header, rows in report order, trailer), versioned.

    Each fund's lines are rendered as CSV text in the JVM (``to_csv``), the header and
    trailer are added as their own sections, and the lines are written partitioned by
    file name with one writer per fund file. The files of a run land in a version
    folder named by the run time; earlier runs stay.
    """
    t = Tables(spark, tables_dir)
    report = pf.portfolio_positions(
        t.positions, t.instruments, t.countries, t.instrument_classes, t.instrument_synonyms, t.cash_components,
        ordered=False,
    )
    day = fsink.format_stamp(spark, fsink.shifted(run_ts, offset_days), "yyyyMMdd")
    cols = report.columns
    ranked = fsink.as_text(ordered_scan(report, pf.report_order()[1:], ["fund"], "_ord"), keep=("_ord",))
    name = F.concat(F.lit("positions_"), F.col("fund"), F.lit(f"_{day}.csv"))
    data = ranked.select(
        name.alias("name"), "fund", F.lit(1).alias("_sec"), F.col("_ord"),
        F.to_csv(F.struct(*cols), {"quote": '"', "escape": '"', "nullValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}).alias("line"),
    )
    counts = data.groupBy("name", "fund").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    header = counts.select("name", "fund", F.lit(0).alias("_sec"), F.lit(0).cast("long").alias("_ord"), F.lit(",".join(cols)).alias("line"))
    trailer_text = F.concat(F.lit("TRAILER,"), F.col("rows").cast("string"))
    trailer = counts.select("name", "fund", F.lit(2).alias("_sec"), F.lit(0).cast("long").alias("_ord"), trailer_text.alias("line"))
    lines = data.unionByName(header).unionByName(trailer)
    version = fsink.version_stamp(spark, run_ts)
    folder = f"{out_root.rstrip('/')}/version={version}"
    with logged_run(spark, f"{out_root.rstrip('/')}/run_log", "positions_report", "report"):
        (
            lines.repartition("name")
            .sortWithinPartitions("name", "_sec", "_ord")
            .select("name", "line")
            .write.partitionBy("name")
            .text(folder + "/_parts")
        )
        for part_dir in fs.list_names(spark, folder + "/_parts"):
            if not part_dir.startswith("name="):
                continue
            parts = fs.part_files(spark, f"{folder}/_parts/{part_dir}")
            if len(parts) != 1:
                raise RuntimeError(f"{part_dir}: expected one file, found {len(parts)}")
            fs.rename(spark, parts[0], f"{folder}/{file_name(part_dir.removeprefix('name='))}")
        fs.delete_own(spark, folder + "/_parts")
        fs.write_text(spark, f"{out_root.rstrip('/')}/{fsink.CURRENT_POINTER}", version)
    return counts.select("name", "fund", "rows", trailer_text.alias("trailer"))


def positions_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fund file of the daily positions delivery: name, rows and trailer line."""
    out = deliver_positions_reports(spark, tables_dir, work_dir(spark, "positions_delivery"))
    return out
