"""Feed jobs over a folder of tables: each takes ``(spark, tables_dir)``.

Inbound files live in the ``feed_files`` table, one row per file. Price files
(``eod_prices``) are comma-delimited with a header; rate files (``fx_rates``) are
pipe-delimited with two comment lines before the header; trade blotters are
space-delimited without a header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundline.functions.columns import app_from_path, archive_name, job_from_path
from fundline.operators import manifest as mf
from fundline.operators import quality
from fundline.operators.ordering import ordered_scan
from fundline.operators.render import compile_template, pack_envelopes
from fundline.operators.shape import (
    ConstantColumn,
    add_constant_columns,
    drop_all_null_rows,
    nan_to_null,
    rename_positional,
    select_mapped,
)
from fundline.plans.feeds import PRICE_COLUMNS, LoadJob, quality_summary, run_load
from fundline.sources.delimited import (
    DECIMAL_TEXT,
    DEFAULT_NULL_TOKENS,
    ColumnSpec,
    DelimitedFormat,
    apply_declared_types_per_file,
    apply_declared_types_strict,
    data_line_count,
    files_named,
    integer_overflow,
    read_delimited,
    read_inferred,
)
from fundline.sources.sql import render_env_placeholders
from fundline.sources.tables import Tables

PRICE_PREFIX = "eod_prices_"
RATE_PREFIX = "fx_rates_"
BLOTTER_PREFIX = "trade_blotter_"
DESK_PREFIX = "desk_codes_"

PRICE_TEXT = DelimitedFormat(sep=",", header_line=0)
PRICE_WITH_TOKENS = DelimitedFormat(sep=",", header_line=0, null_tokens=DEFAULT_NULL_TOKENS)
# Null tokens of the load job's typed price read.
TYPED_PRICE_TOKENS = ("", "NA", "NULL", "n/a", "NaN")
PRICE_TYPED = DelimitedFormat(sep=",", header_line=0, null_tokens=TYPED_PRICE_TOKENS)
PRICE_DECLARED = (
    ColumnSpec("code", "String"),
    ColumnSpec("px_date", "datetime"),
    ColumnSpec("px", "largefloat"),
    ColumnSpec("ccy", "String"),
    ColumnSpec("src", "category"),
    ColumnSpec("vol", "largeinteger"),
)
RATE_FORMAT = DelimitedFormat(sep="|", header_line=2)
RATE_DECLARED = {"from_ccy": "String", "to_ccy": "category", "rate": "float", "rate_date": "datetime"}
BLOTTER_FORMAT = DelimitedFormat(sep=" ", header_line=None, null_tokens=DEFAULT_NULL_TOKENS)
PRICE_MESSAGE = '<price code="${0}"\n date="${1}">${2} ${3}</price>'


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).feed_files


def price_text_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-file rows with every column as text; only empty fields are null."""
    return read_delimited(files_named(_files(spark, tables_dir), PRICE_PREFIX), PRICE_TEXT, PRICE_COLUMNS)


def _price_flagged(spark: SparkSession, tables_dir: str, rules) -> DataFrame:
    rows = price_text_rows(spark, tables_dir).withColumn("original_index", F.col("line_no") - 1)
    return quality.flag_violations(rows, rules, ("path",), "original_index")


def price_rows_null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-file rows where the default NA tokens (and quoted empties) are null."""
    return read_delimited(files_named(_files(spark, tables_dir), PRICE_PREFIX), PRICE_WITH_TOKENS, PRICE_COLUMNS)


def price_typed_read(spark: SparkSession, tables_dir: str):
    text = read_delimited(files_named(_files(spark, tables_dir), PRICE_PREFIX), PRICE_TYPED, PRICE_COLUMNS)
    return apply_declared_types_per_file(text, PRICE_DECLARED, list(PRICE_COLUMNS))


def price_overflow_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per price file: whether a volume beyond 64 bits forces the all-text reading."""
    files = files_named(_files(spark, tables_dir), PRICE_PREFIX)
    text = read_delimited(files, PRICE_TYPED, PRICE_COLUMNS)
    over = text.groupBy("path").agg(F.max(integer_overflow(F.col("volume")).cast("int")).alias("_o"))
    counts = files.select("path", data_line_count(PRICE_TYPED).alias("rows"))
    return counts.join(over, "path", "left").select(
        "path", (F.coalesce(F.col("_o"), F.lit(0)) == 1).alias("fallback"), "rows"
    )


def price_rows_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price rows whose column types are inferred over all files."""
    return read_inferred(files_named(_files(spark, tables_dir), PRICE_PREFIX), PRICE_WITH_TOKENS, PRICE_COLUMNS)


def blotter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headerless trade-blotter rows, columns named by position, types inferred."""
    return read_inferred(files_named(_files(spark, tables_dir), BLOTTER_PREFIX), BLOTTER_FORMAT)


def rate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate-file rows whose header sits on line 2, all values text."""
    return read_delimited(files_named(_files(spark, tables_dir), RATE_PREFIX), RATE_FORMAT, tuple(RATE_DECLARED))


def rate_rows_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate rows with declared types; any value that does not fit fails the job."""
    return apply_declared_types_strict(rate_rows(spark, tables_dir), RATE_DECLARED)


def price_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every occurrence of an instrument code after its first within a file."""
    flagged = _price_flagged(spark, tables_dir, [quality.PrimaryKey(("inst_code",))])
    details = quality.violation_details(flagged)
    return details.filter(F.col("rule") == quality.RULE_DUPLICATE).select("path", "line_no", "inst_code")


def price_null_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls of inst_code and close_price, one row per (row, column)."""
    flagged = _price_flagged(spark, tables_dir, [quality.NotNull(("inst_code", "close_price"))])
    return quality.violation_details(flagged).select("path", "line_no", "column_name")


def price_key_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate and null checks of inst_code and price_date, each column on its own."""
    flagged = _price_flagged(spark, tables_dir, [quality.PrimaryKey(("inst_code", "price_date"))])
    return quality.violation_details(flagged).select("path", "line_no", "column_name", "rule")


def price_no_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per price file: its data rows and whether it holds none."""
    files = files_named(_files(spark, tables_dir), PRICE_PREFIX)
    return quality.no_data_verdict(files.select("path", data_line_count(PRICE_TEXT).alias("rows")))


PK_INST = [quality.PrimaryKey(("inst_code",))]


def price_violation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report row per failing (row, rule, column), with index and reason."""
    return quality.violation_report(_price_flagged(spark, tables_dir, PK_INST))


def price_rows_report_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity 1: every row passes (the report is written by the load job)."""
    return quality.apply_severity(_price_flagged(spark, tables_dir, PK_INST), 1).drop("original_index")


def price_rows_quarantined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity 2: rows with no failure."""
    return quality.apply_severity(_price_flagged(spark, tables_dir, PK_INST), 2).drop("original_index")


def price_violating_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct offending rows per file, without reasons."""
    return quality.violating_rows_distinct(_price_flagged(spark, tables_dir, PK_INST), list(PRICE_COLUMNS))


def price_load_clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price load job's delivered rows: clean rows with the feed name first."""
    return run_load(_files(spark, tables_dir), LoadJob()).delivered


def price_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts of every price file."""
    return quality_summary(_files(spark, tables_dir), LoadJob())


def stacked_rule_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate report stacked with the null report by column name."""
    dups = price_duplicates(spark, tables_dir)
    nulls = price_null_checks(spark, tables_dir)
    return dups.unionByName(nulls, allowMissingColumns=True).select("path", "line_no", "inst_code", "column_name")


def price_rows_with_constants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price rows with a feed-name constant first and a load-batch constant at index 3."""
    specs = [
        ConstantColumn("feed_name", "eod_prices", "String", 0),
        ConstantColumn("load_batch", 20260630, "largeinteger", 3),
    ]
    return add_constant_columns(price_text_rows(spark, tables_dir), specs)


def price_rows_renamed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price rows with all names replaced from a comma-separated list."""
    return rename_positional(price_text_rows(spark, tables_dir), " file, line ,code,px_date, px ,ccy,src , vol")


PRICE_MAPPING = (
    ("path", "file"),
    ("line_no", "line"),
    ("inst_code", "security_code"),
    ("price_date", "as_of_date"),
    ("close_price", "px"),
)


def price_rows_mapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price columns picked by source name and emitted under declared names."""
    return select_mapped(price_text_rows(spark, tables_dir), PRICE_MAPPING)


def close_prices_without_nan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close price as a double where NaN has become null."""
    rows = price_text_rows(spark, tables_dir)
    px = F.col("close_price")
    as_double = (
        F.when(px == "NaN", F.lit(float("nan")))
        .when(px.rlike(DECIMAL_TEXT), px.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )
    return nan_to_null(rows.select("path", "line_no", as_double.alias("close_px")))


def price_rows_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null-token price rows without the rows that are null in all six values."""
    return drop_all_null_rows(price_rows_null_tokens(spark, tables_dir), list(PRICE_COLUMNS))


def price_row_ordinals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 0-based position of each price row over all files (path, then line)."""
    rows = price_text_rows(spark, tables_dir).select("path", "line_no")
    return ordered_scan(rows, [F.col("path").asc(), F.col("line_no").asc()], (), "ordinal")


def feed_names_from_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application and job name of every file path."""
    return _files(spark, tables_dir).select(
        "path", app_from_path("path").alias("app"), job_from_path("path").alias("job")
    )


def archive_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive name of every file: stem, modification stamp, extension."""
    return _files(spark, tables_dir).select("path", archive_name("path", "modified").alias("archive_name"))


def pricing_files_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pricing files whose path fits the dated, per-environment price-file pattern."""
    listing = mf.manifest(_files(spark, tables_dir))
    return mf.match_files(listing, "landing/pricing/", "landing/pricing/[env]/eod_prices_[datetime].csv")


def newest_file_per_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest file of each feed job."""
    return mf.latest_per_job(mf.manifest(_files(spark, tables_dir)))


def files_beyond_retention(spark: SparkSession, tables_dir: str, keep: int = 180) -> DataFrame:
    """Files beyond the newest 180 of each feed job, with their rank."""
    return mf.beyond_newest(mf.manifest(_files(spark, tables_dir)), keep)


ENV_QUERY = (
    "select path, modified, size_bytes from {feed_files} "
    "where path like 'landing/%/[ENV]/%' or path like 'landing/%/{ENV}/%'"
)


def files_of_environment(spark: SparkSession, tables_dir: str, env: str = "prod") -> DataFrame:
    """Query text with [ENV] and {ENV} replaced, run over the feed files."""
    text = render_env_placeholders(ENV_QUERY, env)
    return spark.sql(text, feed_files=_files(spark, tables_dir))


def price_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rendered price message per clean row of the price load job."""
    clean = price_load_clean_rows(spark, tables_dir)
    return clean.select("path", "line_no", compile_template(PRICE_MESSAGE, list(PRICE_COLUMNS)).alias("message"))


def price_envelopes(spark: SparkSession, tables_dir: str, size: int = 500) -> DataFrame:
    """Price messages packed in order into envelopes of at most 500."""
    msgs = price_messages(spark, tables_dir)
    return pack_envelopes(msgs, [F.col("path").asc(), F.col("line_no").asc()], size, "EODPX")


HOLDINGS_PREFIX = "holdings_api_"
HOLDING_RECORD = "fund string, instrument struct<code: string, isin: string>, qty bigint, value struct<amount: decimal(18,2), ccy: string>"


def holdings_api_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per holding of the custody API bodies, nested objects as dotted columns."""
    from fundline.sources.json_records import flatten_records

    files = files_named(_files(spark, tables_dir), HOLDINGS_PREFIX)
    return flatten_records(files, "content", HOLDING_RECORD, "data", keep=("path",))
