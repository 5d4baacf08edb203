"""Delimited feed files held one file per row (``path``, ``modified``, ``content``).

A file's lines are the pieces of its content split on ``\\n`` (the empty piece after a
final newline is dropped), numbered from 0. Fields are split on the delimiter outside
double quotes; a quoted field loses its quotes and ``""`` inside it is one quote;
nothing is trimmed. An empty unquoted field is null, a quoted empty field is the empty
string. A line with fewer fields gets nulls; extra fields are dropped.

Parsing is a narrow projection: every line of a file comes from the file's own row,
so splitting and field parsing need no shuffle. Field parsing is Spark's CSV parser
(``from_csv``), evaluated in the JVM.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundline.functions.columns import file_name, job_from_path
from fundline.operators.sizing import broadcast_if_small

# Null tokens of the extract job: the empty field plus the pandas default NA strings.
DEFAULT_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# Marks a field that cannot occur in text feeds; Spark's own null marker is moved to it
# so that an unquoted empty field is null while a quoted empty field stays ''.
_NO_NULL_MARKER = "\u0001"

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


@dataclass(frozen=True)
class DelimitedFormat:
    """How a feed is laid out.

    ``header_line`` is the 0-based line naming the columns (earlier lines are skipped);
    ``None`` means there is no header and columns are named ``"0"``, ``"1"``, ...
    ``null_tokens`` lists texts that become null in every column.
    """

    sep: str = ","
    header_line: int | None = 0
    null_tokens: tuple[str, ...] = ()


def split_lines(content: Column | str) -> Column:
    """Array of a file's lines; the empty piece after a final newline is dropped."""
    c = F.col(content) if isinstance(content, str) else content
    parts = F.split(c, "\n", -1)
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def files_named(files: DataFrame, prefix: str) -> DataFrame:
    """Files whose file name starts with ``prefix``."""
    return files.filter(file_name("path").startswith(prefix))


def files_of_job(files: DataFrame, job: str) -> DataFrame:
    """Files whose path stem, less its last ``_`` suffix, is ``job``."""
    return files.filter(job_from_path("path") == job)


def file_lines(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per line: ``path, *keep, line_no, line``."""
    return files.select(
        "path", *keep, F.posexplode(split_lines("content")).alias("line_no", "line")
    ).withColumn("line_no", F.col("line_no").cast("long"))


def data_line_count(fmt: DelimitedFormat) -> Column:
    """Number of data lines of a file, computed from its content row (no shuffle)."""
    n = F.size(split_lines("content"))
    skip = 0 if fmt.header_line is None else fmt.header_line + 1
    return F.greatest(n - F.lit(skip), F.lit(0)).cast("long")


def split_fields_text(text: str, sep: str) -> list[str]:
    """Fields of one line by the same quoting rules (used for header lines)."""
    return next(csv.reader([text], delimiter=sep, quotechar='"', doublequote=True, strict=False), [])


def header_names(files: DataFrame, fmt: DelimitedFormat) -> list[str]:
    """Column names from the header line of the files (all files must agree).

    Only the distinct header texts reach the driver (at most two are fetched).
    """
    if fmt.header_line is None:
        raise ValueError("headerless format has no header names")
    return agreed_header(files.select(F.try_element_at(split_lines("content"), F.lit(fmt.header_line + 1)).alias("h")), fmt)


def agreed_header(lines: DataFrame, fmt: DelimitedFormat) -> list[str]:
    """Column names from the header lines of files, one in each row (``h``), which must be the same."""
    headers = lines.filter(F.col("h").isNotNull()).distinct().limit(2).collect()
    if not headers:
        raise ValueError("no file has a header line; declare the columns")
    if len(headers) > 1:
        raise ValueError(f"files disagree on the header: {headers[0]['h']!r} vs {headers[1]['h']!r}")
    return split_fields_text(headers[0]["h"], fmt.sep)


def headerless_width(files: DataFrame, fmt: DelimitedFormat) -> int:
    """Most fields of any line, as positional names need (separators within quotes don't count)."""
    unquoted = F.regexp_replace("line", r'"[^"]*"', "")
    fields = F.size(F.split(unquoted, re.escape(fmt.sep), -1))
    return file_lines(files).agg(F.max(fields)).first()[0] or 0


def parse_fields(line: Column, width: int, sep: str) -> Column:
    """Struct ``c0 .. c{width-1}`` of text fields of one line."""
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    options = {
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "nullValue": _NO_NULL_MARKER,
        "emptyValue": "",
        "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return F.from_csv(line, schema, options)


def apply_null_tokens(df: DataFrame, columns: Sequence[str], tokens: Sequence[str]) -> DataFrame:
    """Values equal to one of ``tokens`` (exact match) become null."""
    if not tokens:
        return df
    toks = list(tokens)
    return df.select(
        *[
            F.when(F.col(f"`{c}`").isin(toks), F.lit(None).cast("string")).otherwise(F.col(f"`{c}`")).alias(c)
            if c in columns
            else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def read_delimited(
    files: DataFrame,
    fmt: DelimitedFormat,
    columns: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rows ``path, *keep, line_no, <columns as text>`` of every data line of the files.

    ``columns`` defaults to the header names, or to ``"0"``, ``"1"``, ... without a header.
    """
    if columns is None:
        if fmt.header_line is None:
            columns = [str(i) for i in range(headerless_width(files, fmt))]
        else:
            columns = header_names(files, fmt)
    return parse_lines(file_lines(files, keep), fmt, list(columns), keep)


def parse_lines(lines: DataFrame, fmt: DelimitedFormat, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Text fields of the data lines among ``path, *keep, line_no, line``."""
    if fmt.header_line is not None:
        lines = lines.filter(F.col("line_no") > fmt.header_line)
    parsed = lines.select("path", *keep, "line_no", parse_fields(F.col("line"), len(columns), fmt.sep).alias("_r"))
    out = parsed.select(
        "path", *keep, "line_no", *[F.col(f"_r.c{i}").alias(name) for i, name in enumerate(columns)]
    )
    return apply_null_tokens(out, columns, fmt.null_tokens)


# ---------------------------------------------------------------------------
# Declared types


@dataclass(frozen=True)
class ColumnSpec:
    """A declared column: output name and one of the feed type names."""

    name: str
    dtype: str = "String"


FEED_TYPES = {
    "string": "string",
    "category": "string",
    "integer": "int",
    "largeinteger": "bigint",
    "float": "float",
    "largefloat": "double",
    "datetime": "timestamp_ntz",
}


def spark_type(feed_type: str) -> str:
    """Spark type of a feed type name; unknown names read as text."""
    return FEED_TYPES.get(feed_type.lower(), "string")


def typed_value(value: Column, feed_type: str) -> tuple[Column, Column]:
    """(converted value, fits) for one text value; ``fits`` is false for a bad value.

    Integers are an optional sign and digits within range; floats a decimal number;
    datetimes ``yyyy-MM-dd`` at midnight. Null is null and fits.
    """
    t = spark_type(feed_type)
    if t == "string":
        return value, F.lit(True)
    if t in ("int", "bigint"):
        conv = F.when(value.rlike(INTEGER_TEXT), value.try_cast(t))
    elif t in ("float", "double"):
        conv = F.when(value.rlike(DECIMAL_TEXT), value.try_cast(t))
    else:
        parsed = F.try_to_timestamp(value, F.lit("yyyy-MM-dd"))
        conv = F.when(value.rlike(DATE_TEXT), parsed.cast("timestamp_ntz"))
    return conv, value.isNull() | conv.isNotNull()


@dataclass(frozen=True)
class TypedRead:
    """Rows of the files that parse, and one row per failed file."""

    rows: DataFrame
    failures: DataFrame


def apply_declared_types_per_file(
    rows: DataFrame, specs: Sequence[ColumnSpec], text_columns: Sequence[str], file_col: str = "path"
) -> TypedRead:
    """Rename text columns by position to the declared names and convert their types.

    A file with any value its type cannot hold contributes no rows; it is listed in
    ``failures`` with its first failing line and column. The per-file test is a window
    over the file, whose rows all come from one input row, so it is bounded by the
    size of a single file.
    """
    if len(specs) != len(text_columns):
        raise ValueError(f"{len(specs)} declared columns for {len(text_columns)} fields")
    keep = [c for c in rows.columns if c not in text_columns]
    converted, fits = [], []
    for pos, (spec, src) in enumerate(zip(specs, text_columns)):
        conv, ok = typed_value(F.col(f"`{src}`"), spec.dtype)
        converted.append(conv.alias(spec.name))
        fits.append(F.when(~ok, F.struct(F.col("line_no").alias("line_no"), F.lit(pos).alias("pos"), F.lit(spec.name).alias("column_name"))))
    first_bad_in_row = F.least(*fits) if len(fits) > 1 else fits[0]
    staged = rows.select(*keep, *converted, first_bad_in_row.alias("_bad"))
    per_file = Window.partitionBy(file_col)
    flagged = staged.withColumn("_file_bad", F.min("_bad").over(per_file))
    good = flagged.filter(F.col("_file_bad").isNull()).drop("_bad", "_file_bad")
    failures = (
        flagged.filter(F.col("_file_bad").isNotNull())
        .groupBy(file_col)
        .agg(F.min("_file_bad").alias("_b"))
        .select(file_col, F.col("_b.line_no").alias("line_no"), F.col("_b.column_name").alias("column_name"))
    )
    return TypedRead(good, failures)


@dataclass(frozen=True)
class FallbackRead:
    """Rows of typed files and of files read as text, and what was lost on the way."""

    rows: DataFrame
    as_text: DataFrame
    lost_dates: DataFrame
    failures: DataFrame


def typed_or_text_per_file(rows: DataFrame, specs: Sequence[ColumnSpec], text_columns: Sequence[str]) -> FallbackRead:
    """Read a file as text if an integer in it is beyond 64 bits, and by its declared types otherwise.

    ``rows`` has ``path, line_no`` and text columns; values keep their text in either case, but for dates,
    which are parsed. In a file read as text a bad date is null and listed in ``lost_dates`` with its line. Any other
    file fails as a whole if a value doesn't fit its type; ``failures`` has its first such line and column. The
    choice is one row per file, joined back to the rows, so a large file isn't gathered in one task.
    """
    out, bad, too_large, lost = [], [], [], []
    for pos, (spec, name) in enumerate(zip(specs, text_columns, strict=True)):
        value = F.col(f"`{name}`")
        parsed, fits = typed_value(value, spec.dtype)
        kind = spark_type(spec.dtype)
        out.append((parsed if kind == "timestamp_ntz" else value).alias(spec.name))
        bad.append(F.when(~fits, F.struct("line_no", F.lit(pos).alias("pos"), F.lit(spec.name).alias("column_name"))))
        if kind in ("int", "bigint"):
            too_large.append(F.coalesce(integer_overflow(value), F.lit(False)))
        if kind == "timestamp_ntz":
            lost.append(F.when(~fits, F.struct(F.lit(spec.name).alias("column_name"), value.alias("value"))))
    read = rows.select("path", "line_no", *out, F.array_min(F.array_compact(F.array(*bad))).alias("_bad"), F.array_compact(F.array(*lost)).alias("_lost"), F.exists(F.array(F.lit(False), *too_large), lambda x: x).alias("_large"))
    files = broadcast_if_small(read.groupBy("path").agg(F.max("_large").alias("fallback"), F.min("_bad").alias("first")))
    chosen = read.join(files.select("path", "fallback", F.col("first").isNotNull().alias("_fails")), "path")
    return FallbackRead(
        chosen.where(F.col("fallback") | ~F.col("_fails")).select("path", "line_no", "fallback", *[s.name for s in specs]),
        files.where("fallback").select("path"),
        chosen.where("fallback").select("path", "line_no", F.inline("_lost")),
        files.where(~F.col("fallback") & F.col("first").isNotNull()).select("path", "first.line_no", "first.column_name"),
    )


def apply_declared_types_strict(df: DataFrame, specs: dict[str, str]) -> DataFrame:
    """Convert the named text columns to their declared types; a bad value fails the job."""
    out = []
    for c in df.columns:
        if c not in specs:
            out.append(F.col(f"`{c}`"))
            continue
        conv, ok = typed_value(F.col(f"`{c}`"), specs[c])
        message = F.concat(F.lit(f"value does not fit {specs[c]} column {c}: "), F.col(f"`{c}`"))
        out.append(F.when(ok, conv).otherwise(F.raise_error(message).cast(spark_type(specs[c]))).alias(c))
    return df.select(*out)


def integer_overflow(value: Column) -> Column:
    """Integer-shaped text outside the signed 64-bit range."""
    return value.rlike(INTEGER_TEXT) & value.try_cast("bigint").isNull()


def infer_column_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Per column over all rows: ``bigint``, else ``double``, else ``string``.

    bigint when every non-null value is integer text within 64 bits; double when every
    non-null value is a decimal number and none is integer text beyond 64 bits. One
    aggregate row reaches the driver.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count(F.when(v.rlike(INTEGER_TEXT) & v.try_cast("bigint").isNotNull(), 1)).alias(f"i{i}"),
            F.count(F.when(v.rlike(DECIMAL_TEXT), 1)).alias(f"d{i}"),
            F.count(F.when(integer_overflow(v), 1)).alias(f"o{i}"),
        ]
    stats = df.agg(*aggs).first()
    types = {}
    for i, c in enumerate(columns):
        n, ints, decs, over = stats[f"n{i}"], stats[f"i{i}"], stats[f"d{i}"], stats[f"o{i}"]
        if n == 0:
            types[c] = "string"
        elif ints == n:
            types[c] = "bigint"
        elif decs == n and over == 0:
            types[c] = "double"
        else:
            types[c] = "string"
    return types


def read_inferred(files: DataFrame, fmt: DelimitedFormat, columns: Sequence[str] | None = None) -> DataFrame:
    """Delimited read whose column types are inferred over all files together."""
    text = read_delimited(files, fmt, columns)
    value_cols = [c for c in text.columns if c not in ("path", "line_no")]
    types = infer_column_types(text, value_cols)
    return text.select(
        "path",
        "line_no",
        *[
            (F.col(f"`{c}`").try_cast(types[c]) if types[c] != "string" else F.col(f"`{c}`")).alias(c)
            for c in value_cols
        ],
    )
