"""Column expressions shared by the operators and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_non_null(*cols: ColumnOrName) -> Column:
    """Mid, else offer, else bid: the first non-null argument."""
    return F.coalesce(*[_c(c) for c in cols])


def concat_names(issuer: ColumnOrName, issue: ColumnOrName) -> Column:
    """``issuer + ' ' + issue`` where a null part is empty text and the space stays."""
    return F.concat(F.coalesce(_c(issuer), F.lit("")), F.lit(" "), F.coalesce(_c(issue), F.lit("")))


def strip_leading_zeros(code: ColumnOrName) -> Column:
    """Remove leading '0' characters; an all-zero or empty code becomes null."""
    stripped = F.regexp_replace(_c(code), r"^0+", "")
    return F.when(stripped == "", F.lit(None).cast("string")).otherwise(stripped)


def code_prefix(code: ColumnOrName, n: int = 3) -> Column:
    """First ``n`` characters of a class code (null stays null)."""
    return F.substring(_c(code), 1, n)


def class_code_excluded(class_main: ColumnOrName, class_alt: ColumnOrName) -> Column:
    """Excluded class codes under SQL three-valued logic (the result may be null).

    ``m = '005' OR m = '040' OR (m >= '010' AND a < '010') OR main = '000000000'`` where
    m and a are the three-character prefixes, compared as text.
    """
    main = _c(class_main)
    m = code_prefix(main)
    a = code_prefix(class_alt)
    return (m == "005") | (m == "040") | ((m >= "010") & (a < "010")) | (main == "000000000")


def signed_sum(plus: Sequence[str], minus: Sequence[str] = ()) -> Column:
    """Decimal sum of ``plus`` terms less ``minus`` terms; one null term gives null."""
    expr = None
    for name in plus:
        expr = F.col(name) if expr is None else expr + F.col(name)
    for name in minus:
        expr = -F.col(name) if expr is None else expr - F.col(name)
    return expr


def signed_notional(qty: ColumnOrName, price: ColumnOrName) -> Column:
    """``qty * price``, null when the quantity is zero or null (or the price null)."""
    q = _c(qty)
    return F.when(q.isNotNull() & (q != 0), q.cast("decimal(20,0)") * _c(price))


def day_month_year_label(d: ColumnOrName) -> Column:
    """``dd-MON-yyyy`` with an upper-case English month, e.g. ``05-MAR-2025``."""
    return F.upper(F.date_format(_c(d), "dd-MMM-yyyy"))


def path_segment(path: ColumnOrName, n: int) -> Column:
    """1-based segment of a '/'-separated path (null when absent)."""
    return F.try_element_at(F.split(_c(path), "/"), F.lit(n))


def file_name(path: ColumnOrName) -> Column:
    """Last path segment."""
    return F.regexp_extract(_c(path), r"([^/]*)$", 1)


def file_stem(path: ColumnOrName) -> Column:
    """File name without the text after its last dot (whole name if it has no dot)."""
    name = file_name(path)
    return F.when(name.contains("."), F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def file_extension(path: ColumnOrName) -> Column:
    """Text after the last dot of the file name, or null when there is no dot."""
    name = file_name(path)
    return F.when(name.contains("."), F.regexp_extract(name, r"\.([^.]*)$", 1))


def job_from_path(path: ColumnOrName) -> Column:
    """Feed job of a path: the file stem less its last ``_`` and what follows."""
    stem = file_stem(path)
    return F.when(stem.contains("_"), F.regexp_extract(stem, r"^(.*)_[^_]*$", 1)).otherwise(stem)


def app_from_path(path: ColumnOrName) -> Column:
    """Application of a path: its second segment."""
    return path_segment(path, 2)


def archive_name(path: ColumnOrName, modified: ColumnOrName) -> Column:
    """``stem_yyyy-MM-dd_HH-mm-ss.ext`` from the modification time; no dot, no extension."""
    stamp = F.date_format(_c(modified), "yyyy-MM-dd_HH-mm-ss")
    ext = file_extension(path)
    base = F.concat(file_stem(path), F.lit("_"), stamp)
    return F.when(ext.isNull(), base).otherwise(F.concat(base, F.lit("."), ext))


# XML escaping: each character and its entity, in the order they are replaced
# (the ampersand first so that entities are not escaped twice).
XML_ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;"))


def xml_escape(value: ColumnOrName) -> Column:
    """Escape ``& < > " '`` and render null as empty text."""
    out = F.coalesce(_c(value).cast("string"), F.lit(""))
    for char, entity in XML_ENTITIES:
        out = F.replace(out, F.lit(char), F.lit(entity))
    return out


def plain_text(value: ColumnOrName) -> Column:
    """Number or date as text in plain notation (decimals keep their scale)."""
    return _c(value).cast("string")


def exact_amount(quantity: Column, price: Column, narrow: str = "decimal(19,4)") -> Column:
    """``quantity * price`` to two places, half away from zero.

    A decimal product of over 38 digits loses places before it is rounded, which can tip a half. So quantities that fit ``narrow``
    (its digits and those of ``price`` are at most 37) are multiplied exactly; only larger ones are rounded twice.
    """
    return F.coalesce(F.round(quantity.try_cast(narrow) * price, 2), F.round(quantity * price, 2)).cast("decimal(38,2)")
