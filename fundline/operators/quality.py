"""Data-quality rules, the violation report and the severity gates.

Rules flag rows; all flags of all rules are computed in one plan and kept as an array
of failures per row (``_violations``), so the report, the clean rows and the per-file
verdicts all derive from the same flagged table.

Rows are validated per group (``partition_cols``, a file in feed loads) in the order
of ``order_col``. A duplicate is every occurrence of a value after the first in its
group; nulls equal each other. The duplicate test is a ``row_number`` over
``(group, value)``, so a hot value is bounded by the size of its group (one file).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REASON_DUPLICATE = "Primary Key Validation: Duplicate Value"
REASON_NULL = "Null Value Validation: Null Value"
RULE_DUPLICATE = "duplicate"
RULE_NULL = "null"
VIOLATIONS = "_violations"


@dataclass(frozen=True)
class PrimaryKey:
    """Duplicate and null checks on each column on its own, or on the tuple when composite."""

    columns: tuple[str, ...]
    composite: bool = False


@dataclass(frozen=True)
class NotNull:
    """Null check on each listed column (NaN counts as null in float columns)."""

    columns: tuple[str, ...]


@dataclass(frozen=True)
class NoData:
    """Flags a group that holds no rows (see :func:`no_data_verdict`; it needs per-group counts)."""


Rule = PrimaryKey | NotNull | NoData


class ValidationAbort(RuntimeError):
    """Raised by the severity-3 gate when a group has violations."""


def _is_null(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _failure(flag: Column, column: str, rule: str, reason: str) -> Column:
    return F.when(
        flag,
        F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), F.lit(reason).alias("reason")),
    )


def flag_violations(
    df: DataFrame,
    rules: Sequence[Rule],
    partition_cols: Sequence[str] = ("path",),
    order_col: str = "original_index",
) -> DataFrame:
    """Input rows plus ``_violations``: array of (column_name, rule, reason) failures."""
    for rule in rules:
        if isinstance(rule, NoData):
            raise TypeError("NoData judges whole files, not rows: use no_data_verdict")
        if not isinstance(rule, (PrimaryKey, NotNull)):
            raise TypeError(f"unknown validation rule: {rule!r}")
    failures: list[Column] = []
    staged = df
    dup_id = 0
    for rule in rules:
        if isinstance(rule, PrimaryKey):
            for c in rule.columns:
                if c not in df.columns:
                    raise ValueError(f"primary-key column {c!r} not in input")
            groups = [tuple(rule.columns)] if rule.composite else [(c,) for c in rule.columns]
            for cols in groups:
                w = Window.partitionBy(*partition_cols, *[F.col(f"`{c}`") for c in cols]).orderBy(order_col)
                flag_col = f"_dup{dup_id}"
                dup_id += 1
                staged = staged.withColumn(flag_col, F.row_number().over(w) > 1)
                failures.append(_failure(F.col(flag_col), ",".join(cols), RULE_DUPLICATE, REASON_DUPLICATE))
            for c in rule.columns:
                failures.append(_failure(_is_null(df, c), c, RULE_NULL, REASON_NULL))
        elif isinstance(rule, NotNull):
            for c in rule.columns:
                if c not in df.columns:
                    raise ValueError(f"not-null column {c!r} not in input")
                failures.append(_failure(_is_null(df, c), c, RULE_NULL, REASON_NULL))
    empty = F.array().cast("array<struct<column_name:string,rule:string,reason:string>>")
    violations = F.array_compact(F.array(*failures)) if failures else empty
    return staged.select(*[F.col(f"`{c}`") for c in df.columns], violations.alias(VIOLATIONS))


def violation_report(flagged: DataFrame, order_col: str = "original_index") -> DataFrame:
    """One row per (row, rule, column) failure: input columns, index and reason."""
    cols = [c for c in flagged.columns if c != VIOLATIONS]
    return flagged.select(
        *[F.col(f"`{c}`") for c in cols], F.explode(VIOLATIONS).alias("_v")
    ).select(*[F.col(f"`{c}`") for c in cols], F.col("_v.reason").alias("reason"))


def violation_details(flagged: DataFrame) -> DataFrame:
    """Failures with their column and rule: input columns, column_name, rule, reason."""
    cols = [c for c in flagged.columns if c != VIOLATIONS]
    return flagged.select(*[F.col(f"`{c}`") for c in cols], F.explode(VIOLATIONS).alias("_v")).select(
        *[F.col(f"`{c}`") for c in cols], "_v.column_name", "_v.rule", "_v.reason"
    )


def clean_rows(flagged: DataFrame) -> DataFrame:
    """Rows with no failure (severity 2 keeps these; the first of duplicates stays)."""
    return flagged.filter(F.size(VIOLATIONS) == 0).drop(VIOLATIONS)


def flagged_rows(flagged: DataFrame) -> DataFrame:
    """Rows with at least one failure, with their reasons (kept aside by severity 2)."""
    return flagged.filter(F.size(VIOLATIONS) > 0).withColumn(
        "reasons", F.transform(VIOLATIONS, lambda v: v["reason"])
    ).drop(VIOLATIONS)


def violating_rows_distinct(flagged: DataFrame, value_cols: Sequence[str], group_cols: Sequence[str] = ("path",)) -> DataFrame:
    """Older report form: distinct offending rows per group, without reasons or indexes."""
    return flagged.filter(F.size(VIOLATIONS) > 0).select(*group_cols, *value_cols).distinct()


def group_verdicts(flagged: DataFrame, group_cols: Sequence[str] = ("path",)) -> DataFrame:
    """Per group: report_rows and aborted (severity 3 stops a group with any failure)."""
    return flagged.groupBy(*group_cols).agg(F.sum(F.size(VIOLATIONS)).cast("long").alias("report_rows")).select(
        *group_cols, "report_rows", (F.col("report_rows") > 0).alias("aborted")
    )


def deliverable_after_abort(flagged: DataFrame, group_cols: Sequence[str] = ("path",)) -> DataFrame:
    """Rows of groups without any failure (a group is delivered whole or not at all)."""
    w = Window.partitionBy(*group_cols)
    return (
        flagged.withColumn("_bad", F.max(F.size(VIOLATIONS)).over(w))
        .filter(F.col("_bad") == 0)
        .drop("_bad", VIOLATIONS)
    )


def raise_if_aborted(verdicts: DataFrame, group_col: str = "path", shown: int = 20) -> None:
    """Raise :class:`ValidationAbort` when any group is aborted; only names reach the driver."""
    bad = verdicts.filter(F.col("aborted")).select(group_col).limit(shown).collect()
    if bad:
        names = ", ".join(str(r[0]) for r in bad)
        raise ValidationAbort(f"validation failed (severity 3) for: {names}")


def apply_severity(flagged: DataFrame, severity: int) -> DataFrame:
    """Rows that pass the gate: 1 all rows, 2 clean rows, 3 rows of clean groups."""
    if severity == 1:
        return flagged.drop(VIOLATIONS)
    if severity == 2:
        return clean_rows(flagged)
    if severity == 3:
        return deliverable_after_abort(flagged)
    raise ValueError(f"unknown severity {severity}")


def no_data_verdict(row_counts: DataFrame, count_col: str = "rows") -> DataFrame:
    """Per group with its data-row count: ``no_data`` is true when the count is zero."""
    return row_counts.withColumn("no_data", F.coalesce(F.col(count_col), F.lit(0)) == 0)
