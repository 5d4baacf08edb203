"""Column shaping: constants, renames, mapped selections, NaN handling, empty rows and columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundline.sources.delimited import spark_type


def _q(name: str):
    return F.col(f"`{name}`")


@dataclass(frozen=True)
class ConstantColumn:
    """A typed literal column inserted at ``index`` of the column list as it stands."""

    name: str
    value: object
    dtype: str = "String"
    index: int | None = None


def add_constant_columns(df: DataFrame, specs: Sequence[ConstantColumn]) -> DataFrame:
    """Insert literal columns, specs applied in order (each index sees earlier inserts).

    Catalyst folds the literals; no data moves.
    """
    cols = [_q(c) for c in df.columns]
    names = list(df.columns)
    for spec in specs:
        lit = F.lit(spec.value).cast(spark_type(spec.dtype)).alias(spec.name)
        at = len(cols) if spec.index is None else max(0, min(spec.index, len(cols)))
        cols.insert(at, lit)
        names.insert(at, spec.name)
    return df.select(*cols)


def rename_positional(df: DataFrame, names: str | Sequence[str]) -> DataFrame:
    """Replace all column names from a comma-separated list (each name trimmed)."""
    new = [n.strip() for n in names.split(",")] if isinstance(names, str) else [n.strip() for n in names]
    if len(new) != len(df.columns):
        raise ValueError(f"{len(new)} names given for {len(df.columns)} columns")
    return df.toDF(*new)


def select_mapped(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Pick ``source`` columns and emit them as ``name``, in mapping order."""
    missing = [src for src, _ in mapping if src not in df.columns]
    if missing:
        raise ValueError(f"source columns not in input: {missing}")
    return df.select(*[_q(src).alias(name) for src, name in mapping])


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NaN becomes null in float and double columns (all of them by default)."""
    floats = {
        f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))
    }
    targets = floats if columns is None else floats & set(columns)
    return df.select(
        *[F.nanvl(_q(c), F.lit(None).cast(df.schema[c].dataType)).alias(c) if c in targets else _q(c) for c in df.columns]
    )


def drop_all_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows that are null (or NaN) in every selected column."""
    return df.dropna(how="all", subset=list(columns) if columns is not None else None)


def column_value_counts(df: DataFrame) -> DataFrame:
    """One row per column in table order: column_name, non_null, kept = non_null > 0.

    One aggregate pass (partial counts per task), then the single result row is
    turned into one row per column.
    """
    counts = df.agg(
        F.array(
            *[
                F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.count(_q(c)).alias("non_null"))
                for i, c in enumerate(df.columns)
            ]
        ).alias("_c")
    )
    return (
        counts.select(F.inline("_c"))
        .select("pos", "column_name", F.col("non_null").cast("long").alias("non_null"))
        .withColumn("kept", F.col("non_null") > 0)
        .orderBy("pos")
        .drop("pos")
    )


def drop_all_null_columns(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """The table without the columns that hold no value at all."""
    counts = column_value_counts(df) if counts is None else counts
    kept = [r["column_name"] for r in counts.filter(F.col("kept")).collect()]
    return df.select(*[_q(c) for c in kept])
