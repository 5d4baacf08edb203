"""Configured joins: multi-key equi-joins where null keys may match, and suffixed selection.

A configured join names two datasets, the join type and key pairs. Null keys match
each other (``<=>``) unless ``null_safe=False``. The planner keeps these as hash or
sort-merge joins on the key columns; with adaptive execution a small side becomes a
broadcast at run time. Where every row of a small right side must stay, use
:func:`join_keeping_right`, which leaves the large left side in place.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOIN_TYPES = {"inner": "inner", "left": "left", "right": "right", "outer": "full", "full": "full"}


@dataclass(frozen=True)
class JoinSpec:
    """Two datasets, the join type, key pairs (left, right) and optional output columns."""

    left: str
    right: str
    how: str = "inner"
    keys: tuple[tuple[str, str], ...] = ()
    columns: tuple[str, ...] | None = None
    null_safe: bool = True


def _cond(l: DataFrame, r: DataFrame, keys: Sequence[tuple[str, str]], null_safe: bool):
    cond = None
    for a, b in keys:
        term = l[a].eqNullSafe(r[b]) if null_safe else (l[a] == r[b])
        cond = term if cond is None else cond & term
    return cond


def configured_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[str, str]],
    how: str = "inner",
    null_safe: bool = True,
) -> DataFrame:
    """Join on key pairs; a key with one name on both sides becomes one column.

    The merged key column holds the left key, else the right key (so a right-only row
    shows its own key, and for right joins the right key when the left is missing).
    Other clashing names are not allowed here; use :func:`join_suffixed`.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}")
    l, r = left.alias("_l"), right.alias("_r")
    shared = [a for a, b in keys if a == b]
    clashes = (set(left.columns) & set(right.columns)) - set(shared)
    if clashes:
        raise ValueError(f"columns on both sides: {sorted(clashes)}")
    joined = l.join(r, _cond(l, r, keys, null_safe), JOIN_TYPES[how])
    out = []
    for c in left.columns:
        if c in shared:
            if how == "right":
                out.append(F.coalesce(F.col(f"_r.`{c}`"), F.col(f"_l.`{c}`")).alias(c))
            else:
                out.append(F.coalesce(F.col(f"_l.`{c}`"), F.col(f"_r.`{c}`")).alias(c))
        else:
            out.append(F.col(f"_l.`{c}`").alias(c))
    out += [F.col(f"_r.`{c}`").alias(c) for c in right.columns if c not in shared]
    return joined.select(*out)


def join_suffixed(
    datasets: dict[str, DataFrame],
    spec: JoinSpec,
    drop_empty_rows: bool = True,
) -> DataFrame:
    """Join two named datasets; clashing names become ``name.<dataset>``.

    Then select ``spec.columns`` (all by default), drop rows null in every selected
    column and strip the suffixes. Two selected columns that would share a name fail.
    """
    left, right = datasets[spec.left], datasets[spec.right]
    clash = set(left.columns) & set(right.columns)

    def named(df: DataFrame, tag: str) -> DataFrame:
        return df.select(*[F.col(f"`{c}`").alias(f"{c}.{tag}" if c in clash else c) for c in df.columns])

    l, r = named(left, spec.left), named(right, spec.right)
    keys = [(f"{a}.{spec.left}" if a in clash else a, f"{b}.{spec.right}" if b in clash else b) for a, b in spec.keys]
    cond = None
    for a, b in keys:
        term = l[f"`{a}`"].eqNullSafe(r[f"`{b}`"]) if spec.null_safe else (l[f"`{a}`"] == r[f"`{b}`"])
        cond = term if cond is None else cond & term
    joined = l.join(r, cond, JOIN_TYPES[spec.how])
    selected = list(spec.columns) if spec.columns is not None else joined.columns
    stripped = [_strip_suffix(c, (spec.left, spec.right)) for c in selected]
    dupes = {s for s in stripped if stripped.count(s) > 1}
    if dupes:
        raise ValueError(f"selected columns share output names: {sorted(dupes)}")
    out = joined.select(*[F.col(f"`{c}`") for c in selected]).toDF(*stripped)
    return out.dropna(how="all") if drop_empty_rows else out


def _strip_suffix(name: str, tags: Sequence[str]) -> str:
    for t in tags:
        if name.endswith("." + t):
            return name[: -len(t) - 1]
    return name


def join_keeping_right(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[str, str]],
    how: str = "right",
    null_safe: bool = True,
) -> DataFrame:
    """A ``right`` or ``outer`` join for a right side much smaller than the left one.

    Spark can't broadcast the right side of these joins, and shuffling the left side by a few
    keys gives a few huge tasks. Here the left side is joined as in an inner or left join, and
    right rows whose keys are not among the left side's distinct keys are added.
    """
    joined = configured_join(left, right, keys, {"right": "inner", "outer": "left"}[how], null_safe)
    seen = left.select(*[F.col(f"`{a}`").alias(f"_key{i}") for i, (a, _) in enumerate(keys)]).distinct()
    alone = right.join(seen, _cond(right, seen, [(b, f"_key{i}") for i, (_, b) in enumerate(keys)], null_safe), "left_anti")
    return joined.unionByName(alone, allowMissingColumns=True)


def run_steps(datasets: dict[str, DataFrame], steps: Sequence[tuple[str, JoinSpec | dict[str, str]]], result: str) -> DataFrame:
    """Apply joins and renames over named datasets in order and return the dataset ``result``.

    A step is a name and what it stands for from then on: a :class:`JoinSpec` over datasets known
    by then, or new names for columns of the dataset of that name.
    """
    known = dict(datasets)
    for name, step in steps:
        known[name] = join_suffixed(known, step) if isinstance(step, JoinSpec) else known[name].withColumnsRenamed(step)
    return known[result]
