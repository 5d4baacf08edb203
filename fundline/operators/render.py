"""Message and report rendering from rows: numbered templates, envelopes, group reports.

Templates are compiled once on the driver into a ``concat`` of literals and escaped
columns, so rendering is a JVM projection, never a Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundline.functions.columns import xml_escape
from fundline.operators.ordering import ordered_scan

PLACEHOLDER = re.compile(r"\$\{([^}]+)\}")


def compile_template(template: str, columns: Sequence[str], escape: bool = True) -> Column:
    """Column rendering ``template`` per row.

    Line breaks in the template are removed. ``${n}`` is the n-th of ``columns`` (from 0)
    and ``${name}`` a column by name; values are XML-escaped and null renders as ''.
    """
    text = template.replace("\r", "").replace("\n", "")
    parts: list[Column] = []
    pos = 0
    for m in PLACEHOLDER.finditer(text):
        if m.start() > pos:
            parts.append(F.lit(text[pos : m.start()]))
        key = m.group(1).strip()
        name = columns[int(key)] if key.isdigit() else key
        if name not in columns:
            raise ValueError(f"template placeholder {m.group(0)} names no column")
        value = F.col(f"`{name}`")
        parts.append(xml_escape(value) if escape else F.coalesce(value.cast("string"), F.lit("")))
        pos = m.end()
    if pos < len(text):
        parts.append(F.lit(text[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def envelope_open(transaction: str | None) -> str:
    attr = f' transaction="{transaction}"' if transaction else ""
    return f'<envelope ack="info"{attr}>'


def pack_envelopes(
    messages: DataFrame,
    order: Sequence[Column],
    size: int = 500,
    transaction: str | None = None,
    message_col: str = "message",
) -> DataFrame:
    """Envelopes of at most ``size`` messages in order: batch_id, messages, envelope.

    Each batch gathers at most ``size`` messages, so no group is unbounded.
    """
    ranked = ordered_scan(messages.select(*[c for c in messages.columns]), order, (), "_ord")
    batched = ranked.withColumn("batch_id", F.floor(F.col("_ord") / F.lit(size)).cast("long"))
    grouped = batched.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.array_sort(F.collect_list(F.struct(F.col("_ord"), F.col(message_col).alias("m")))).alias("_msgs"),
    )
    body = F.array_join(F.transform("_msgs", lambda x: x["m"]), "")
    return grouped.select(
        "batch_id",
        "messages",
        F.concat(F.lit(envelope_open(transaction)), body, F.lit("</envelope>")).alias("envelope"),
    )


def group_reports(
    rows: DataFrame,
    group_col: str,
    order: Sequence[Column],
    header: str,
    row_template: Column,
    footer: str,
    max_rows: int = 50,
) -> DataFrame:
    """One rendered body per group from its first ``max_rows`` rows; rows = group size.

    The row cap is a ``row_number`` limit, executed as a partial group limit before the
    shuffle, so at most ``max_rows`` rows per group are ever gathered.
    """
    w = Window.partitionBy(group_col).orderBy(*order)
    top = rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= max_rows)
    bodies = top.groupBy(group_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_rn"), row_template.alias("t")))).alias("_lines")
    )
    counts = rows.groupBy(group_col).agg(F.count(F.lit(1)).alias("rows"))
    body = F.concat(F.lit(header), F.array_join(F.transform("_lines", lambda x: x["t"]), ""), F.lit(footer))
    return counts.join(bodies.select(group_col, body.alias("body")), group_col, "left").select(
        group_col, F.col("rows").cast("long").alias("rows"), "body"
    )
