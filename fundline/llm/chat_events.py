"""Chat transcripts from an event log, in DataFrame functions only.

A conversation is logged as events ``conv_id, seq, message, kind, role, text``:

* ``open``: a message begins; ``role`` says whose it is,
* ``delta``: more of its text was streamed,
* ``edit``: its text is now this one,
* ``regenerate``: what was streamed so far is void and the answer starts anew.

Messages appear in the order of their first events. The template writes each turn as
``<s>ROLE[INST]TEXT[/INST]``, an assistant's as ``<s>ROLE[REPLY]TEXT</s>``. Within roles and
texts a backslash follows each ``[`` and ``<`` and doubles each backslash, so no control
string can occur in them and reading back restores them exactly. The loss mask covers the
texts of assistant turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
_TURN = r"(?s)<s>((?:[^\[]|\[\\)*+)\[(INST|REPLY)\]((?:[^\[<]|[\[<]\\)*+)(?:\[/INST\]|</s>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), r"([\[<])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])\\|\\(\\)", "$1$2")


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id, place, role, text`` of each message after all its events.

    A null text adds nothing, a null role is the empty role. Only the events since the last
    ``edit`` or ``regenerate`` count. Repeated events (same conversation, message and seq)
    count once. Deltas are joined per message, before whole conversations meet anywhere.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    keys = ["conv_id", "message"]
    folded = events.groupBy(*keys).agg(
        F.min("seq").alias("place"),
        F.coalesce(F.max_by("role", F.when(F.col("kind") == "open", F.col("seq"))), F.lit("")).alias("role"),
        F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))).alias("since"),
        F.array_sort(F.collect_set(event)).alias("events"),
    )
    valid = F.filter("events", lambda e: F.col("since").isNull() | (e["seq"] >= F.col("since")))
    return folded.select("conv_id", "place", "role", F.array_join(F.transform(valid, lambda e: e["text"]), "").alias("text"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans``: one text per conversation, and where loss applies.

    ``loss_spans`` has begin (from 0) and length, in code points of ``formatted``, of each
    assistant text as written there. An empty table gives an empty result.
    """
    reply = F.col("role") == ASSISTANT
    head = F.concat(F.lit("<s>"), escape(F.col("role")), F.when(reply, F.lit("[REPLY]")).otherwise(F.lit("[INST]")))
    tail = F.when(reply, F.lit("</s>")).otherwise(F.lit("[/INST]"))
    body = escape(F.col("text"))
    turn = F.struct("place", F.concat(head, body, tail).alias("turn"), F.length(head).alias("head"), F.length(body).alias("body"), reply.alias("reply"))
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,length:int>>").alias("spans"))
    spans = F.aggregate(
        "turns",
        start,
        lambda s, t: F.struct(
            (s["at"] + F.length(t["turn"])).alias("at"),
            F.when(t["reply"], F.array_append(s["spans"], F.struct((s["at"] + t["head"]).alias("begin"), t["body"].alias("length"))))
            .otherwise(s["spans"])
            .alias("spans"),
        ),
        lambda s: s["spans"],
    )
    return turns.select("conv_id", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role, text``."""
    roles, texts = (F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(g)) for g in (1, 3))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the parts."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["begin"] + 1, s["length"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Lengths and digests of formatted conversations, all read back from the formatted text."""
    turns = conversations.withColumn("_turns", read_turns(F.col("formatted"))).withColumn("_loss", masked_text(F.col("formatted"), F.col("loss_spans")))
    lines = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
