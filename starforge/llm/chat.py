"""Chat formatting from event logs.

A chat service logs events, not messages: text arrives in deltas, users edit what
they wrote, answers are regenerated. :func:`fold_events` rebuilds the final
messages of each conversation, :func:`render` writes them in one string per
conversation under a template, with a loss mask, and :func:`parse` reads such a
string back.

Template: ``<|start|>role<|message|>text<|end|>`` per turn. ``<|`` inside a role
or text would read as a control string, so it is written ``<\\|``, and any
backslashes already there get one more: ``<\\|`` becomes ``<\\\\|``. All other text
stays as it is, and reading back removes exactly what was added.

NULL texts and roles are read as empty. Messages of one turn number, as after a
log was delivered twice, are all kept, in order of their message id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Messages (conv_id, turn, message_id, role, text) from ``events`` with these
    columns and ``seq``, the order within a message, and ``kind``: ``delta`` adds
    its text to the message; ``edit`` replaces what the message said so far;
    ``regenerate`` drops it, so that deltas start anew."""
    log = events.groupBy("conv_id", "turn", "message_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "kind", "role", "text"))).alias("log"))
    # Everything before the last edit or regeneration is void.
    last = F.array_max(F.transform("log", lambda e, i: F.when(e.kind != "delta", i).otherwise(0)))
    live = F.slice("log", last + 1, F.size("log"))
    text = F.array_join(F.transform(live, lambda e: F.when(e.kind == "regenerate", "").otherwise(
        F.coalesce(e.text, F.lit("")))), "")
    return log.select("conv_id", "turn", "message_id", F.get("log", F.lit(0)).role.alias("role"), text.alias("text"))


def render(messages: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted``, and ``segments``, its parts in
    order with ``learn`` set on the texts that a model is trained to write."""
    part = lambda text, learn: F.struct(text.alias("text"), F.lit(learn).alias("learn"))
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    segments = F.array(
        part(F.concat(F.lit(START), escape(role), F.lit(MESSAGE)), False),
        F.struct(escape(text).alias("text"), (role == learn_role).alias("learn")), part(F.lit(END), False))
    return (messages.select("conv_id", F.struct("turn", "message_id", segments.alias("segments")).alias("m"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list("m")).alias("turns"))
            .select("conv_id", F.flatten(F.col("turns.segments")).alias("segments"))
            .select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments"))


def parse(formatted: Column) -> Column:
    """The turns in a formatted string: an array of (role, text)."""
    turns = F.split(formatted, r"<\|end\|>")
    turns = F.slice(turns, 1, F.size(turns) - 1)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.replace(t, F.lit(START), F.lit("")), MESSAGE, 1)).alias("role"),
        unescape(F.substring_index(t, MESSAGE, -1)).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before it was escaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.learn), lambda s: unescape(s.text)), "")


def conversation_digests(events: DataFrame) -> DataFrame:
    """Formats every conversation of an event log and describes what can be read
    back from the result: turns, text under the loss mask, and total length."""
    chats = render(fold_events(events)).withColumn("turns", parse(F.col("formatted"))).withColumn(
        "learned", learned_text(F.col("segments")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(lines, 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"),
                        F.sha2("learned", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
