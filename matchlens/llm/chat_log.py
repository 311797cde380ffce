"""Rebuild conversations from event logs and render them as training text.

A log row is one event on one turn of a conversation: ``message`` (a whole message),
``delta`` (a streamed piece, appended), ``edit`` (replaces the message's text) or
``regenerate`` (drops the turn and all later ones; what follows writes them anew).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each turn is TURN role BODY text END.  No escaped role or text holds one of these.
TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
#: Where a control string of this or another common template starts: its first character, backslashes put in by
#: escaping, and (not consumed) the rest.
CONTROL = r"([<\[])(\\*)(?=\||/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put one backslash into every control string; texts without one stay as they are."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, ESCAPED, "$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (``conv_id``, ``position`` from 1, ``role``, ``text``) of a log of events.

    ``events`` has ``conv_id``, ``seq``, ``turn``, ``kind``, ``role`` and ``text``.  Events apply in
    ``seq`` order; ties apply in order of turn, kind, role and text.  Every ``message`` event is
    a message of its own, so a repeated row is a repeated message; deltas and edits apply to the
    latest message of their turn.  Null texts and roles are empty, an unknown kind counts as
    ``message``, and other columns are ignored.
    """
    kind = F.when(F.col("kind").isin("delta", "edit", "regenerate"), F.col("kind")).otherwise("message")
    order = ["seq", "turn", "kind", "role", "text"]
    log = (events.select("conv_id", "seq", "turn", kind.alias("kind"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
           .withColumn("at", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))))
    later = Window.partitionBy("conv_id").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    dropped_from = F.min(F.when(F.col("kind") == "regenerate", F.col("turn"))).over(later)
    alive = (log.withColumn("dropped_from", dropped_from)
             .where(F.col("dropped_from").isNull() | F.col("turn").isNull() | (F.col("turn") < F.col("dropped_from"))))
    turn = Window.partitionBy("conv_id", "turn").orderBy("at")
    message = Window.partitionBy("conv_id", "turn", "copy")
    return (alive.withColumn("copy", F.sum(F.when(F.col("kind") == "message", 1).otherwise(0)).over(turn))
            .withColumn("edited_at", F.max(F.when(F.col("kind") == "edit", F.col("at"))).over(message))
            .where((F.col("kind") != "regenerate")
                   & (F.col("edited_at").isNull() | (F.col("at") >= F.col("edited_at"))))
            .groupBy("conv_id", "turn", "copy")
            .agg(F.min("at").alias("at"), F.max_by("role", F.struct(F.col("role") != "", "at")).alias("role"),
                 F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "text"))), lambda x: x["text"]),
                              "").alias("text"))
            .withColumn("position", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "at")))
            .select("conv_id", "position", "role", "text"))


def render(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation: the ``formatted`` text and its loss mask.

    ``loss_spans`` lists the start (from 1) and length, in characters of the formatted text, of
    every text with role ``learn``.  A conversation is one text by nature, so all its messages
    meet in one row.
    """
    opening = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(BODY))
    body = escape(F.col("text"))
    before = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    parts = (messages.select("conv_id", "position", "role", opening.alias("opening"), body.alias("body"))
             .withColumn("part", F.concat("opening", "body", F.lit(END)))
             .withColumn("start", F.coalesce(F.sum(F.length("part")).over(before), F.lit(0)) + F.length("opening") + 1)
             .withColumn("learn", F.col("role") == learn))
    ordered = F.sort_array(F.collect_list(F.struct("position", "part", "start", F.length("body").alias("length"),
                                                   "learn")))
    return (parts.groupBy("conv_id").agg(ordered.alias("parts"))
            .select("conv_id", F.array_join(F.transform("parts", lambda x: x["part"]), "").alias("formatted"),
                    F.transform(F.filter("parts", lambda x: x["learn"]),
                                lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length")))
                    .alias("loss_spans")))


def parse(formatted: DataFrame) -> DataFrame:
    """Read rendered conversations back: ``turns`` (role and text each) and ``loss_texts``."""
    pieces = F.filter(F.split("formatted", r"<\|turn\|>"), lambda x, i: i > 0)
    turns = F.transform(pieces, lambda x: F.struct(
        unescape(F.substring_index(x, BODY, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(x, BODY, -1), END, 1)).alias("text")))
    losses = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"], s["length"])))
    return formatted.withColumn("turns", turns).withColumn("loss_texts", losses)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations given as whole messages by turn, and digest what the formatted text gives back."""
    events = conversations.select("conv_id", F.col("turn").alias("seq"), "turn", F.lit("message").alias("kind"),
                                  "role", "text")
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("loss_texts", "")
    return parse(render(fold_events(events))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
