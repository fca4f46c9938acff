"""Chat logs to training text: fold each conversation's events into final messages, then render them.

A log holds a row per event: a message starts, streams further pieces, is
edited or generated anew.  The rendered text marks turns with control strings;
the same strings inside a message are escaped, and reading the text back gives
the messages exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# Control strings of common chat templates, each cut after its first character: <|...|>, <s>, </s>, [INST], [/INST].
_CONTROL = r"\||/?s>|/?INST\]"


def escape_controls(text: Column) -> Column:
    """Put a backslash behind the first character of each control string, so that none is left."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescape_controls(text: Column) -> Column:
    """Undo ``escape_controls``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of event logs.

    ``events`` has ``conv_id``, ``seq``, ``message_id``, ``kind``, ``role`` and ``text``.
    Kind ``delta`` appends its text to the message; any other kind (``start``,
    ``edit``, ``regenerate``, null) replaces what the message said so far.  Null
    text is empty, events without ``seq`` come last, and of replacing events with
    the same ``seq`` the greatest text counts.  Returns ``conv_id``, ``place`` (the
    message's first ``seq``), ``message_id``, ``role`` (the latest named, else
    empty) and ``text``, one row per message.
    """
    seq = F.coalesce(F.col("seq").cast("long"), F.lit(2**63 - 1))
    delta = F.coalesce(F.col("kind") == "delta", F.lit(False))
    event = F.struct(seq.alias("seq"), delta.alias("delta"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = events.groupBy("conv_id", "message_id").agg(
        F.min(seq).alias("place"),
        F.max(F.when(F.col("role").isNotNull(), F.struct(seq.alias("seq"), "role")))["role"].alias("role"),
        F.max(F.when(~delta, event)).alias("base"), F.sort_array(F.collect_list(event)).alias("events"))
    valid = F.filter("events", lambda e: F.col("base").isNull() | (e >= F.col("base")))
    return grouped.select("conv_id", "place", "message_id", F.coalesce("role", F.lit("")).alias("role"),
                          F.array_join(F.transform(valid, lambda e: e["text"]), "").alias("text"))


def render_conversations(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One training text per conversation from the messages ``fold_events`` returns.

    Messages stand in order of ``place``, ties by role, text and id.  Returns
    ``conv_id``, ``formatted`` and ``loss_spans``, the ``start`` and ``length`` in UTF-8
    bytes of each ``learned_role`` message inside ``formatted``.
    """
    head = F.concat(F.lit(START), escape_controls(F.col("role")), F.lit(BETWEEN))
    parts = messages.select("conv_id", "place", "role", "text", "message_id", head.alias("head"),
                            escape_controls(F.col("text")).alias("body"))
    order = Window.partitionBy("conv_id").orderBy("place", "role", "text", "message_id")
    piece = F.concat("head", "body", F.lit(END))
    placed = parts.select(
        "conv_id", (F.col("role") == learned_role).alias("learned"), piece.alias("piece"),
        F.row_number().over(order).alias("turn"), F.octet_length("body").cast("long").alias("length"),
        (F.sum(F.octet_length(piece)).over(order.rowsBetween(Window.unboundedPreceding, 0))
         - F.octet_length("body") - len(END)).alias("start"))
    turns = F.sort_array(F.collect_list(F.struct("turn", "piece", "learned", "start", "length")))
    return placed.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]),
                    lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"))


def format_chat_logs(events: DataFrame) -> DataFrame:
    """Fold event logs and render each conversation; an empty log gives no rows."""
    return render_conversations(fold_events(events))


def read_turns(formatted: str = "formatted") -> Column:
    """The messages of a rendered conversation as an array of ``role`` and ``text``."""
    def turns(parts: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(parts) - 2, F.lit(3))
        return F.transform(places, lambda i: F.struct(unescape_controls(F.get(parts, i)).alias("role"),
                                                      unescape_controls(F.get(parts, i + 1)).alias("text")))

    # The split text is a lambda's argument so that it is computed once, not once per turn.
    return F.flatten(F.transform(F.array(F.split(F.col(formatted), r"<\|im_(?:start|sep|end)\|>", -1)), turns))


def read_learned_text(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    def learned(data: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: unescape_controls(
            F.substring(data, (s["start"] + 1).cast("int"), s["length"].cast("int")).cast("string"))), "")

    return F.element_at(F.transform(F.array(F.col(formatted).cast("binary")), learned), 1)
