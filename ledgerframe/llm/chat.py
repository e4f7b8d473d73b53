"""Chat logs to training text, in DataFrame operations.

A log holds what happened to each message: streamed pieces, edits, regenerations. Folding
it gives the messages as they stood at the end; rendering writes each conversation as one
text whose turn marks can't be forged by what people wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What opens and closes a turn.
OPEN, CLOSE = "###", "</turn>"
_MARKS = f"({OPEN}|{CLOSE})"


def escape(text: Column) -> Column:
    """Put a backslash before every turn mark, and before backslashes in front of one."""
    return F.regexp_replace(text, rf"(\\*){_MARKS}", r"\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\(\\*){_MARKS}", "$1$2")


def fold_messages(events: DataFrame) -> DataFrame:
    """The final messages of a log: rows (conv_id, place, role, text).

    ``events`` has columns conv_id, seq, message, kind, role and text. In order of ``seq``
    a ``delta`` adds text to its message, an ``edit`` replaces what is there, and a
    ``regenerate`` clears it, with its own text, if any, as a start. ``place`` is the seq
    at which a message began. A message's role is the last one given. NULL text is empty,
    NULL role too; a NULL seq sorts first; of equal seqs the smaller kind and text come
    first; events of another kind add nothing. Other columns are ignored.
    """
    step = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    steps = F.sort_array(F.collect_list(step))
    told = events.groupBy("conv_id", "message").agg(F.min("seq").alias("place"), steps.alias("steps"))
    fresh = F.filter(F.sequence(F.lit(1), F.size("steps")), lambda k: F.element_at("steps", k)["kind"].isin("edit", "regenerate"))
    start = F.coalesce(F.array_max(fresh), F.lit(1))
    kept = F.filter(F.slice("steps", start, F.size("steps")), lambda s: s["kind"].isin("delta", "edit", "regenerate"))
    roles = F.filter(F.transform("steps", lambda s: s["role"]), lambda r: r.isNotNull())
    return told.select("conv_id", "message", "place", F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"), F.array_join(F.transform(kept, lambda s: s["text"]), "").alias("text"))


def render(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, text, and segments, the text in pieces.

    Each segment says whether it is to be learned from (``loss``): the messages of role
    ``learn`` are, marks and other messages aren't. Messages follow ``place``, then their
    id. A conversation is one text, so one task builds it.
    """
    head = F.concat(F.lit(f"{OPEN} "), F.url_encode("role"), F.lit(":\n"))
    turn = F.struct("place", "message", head.alias("head"), escape(F.col("text")).alias("body"), (F.col("role") == learn).alias("loss"))
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    pieces = F.transform("turns", lambda t: F.array(piece(t["head"], F.lit(False)), piece(t["body"], t["loss"]), piece(F.lit(f"\n{CLOSE}\n"), F.lit(False))))
    out = turns.select("conv_id", F.flatten(pieces).alias("segments"))
    return out.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("text"), "segments")


def parse(text: Column) -> Column:
    """The turns of a rendered text: an array of (role, text), as they were written."""
    parts = F.split(text, f"\n{CLOSE}\n", -1)
    head = rf"(?s)^{OPEN} ([^:]*):\n(.*)$"
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda t: F.struct(F.url_decode(F.regexp_extract(t, head, 1)).alias("role"), unescape(F.regexp_extract(t, head, 2)).alias("text")),
    )


def learned(segments: str | Column) -> Column:
    """All text under the loss mask, joined, as it was written."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
