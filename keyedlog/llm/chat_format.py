"""Training text from logs of chat events.

A log holds whole messages, streamed pieces, edits and regenerations.  Each message is folded to its
final text, and each conversation is rendered with marks around its turns.  The pieces of a
rendered conversation say which of them a model is trained to write: what assistants said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Text in which no control string can begin: ``<|`` gets a backslash, and one more if it had some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _header(role: Column) -> Column:
    """A role on one line."""
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n"))


def _role(header: Column) -> Column:
    return unescape(F.replace(F.replace(header, F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\")))


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of every message in a log of events (``conv_id``, ``turn``,
    ``seq``, ``kind``, ``role``, ``text``).

    ``delta`` adds to a message; ``message``, ``edit`` and ``regenerate`` start it anew with their own
    text.  Null texts add nothing.  A message has the role of its last event that names one.
    """
    log = F.sort_array(F.collect_list(F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))))
    folded = events.groupBy("conv_id", "turn").agg(log.alias("log"))
    anew = F.expr("coalesce(array_max(transform(filter(log, e -> e.kind <> 'delta'), e -> e.seq)), log[0].seq)")
    return folded.withColumn("anew", anew).select(
        "conv_id", "turn", F.expr("coalesce(try_element_at(filter(log.role, r -> r is not null), -1), '')").alias("role"),
        F.expr("array_join(transform(filter(log, e -> e.seq >= anew), e -> e.text), '')").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """``conv_id, pieces, text`` for every conversation: ``text`` is the joined ``pieces``, and a piece's
    ``loss`` marks what an assistant said."""
    turn = F.array(
        F.struct(F.concat(F.lit(START), _header(F.col("role")), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(F.col("text")).alias("text"), (F.col("role") == "assistant").alias("loss")),
        F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")))
    turns = messages.select("conv_id", "turn", turn.alias("pieces"))
    pieces = F.flatten(F.sort_array(F.collect_list(F.struct("turn", "pieces")))["pieces"])
    return turns.groupBy("conv_id").agg(pieces.alias("pieces")).withColumn("text", F.array_join("pieces.text", ""))


def format_conversations(events: DataFrame) -> DataFrame:
    """Rendered conversations of a log of chat events; see :func:`final_messages` and :func:`render`."""
    return render(final_messages(events))


def read_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a rendered conversation."""
    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(head) + 2, F.length(part) - F.length(head) - len(END) - 2)
        return F.struct(_role(head).alias("role"), unescape(body).alias("text"))
    parts = F.split(text, r"<\|im_start\|>")
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)
