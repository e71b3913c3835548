"""Training text of whole conversations, built from turn rows with Spark expressions only.

A message opens with ``<turn role>`` and closes with ``</turn>``, each on a
line of its own; ``<next>`` separates turns that one role takes in a row::

    <turn user>
    What is 2 + 2?
    </turn>
    <turn assistant>
    4.
    </turn>

Marks inside a text get one backslash more than they had. A real mark follows
a line break or starts the text, never a backslash, so ``read_chat`` gets
every role and text back as they were.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

OPEN, NEXT, CLOSE = "<turn ", "<next>", "</turn>"
_MARKS = "|".join((OPEN, NEXT, CLOSE))


def escape(text: Column) -> Column:
    """``text`` with one more backslash before each mark."""
    return F.regexp_replace(text, rf"(\\*(?:{_MARKS}))", r"\\$1")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, rf"\\(\\*(?:{_MARKS}))", "$1")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often a lambda inside reads it."""
    return F.transform(F.array(value), body)[0]


def _messages(turns: Column) -> Column:
    """Sorted turns as one struct (role, texts) for each stretch of the same role."""

    def cut(turns: Column) -> Column:
        def differs(turn: Column, at: Column) -> Column:
            return (at == 0) | (turn["role"] != F.get(turns, at - 1)["role"])

        first = F.filter(F.transform(turns, lambda t, i: F.when(differs(t, i), i)), lambda i: i.isNotNull())

        def merged(first: Column) -> Column:
            def message(start: Column, at: Column) -> Column:
                end = F.coalesce(F.get(first, at + 1), F.size(turns))
                texts = F.transform(F.slice(turns, start + 1, end - start), lambda t: t["text"])
                return F.struct(F.get(turns, start)["role"].alias("role"), texts.alias("texts"))

            return F.transform(first, message)

        return _let(first, merged)

    return _let(turns, cut)


def _segments(message: Column, learnt: str) -> Column:
    """Marks and escaped texts of a message, in order; only texts of the role ``learnt`` count for the loss."""
    role = F.concat(F.lit(OPEN), F.url_encode(message["role"]), F.lit(">\n"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    texts = F.transform(message["texts"], lambda text, i: F.array(
        segment(F.when(i == 0, role).otherwise(F.lit(f"\n{NEXT}\n")), F.lit(False)),
        segment(escape(text), message["role"] == learnt)))
    return F.concat(F.flatten(texts), F.array(segment(F.lit(f"\n{CLOSE}\n"), F.lit(False))))


def format_chats(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", learnt: str = "assistant") -> DataFrame:
    """conv_id, formatted and segments of each conversation.

    ``formatted`` is the training text: all ``segments`` joined. A segment has
    its ``text`` and whether it counts for the loss, which only the texts of
    the role ``learnt`` do, without any mark.

    Turns are ordered by number, those without one first, equal numbers by
    role and text. A null role or text counts as empty, repeated rows are
    turns like others, and rows without a conversation form one of their own.
    A conversation is one row, so it has to fit into a task's memory.
    """
    row = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                   F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    segments = F.flatten(F.transform(_messages(F.col("turns")), lambda m: _segments(m, learnt)))
    return found.select("conv_id", F.inline(F.array(_let(segments, lambda s: F.struct(
        F.array_join(F.transform(s, lambda x: x["text"]), "").alias("formatted"), s.alias("segments"))))))


def read_chat(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""

    def turns(message: Column) -> Column:
        role = F.url_decode(F.regexp_extract(message, f"^{OPEN}([^>]*)>", 1))
        body = F.regexp_replace(message, rf"^{OPEN}[^>]*>\n", "")
        return F.transform(F.split(body, f"\n{NEXT}\n", -1),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    messages = F.filter(F.split(formatted, f"\n{CLOSE}\n", -1), lambda m: m != "")
    return F.flatten(F.transform(messages, turns))


def learnt_text(segments: Column) -> Column:
    """All text that counts for the loss, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
