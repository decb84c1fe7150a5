r"""Render conversations as training text that a deterministic parser reads back without loss.

A turn is rendered as ``<turn:ROLE>``, a line break, the text and ``</turn>``
with a line break.  Control strings (``<turn:`` and ``</turn>`` anywhere,
``>`` before a line break in a role) are quoted inside roles and texts by one
more backslash after their first character, and the parser takes one away, so
quoting is reversible for any text.  Each turn is first rendered as it is and
parsed; only turns that come back changed are quoted.

One conversation is one training text, so its turns meet in one row.  All
steps are DataFrame functions of linear cost, also for very long
conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<turn:", "</turn>\n"
_MARKS, _ROLE_END = r"(turn:|/turn>)", "\n"
_QUOTE_TEXT = [(r"<(\\*)" + _MARKS, r"<\\$1$2")]
_QUOTE_ROLE = [*_QUOTE_TEXT, (r">(\\*)" + _ROLE_END, r">\\$1" + _ROLE_END)]
_UNQUOTE_TEXT = [(r"<\\(\\*)" + _MARKS, "<$1$2")]
_UNQUOTE_ROLE = [*_UNQUOTE_TEXT, (r">\\(\\*)" + _ROLE_END, ">$1" + _ROLE_END)]


def _replace(value: Column, rules: list[tuple[str, str]]) -> Column:
    for pattern, put in rules:
        value = F.regexp_replace(value, F.lit(pattern), F.lit(put))
    return value


def parse_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation: an array of ``role, text``."""
    pieces = F.split(formatted, START)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, ">\n", 1)
        text = F.substring_index(F.substr(piece, F.length(role) + 3), "</turn>", 1)
        return F.struct(_replace(role, _UNQUOTE_ROLE).alias("role"), _replace(text, _UNQUOTE_TEXT).alias("text"))

    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces) - 1), turn)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role",
                         text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conversation, formatted, loss_spans``.

    ``loss_spans`` lists the texts to train on (those of ``trained_role``) as
    ``start, length`` in bytes of the UTF-8 form of ``formatted``.  Null roles
    and texts are empty.  Turns with equal ``order`` follow each other by role
    and text, repeated rows are repeated turns, and rows without a conversation
    id form one conversation with a null id.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(order).alias("place"),
                        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))

    def rendered(r: Column, t: Column) -> Column:
        return F.concat(F.lit(START), r, F.lit(">\n"), t, F.lit(END))

    plain = rendered(F.col("role"), F.col("text"))
    same = parse_turns(plain) == F.array(F.struct(F.col("role").alias("role"), F.col("text").alias("text")))
    chosen = rows.withColumn("same", same).select(
        "conversation", "place", "role", "text",
        F.when(F.col("same"), F.col("role")).otherwise(_replace(F.col("role"), _QUOTE_ROLE)).alias("out_role"),
        F.when(F.col("same"), F.col("text")).otherwise(_replace(F.col("text"), _QUOTE_TEXT)).alias("out_text"))
    pieces = chosen.select("conversation", "place", "role", "text", rendered(F.col("out_role"), F.col("out_text")).alias("piece"),
                           F.octet_length("out_text").cast("long").alias("length"))
    in_order = Window.partitionBy("conversation").orderBy("place", "role", "text")
    placed = pieces.withColumns({
        "number": F.row_number().over(in_order),
        "end": F.sum(F.octet_length("piece").cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))})
    span = F.when(F.col("role") == trained_role, F.struct(
        (F.col("end") - len(END) - F.col("length")).alias("start"), F.col("length").alias("length")))
    gathered = placed.groupBy("conversation").agg(
        F.sort_array(F.collect_list(F.struct("number", "piece"))).alias("pieces"), F.sort_array(F.collect_list(span)).alias("loss_spans"))
    return gathered.select(F.col("conversation"), F.array_join("pieces.piece", "").alias("formatted"), "loss_spans")


def loss_text(formatted: str = "formatted", loss_spans: str = "loss_spans") -> Column:
    """All text under the loss mask, unquoted, one span after the other."""
    # the one-element array binds the bytes once; each span then copies only its own part
    held = F.array(F.struct(F.col(formatted).cast("binary").alias("bytes"), F.col(loss_spans).alias("spans")))
    return F.element_at(F.transform(held, lambda h: F.array_join(F.transform(h["spans"], lambda s: _replace(
        F.substring(h["bytes"], s["start"].cast("int") + 1, s["length"].cast("int")).cast("string"), _UNQUOTE_TEXT)), "")), 1)


def formatting_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of what the parser and the loss mask read back from the rendered text."""
    turns = parse_turns(F.col("formatted"))
    read = formatted.select("conversation", "formatted", turns.alias("turns"), loss_text().alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("conversation"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
