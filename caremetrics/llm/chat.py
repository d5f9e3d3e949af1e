r"""Conversations as single training texts with a loss mask.

Every turn carries typed content parts: text, images, audio clips and documents.  Each part
becomes a piece of text in its place: text is escaped, anything else turns into a
placeholder, its reference is recorded, and the tokens it will expand to are counted.
A turn is written as

    <|im_start|>role<|im_sep|>content<|im_end|>

Control strings begin with `<|`.  Where a text itself holds `<`, any number of backslashes
and `|`, one more backslash is put in front of the `|`; taking it out again restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremetrics.llm.expressions import let

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Tokens that one unit of an attachment expands to: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}
PART = "struct<type:string,text:string,uri:string,units:long>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def text_part(text: Column) -> Column:
    """The parts of a turn that holds nothing but `text`."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"),
                            F.lit(None).cast("string").alias("uri"), F.lit(None).cast("long").alias("units")))


def _content(parts: Column) -> Column:
    """The written parts of a turn: texts escaped, and placeholders such as `<|image|>`.

    Neighbouring texts are escaped together, so no control string can arise where they meet.
    """
    def add(written: Column, part: Column) -> Column:
        placeholder = part["type"].isin(list(TOKENS_PER_UNIT))
        return F.when(placeholder, F.struct(
            F.concat(written["done"], escape(written["texts"]), F.lit("<|"), part["type"], F.lit("|>")).alias("done"),
            F.lit("").alias("texts"))).otherwise(F.struct(
                written["done"], F.concat(written["texts"], F.coalesce(part["text"], F.lit(""))).alias("texts")))
    nothing = F.struct(F.lit("").alias("done"), F.lit("").alias("texts"))
    return F.aggregate(parts, nothing, add, lambda written: F.concat(written["done"], escape(written["texts"])))


def _attachments(parts: Column) -> Column:
    """Reference and expanded token count of every part that is not text, in order."""
    def tokens(part):
        per_unit = F.lit(0)
        for kind, n in TOKENS_PER_UNIT.items():
            per_unit = F.when(part["type"] == kind, n).otherwise(per_unit)
        return per_unit * F.coalesce(part["units"], F.lit(1))
    return F.transform(F.filter(parts, lambda p: p["type"].isin(list(TOKENS_PER_UNIT))),
                       lambda p: F.struct(p["type"].alias("type"), p["uri"].alias("uri"),
                                          tokens(p).cast("long").alias("tokens")))


def format_conversations(df: DataFrame, parts: Column, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", loss_role: str = "assistant") -> DataFrame:
    """(conversation id, formatted, loss_spans, attachments, expanded_tokens): one row each.

    `parts` is an array of `PART` structs for each turn.  Turns follow `turn_col`; turns
    that share a number, or have none, follow by role and then by content.  `loss_spans` holds
    start and length, in characters from 0, of the contents spoken by `loss_role`.
    A NULL role, text or array of parts counts as empty; a part of an unknown type shows its text.
    Rows without a conversation id form one conversation.  Other columns are not read.
    """
    role = F.coalesce(F.col(role_col), F.lit(""))
    turns = df.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"),
        F.concat(F.lit(START), escape(role), F.lit(SEPARATOR)).alias("head"),
        _content(F.coalesce(parts, F.array().cast(f"array<{PART}>"))).alias("content"),
        F.coalesce(_attachments(parts), F.array().cast("array<struct<type:string,uri:string,tokens:long>>"))
        .alias("attachments"))
    in_order = Window.partitionBy("conv").orderBy("turn", "role", "content")
    before = F.sum(F.char_length("head") + F.char_length("content") + len(END)).over(
        in_order.rowsBetween(Window.unboundedPreceding, -1))
    placed = turns.select("*", F.row_number().over(in_order).alias("place"),
                          (F.coalesce(before, F.lit(0)) + F.char_length("head")).alias("start"))
    turn = F.struct("place", F.concat("head", "content", F.lit(END)).alias("written"), "attachments",
                    F.when(F.col("role") == loss_role,
                           F.struct("start", F.char_length("content").cast("long").alias("length"))).alias("loss"))
    whole = placed.groupBy("conv").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    attachments = F.flatten("turns.attachments")
    return whole.select(
        F.col("conv").alias(conv_col), F.array_join("turns.written", "").alias("formatted"),
        F.filter("turns.loss", lambda s: s.isNotNull()).alias("loss_spans"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("expanded_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of structs role, text.

    Placeholders stand in the text as written.
    """
    written = let(F.split(formatted, r"<\|im_end\|>"), lambda parts: F.slice(parts, 1, F.size(parts) - 1))

    def fields(turn):
        role = F.substring_index(turn, SEPARATOR, 1)
        return F.struct(unescape(F.replace(role, F.lit(START), F.lit(""))).alias("role"),
                        unescape(F.substring_index(turn, SEPARATOR, -1)).alias("text"))
    return F.transform(written, fields)


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, one span after another."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
