"""Chat formatting of typed content parts.

A turn's content is a list of parts.  A visitor with one rule per part type flattens
them into text in their order: text parts are escaped, and image, audio and document parts
become numbered placeholders.  Each attachment is recorded with its reference and the
number of tokens that its placeholder stands for once a model expands it.

Template: ``<|turn|>role<|says|>text<|end|>`` and a newline per turn.  In roles and texts
every backslash and every ``|`` gets a backslash before it.  As that is done character by character,
no text can hold a control string, also none split over several parts, and every text can be
read back exactly.  The loss mask covers the texts of the learnt role, without its attachments.

Defined results: turns are ordered by turn number, then role and text, nulls first; repeated rows
stay.  Null roles, texts and part lists are empty.  Parts of an unknown type become ``file``
placeholders of no tokens.  Conversations with a null id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_TYPE = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>\n"
#: Tokens of an attachment: one per image patch of this many pixels a side, per part of a second, and per page.
PATCH_PIXELS, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 512


def escape(text: Column) -> Column:
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\|"), F.lit("|")), F.lit("\\\\"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """A part list that holds one text."""
    absent = {"uri": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            *[F.lit(None).cast(kind).alias(name) for name, kind in absent.items()]))


def _expanded(part: Column) -> Column:
    """Tokens that an attachment's placeholder stands for."""
    patches = F.ceil(part["width"] / PATCH_PIXELS) * F.ceil(part["height"] / PATCH_PIXELS)
    return F.coalesce(F.when(part["kind"] == "image", patches)
                      .when(part["kind"] == "audio", F.ceil(part["seconds"] * TOKENS_PER_SECOND))
                      .when(part["kind"] == "document", part["pages"] * TOKENS_PER_PAGE), F.lit(0)).cast("long")


def _kind(part: Column) -> Column:
    return F.when(part["kind"].isin("image", "audio", "document"), part["kind"]).otherwise("file")


def visit(parts: Column) -> tuple[Column, Column]:
    """The flat pieces of a part list, each with whether it ``is_text``, and its attachments in order."""
    attached = F.filter(parts, lambda p: ~p["kind"].eqNullSafe("text"))
    number = lambda i: F.size(F.filter(F.slice(parts, 1, i + 1), lambda p: ~p["kind"].eqNullSafe("text")))
    placeholder = lambda p, i: F.concat(F.lit("<|"), _kind(p), F.lit(":"), number(i).cast("string"), F.lit("|>"))
    is_text = lambda p: p["kind"].eqNullSafe("text")
    flat = F.transform(parts, lambda p, i: F.struct(F.when(is_text(p), escape(p["text"])).otherwise(placeholder(p, i)).alias("piece"), is_text(p).alias("is_text")))
    records = F.transform(attached, lambda p, i: F.struct((i + 1).alias("number"), _kind(p).alias("kind"), p["uri"].alias("uri"), _expanded(p).alias("tokens")))
    return flat, records


def _text_spans(flat: Column) -> Column:
    """Where the texts stand among the joined pieces, as offsets and lengths; neighbouring texts are one span."""
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(found: Column, part: Column) -> Column:
        size, spans = F.length(part["piece"]), found["spans"]
        last = F.get(spans, F.size(spans) - 1)
        joins = (F.size(spans) > 0) & (last["start"] + last["length"] == found["at"])
        longer = F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(F.struct(last["start"].alias("start"), (last["length"] + size).alias("length"))))
        more = F.concat(spans, F.array(F.struct(found["at"].alias("start"), size.alias("length"))))
        return F.struct((found["at"] + size).alias("at"), F.when(~part["is_text"], spans).when(joins, longer).otherwise(more).alias("spans"))

    return F.aggregate(flat, nothing, add)["spans"]


def format_chats(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts",
                 learnt_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted``, the ``loss_mask`` as spans of characters (from 1) in it,
    and its ``attachments`` with the place of their turn."""
    flat, records = visit(F.coalesce(F.col(parts), F.array().cast(f"array<{PART_TYPE}>")))
    head = F.concat(F.lit(TURN), escape(F.col(role)), F.lit(SAYS))
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                        head.alias("head"), F.array_join(F.transform(flat, lambda p: p["piece"]), "").alias("body"), _text_spans(flat).alias("spans"),
                        records.alias("records"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    size = F.length("head").cast("long") + F.length("body") + len(END)
    placed = (rows.withColumn("place", F.row_number().over(in_order))
              .withColumn("begins", F.sum(size).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - size + 1))
    learnt = F.when(F.col("role") == learnt_role, F.transform(
        "spans", lambda span: F.struct((F.col("begins") + F.length("head") + span["start"]).alias("start"), span["length"].alias("length"))))
    chat = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "place", F.concat("head", "body", F.lit(END)).alias("piece"), learnt.alias("learnt"), "records"))).alias("turns"))
    return chat.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.flatten(F.filter(F.transform("turns", lambda t: t["learnt"]), lambda spans: spans.isNotNull())).alias("loss_mask"),
        F.flatten(F.transform("turns", lambda t: F.transform(t["records"], lambda r: F.struct(t["place"].alias("turn_no"), r["number"].alias("number"), r["kind"].alias("kind"), r["uri"].alias("uri"), r["tokens"].alias("tokens"))))).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat as structs of ``role`` and ``text``, unescaped."""
    pieces = F.filter(F.split(formatted, r"\Q" + TURN + r"\E"), lambda p: p != "")
    halves = F.transform(pieces, lambda p: F.split(F.substr(p, F.lit(1), F.length(p) - len(END)), r"\Q" + SAYS + r"\E", 2))
    return F.transform(halves, lambda h: F.struct(unescape(h[0]).alias("role"), unescape(h[1]).alias("text")))


def read_learnt(formatted: Column, loss_mask: Column) -> Column:
    """The texts under the loss mask in order, unescaped."""
    return F.transform(loss_mask, lambda span: unescape(F.substr(formatted, span["start"].cast("int"), span["length"])))
