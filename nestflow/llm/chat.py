"""Chat formatting of typed content parts.

A turn's content is a list of parts: text, images, audio and documents. A visitor walks
the parts in order and writes texts as they are and attachments as placeholders, noting
for each attachment where it belongs and how many tokens it will expand to. Turns are
joined into one text with control strings between them; the same strings inside a text
are escaped so that no text can pass for a turn, and can be restored exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: Tokens that one unit of an attachment expands to: an image tile, a second of sound, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}
#: What is escaped inside texts: the template's own strings and those that common tokenizers
#: turn into control tokens. Each begins with < or [ and has no other of these.
CONTROL = (START, MIDDLE, END, *PLACEHOLDERS.values(), "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

_REST = "|".join(re.escape(x[1:]) for x in CONTROL)
_PLAIN = rf"([<\[])(\\*)(?={_REST})"
_ESCAPED = rf"([<\[])\\(\\*)(?={_REST})"

#: Type of the ``content`` column: ``kind`` is text or a key of :data:`PLACEHOLDERS`.
CONTENT = "array<struct<kind: string, text: string, reference: string, units: int>>"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string, one more if there are some already."""
    return F.regexp_replace(text, _PLAIN, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def text_content(text: Column | str) -> Column:
    """Content of a single text part; null text gives no part."""
    text = F.col(text) if isinstance(text, str) else text
    part = F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("reference"), F.lit(None).cast("int").alias("units"))
    return F.when(text.isNotNull(), F.array(part)).otherwise(F.array()).cast(CONTENT)


def visit_parts(content: Column) -> Column:
    """Flatten parts to a struct of ``text`` and ``attachments``.

    Texts that follow each other are joined before they are escaped, so that a control
    string can't arise where they meet. Each attachment has its ``kind``, ``reference``,
    ``position`` in the text and ``tokens``. Parts that are null or of an unknown kind are left out,
    units that are null count as one.
    """
    kind_of = lambda values: F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"),
                     F.array().cast("array<struct<kind: string, reference: string, position: int, tokens: int>>").alias("attachments"))

    def visit(state: Column, part: Column) -> Column:
        placeholder = F.element_at(kind_of(PLACEHOLDERS), part["kind"])
        done = F.concat(state["done"], escape(state["open"]))
        attachment = F.struct(part["kind"].alias("kind"), part["reference"].alias("reference"), F.length(done).alias("position"),
                              (F.element_at(kind_of(TOKENS_PER_UNIT), part["kind"]) * F.coalesce(part["units"], F.lit(1))).alias("tokens"))
        text = F.struct(state["done"].alias("done"), F.concat(state["open"], F.coalesce(part["text"], F.lit(""))).alias("open"),
                        state["attachments"].alias("attachments"))
        other = F.struct(F.concat(done, placeholder).alias("done"), F.lit("").alias("open"),
                         F.concat(state["attachments"], F.array(attachment)).alias("attachments"))
        return F.when(part["kind"] == "text", text).when(placeholder.isNotNull(), other).otherwise(state)

    return F.aggregate(F.coalesce(content, F.array().cast(CONTENT)), start, visit,
                       lambda state: F.struct(F.concat(state["done"], escape(state["open"])).alias("text"), state["attachments"].alias("attachments")))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``content``.

    ``formatted`` is the whole text; ``loss_mask`` lists the ``start`` (from 0) and
    ``length`` of each stretch that is trained on, which is what the trained role says;
    ``attachments`` lists all attachments by position; ``expanded_tokens`` is the sum of their tokens.

    Turns are in the order of ``turn``, null first; equal numbers are ordered by role and
    text. A null role counts as empty. Rows without ``conv_id`` form one conversation.
    """
    visited = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), visit_parts(F.col("content")).alias("said"))
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(MIDDLE))
    visited = visited.select("conv_id", "turn", "role", head.alias("head"), "said.text", "said.attachments")
    piece = F.concat("head", "text", F.lit(END))
    before = F.sum(F.length(piece)).over(Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1))
    start = F.coalesce(before, F.lit(0)) + F.length("head")
    moved = F.transform("attachments", lambda x: x.withField("position", x["position"] + F.col("start")))
    placed = visited.withColumn("start", start).select("conv_id", F.struct(
        "start", F.length("text").alias("length"), (F.col("role") == trained_role).alias("trained"), piece.alias("piece"), moved.alias("attachments")).alias("turn"))
    joined = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    mask = F.transform(F.filter("turns", lambda x: x["trained"]), lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length")))
    attachments = F.flatten("turns.attachments")
    return joined.select("conv_id", F.array_join("turns.piece", "").alias("formatted"), mask.alias("loss_mask"), attachments.alias("attachments"),
                         F.aggregate(attachments, F.lit(0).cast("long"), lambda total, x: total + x["tokens"]).alias("expanded_tokens"))


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted text: structs of ``role`` and ``text``, unescaped."""
    ended = F.split(formatted, re.escape(END))
    begun = F.slice(ended, 1, F.size(ended) - 1)
    return F.transform(begun, lambda x: F.struct(
        unescape(F.substring_index(F.substr(x, F.lit(len(START) + 1)), MIDDLE, 1)).alias("role"),
        unescape(F.substring_index(x, MIDDLE, -1)).alias("text")))


def masked_text(formatted: Column, loss_mask: Column) -> Column:
    """What lies under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_mask, lambda x: unescape(F.substr(formatted, (x["start"] + 1).cast("int"), x["length"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations of plain texts and digest what can be read back from the result.

    ``turns_sha256`` covers role and text of each turn, each with a line end after it;
    ``loss_sha256`` and ``loss_chars`` the text under the loss mask. Two results are equal
    exactly if the conversations are, so that a change of template shows when it loses text.
    """
    made = format_conversations(conversations.select("conv_id", "turn", "role", text_content("text").alias("content")))
    made = made.withColumn("read", read_turns("formatted")).withColumn("loss", masked_text(F.col("formatted"), F.col("loss_mask")))
    lines = F.array_join(F.transform("read", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return made.select("conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
