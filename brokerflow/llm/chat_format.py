"""Chat transcripts as training text, in Spark expressions only.

A conversation's turns are sorted and neighbouring turns of one role merge into
one block::

    <|im_start|>assistant
    first text<|im_next|>second text<|im_end|>

The result is an array of segments. Their texts in a row are the formatted
conversation, and ``loss`` marks the segments that a model is trained to write:
the texts of the ``assistant`` role, without any marks.

Control strings inside texts are escaped and can be restored exactly: each
backslash is doubled, and then ``<|`` becomes ``<\\|``, which holds a single
backslash and so cannot come from a text. Role names have their line breaks
escaped as well.

Null text and null roles count as empty; rows without a turn number come first;
rows with equal turn numbers follow role and text; repeated rows are turns of
their own. Null conversation ids form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_chats(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``segments`` (``text``, ``loss``) of each conversation."""
    row = F.struct("turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    chats = turns.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    n = F.size("turns")
    role = lambda i: F.element_at("turns", i)["role"]
    heads = chats.select(
        "conv_id", "turns", F.filter(F.sequence(F.lit(1), n), lambda i: (i == 1) | (role(i) != role(F.greatest(i - 1, F.lit(1))))).alias("heads")
    )
    blocks = F.zip_with(
        "heads",
        F.concat(F.slice("heads", 2, n), F.array(n + 1)),
        lambda a, b: F.struct(role(a).alias("role"), F.slice("turns", a, b - a).alias("turns")),
    )

    def segment(text: Column, loss: Column | bool) -> Column:
        return F.struct(text.alias("text"), (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"))

    def segments(block: Column) -> Column:
        name = F.replace(escape(block["role"]), F.lit("\n"), F.lit("<\\n>"))
        texts = F.transform(
            block["turns"],
            lambda t, i: F.array(
                segment(F.when(i == 0, F.concat(F.lit(START), name, F.lit("\n"))).otherwise(NEXT), False),
                segment(escape(t["text"]), block["role"] == LEARNT_ROLE),
            ),
        )
        return F.concat(F.flatten(texts), F.array(segment(F.lit(END), False)))

    return heads.select("conv_id", F.flatten(F.transform(blocks, segments)).alias("segments"))


def formatted(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learnt_text(segments: Column) -> Column:
    """All text under the loss mask, as it stood in the conversation."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation was made from."""
    quoted = {mark: mark.replace("|", "\\|") for mark in (START, NEXT)}

    def turns(block: Column) -> Column:
        name = F.substring_index(block, "\n", 1)
        body = F.substring(block, F.length(name) + 2, F.length(block) - F.length(name) - 1 - len(END))
        role = unescape(F.replace(name, F.lit("<\\n>"), F.lit("\n")))
        return F.transform(F.split(body, quoted[NEXT], -1), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.split(text, quoted[START], -1)
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), turns))


def read_back(chats: DataFrame) -> DataFrame:
    """Counts and digests of what formatted ``chats`` hold, read from their segments."""
    text = chats.select("conv_id", formatted(F.col("segments")).alias("text"), learnt_text(F.col("segments")).alias("learnt"))
    read = text.select("*", read_turns(F.col("text")).alias("turns"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )
