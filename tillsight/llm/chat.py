"""Chat training examples: one for every assistant turn, with all earlier turns as its context."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that tokenizers of chat models read as control tokens.
CONTROL = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
REPLY_ROLE = "assistant"

_TAILS = "|".join(re.escape(mark[1:]) for mark in CONTROL)


def escape(text: Column) -> Column:
    """``text`` without control strings: a backslash follows their first character, one more if there are some already."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_TAILS})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_TAILS})", r"$1$2")


def _turn(turn: Column) -> Column:
    return F.concat(F.lit(START), turn["role"], F.lit("\n"), turn["text"], F.lit(f"{END}\n"))


def training_examples(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Examples of all conversations: ``conv_id, example, formatted, loss_start, loss_end``.

    Each assistant turn gives an example: every turn before it, then the reply
    itself, of which alone ``loss_start`` to ``loss_end`` (code points from 0,
    end excluded) is trainable.  Turns after the last reply, or all turns where there is no
    reply, follow in one more example without trainable text, so nothing is lost.

    A turn reads ``<|im_start|>role``, a line end, its text and ``<|im_end|>``.
    Control strings in texts and roles are escaped, and line ends in roles become blanks.
    Turns are ordered by number, then role and text; null numbers come first.
    Null texts and roles are empty.  Repeated rows are turns of their own.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.regexp_replace(escape(F.coalesce(F.col(role_col), F.lit(""))), "\n", " ").alias("role"),
        escape(F.coalesce(F.col(text_col), F.lit(""))).alias("text"),
    )
    whole = conversations.groupBy(F.col(id_col).alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    count = F.size("turns")
    last = F.transform(
        F.filter(F.sequence(F.lit(1), count), lambda i: (F.element_at("turns", i)["role"] == REPLY_ROLE) | (i == count)), lambda i: i
    )
    cut = whole.select("conv_id", "turns", F.posexplode(last).alias("example", "last"))
    reply = F.element_at("turns", F.col("last"))
    context = F.array_join(F.transform(F.slice("turns", 1, F.col("last") - 1), _turn), "")
    opening = F.concat(F.col("context"), F.lit(START), F.col("reply.role"), F.lit("\n"))
    end = F.length("opening") + F.when(F.col("reply.role") == REPLY_ROLE, F.length("reply.text")).otherwise(0)
    return (
        cut.select("conv_id", "example", reply.alias("reply"), context.alias("context"))
        .withColumn("opening", opening)
        .select(
            "conv_id",
            "example",
            F.concat("opening", "reply.text", F.lit(f"{END}\n")).alias("formatted"),
            F.length("opening").alias("loss_start"),
            end.alias("loss_end"),
        )
    )


def trainable_text(formatted: Column, start: Column, end: Column) -> Column:
    """The reply that an example trains on, as it was before escaping."""
    return unescape(F.substring(formatted, start + 1, end - start))


def read_turns(formatted: Column) -> Column:
    """Turns of an example, as an array of ``role`` and ``text``."""
    marked = F.split(formatted, re.escape(f"{END}\n"))
    turns = F.slice(marked, 1, F.size(marked) - 1)

    def parts(turn: Column) -> Column:
        head = F.locate("\n", turn)
        return F.struct(
            unescape(F.substring(turn, len(START) + 1, head - len(START) - 1)).alias("role"),
            unescape(F.substring(turn, head + 1, F.length(turn))).alias("text"),
        )

    return F.transform(turns, parts)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and trainable text, read back from its examples.

    ``turns_sha256`` covers role, line end, text and line end of every turn;
    ``loss_sha256`` all trainable text in order.  ``formatted_chars`` adds up all examples.
    """
    loss = trainable_text(F.col("formatted"), F.col("loss_start"), F.col("loss_end"))
    read = examples.select("conv_id", "example", loss.alias("loss"), F.length("formatted").alias("chars"), "formatted")
    whole = read.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("longest"),
        F.array_sort(F.collect_list(F.struct("example", "loss"))).alias("losses"),
        F.sum("chars").alias("formatted_chars"),
    )
    all_loss = F.array_join(F.col("losses.loss"), "")
    plain = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.withColumn("turns", read_turns(F.col("longest"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(plain, 256).alias("turns_sha256"),
        F.length(all_loss).cast("long").alias("loss_chars"),
        F.sha2(all_loss, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
