"""Training examples from conversations: every assistant turn with all that came before it.

A conversation is written once, turn after turn, in a template of control strings. Each assistant
turn then gives one example: the text up to the end of that turn, in which only the reply itself is
trained. The examples of a conversation are beginnings of the same text, cut out one at a
time, so a task holds one conversation and one example and not all examples at once.

Control strings inside texts, of this template or other common ones, are broken by a backslash after their
first character, and one more where a text already has some; ``unescape`` takes it out again. So a text can
never pass for a turn, and every conversation can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is START + role + line break + text + END.
START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"

#: What may follow the first character of a control string: turn marks, instruction marks, sentence marks.
_CONTROL = r"\|[A-Za-z0-9_]+\|>|/?INST\]|/?SYS>>|/?s>"
_PLAIN = rf"([<\[])(\\*)({_CONTROL})"
_BROKEN = rf"([<\[])\\(\\*)({_CONTROL})"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_PLAIN), F.lit(r"$1\\$2$3"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_BROKEN), F.lit("$1$2$3"))


def prefix_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per assistant turn: ``(conversation, example, last, text, loss_start, loss_end, trained)``.

    ``text`` ends with the turn to train, and ``loss_start`` and ``loss_end`` are code point offsets of the reply
    in it. Turns stand in the order of their numbers, null first, and equal numbers in the order of role
    and text; repeated rows stay. A null text is empty and a null role has no name. If the last turn
    is not the assistant's, one more example with ``trained`` false and an empty span holds the whole conversation, so that
    no turn is lost. ``last`` marks the longest example. Other columns are not read.
    """
    said = turns.select(
        F.col(conversation).alias("conversation"),
        F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.coalesce(text, F.lit("")).alias("text")).alias("said"),
    )
    ordered = said.groupBy("conversation").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    written = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), F.coalesce(F.url_encode(t["role"]), F.lit("")), F.lit("\n")).alias("head"),
        escape(t["text"]).alias("body"),
        F.coalesce(t["role"] == TRAINED_ROLE, F.lit(False)).alias("trained"),
    ))
    marks = F.aggregate(
        "written",
        F.array().cast("array<struct<start: int, end: int, trained: boolean>>"),
        lambda found, part: F.array_append(found, _mark(F.coalesce(F.try_element_at(found, F.lit(-1))["end"] + len(END), F.lit(0)), part)),
    )
    whole = ordered.select("conversation", written.alias("written")).select(
        "conversation", marks.alias("marks"),
        F.array_join(F.transform("written", lambda part: F.concat(part["head"], part["body"], F.lit(END))), "").alias("whole"),
    )
    final = F.try_element_at("marks", F.lit(-1))["end"]
    cuts = F.filter("marks", lambda mark: mark["trained"] | (mark["end"] == final))
    return whole.select("conversation", "whole", final.alias("final"), F.posexplode(cuts).alias("example", "mark")).select(
        F.col("conversation").alias(conversation), "example", (F.col("mark.end") == F.col("final")).alias("last"),
        F.col("whole").substr(F.lit(1), F.col("mark.end") + len(END)).alias("text"),
        F.when(F.col("mark.trained"), F.col("mark.start")).otherwise(F.col("mark.end")).alias("loss_start"),
        F.col("mark.end").alias("loss_end"), F.col("mark.trained").alias("trained"),
    )


def _mark(at: Column, part: Column) -> Column:
    """Where the text of a turn starts and ends when the turn begins at ``at``."""
    start = at + F.length(part["head"])
    return F.struct(start.alias("start"), (start + F.length(part["body"])).alias("end"), part["trained"].alias("trained"))


def turns_of(text: Column) -> Column:
    """The turns of an example as an array of (role, text), read back from its text."""
    return F.transform(
        F.filter(F.split(text, F.lit(r"<\|im_end\|>\n")), lambda part: part.startswith(START)),
        lambda part: F.struct(
            F.url_decode(F.substring_index(part.substr(F.lit(len(START) + 1), F.length(part)), "\n", 1)).alias("role"),
            unescape(part.substr(F.locate("\n", part) + 1, F.length(part))).alias("text"),
        ),
    )


def reply_of(text: Column, start: Column, end: Column) -> Column:
    """The text under the loss mask of an example, as it was said."""
    return unescape(text.substr(start + 1, end - start))


def conversation_digests(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Each conversation read back from its examples: what its turns said and what would be trained.

    ``turns_sha256`` digests role and text of every turn, ``loss_sha256`` all replies under the loss masks, in
    order. Equal digests before and after a change of template show that no text changed.
    """
    examples = prefix_examples(turns, conversation)
    read = examples.select(
        conversation, "example", F.length("text").alias("chars"), F.when(F.col("last"), F.col("text")).alias("whole"),
        F.when(F.col("trained"), reply_of(F.col("text"), F.col("loss_start"), F.col("loss_end"))).alias("reply"),
    )
    grouped = read.groupBy(conversation).agg(
        F.sum("chars").alias("formatted_chars"), F.try_element_at(F.collect_list("whole"), F.lit(1)).alias("whole"),
        F.sort_array(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", "reply")))).alias("replies"),
    ).select(
        conversation, "formatted_chars", turns_of(F.col("whole")).alias("turns"),
        F.array_join(F.transform("replies", lambda r: r["reply"]), "").alias("loss"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return grouped.select(
        conversation, F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss"), 256).alias("loss_sha256"), "formatted_chars",
    )
