"""Write conversations as training text that can be read back turn by turn.

A turn is written as ``<|start|>role<|message|>text<|end|>``.  A role or text may
itself hold such strings, or something that looks like an escaped one.  Every
turn is therefore read back right after it is written.  If that doesn't give the
same role and text, its control strings are escaped, and it is read back again.

Escaping puts one more backslash after the ``<`` of every ``<|``, ``<\\|``,
``<\\\\|`` and so on; reading takes one away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
# The role whose texts are learnt.
LEARNT_ROLE = "assistant"


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``role, text``.

    Text outside of a turn gives an element with nulls.
    """
    def turn(written: Column) -> Column:
        parts = F.split(written, r"<\|message\|>", -1)
        whole = written.startswith(START) & (F.size(parts) == 2)
        role = F.when(whole, F.substr(F.get(parts, F.lit(0)), F.lit(len(START) + 1)))
        return F.struct(_unescaped(role).alias("role"), _unescaped(F.when(whole, F.get(parts, F.lit(1)))).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"<\|end\|>", -1), lambda x: x != ""), turn)


def _written(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(MESSAGE), text, F.lit(END))


def _reads_back(role: Column, text: Column, written_role: Column, written_text: Column) -> Column:
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    return read_turns(_written(written_role, written_text)).eqNullSafe(source)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, segments``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  The
    texts of ``segments`` joined are the formatted conversation.  ``learnt`` marks
    those that count for the loss: the texts of the assistant, without the
    strings around them.

    A null role or text counts as empty.  Turns with the same number are all
    kept, in the order of role and text.  Turns without a ``conv_id`` make one
    conversation.  An empty table gives an empty table.

    Each turn is written and checked before the rows of a conversation meet.
    """
    role, text = F.col("role"), F.col("text")
    plain = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    checked = plain.withColumn("as_is", _reads_back(role, text, role, text)).select(
        "conv_id",
        "turn",
        "role",
        "text",
        F.when(F.col("as_is"), role).otherwise(_escaped(role)).alias("written_role"),
        F.when(F.col("as_is"), text).otherwise(_escaped(text)).alias("written_text"),
    )
    written_role, written_text = F.col("written_role"), F.col("written_text")
    unreadable = F.raise_error(F.lit("a turn can't be read back")).cast("string")
    sure = F.when(_reads_back(role, text, written_role, written_text), written_text).otherwise(unreadable)
    parts = F.array(
        F.struct(F.concat(F.lit(START), written_role, F.lit(MESSAGE)).alias("text"), F.lit(False).alias("learnt")),
        F.struct(sure.alias("text"), (role == LEARNT_ROLE).alias("learnt")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("learnt")),
    )
    placed = checked.select("conv_id", F.struct("turn", "role", "text", parts.alias("parts")).alias("placed"))
    in_order = F.array_sort(F.collect_list("placed"))
    return placed.groupBy("conv_id").agg(F.flatten(F.transform(in_order, lambda x: x["parts"])).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The formatted conversation as one text."""
    return F.array_join(segments["text"], "")


def learnt_text(segments: Column) -> Column:
    """All text that counts for the loss, as it was before it was written."""
    return F.array_join(F.transform(F.filter(segments, lambda x: x["learnt"]), lambda x: _unescaped(x["text"])), "")
