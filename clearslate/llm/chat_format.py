r"""Formatting conversations for training, with the span of each turn and a loss mask.

The chat template is a black box: a function from turns to text.  Successive prefixes of
a conversation are rendered, and what a prefix adds to the one before it is its last
turn.  Rendering the turn once more with a placeholder for its text shows where in the
span the text stands.  A template that changes what it had written for earlier turns is
detected, and such a conversation gets no spans.

The template here marks each turn with control strings and puts a backslash into any
that a text holds, so the texts can be read back.  A conversation is one row of the
output; its turns must fit a task's memory.

Turns are ordered by number, then role, then text; repeated rows are turns of their own.
Null roles and texts count as empty.  Each row without a conversation id is a
conversation of its own, as nothing tells which belong together.  No turns give no rows.  Other columns are not carried.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearslate.operators.materialize import materialize

Turns = list[tuple[str, str]]  # role and text
Render = Callable[[Turns], str]

#: What stands before and after the text of a turn, by role; other roles are named in the text.
MARKS = {"system": ("[SYS] ", " [/SYS]\n"), "user": ("<s>[INST] ", " [/INST]"), "assistant": (" ", "</s>\n")}
OTHER = ("[TURN] ", " [/TURN]\n")
CONTROLS = re.compile(r"\\|</?s>|\[/?(?:INST|SYS|TURN)\]")
#: A private-use character, to find where a template puts a turn's text.
PLACEHOLDER = "\ue000"

TURNS = "array<struct<role string, start int, end int, loss boolean>>"


@lru_cache(maxsize=512)  # each turn is rendered again with every later one
def escape(text: str) -> str:
    """Break up control strings with a backslash after their first character."""
    return CONTROLS.sub(lambda found: "\\\\" if found[0] == "\\" else f"{found[0][0]}\\{found[0][1:]}", text)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def bracket_template(turns: Turns) -> str:
    parts = []
    for role, text in turns:
        before, after = MARKS.get(role) or (f"{OTHER[0]}{escape(role)}: ", OTHER[1])
        parts.append(f"{before}{escape(text)}{after}")
    return "".join(parts)


def locate_turns(render: Render, turns: Turns) -> tuple[str, list[tuple[int, int]] | None]:
    """The rendered conversation and where each turn's text starts and ends in it.

    None in place of the spans if a later turn changes what was rendered before it, or if
    the template doesn't write a turn's text in one piece.
    """
    spans, done = [], render([])
    for i, (role, _) in enumerate(turns):
        text = render(turns[:i + 1])
        before, _, after = render([*turns[:i], (role, PLACEHOLDER)])[len(done):].partition(PLACEHOLDER)
        start, end = len(done) + len(before), len(text) - len(after)
        if not text.startswith(done) or end < start or text[len(done):start] != before or text[end:] != after:
            return render(turns), None
        spans.append((start, end))
        done = text
    return done, spans


def format_conversations(conversations: DataFrame, render: Render = bracket_template, learn_from: str = "assistant") -> DataFrame:
    """Conversations (conv_id, turn, role, text) as one text each.

    Per conversation: conv_id; formatted; turns, each with its role, the start and end of its
    text in ``formatted`` (code points) and whether training counts its loss; and
    rewrites_history, true if the template leaves no fixed spans.
    """

    @F.arrow_udf(f"formatted string, turns {TURNS}, rewrites_history boolean")
    def formatted(conversations: pa.Array) -> pa.Array:
        rows = []
        for conversation in conversations:
            turns = [(turn["role"], turn["text"]) for turn in conversation.as_py()]
            text, spans = locate_turns(render, turns)
            rows.append({"formatted": text, "rewrites_history": spans is None, "turns": [
                {"role": role, "start": start, "end": end, "loss": role == learn_from}
                for (role, _), (start, end) in zip(turns, spans or [], strict=spans is not None)]})
        return pa.array(rows, FORMATTED)

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    turns = conversations.select("conv_id", alone.alias("alone"), turn.alias("turn"))
    whole = turns.groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return whole.select("conv_id", formatted.asNondeterministic()("turns").alias("found")).select("conv_id", "found.*")


FORMATTED = pa.struct([
    ("formatted", pa.string()),
    ("turns", pa.list_(pa.struct([("role", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("loss", pa.bool_())]))),
    ("rewrites_history", pa.bool_()),
])


def turn_text(turn: Column) -> Column:
    """The original text of a turn, read back from the formatted conversation."""
    return unescape(F.substring(F.col("formatted"), turn.start + 1, turn.end - turn.start))


def stored_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations into a table and return what its rows hold.

    Per conversation: number and digest of its turns, length and digest of the text under
    the loss mask, and the length of the whole.
    """
    stored = materialize(format_conversations(conversations), "conversations")
    texts = F.transform("turns", lambda turn: F.struct(turn.role.alias("role"), turn_text(turn).alias("text"), turn.loss.alias("loss")))
    read = stored.select("conv_id", texts.alias("turns"), F.length("formatted").cast("long").alias("formatted_chars"))
    loss = F.array_join(F.transform(F.filter("turns", lambda turn: turn.loss), lambda turn: turn.text), "")
    turns = F.array_join(F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
