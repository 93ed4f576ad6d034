"""Repair of conversations whose turns were lost, emptied, cut, repeated or given the wrong role.

A repaired conversation is empty, or reads: maybe a system turn, then user and assistant in
turns, an assistant last.  Rows are kept, given another role, deleted, or joined by inserted
empty turns, at the least total cost; blank rows and repeats have to go.  Of equally cheap
repairs the one whose edits (D, I, K, R) come first in ASCII order is taken.

While rows are read in order, a conversation is in one of four states: nothing yet, or the role
that came last.  Repairs are found by Hirschberg's divide and conquer: the costs from the start
to the middle and from the middle to the end, one for each state, meet; the best crossing splits
the problem in two halves.  Only the vectors of one level are held, never a table of all rows.

Conversations of any length are worked off in blocks of rows.  A block is summed up by the cost
of getting from each state to each other; the same search over those sums tells the states at
the blocks' ends, and then each block is repaired by itself.

Rows are taken by turn, nulls first, equal turns by role and a hash of the text.  A null role or
text counts as empty.  All rows without a conversation id are one conversation.  Columns other
than conv_id, turn, role and text are left out.  No rows give no conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearslate.operators.materialize import materialize

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: What a blank text consists of.
SPACES = " \t\n\v\f\r"
#: Rows of a conversation in one block, as a power of two.
BLOCK_BITS = 12

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a turn of each role leads to, from every state that allows it.
ALLOWED = {
    "s": {NOTHING: SYSTEM},
    "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
    "o": {},
}
#: Kinds of rows: the role's initial (o: any other), upper case if truncated; digits stand for rows that must go.
KINDS = "suaoSUAO0123"
IMPOSSIBLE = 1 << 62

#: What the ways between states cost, from state i to state j at 4 * i + j.  Each value is the cost and, in its
#: lowest byte, the place of the way's edits among those of all ways, in ASCII order.
Ways = Sequence[int]


def _row_edits(kind: str) -> dict[tuple[int, int], tuple[int, str]]:
    """Cost and edits of the best way between two states over one row, with turns inserted before it."""
    place = KINDS.index(kind)
    must_go, extra = place >= 8, TRUNCATED if place >= 4 else 0
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state = start
        for inserts in range(3):
            ways = [(DELETE, "D", state)]
            if not must_go:
                ways += [(extra, "K", end) for begin, end in ALLOWED["suao"[place % 4]].items() if begin == state]
                ways += [(extra + REROLE, "R", end) for role in "ua" for begin, end in ALLOWED[role].items() if begin == state]
            for cost, edit, end in ways:
                way = (cost + inserts * INSERT, "I" * inserts + edit)
                best[start, end] = min(best.get((start, end), way), way)
            state = ASSISTANT if state == USER else USER
    return best


EDITS = {kind: _row_edits(kind) for kind in KINDS}
#: Turns that a conversation still lacks when its rows end in each state.
MISSING = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
SPELLED = sorted({edits for ways in EDITS.values() for _, edits in ways.values()} | set(MISSING.values()))


def _as_ways(best: dict[tuple[int, int], tuple[int, str]]) -> Ways:
    ways = [IMPOSSIBLE] * 16
    for (start, end), (cost, edits) in best.items():
        ways[4 * start + end] = cost << 8 | SPELLED.index(edits)
    return tuple(ways)


ROW_WAYS = {kind: _as_ways(best) for kind, best in EDITS.items()}
END_WAYS = _as_ways({(state, ASSISTANT): (INSERT * len(edits), edits) for state, edits in MISSING.items()})


def _joined(first: int, second: int) -> int:
    """One way after another.  No way's edits begin another's, so they compare part by part."""
    if first >= IMPOSSIBLE or second >= IMPOSSIBLE:
        return IMPOSSIBLE
    return (first >> 8) + (second >> 8) << 16 | (first & 255) << 8 | second & 255


def _ranked(ways: list[int]) -> list[int]:
    """Joined ways with the place of their edits in one byte again."""
    places = {edits: i for i, edits in enumerate(sorted({way & 0xFFFF for way in ways if way < IMPOSSIBLE}))}
    return [way if way >= IMPOSSIBLE else way >> 16 << 8 | places[way & 0xFFFF] for way in ways]


def forward(costs: Sequence[int], ways: Ways) -> list[int]:
    """Costs from some states (four for each) to those after one more item."""
    return _ranked([min(_joined(costs[i + via], ways[4 * via + end]) for via in range(4))
                    for i in range(0, len(costs), 4) for end in range(4)])


def backward(ways: Ways, costs: Sequence[int]) -> list[int]:
    """Costs from the states before one more item to the end."""
    return _ranked([min(_joined(ways[4 * start + via], costs[via]) for via in range(4)) for start in range(4)])


def states_between(items: Sequence[Ways], start: int, end: int) -> list[int]:
    """The states before, between and after ``items`` on the best way from ``start`` to ``end``."""
    states = [start] * len(items) + [end]
    halves = [(0, len(items))]
    while halves:
        low, high = halves.pop()
        if high - low < 2:
            continue
        middle = (low + high) // 2
        ahead = [0 if state == states[low] else IMPOSSIBLE for state in range(4)]
        for ways in items[low:middle]:
            ahead = forward(ahead, ways)
        behind = [0 if state == states[high] else IMPOSSIBLE for state in range(4)]
        for ways in reversed(items[middle:high]):
            behind = backward(ways, behind)
        states[middle] = min(range(4), key=lambda state: _joined(ahead[state], behind[state]))
        halves += [(low, middle), (middle, high)]
    return states


@lru_cache(100_000)
def block_ways(kinds: str) -> Ways:
    """A block of rows summed up."""
    ways = list(ROW_WAYS[kinds[0]])
    for kind in kinds[1:]:
        ways = forward(ways, ROW_WAYS[kind])
    return tuple(ways)


@lru_cache(100_000)
def block_repair(kinds: str, start: int, end: int, last: bool) -> tuple[str, list[tuple[int, str | None]]]:
    """The edits of a block, and its turns after them: the row and the new role; -1 for an inserted turn, None for an old role."""
    states = states_between([ROW_WAYS[kind] for kind in kinds], start, end)
    edits = [EDITS[kind][states[i], states[i + 1]][1] for i, kind in enumerate(kinds)] + [MISSING[end] if last else ""]
    turns: list[tuple[int, str | None]] = []
    for row, (state, steps) in enumerate(zip(states, edits, strict=True)):
        for edit in steps:
            role = "assistant" if state == USER else "user"
            if edit == "K":
                turns.append((row, None))
            elif edit != "D":
                turns.append((row if edit == "R" else -1, role))
                state = ASSISTANT if state == USER else USER
    return "".join(edits), turns


@F.arrow_udf(T.ArrayType(T.LongType()))
def _summed_up(kinds: pa.Array) -> pa.Array:
    return pa.array([block_ways(row) for row in kinds.to_pylist()], pa.list_(pa.int64()))


@F.arrow_udf(T.StructType().add("cost", T.LongType()).add("states", T.ArrayType(T.IntegerType())))
def _block_states(blocks: pa.Array) -> pa.Array:
    """The least cost of each conversation, and the states at the ends of its blocks."""
    found = []
    for ways in blocks.to_pylist():
        states = states_between([*ways, END_WAYS], NOTHING, ASSISTANT)
        steps = [*(way[4 * a + b] for way, a, b in zip(ways, states, states[1:])), END_WAYS[4 * states[-2] + ASSISTANT]]
        found.append({"cost": sum(step >> 8 for step in steps), "states": states[:-1]})
    return pa.array(found, pa.struct([("cost", pa.int64()), ("states", pa.list_(pa.int32()))]))


TURN = T.StructType().add("row", T.IntegerType()).add("role", T.StringType())


@F.arrow_udf(T.StructType().add("audit", T.StringType()).add("turns", T.ArrayType(TURN)))
def _repaired(kinds: pa.Array, start: pa.Array, end: pa.Array, last: pa.Array) -> pa.Array:
    repairs = [block_repair(*row) for row in zip(*(column.to_pylist() for column in (kinds, start, end, last)), strict=True)]
    turn = pa.struct([("row", pa.int32()), ("role", pa.string())])
    return pa.array([{"audit": audit, "turns": [{"row": row, "role": role} for row, role in turns]} for audit, turns in repairs],
                    pa.struct([("audit", pa.string()), ("turns", pa.list_(turn))]))


def judged_turns(rows: DataFrame) -> DataFrame:
    """Every row without its text, but with its place in the order of all rows and its first fault.

    ``turn_key`` stands for the conversation, the role and the text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    spoken = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))
    turns = rows.select(
        "conv_id", "turn", role.alias("role"), _turn_key(role, text).alias("turn_key"),
        F.when(spoken == "", "blank").when(~spoken.isin(".", "!", "?"), "truncated").alias("fault"))
    ordered = turns.orderBy("conv_id", F.col("turn").asc_nulls_first(), "role", "turn_key")
    ordered = materialize(ordered.withColumn("place", F.monotonically_increasing_id()), "turns")
    first = ordered.groupBy("turn_key").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    repeated = F.col("first").isNull() & ~F.col("fault").eqNullSafe("blank")
    return ordered.join(first, "place", "left").withColumn("fault", F.when(repeated, "duplicate").otherwise(F.col("fault"))).drop("first")


def _turn_key(role, text):
    return F.unhex(F.sha2(F.concat_ws(":", F.length(role), F.length(text), role, text, F.col("conv_id").cast("string")), 256))


def plan_repairs(rows: DataFrame) -> DataFrame:
    """The repair of each block of rows: conv_id, place, rows, kinds, cost (of the whole conversation), audit and turns."""
    initial = F.substring("role", 1, 1)
    place = F.when(initial.isin("s", "u", "a"), F.instr(F.lit("sua"), initial) - 1).otherwise(3)
    place += F.when(F.col("fault") == "truncated", 4).when(F.col("fault").isNotNull(), 8).otherwise(0)
    kind = F.substring(F.lit(KINDS), place + 1, F.lit(1))
    row = F.struct("place", "turn", "role", "turn_key", "fault", kind.alias("kind"))
    blocks = judged_turns(rows).groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
        F.array_sort(F.collect_list(row)).alias("rows"))
    blocks = blocks.select("conv_id", F.col("rows")[0]["place"].alias("place"), "rows", F.array_join("rows.kind", "").alias("kinds"))
    blocks = materialize(blocks, "turn-blocks")
    sums = blocks.select("conv_id", F.struct("place", _summed_up("kinds").alias("ways")).alias("sum"))
    whole = sums.groupBy("conv_id").agg(F.array_sort(F.collect_list("sum")).alias("sums"))
    whole = whole.select(F.col("sums.place").alias("places"), _block_states("sums.ways").alias("found"))
    ends = whole.select("found.cost", "found.states", F.size("places").alias("n"), F.posexplode("places").alias("i", "place")).select(
        "place", "cost", F.col("states")[F.col("i")].alias("start"), F.col("states")[F.col("i") + 1].alias("end"),
        (F.col("i") == F.col("n") - 1).alias("last"))
    planned = blocks.join(ends, "place").withColumn("repair", _repaired("kinds", "start", "end", "last"))
    return materialize(planned.select("conv_id", "place", "rows", "kinds", "cost", "repair.audit", "repair.turns"), "repairs")


def repaired_turns(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place and step (which order them), turn, role and text.

    ``plan`` is what ``plan_repairs`` gives for ``rows``.  Inserted turns have no ``turn`` and an empty text.
    """
    turns = plan.select("conv_id", "place", "rows", F.posexplode("turns").alias("step", "new"))
    old = F.when(F.col("new.row") >= 0, F.get("rows", F.col("new.row")))
    # Inserted turns get keys that no text has, each its own.
    own_key = F.encode(F.concat_ws("+", "place", "step"), "utf-8")
    turns = turns.select("conv_id", "place", "step", old["turn"].alias("turn"), F.coalesce("new.role", old["role"]).alias("role"),
                         F.coalesce(old["turn_key"], own_key).alias("turn_key"))
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    texts = rows.select(_turn_key(role, text).alias("turn_key"), text.alias("text")).groupBy("turn_key").agg(F.first("text").alias("text"))
    return turns.join(texts, "turn_key", "left").select("conv_id", "place", "step", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))


def turn_digests(turns: DataFrame) -> DataFrame:
    """conv_id and the sha256 of ``role:text``, a line for each turn.  Texts stream by; none is kept."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun, open_id, digest, kind = False, None, hashlib.sha256(), pa.null()
        for batch in batches:
            done, kind = [], batch.column(0).type
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if begun and conv_id == open_id:
                    digest.update(b"\n")
                else:
                    done += [(open_id, digest.hexdigest())] if begun else []
                    begun, open_id, digest = True, conv_id, hashlib.sha256()
                digest.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([pa.array([row[0] for row in done], kind), pa.array([row[1] for row in done], pa.string())],
                                             names=["conv_id", "repaired_sha256"])
        if begun:
            yield pa.RecordBatch.from_arrays([pa.array([open_id], kind), pa.array([digest.hexdigest()])], names=["conv_id", "repaired_sha256"])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "role", "text")
    return ordered.mapInArrow(hashed, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation and what its repair costs, for every conv_id in ``conversations``.

    gaps counts the turn numbers missing between the first and the last; blank, duplicate and truncated count rows by
    their first fault; illegal counts neighbours whose roles can't follow each other; audit has the edits in order.
    """
    plan = plan_repairs(rows)
    faults = plan.select("conv_id", F.inline("rows")).groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])
    blocks = F.array_sort(F.collect_list(F.struct("place", "kinds", "audit")))
    edits = plan.groupBy("conv_id").agg(blocks.alias("blocks"), F.max("cost").alias("cost"))
    initials = F.translate(F.array_join("blocks.kinds", ""), KINDS, "suao" * 3)
    legal = F.regexp_count(initials, F.lit("(?=su|ua|au)"))
    edits = edits.select("conv_id", (F.length(initials) - 1 - legal).alias("illegal"), "cost", F.array_join("blocks.audit", "").alias("audit"))
    report = conversations.select("conv_id").distinct()
    for part in (faults, edits, turn_digests(repaired_turns(rows, plan))):
        part = part.withColumnRenamed("conv_id", "found_id")
        report = report.join(part, F.col("conv_id").eqNullSafe(F.col("found_id")), "left").drop("found_id")
    counts = [F.coalesce(F.col(name).cast("long"), F.lit(0).cast("long")).alias(name)
              for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return report.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
