"""Repair of damaged conversations against a search through all repairs.  All turns are invented."""

import hashlib
import random

import pytest

from clearslate.llm import turn_repair
from clearslate.llm.turn_repair import KINDS, plan_repairs, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def faults(rows):
    """The first fault of each row, in plain words."""
    seen, found = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        found.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows):
    """Least cost, its first audit and the repaired lines, by following every way that can still be the cheapest."""
    ways = {("", 0, "", ())}
    for (_, role, text), fault in zip(rows, faults(rows), strict=True):
        opened = set(ways)
        for _ in range(2):
            opened |= {(r[0], cost + 5, audit + "I", (*lines, r + ":")) for last, cost, audit, lines in opened
                       for r in ["assistant" if last == "u" else "user"]}
        ways = set()
        for last, cost, audit, lines in opened:
            ways.add((last, cost + 2, audit + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            more = 5 if fault else 0
            follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
            if role[:1] and role[0] in follows:
                ways.add((role[0], cost + more, audit + "K", (*lines, f"{role}:{text}")))
            new = "assistant" if last == "u" else "user"
            ways.add((new[0], cost + more + 1, audit + "R", (*lines, f"{new}:{text}")))
        least = min(cost for _, cost, _, _ in ways)
        ways = {way for way in ways if way[1] <= least + 12}
    ends = [(cost + 5 * {"": 0, "a": 0, "u": 1, "s": 2}[last], audit + "I" * {"": 0, "a": 0, "u": 1, "s": 2}[last],
             lines + {"": (), "a": (), "u": ("assistant:",), "s": ("user:", "assistant:")}[last]) for last, cost, audit, lines in ways]
    return min(ends)


def invented(seed, n):
    draw = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "", "tool"]
    texts = ["Yes.", "No!", "Why?", "It broke", " \n", "", "Fine. ", "é."]
    return sorted((turn // 2, draw.choice(roles), draw.choice(texts)) for turn in range(n))


@pytest.mark.parametrize("block_bits", [0, 1, 12])
def test_repairs_equal_a_full_search(spark, monkeypatch, block_bits):
    monkeypatch.setattr(turn_repair, "BLOCK_BITS", block_bits)
    conversations = {i: invented(i, i % 9) for i in range(60)}
    rows = spark.createDataFrame([(i, *row) for i, rows in conversations.items() for row in rows], SCHEMA)
    ids = spark.range(60).withColumnRenamed("id", "conv_id")
    found = {row.conv_id: row for row in repair_report(rows, ids).collect()}
    assert len(found) == 60
    order = {(r.conv_id, r.place): r.rows for r in plan_repairs(rows).collect()}
    for conv_id in conversations:
        # Equal turns may come in any fixed order; the search takes the operator's.
        taken = [row for key in sorted(order) if key[0] == conv_id for row in order[key]]
        texts = {turn_key_of(conv_id, role, text): text for _, role, text in conversations[conv_id]}
        read = [(row.turn, row.role, texts[bytes(row.turn_key)]) for row in taken]
        assert sorted(read) == conversations[conv_id]
        cost, audit, lines = cheapest(read) if read else (0, "", ())
        row, wrong = found[conv_id], faults(read)
        assert (row.cost, row.audit) == (cost, audit), read
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert (row.blank, row.duplicate, row.truncated) == tuple(wrong.count(f) for f in ("blank", "duplicate", "truncated"))
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(read, read[1:])]
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)


def turn_key_of(conv_id, role, text):
    return hashlib.sha256(f"{len(role)}:{len(text)}:{role}:{text}:{conv_id}".encode()).digest()


def test_long_conversation_in_blocks_equals_one_piece(spark, monkeypatch):
    rows = spark.createDataFrame([(1, i, "user" if i % 3 else "assistant", f"{i}.") for i in range(3000)], SCHEMA)
    ids = rows.select("conv_id").distinct()
    whole = repair_report(rows, ids).collect()
    monkeypatch.setattr(turn_repair, "BLOCK_BITS", 5)
    assert repair_report(rows, ids).collect() == whole


def test_nulls_gaps_and_clashing_columns(spark):
    rows = spark.createDataFrame([(None, 1, "user", "a.", 1), (None, 5, "assistant", "b.", 1), (2, None, None, None, 1), (2, None, "user", "c.", 1)],
                                 SCHEMA + ", place int")
    ids = spark.createDataFrame([(None,), (2,), (3,)], "conv_id long")
    found = {row.conv_id: row for row in repair_report(rows, ids).collect()}
    assert (found[None].gaps, found[None].audit, found[None].cost) == (3, "KK", 0)
    assert (found[2].gaps, found[2].blank, found[2].audit) == (0, 1, "DD")
    assert (found[3].audit, found[3].repaired_sha256) == ("", hashlib.sha256(b"").hexdigest())
    turns = repaired_turns(rows, plan_repairs(rows)).orderBy("place", "step").collect()
    assert [(turn.role, turn.text) for turn in turns] == [("user", "a."), ("assistant", "b.")]


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty, empty).collect() == []


def test_kinds_have_ways():
    assert set(turn_repair.ROW_WAYS) == set(KINDS)
