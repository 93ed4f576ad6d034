"""Runs of words against a search through all stretches.  All texts are invented."""

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from clearslate.llm.periodic_runs import collapse, find_runs, mark_runs, run_digests


def all_runs(words):
    """Every stretch that no neighbour carries on, by its smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=60), max_size=4))
def test_equals_search_through_all_stretches(texts):
    assert find_runs(texts) == [all_runs(text) for text in texts]


def test_repeats_inside_repeats():
    draw = random.Random(3)
    for _ in range(200):
        unit = [draw.choice([b"x", b"y"]) for _ in range(draw.randint(1, 4))]
        group = unit * draw.randint(1, 9) + [draw.choice([b"x", b"z"])] * draw.randint(0, 8)
        text = [b"start"] * draw.randint(0, 2) + group * draw.randint(1, 8) + unit
        assert find_runs([text]) == [all_runs(text)]


def test_long_text_of_one_word():
    assert find_runs([[b"no"] * 50_000]) == [[(0, 50_000, 1)]]


def test_collapse_keeps_the_first_period():
    words = b"say la la la la la la now".split()
    assert collapse(words, all_runs(words)) == "say la now"
    assert collapse([], []) == ""


def test_columns_of_a_table(spark):
    rows = [(1, "go a b a b a b a b\u00a0a", "x"), (2, None, "x"), (3, "", None), (4, "u " * 7, "x"), (4, "u " * 7, "x"), (5, "one two", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, periodic string")
    assert mark_runs(docs).columns == ["doc_id", "text", "periodic"]
    found = sorted(run_digests(docs).collect(), key=lambda row: row.doc_id)
    nothing = hashlib.sha256(b"").hexdigest()
    # A no-break space parts no words, so the last word of the first text is another one.
    assert [row.n_runs for row in found] == [0, 0, 0, 1, 1, 0]
    assert tuple(found[1])[1:] == (0, None, None, None, None, nothing, nothing)
    assert tuple(found[3])[1:6] == (1, 0, 7, 1, 7000)
    assert found[3].runs_sha256 == hashlib.sha256(b"0,7,1\n").hexdigest()
    assert found[3].collapsed_sha256 == hashlib.sha256(b"u").hexdigest()
    assert run_digests(docs.where("false")).collect() == []
