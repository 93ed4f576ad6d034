"""Runs: stretches of a text in which the same words come round again and again.

A run has a smallest period q (words q apart are equal), is at least four periods and six
words long, and no neighbouring word carries it on.  Each is a maximal pair: two places that
read alike for some words, with different words, or an end of the text, before and after.  The
distance of the places is a period; if it fits into the common words three times, the pair is a
run as it stands, and nothing has to be extended.

Maximal pairs come from the tree of LCP intervals over the sorted suffixes, built from the
bottom up.  A node holds the places at which its words occur, each in the class of the word to
its left.  When two children meet, a place pairs with those of the other child, within the
allowed distance, whose class is another.  Occurrences so close overlap, thus lie in one run,
and all but the run's first have the same word to their left.  So the outermost place within the
distance, on either side, stands for its whole class, and one look at it is enough.

Only suffixes whose first words occur again in the same text enter the tree.  Words are parted
by ASCII white space.  Null and empty texts have no words.  Rows are handled one by one, whole,
in groups of about ``GROUP_WORDS`` words; a longer text is its own group.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Least length of a run in words and in periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words that the suffixes in the tree have in common at least: fewer can't make a run.
SEED_WORDS = 4
GROUP_WORDS = 100_000

RUN = T.StructType().add("start", T.LongType()).add("length", T.LongType()).add("period", T.LongType())
FOUND = T.StructType().add("runs", T.ArrayType(RUN)).add("collapsed", T.StringType())


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose first ``SEED_WORDS`` words occur again, in the order of their suffixes, and how many
    words each shares with the one before.

    ``words`` are numbers; each text in it ends with a number of its own, so nothing is shared across texts.
    Suffixes are sorted by doubling: the order by twice as many words follows from the order by the first half.
    """
    ranks, left, span = [words], np.arange(len(words)), 1
    members = left[:0]
    while len(left):
        # Suffixes that are still alike don't reach the end of their text, so the second half exists.
        rank = ranks[-1]
        second = rank[np.minimum(left + span, len(words) - 1)]
        order = np.argsort(rank[left] * (int(rank.max()) + 1) + second)
        left, second = left[order], second[order]
        first = rank[left]
        new_group = np.r_[True, first[1:] != first[:-1]]
        new_part = new_group | np.r_[True, second[1:] != second[:-1]]
        index = np.arange(len(left))
        group_start = np.maximum.accumulate(np.where(new_group, index, 0))
        part_start = np.maximum.accumulate(np.where(new_part, index, 0))
        finer = rank.copy()
        # The first ranks are numbers of words, which leave no room between them for finer ones.
        finer[left] = part_start if span == 1 else first + part_start - group_start
        ranks.append(finer)
        alone = new_part & np.r_[new_part[1:], True]
        if span == SEED_WORDS // 2:
            members = left[~alone]
        left, span = left[~alone], 2 * span
    members = members[np.argsort(ranks[-1][members])]
    shared = np.zeros(len(members), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        rank = ranks[level]
        shared[1:] += (rank[members[:-1] + shared[1:]] == rank[members[1:] + shared[1:]]) * (1 << level)
    return members, shared


def maximal_pairs(places: list[int], shared: list[int], words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Start, distance and common words of the maximal pairs that are runs."""

    def meet(one: list[int], other: list[int], depth: int) -> Iterator[tuple[int, int, int]]:
        """Pairs between two children of a node; the smaller one then goes into the other."""
        reach = depth // (LEAST_PERIODS - 1)
        for place in one:
            i, j = bisect_left(other, place - reach), bisect_right(other, place + reach) - 1
            if i < len(other) and other[i] < place and before[other[i]] != before[place]:
                yield other[i], place - other[i], depth
            if j >= 0 and other[j] > place and before[other[j]] != before[place]:
                yield place, other[j] - place, depth
        for place in one:
            insort(other, place)

    # To the left of the first word, the end of another text does for the end of this one.
    before = dict(zip(places, words[np.array(places, np.int64) - 1].tolist(), strict=True))
    opened: list[tuple[int, list[int]]] = []
    for place, depth in zip(places, [*shared[1:], 0], strict=False):
        node = [place]
        while opened and opened[-1][0] > depth:
            above, members = opened.pop()
            small, large = (node, members) if len(node) <= len(members) else (members, node)
            yield from meet(small, large, above)
            node = large
        if opened and opened[-1][0] == depth:
            members = opened.pop()[1]
            small, large = (node, members) if len(node) <= len(members) else (members, node)
            yield from meet(small, large, depth)
            node = large
        if depth >= SEED_WORDS:
            opened.append((depth, node))


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Start, length and smallest period of every run of each text, by start and period."""
    numbers: dict[bytes, int] = {}
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    spelled = [numbers.setdefault(word, len(numbers)) for text in texts for word in [*text, b" "]]
    words = np.array(spelled, np.int64)
    bounds = np.cumsum([0] + [len(text) + 1 for text in texts])
    # Words of different texts differ, and so do the ends.
    words += np.repeat(np.arange(len(texts)), np.diff(bounds)) * len(numbers)
    places, shared = sorted_suffixes(words)
    smallest: dict[tuple[int, int], int] = {}
    for start, period, common in maximal_pairs(places.tolist(), shared.tolist(), words):
        if common + period >= LEAST_WORDS:
            stretch = (start, start + period + common)
            smallest[stretch] = min(period, smallest.get(stretch, period))
    for (start, end), period in sorted(smallest.items(), key=lambda run: (run[0][0], run[1])):
        text = int(np.searchsorted(bounds, start, "right")) - 1
        found[text].append((start - int(bounds[text]), end - start, period))
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words without those that a run repeats after its first period, with one space between."""
    kept, free = [], 0
    for first, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[free:first]
        free = max(free, end)
    return b" ".join(kept + words[free:]).decode("utf-8", "surrogatepass")


@F.arrow_udf(FOUND)
def runs_of(texts: pa.Array) -> pa.Array:
    """The runs of each text, and the text without their repeats."""
    done: list[dict] = []

    def finish(group: list[list[bytes]]) -> None:
        for words, runs in zip(group, find_runs(group), strict=True):
            done.append({"runs": [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs], "collapsed": collapse(words, runs)})

    group, size = [], 0
    for text in texts:
        group.append((text.as_py() or "").encode("utf-8", "surrogatepass").split())
        size += len(group[-1])
        if size > GROUP_WORDS:
            finish(group)
            group, size = [], 0
    if group:
        finish(group)
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    return pa.array(done, pa.struct([("runs", pa.list_(run)), ("collapsed", pa.string())]))


def mark_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``periodic``: the runs of each text (start, length, period, counted in words) and the collapsed text.

    A column of that name is replaced; all others stay.
    """
    return docs.withColumn("periodic", runs_of("text"))


def run_digests(docs: DataFrame) -> DataFrame:
    """doc_id, how many runs each text has, its longest run, and hashes of all runs and of the collapsed text."""
    runs = F.col("periodic.runs")
    line = F.transform(runs, lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    order = F.transform(runs, lambda run: F.struct((-run["length"]).alias("rank"), run["start"], run["period"], run["length"]))
    longest = F.array_min(order)
    marked = mark_runs(docs.select("doc_id", "text")).select("doc_id", "periodic")
    return marked.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), longest["start"].alias("start"), longest["length"].alias("length"),
        longest["period"].alias("period"), F.floor(1000 * longest["length"] / longest["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("periodic.collapsed", 256).alias("collapsed_sha256"))
