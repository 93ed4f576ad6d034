"""Scores of texts against the model's formula, worked out from plain counts.  All texts are invented."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clearslate.llm import backoff_automaton
from clearslate.llm.backoff_automaton import CLASSES, Automaton, document_scores, grams_of, own_counts, score_texts

SCHEMA = "doc_id long, text string"


def tokens_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return lowered.replace("\t", " ").replace("\n", " ").split(" ")


def plain_scores(texts, held_out, order):
    """Base score and score of each text, straight from the definition."""
    texts = [["<", *[word for word in tokens_of(text) if word], ">"] for text in texts]
    counts = Counter()
    for text, out in zip(texts, held_out, strict=True):
        if not out:
            counts.update(tuple(text[i:i + n]) for n in range(1, order + 1) for i in range(len(text) - n + 1))
    singles = {gram: n for gram, n in counts.items() if len(gram) == 1 and gram != ("<",)}
    total, distinct = sum(singles.values()), len(singles)
    level = lambda count: int(2 * math.log2(count))
    followed, fresh = Counter(), Counter()
    for gram, n in counts.items():
        if len(gram) > 1 and counts[gram[:-1]] > 1:
            at = len(gram), level(counts[gram[:-1]] - 1)
            followed[at] += n
            fresh[at] += n == 1

    def chance(gram):
        if len(gram) == 1:
            return (singles.get(gram, 0) + 0.5) / (total + 0.5 * (distinct + 1))
        before = counts[gram[:-1]]
        if not before:
            return chance(gram[1:])
        at = len(gram), level(before)
        new = (fresh[at] + 0.5) / (followed[at] + 1)
        return (1 - new) * counts[gram] / before + new * chance(gram[1:])

    score = lambda text, n: sum(math.log10(chance(tuple(text[max(0, i - n + 1):i + 1]))) for i in range(1, len(text)))
    return [(score(text, 1), score(text, order), len(text) - 1, sum(singles.get((word,), 0) > 0 for word in text[1:])) for text in texts], total


@pytest.mark.parametrize("order, group_tokens", [(1, 1000), (2, 1000), (2, 30), (3, 40)])
def test_scores_equal_the_formula(spark, monkeypatch, order, group_tokens):
    monkeypatch.setattr(backoff_automaton, "GROUP_TOKENS", group_tokens)
    monkeypatch.setattr(backoff_automaton, "LEAST_PARTS", 4)
    draw = random.Random(order)
    texts = [" ".join(draw.choices(["The", "the", "cat", "sat\n", "on", "a\tmat", "É", "é", "dog"], k=draw.randint(0, 12))) for _ in range(80)]
    texts += [None, "", " \n", texts[0], texts[0], "never seen before"]
    held_out = [i % 5 == 1 or text == "never seen before" for i, text in enumerate(texts)]
    docs = spark.createDataFrame([(i, text, out) for i, (text, out) in enumerate(zip(texts, held_out, strict=True))], SCHEMA + ", words boolean")
    found = sorted(score_texts(docs, F.col("words"), order).collect(), key=lambda row: row.doc_id)
    expected, total = plain_scores(texts, held_out, order)
    assert len(found) == len(texts)
    for row, (base, score, n_tokens, n_known), out in zip(found, expected, held_out, strict=True):
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (out, n_tokens, n_known, total)
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(score)


def test_chances_after_a_context_add_up_to_one():
    """Over all words, the end and one unseen word."""
    texts = [[0, 2, 3, 2, 4, 1], [0, 2, 3, 3, 1], [0, 4, 2, 3, 1]]
    pairs = [[0, first, second] for first in (2, 3, 4) for second in (1, 2, 3, 4, 5)]
    words = np.array([word for text in texts + pairs for word in text])
    grams = grams_of(words, 6, 2)
    trained = np.arange(len(words)) < sum(map(len, texts))
    automaton = Automaton(grams, [own_counts(gram, trained) for gram in grams], 13, 4, np.full((1, CLASSES), 0.3))
    last = automaton.walk()[len(words) - 3 * len(pairs):].reshape(3, 5, 3)[:, :, 2]
    assert (10 ** last).sum(axis=1) == pytest.approx([1, 1, 1])


def test_no_rows_and_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert score_texts(empty, F.lit(False)).collect() == []
    row = score_texts(spark.createDataFrame([(None, "a b")], SCHEMA), F.lit(True)).first()
    assert (row.doc_id, row.n_tokens, row.n_known, row.train_tokens) == (None, 3, 0, 0)


def test_contexts_help_with_unseen_texts(spark, data_dir):
    held_out = document_scores(spark, os.path.join(data_dir, "sf0.01")).where("held_out")
    total = held_out.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert total.score > 0.95 * total.base


def test_classes_hold_any_count():
    assert backoff_automaton.count_class(np.array([2**62]))[0] < CLASSES
