import random

import pytest

from clearslate.llm import near_dedup
from clearslate.llm.components import connected_components
from clearslate.llm.near_dedup import drop_near_copies, mark_near_copies


def shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1))))


def plain_components(rows: list[tuple], size: int) -> dict:
    sets = {row[0]: shingles(row[1], size) for row in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, one in sets.items():
            for b, other in sets.items():
                if one and 100 * len(one & other) >= 80 * len(one | other) and label[a] < label[b]:
                    label[b], changed = label[a], True
    return label


def near_copies(groups: int, each: int, words: int, changes: float) -> list[str]:
    draw, texts = random.Random(groups + each), []
    for _ in range(groups):
        base = [f"w{draw.randint(0, 3000)}" for _ in range(words)]
        texts += [" ".join(f"x{draw.randint(0, 99)}" if draw.random() < changes else word for word in base) for _ in range(each)]
    return texts


@pytest.mark.parametrize("block,size", [(1000, 2), (4, 2), (1000, 5)])
def test_groups_equal_an_exhaustive_search(spark, monkeypatch, block, size):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    texts = near_copies(25, 4, 60, 0.05) + near_copies(2, 25, 40, 0.04) + near_copies(60, 1, 30, 0)
    texts += ["a b c d e", "a b c d e", "A\tB c d\n e", None, "", " ", "one", "ONE", "é É", "É É", "long " * 30_000, "long " * 29_000]
    rows = [(10 * i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string").repartition(5)
    want = plain_components([(i, None if text is None else text.replace("É", "&")) for i, text, _ in rows], size)
    found = mark_near_copies(docs, size).collect()
    assert len(found) == len(rows)
    assert {row.doc_id: row.component_id for row in found} == want
    assert all(row.n_shingles == len(shingles(texts[row.doc_id // 10], size)) for row in found)
    assert all(row.kept == (row.doc_id == row.component_id) for row in found)


def test_no_task_holds_a_whole_crowded_node(spark, monkeypatch):
    compare, largest = near_dedup.compare_nodes, []

    def measured(members, similarity):
        largest.append(members.groupBy("node").count().agg({"count": "max"}).first()[0] or 0)
        return compare(members, similarity)

    monkeypatch.setattr(near_dedup, "compare_nodes", measured)
    monkeypatch.setattr(near_dedup, "BLOCK", 10)
    passage = " ".join(f"w{i}" for i in range(300))
    docs = spark.createDataFrame([(i, f"{passage} end{i}") for i in range(200)], "doc_id long, text string")
    assert {row.component_id for row in mark_near_copies(docs).collect()} == {0}
    assert max(largest) < 60


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(3, text, 1), (2, text + " more", 2), (None, "", 3), (5, "", 4), (6, None, 5), (7, "other", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped int")
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(row.dropped for row in left.collect()) == [2, 3, 4, 5, 6]
    assert drop_near_copies(docs.where("false")).count() == 0


@pytest.mark.parametrize("kind", ["int", "long"])
def test_copies_are_dropped_by_id_and_text(spark, kind):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text), (2, text + " more"), (2, "another text under the same id"), (3, text + " end")]
    left = drop_near_copies(spark.createDataFrame(rows, f"doc_id {kind}, text string"))
    assert sorted(row.text for row in left.collect()) == ["another text under the same id", text]


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 100)], "a long, b long")
    found = {row.id: row.component for row in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 100: 90}
