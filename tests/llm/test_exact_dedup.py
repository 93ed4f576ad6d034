import hashlib
from collections import defaultdict

import pytest

from clearslate.llm.exact_dedup import drop_copies, mark_copies

ROWS = [(1, "a", "x"), (2, "a", "y"), (3, None, "x"), (4, "", None), (5, "A", "x"), (6, "a ", "x"), (7, "a", "z"), (7, "a", "z"),
        (None, "only", "x"), (9, "long " * 50_000, "x"), (10, "long " * 50_000, "x")] + [(100 + i, f"text {i % 60}", "x") for i in range(90)]


@pytest.mark.parametrize("filter_words", [1, 8, 1 << 16])  # one word is soon full
def test_largest_id_of_equal_texts_stays(spark, filter_words):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, sha256 string")
    ids = defaultdict(list)
    for doc_id, text, _ in ROWS:
        ids[text or ""].append(doc_id)
    found = mark_copies(docs, filter_words).select("doc.*", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(found) == len(ROWS)
    for row in found:
        group = ids[row.text or ""]
        keep = max(group, key=lambda i: -1 if i is None else i)
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(group), row.doc_id == keep)
        assert row.text_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
    left = drop_copies(docs, filter_words)
    assert left.columns == docs.columns
    assert sorted(row.text or "" for row in left.collect()) == sorted(ids)


def test_copies_do_not_meet_in_a_join(spark):
    docs = spark.createDataFrame([(i, "same") for i in range(50)] + [(None, "same"), (None, "lost"), (None, "lost")], "doc_id long, text string")
    left = drop_copies(docs)
    assert sorted(map(tuple, left.collect()), key=str) == [(49, "same"), (None, "lost")]
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "sha256" in line]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert mark_copies(docs).count() == drop_copies(docs).count() == 0
