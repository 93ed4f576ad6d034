from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clearslate.llm import edit_counts
from clearslate.llm.edit_counts import CountTree, EditedDocument, count_and_edit, count_tree, cut_leaves, edit
from clearslate.llm.word_encoding import tokenizer_path, word_encoder

ENCODER = word_encoder(tokenizer_path(edit_counts.TOKENIZER))
TEXTS = st.text(alphabet="ab é1,.' \n\t", max_size=60)
EDITS = st.lists(st.tuples(st.integers(-2, 80), st.integers(-1, 30), TEXTS), max_size=6)


def count(text: str) -> int:
    return len(ENCODER.tokenizer.encode(text, add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None)
@given(TEXTS, EDITS, st.sampled_from([1, 5, 256]))
def test_edited_trees_count_like_whole_texts(text, edits, leaf_chars):
    usual = edit_counts.LEAF_CHARS, edit_counts.MAX_LEAF_CHARS
    edit_counts.LEAF_CHARS, edit_counts.MAX_LEAF_CHARS = leaf_chars, 3 * leaf_chars
    try:
        leaves = cut_leaves(text)
        document = EditedDocument(text, CountTree.build([len(leaf) for leaf in leaves], [count(leaf) for leaf in leaves]), count)
        for start, removed, inserted in edits:
            start = min(max(start, 0), len(text))
            text = text[:start] + inserted + text[start + max(removed, 0):]
            document.apply(start, removed, inserted)
            assert "".join(document.leaves) == text
            assert document.tree.tokens[1] == count(text)
            assert document.tree.chars[1] == len(text)
    finally:
        edit_counts.LEAF_CHARS, edit_counts.MAX_LEAF_CHARS = usual


def test_only_the_edited_part_is_encoded_again(spark):
    long = "some words, " * 10_000
    rows = [(1, long, [(60_000, 4, "new")]), (2, None, [(5, 5, "x y")]), (3, "a b", None), (4, "", [None, (None, None, None)])]
    docs = spark.createDataFrame(rows, f"id int, text string, edits {edit_counts.EDITS}")
    trees = docs.withColumn("tree", count_tree(F.col("text")))
    found = trees.select("id", edit(F.col("text"), F.col("tree"), F.col("edits")).alias("new")).orderBy("id").collect()
    after = [long[:60_000] + "new" + long[60_004:], "x y", "a b", ""]
    assert [row.new.text for row in found] == after
    assert [row.new.tree.tokens[1] for row in found] == [count(text) for text in after]
    assert found[0].new.encoded_chars < 1000 and found[2].new.encoded_chars == 0
    at_once = docs.select("id", count_and_edit(F.col("text"), F.col("edits")).alias("new")).orderBy("id").collect()
    assert [row.new.text for row in at_once] == after
    assert [(row.new.tokens_before, row.new.tokens_after) for row in at_once] == [
        (count(text or ""), count(new)) for (_, text, _), new in zip(rows, after, strict=True)]
    assert trees.where("false").select(edit(F.col("text"), F.col("tree"), F.col("edits"))).count() == 0
