"""Token counts that follow edits without encoding whole documents again.

A document is cut into leaves of some hundred characters, at places where no token can
reach across: before a lone space between two visible characters.  A segment tree over
the leaves sums their characters and tokens.  An edit finds its leaves by descending the
character sums; only these are encoded again, with a neighbour where the edit has
spoilt a boundary, and the sums above them are updated.

Null texts count as empty.  Edits apply in the order of their array; positions beyond
the end mean the end, negative ones the start, and null fields nothing.  No edits
leave the counts as they are.  Both operators are column expressions, so repeated rows,
empty tables and other columns need no care.
"""

from __future__ import annotations

import re
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearslate.llm.word_encoding import SPACE, in_runs, tokenizer_path, word_encoder

TOKENIZER = "byte_bpe_50k.json"
LEAF_CHARS = 256
#: A leaf of more characters than this is cut again, with the whole tree built anew.
MAX_LEAF_CHARS = 16 * LEAF_CHARS

BLANKS = frozenset(chr(i) for i in range(0x3001) if re.match(f"[{SPACE}]", chr(i)))
BOUNDARY = re.compile(f"(?<=[^{SPACE}])(?= [^{SPACE}])")
TREE = "struct<chars: array<int>, tokens: array<int>>"
EDITS = "array<struct<start int, removed int, inserted string>>"


def cut_leaves(text: str) -> list[str]:
    leaves, start = [], 0
    while found := BOUNDARY.search(text, start + LEAF_CHARS):
        leaves.append(text[start:found.start()])
        start = found.start()
    return [*leaves, text[start:]]


def separable(left: str, right: str) -> bool:
    """Whether tokens of the two texts are the same together as apart."""
    if not left or not right:
        return True
    return left[-1] not in BLANKS and right[0] == " " and len(right) > 1 and right[1] not in BLANKS


class CountTree:
    """Sums of characters and tokens over a document's leaves, the root at 1 and the leaves in the second half."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens, self.size = chars, tokens, len(chars) // 2

    @classmethod
    def build(cls, chars: list[int], tokens: list[int]) -> CountTree:
        size = 1 << (len(chars) - 1).bit_length()
        tree = cls([0] * size + chars + [0] * (size - len(chars)), [0] * size + tokens + [0] * (size - len(chars)))
        for node in range(size - 1, 0, -1):
            tree._sum(node)
        return tree

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def set(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.size
        self.chars[node], self.tokens[node] = chars, tokens
        while node > 1:
            node //= 2
            self._sum(node)

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character position (the last one at the end), and the position in it."""
        node = 1
        while node < self.size:
            node *= 2
            if position >= self.chars[node] and self.chars[node + 1]:
                position -= self.chars[node]
                node += 1
        return node - self.size, position


class EditedDocument:
    """A text under edits, with the tree that counts its tokens."""

    def __init__(self, text: str, tree: CountTree, count):
        self.tree, self.count, self.encoded = tree, count, 0
        ends = np.cumsum(tree.chars[tree.size:]).tolist()
        self.leaves = [text[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def apply(self, start: int, removed: int, inserted: str) -> None:
        length = self.tree.chars[1]
        start = min(max(start, 0), length)
        end = min(start + max(removed, 0), length)
        (first, before), (last, after) = self.tree.find(start), self.tree.find(end)
        text = self.leaves[first][:before] + inserted + self.leaves[last][after:]
        # Take in neighbours until both ends are boundaries that no token crosses.
        while (left := self._filled(first, -1)) is not None and not separable(self.leaves[left], text):
            text, first = self.leaves[left] + text, left
        while (right := self._filled(last, 1)) is not None and not separable(text, self.leaves[right]):
            text, last = text + self.leaves[right], right
        self.encoded += len(text)
        if len(text) > MAX_LEAF_CHARS * (last - first + 1):
            parts, counts = cut_leaves(text), self.tree.tokens[self.tree.size:]
            self.leaves = [*self.leaves[:first], *parts, *self.leaves[last + 1:]]
            counts = [*counts[:first], *map(self.count, parts), *counts[last + 1:]]
            self.tree = CountTree.build([len(leaf) for leaf in self.leaves], counts)
            self.leaves += [""] * (self.tree.size - len(self.leaves))
            return
        for leaf in range(first, last + 1):
            part = text if leaf == first else ""
            self.leaves[leaf] = part
            self.tree.set(leaf, len(part), self.count(part))

    def _filled(self, leaf: int, step: int) -> int | None:
        """The next leaf in a direction that holds text."""
        leaf += step
        while 0 <= leaf < len(self.leaves) and not self.leaves[leaf]:
            leaf += step
        return leaf if 0 <= leaf < len(self.leaves) else None


def _counter(tokenizer_file: str):
    encoder = word_encoder(tokenizer_file)
    return lambda text: len(encoder.encode(text)) // 4


def _build_trees(texts: list[str], tokenizer_file: str) -> list[CountTree]:
    documents = [cut_leaves(text) for text in texts]
    ids = word_encoder(tokenizer_file).encode_all([leaf for leaves in documents for leaf in leaves])
    counts = (len(leaf) // 4 for leaf in ids)
    return [CountTree.build([len(leaf) for leaf in leaves], list(islice(counts, len(leaves)))) for leaves in documents]


def _edited(text: str, tree: CountTree, changes: list[dict] | None, count) -> EditedDocument:
    document = EditedDocument(text, tree, count)
    for change in changes or []:
        if change is not None:
            document.apply(change["start"] or 0, change["removed"] or 0, change["inserted"] or "")
    return document


def _as_trees(trees: list[CountTree]) -> pa.StructArray:
    return pa.StructArray.from_arrays([pa.array([tree.chars for tree in trees], pa.list_(pa.int32())),
                                       pa.array([tree.tokens for tree in trees], pa.list_(pa.int32()))], names=["chars", "tokens"])


def count_tree(text: Column, tokenizer_file: str | None = None) -> Column:
    """The segment tree of a text's token counts: its root, at index 1, holds the totals."""
    file = tokenizer_file or tokenizer_path(TOKENIZER)

    @F.arrow_udf(TREE)
    def trees(texts: pa.Array) -> pa.Array:
        return _as_trees([tree for run in in_runs(value.as_py() for value in texts) for tree in _build_trees(run, file)])

    return trees.asNondeterministic()(text)  # else an edit in the same query would build it again


def edit(text: Column, tree: Column, edits: Column, tokenizer_file: str | None = None) -> Column:
    """Apply edits (start, removed characters, inserted text) to a text and its ``count_tree``.

    A struct of the new text, its tree, and encoded_chars, the characters encoded anew.
    """
    file = tokenizer_file or tokenizer_path(TOKENIZER)

    @F.arrow_udf(f"text string, tree {TREE}, encoded_chars long")
    def edited(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        count, done = _counter(file), []
        for text, tree, changes in zip(texts, trees, edits, strict=True):
            sums = tree.as_py()
            done.append(_edited(text.as_py() or "", CountTree(sums["chars"], sums["tokens"]), changes.as_py(), count))
        return pa.StructArray.from_arrays([pa.array(["".join(d.leaves) for d in done], pa.string()), _as_trees([d.tree for d in done]),
                                           pa.array([d.encoded for d in done], pa.int64())],
                                          names=["text", "tree", "encoded_chars"])

    return edited.asNondeterministic()(text, tree, edits)


def count_and_edit(text: Column, edits: Column, tokenizer_file: str | None = None) -> Column:
    """``count_tree`` and ``edit`` in one step, for texts that have no tree yet: one worker process instead of two.

    A struct of tokens_before, the new text's tokens_after, the text, and encoded_chars, the characters encoded anew.
    """
    file = tokenizer_file or tokenizer_path(TOKENIZER)

    @F.arrow_udf("text string, tokens_before long, tokens_after long, encoded_chars long")
    def changed(texts: pa.Array, edits: pa.Array) -> pa.Array:
        count, changes, done = _counter(file), iter(edits), []
        for run in in_runs(value.as_py() for value in texts):
            for text, tree in zip(run, _build_trees(run, file), strict=True):
                before = tree.tokens[1]
                document = _edited(text, tree, next(changes).as_py(), count)
                done.append(("".join(document.leaves), before, document.tree.tokens[1], document.encoded))
        columns = [pa.array([row[i] for row in done], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64(), pa.int64()))]
        return pa.StructArray.from_arrays(columns, names=["text", "tokens_before", "tokens_after", "encoded_chars"])

    return changed.asNondeterministic()(text, edits)


def recounted(docs: DataFrame) -> DataFrame:
    """Count documents (doc_id, text, edits), apply their edits and give the counts before and after."""
    changed = docs.select("doc_id", count_and_edit(F.col("text"), F.col("edits")).alias("new"))
    return changed.select(
        "doc_id", "new.tokens_before", "new.tokens_after", F.length("new.text").cast("long").alias("chars_after"),
        F.sha2("new.text", 256).alias("text_sha256"), "new.encoded_chars")
