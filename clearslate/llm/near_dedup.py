"""Near-duplicate documents by a set similarity join over chosen paths.

A document is the set of its word shingles.  Equal sets are one from here on.  In each
of several trees a set goes down the branches named by a few of its minwise shingles, and
from there down those named by some more; alike sets choose alike, so they meet in some node.
Sets of a node are compared exhaustively by short sketches.  A crowded node is
compared in blocks, every block with every other, so no task holds all of it.  A pair at the threshold is
missed by all trees with a chance of about one in a hundred million, and by the sketches
of about one in a hundred thousand.

Sets that may be alike form groups.  Inside these, links are confirmed on the full sets
of shingles.  Groups of any size are worked off in blocks, every block with every other.
Only one row for each set leaves a task, never all pairs.

Words are parted by ASCII white space, and A to Z are lower-cased.  Null texts and texts
without words have empty sets and link with nothing.  A text with fewer words than a
shingle is one shingle.  Repeated rows have equal sets.  An empty corpus stays empty.
Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearslate.llm.bloom import sift
from clearslate.llm.components import Links, connected_components, whole_groups
from clearslate.operators.materialize import materialize

SHINGLE_WORDS = 5
#: Least size of the intersection, per cent of the union.
SIMILARITY = 80

MINHASHES = 64
#: Sketches with fewer equal places can't belong to a pair at the threshold.
LEAST_EQUAL = 36
TREES, BRANCHES = 4, 3
#: Members of a group or a node in one block.
BLOCK = 1000

ODD = np.uint64(0x9E3779B97F4A7C15)
SEEDS = np.random.default_rng(5).integers(1, 1 << 63, MINHASHES, dtype=np.uint64)
SIGNED = "set_id long, n_shingles int, signature binary"


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * ODD
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, words_each: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.array([xxhash.xxh64_intdigest(word) for word in words], np.uint64)
    size = min(words_each, len(words))
    if not size:
        return hashes
    shingles = hashes[:len(hashes) - size + 1]
    for i in range(1, size):
        shingles = mix(shingles) + hashes[i:len(hashes) - size + 1 + i]
    return np.unique(mix(shingles))


def set_id(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each of the seeds."""
    least = np.full(MINHASHES, 0xFFFFFFFF, np.uint64)
    for i in range(0, len(shingles), 4096):
        hashes = ((shingles[i:i + 4096, None] ^ SEEDS) * ODD) >> np.uint64(32)
        least = np.minimum(least, hashes.min(axis=0))
    return least.astype(np.uint32)


def signed_sets(docs: DataFrame, words_each: int) -> DataFrame:
    """doc_id with the id, size and minwise signature of its set."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (shingle_set(text.as_py(), words_each) for text in batch.column(1))
            rows = [(set_id(s), len(s), signature(s).tobytes()) for s in sets]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int64(), pa.int32(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "set_id", "n_shingles", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(signed, f"doc_id long, {SIGNED}")


def branch(sets: DataFrame) -> DataFrame:
    """The nodes (node, set_id, n_shingles, signature) that each set reaches in all trees.

    One byte of each minwise hash is left there, enough to compare sets.
    """

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            minima = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).reshape(n, MINHASHES)
            sketches = pa.array([row.tobytes() for row in minima.astype(np.uint8)], pa.binary())
            for first in range(TREES * BRANCHES):
                above = below(minima, np.zeros(n, np.uint64), np.full(n, first))
                for choice in range(BRANCHES):
                    chosen = (mix(above + np.uint64(choice)) % np.uint64(MINHASHES)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(below(minima, above, chosen).view(np.int64)), batch.column(0), batch.column(1), sketches],
                                                     names=["node", "set_id", "n_shingles", "signature"])

    return sets.select("set_id", "n_shingles", "signature").mapInArrow(nodes, f"node long, {SIGNED}")


def below(minima: np.ndarray, nodes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The node that each set reaches from another by its minwise shingle under a chosen seed."""
    value = minima[np.arange(len(nodes)), chosen].astype(np.uint64) << np.uint64(8) | chosen.astype(np.uint64)
    return mix(mix(value) + nodes * ODD)


def sketch_links(sketches: np.ndarray, sizes: np.ndarray, similarity: int) -> Links:
    """Union of the sets of a node that may be alike by their sketches and sizes."""
    links = Links(len(sizes))
    for one in range(len(sizes) - 1):
        equal = np.count_nonzero(sketches[one + 1:] == sketches[one], axis=1)
        least, most = np.minimum(sizes[one + 1:], sizes[one]), np.maximum(sizes[one + 1:], sizes[one])
        for other in np.flatnonzero((equal >= LEAST_EQUAL) & (100 * least >= similarity * most)):
            links.join(one, one + 1 + int(other))
    return links


def compare_nodes(members: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) that join the sets of each node whose sketches may be alike."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches):
            ids, sizes = table.column(1).to_numpy(), table.column(2).to_numpy().astype(np.int64)
            sketches = np.frombuffer(b"".join(table.column(3).to_pylist()), np.uint8).reshape(len(ids), MINHASHES)
            found = []
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                if end - start < 2:
                    continue
                links = sketch_links(sketches[start:end], sizes[start:end], similarity)
                found += links.stars(ids[start:end].tolist())
            yield pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    sorted_members = members.repartition("node").sortWithinPartitions("node")
    return sorted_members.mapInArrow(linked, "a long, b long")


def in_pairs(members: DataFrame, sizes: DataFrame, group: str, member: str) -> DataFrame:
    """``members`` once for every pair of blocks that holds theirs, with the key of the pair as ``pair``.

    ``sizes`` has the count of each group; groups that it leaves out are one block.
    """
    blocks = members.join(sizes.select(group, F.ceil(F.col("count") / BLOCK).alias("blocks")), group, "left").withColumn(
        "blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    # A member of block x goes to the pairs of blocks (x, y) for every y; one block is its own pair.
    placed = blocks.withColumn("x", F.pmod(F.xxhash64(member), "blocks")).withColumn(
        "y", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return placed.withColumn("pair", F.xxhash64(group, F.least("x", "y"), F.greatest("x", "y"))).drop("blocks", "x", "y")


def candidate_links(sets: DataFrame, similarity: int) -> DataFrame:
    """Links between distinct sets (set_id, n_shingles, signature) that may be alike."""
    nodes = branch(sets)
    crowded = materialize(nodes.select("node").groupBy("node").count().where(f"count > {BLOCK}"), "crowded-nodes")
    blocks = in_pairs(nodes, crowded, "node", "set_id").select(F.col("pair").alias("node"), "set_id", "n_shingles", "signature")
    return materialize(compare_nodes(blocks, similarity).distinct(), "candidates")


def confirm(docs: DataFrame, groups: DataFrame, words_each: int, similarity: int) -> DataFrame:
    """Links (a, b) that join alike sets, from one document (doc_id, text) for each set of a group.

    ``groups`` has doc_id and component.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches):
            texts, found = table.column(1), []
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                sets = sorted((shingle_set(texts[int(i)].as_py(), words_each) for i in range(start, end)), key=len)
                found += join_alike(sets, similarity).stars([set_id(s) for s in sets])
            yield pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    keyed = in_pairs(groups, groups.groupBy("component").count(), "component", "doc_id").select("doc_id", "pair")
    # Most documents are in no group; a filter keeps their texts from the shuffle.
    texts = sift(docs.select(F.col("doc_id").cast("long"), "text"), groups, "doc_id").where("possible").select("doc.*")
    texts = texts.join(keyed, "doc_id").select("pair", "text")
    return texts.repartition("pair").sortWithinPartitions("pair").mapInArrow(linked, "a long, b long")


def join_alike(sets: list[np.ndarray], similarity: int) -> Links:
    """Union of all alike sets, which are sorted by size.

    Alike sets share one of their first shingles, as so few may differ.
    """
    links, holders = Links(len(sets)), defaultdict(list)
    for i, one in enumerate(sets):
        first = one[:len(one) - -(-similarity * len(one) // 100) + 1].tolist()
        for j in {j for shingle in first for j in holders[shingle]}:
            other = sets[j]
            if links.root(i) != links.root(j) and 100 * len(other) >= similarity * len(one):
                shared = len(np.intersect1d(one, other, assume_unique=True))
                if 100 * shared >= similarity * (len(one) + len(other) - shared):
                    links.join(i, j)
        for shingle in first:
            holders[shingle].append(i)
    return links


def marked_sets(docs: DataFrame, words_each: int, similarity: int) -> DataFrame:
    """What ``mark_near_copies`` gives, with the set_id of each row; null for an empty set."""
    signed = materialize(signed_sets(docs, words_each), "sets")
    sets = signed.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.min("signature").alias("signature"))
    sets = materialize(sets, "distinct-sets")
    groups = connected_components(candidate_links(sets, similarity)).withColumnRenamed("id", "set_id")
    members = materialize(groups.join(sets.select("set_id", "doc_id"), "set_id").select("doc_id", "component"), "groups")
    alike = connected_components(confirm(docs, members, words_each, similarity)).withColumnRenamed("id", "set_id")
    classes = sets.select("set_id", "doc_id").join(alike, "set_id", "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = materialize(classes.join(smallest, "component").select("set_id", "component_id"), "classes")
    found = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
    return found.join(named, "set_id", "left").select(
        "set_id", "doc_id", F.col("n_shingles").cast("long"), F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def mark_near_copies(docs: DataFrame, words_each: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id that links reach) and kept, for each row of ``docs``."""
    return marked_sets(docs, words_each, similarity).drop("set_id")


def drop_near_copies(docs: DataFrame, words_each: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near copies; rows of the group that repeat its id stay with it.

    Other texts under the id of a dropped one stay.
    """

    @F.arrow_udf("long")
    def set_of(texts: pa.Array) -> pa.Array:
        return pa.array([set_id(shingle_set(text.as_py(), words_each)) for text in texts], pa.int64())

    marked = marked_sets(docs, words_each, similarity)
    dropped = materialize(marked.where("NOT kept").select("doc_id", "set_id").distinct(), "near-copies")
    # Only documents that a filter suspects are shuffled.
    doc_id = F.col("doc_id").cast("long")
    sifted = sift(docs, dropped, doc_id)
    suspected = sifted.where("possible").withColumn("set_of_doc", set_of("doc.text"))
    left = suspected.join(dropped, (F.col("set_of_doc") == F.col("set_id")) & F.col("doc.doc_id").cast("long").eqNullSafe(F.col("doc_id")),
                          "left_anti").drop("set_of_doc")
    return sifted.where("NOT possible").unionByName(left).select("doc.*")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among the documents of a folder, by pairs of words."""
    return mark_near_copies(spark.read.parquet(f"{folder}/documents.parquet"), words_each=2)
