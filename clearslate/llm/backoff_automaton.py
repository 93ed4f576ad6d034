"""Log-probabilities of texts under an n-gram model that the corpus itself trains.

The model is an automaton.  Its states are n-grams; an arc reads a word and has the smoothed
probability of it there.  A state without an arc for a word is left by its failure arc, which
has the weight of backing off and leads to the state for one word less.  A text is read once from
left to right, along arcs, while their logarithms add up.

A word w after the context h has the probability ``(1 - k) c(hw) / c(h) + k p(w)``, where p is
that after a context shorter by a word.  k is how often a context as frequent as h is
followed by something new: the share of singletons among what follows contexts seen once more.
Without context, p(w) is ``(c(w) + 0.5) / (N + 0.5 (V + 1))``, unseen words being one word.

The whole automaton grows with the corpus and fits nowhere, but a group of texts visits few of
its states.  So texts are read in groups of about ``GROUP_TOKENS``.  Each asks for the counts of its
own n-grams; questions are dealt out by a hash of the n-gram, counted over all groups, and the
answers sent back.  From these a group builds its part of the automaton.  N-grams travel as packed
arrays of hashes: 64 bits for single words, 48 at least for longer ones, of which a few in a
hundred thousand may so get the count of another.

Tokens are words parted by ASCII white space, A to Z in lower case, and one end for each text.
Null and empty texts have an end only.  Repeated rows count as often as they are there.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearslate.operators.materialize import materialize

#: Words in the longest n-grams.
ORDER = 2
GROUP_TOKENS = 1_000_000
#: Questions are dealt to so many parts at least, and to one for each ``PART_BYTES`` of text.
LEAST_PARTS, PART_BYTES = 1024, 64 << 20
#: Context counts are classed by twice their binary logarithm.
CLASSES = 128

ODD = np.uint64(0x9E3779B97F4A7C15)
#: What stands before a text and after it; neither is a word.
START, END = b" ", b""

TEXTS = "array<struct<doc_id:long,held_out:boolean,tokens:int>>"
#: Either the texts of a group as numbers of words (length 0, marks of the words in ``keys``), or a question about
#: n-grams of some length that went to one part, or the answer to it.
PARCEL = f"part int, group long, length int, keys binary, counts binary, texts {TEXTS}, tokens long, words long"
COUNTED = f"group long, words binary, texts {TEXTS}, counts array<binary>, followed array<array<long>>, fresh array<array<long>>, total long, distinct long"


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * ODD
    return values ^ (values >> np.uint64(29))


def narrow(counts: np.ndarray) -> bytes:
    """Counts in the fewest bytes each that hold the largest."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def widen(counts: bytes, n: int) -> np.ndarray:
    return np.frombuffer(counts, f"u{len(counts) // n}").astype(np.int64) if n else np.zeros(0, np.int64)


def pack(words: np.ndarray) -> bytes:
    """Numbers of words, compressed.  Bytes of like weight lie next to each other, as they are alike."""
    planes = np.ascontiguousarray(words.astype(np.uint32).view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, texts: list[dict]) -> np.ndarray:
    n = sum(text["tokens"] + 1 for text in texts)
    planes = np.frombuffer(pa.decompress(packed, 4 * n, codec="zstd", asbytes=True), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view(np.uint32).ravel().astype(np.int64)


@dataclass
class Grams:
    """The distinct n-grams of one length in a group of texts.

    ``at`` has the number of the n-gram that ends at each token, -1 where the text is too short before it.
    ``context`` and ``suffix`` are numbers of n-grams shorter by the last or the first word, ``last`` of words.
    """

    at: np.ndarray
    context: np.ndarray
    suffix: np.ndarray
    last: np.ndarray

    def __len__(self) -> int:
        return len(self.last)


def grams_of(words: np.ndarray, n_words: int, order: int) -> list[Grams]:
    """The n-grams of up to ``order`` words in a row of texts, which all begin with word 0."""
    none = np.full(n_words, -1)
    grams = [Grams(words, none, none, np.arange(n_words))]
    while len(grams) < order:
        shorter = grams[-1].at
        context = np.r_[-1, shorter[:-1]]
        long_enough = (context >= 0) & (shorter >= 0) & (words != 0)
        codes = context[long_enough] * n_words + words[long_enough]
        codes, first, number = np.unique(codes, return_index=True, return_inverse=True)
        at = np.full(len(words), -1)
        at[long_enough] = number
        grams.append(Grams(at, codes // n_words, shorter[long_enough][first], codes % n_words))
    return grams


def hashes_of(grams: list[Grams], words: np.ndarray) -> list[np.ndarray]:
    """Hashes of all n-grams from those of their words."""
    hashes = [words]
    for longer in grams[1:]:
        hashes.append(mix(mix(hashes[-1][longer.context]) + words[longer.last]))
    return hashes


class Dealer:
    """Which part is asked about an n-gram, told by its words' marks, the first 16 bits of their hashes.

    Within a part, n-grams come in the order of some more bits, which so need little room.
    """

    def __init__(self, parts: int):
        self.parts, bits = parts, int(log2(parts))
        self.bits, self.below = max(16, bits), max(16, bits) - bits

    def deal(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The n-grams in the order of the parts, where each part begins, and the bits below."""
        places = (marks >> np.uint64(64 - self.bits)).astype(np.uint16 if self.bits == 16 else np.uint32)
        order = np.argsort(places, kind="stable")
        places = places[order]
        return order, np.searchsorted(places >> self.below, np.arange(self.parts + 1)), (places & ((1 << self.below) - 1)).astype(np.uint8)


def key_bytes(length: int) -> int:
    """Bytes of an n-gram's hash that are sent besides those that its part tells."""
    return 6 if length == 1 else 4


def ask(docs: DataFrame, order: int, parts: int) -> DataFrame:
    """Texts (doc_id, text, held_out) as groups of numbered words, and the questions of each group."""
    dealer = Dealer(parts)

    def parcels(numbers: dict[bytes, int], words: list[int], texts: list[dict], group: int) -> pa.RecordBatch:
        hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in numbers], np.uint64)
        marks = hashes >> np.uint64(48) << np.uint64(48)
        sequence = np.array(words)
        part = xxhash.xxh3_64_intdigest(group.to_bytes(8)) % parts
        rows = [{"part": part, "group": group, "length": 0, "keys": (hashes >> np.uint64(48)).astype(np.uint16).tobytes(),
                 "counts": pack(sequence), "texts": texts}]
        trained = trained_tokens(texts)
        grams = grams_of(sequence, len(hashes), order)
        for length, (gram, mark, key) in enumerate(zip(grams, hashes_of(grams, marks), hashes_of(grams, hashes), strict=True), 1):
            counts = own_counts(gram, trained)
            if length == 1:
                counts[0] = 0
            dealt, bounds, below = dealer.deal(mark)
            counts = counts[dealt]
            keys = np.column_stack([key[dealt].view(np.uint8).reshape(-1, 8)[:, :key_bytes(length)], below])
            rows += [{"part": part, "group": group, "length": length, "keys": keys[start:end].T.tobytes(), "counts": narrow(counts[start:end])}
                     for part, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)) if start < end]
        return pa.RecordBatch.from_pylist(rows, parcel_schema)

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() << 32
        numbers, words, texts = new_numbers(), [], []
        for batch in batches:
            for doc_id, text, held_out in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                spelled = (text or "").encode("utf-8", "surrogatepass").lower().split()
                words.append(0)
                words += map(numbers.__getitem__, spelled)
                words.append(1)
                texts.append({"doc_id": doc_id, "held_out": held_out, "tokens": len(spelled) + 1})
                if len(words) > GROUP_TOKENS:
                    yield parcels(numbers, words, texts, group)
                    group, numbers, words, texts = group + 1, new_numbers(), [], []
        if texts:
            yield parcels(numbers, words, texts, group)

    text = pa.struct([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("tokens", pa.int32())])
    parcel_schema = pa.schema([("part", pa.int32()), ("group", pa.int64()), ("length", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()),
                               ("texts", pa.list_(text)), ("tokens", pa.int64()), ("words", pa.int64())])
    return docs.mapInArrow(grouped, PARCEL)


def new_numbers() -> dict[bytes, int]:
    """Gives each new word the next number."""
    numbers: dict[bytes, int] = defaultdict(itertools.count().__next__)
    assert (numbers[START], numbers[END]) == (0, 1)
    return numbers


def trained_tokens(texts: list[dict]) -> np.ndarray:
    return np.repeat([not text["held_out"] for text in texts], [text["tokens"] + 1 for text in texts])


def own_counts(gram: Grams, trained: np.ndarray) -> np.ndarray:
    return np.bincount(gram.at[(gram.at >= 0) & trained], minlength=len(gram))


def answer(asked: pa.Table) -> pa.Table:
    """Count what all groups asked one part.  A row with group -1 - part has the part's trained tokens and distinct words."""
    texts, questions = asked.filter(pc.equal(asked["length"], 0)), asked.filter(pc.greater(asked["length"], 0))
    part, done, tokens, words = asked["part"][0].as_py(), [], 0, 0
    for length in questions["length"].unique().to_pylist():
        rows = questions.filter(pc.equal(questions["length"], length)).select(["group", "keys", "counts"]).to_pylist()
        width = key_bytes(length) + 1
        sizes = [len(row["keys"]) // width for row in rows]
        keys = np.zeros((sum(sizes), 8), np.uint8)
        keys[:, :width] = np.concatenate([np.frombuffer(row["keys"], np.uint8).reshape(width, -1).T for row in rows])
        counts = np.concatenate([widen(row["counts"], size) for row, size in zip(rows, sizes, strict=True)])
        distinct, number = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)
        totals = np.bincount(number, counts, len(distinct)).astype(np.int64)
        done += [{"part": part, "group": row["group"], "length": length, "counts": narrow(found)}
                 for row, found in zip(rows, np.split(totals[number], np.cumsum(sizes)[:-1]), strict=True)]
        if length == 1:
            tokens, words = int(totals.sum()), int(np.count_nonzero(totals))
    done.append({"part": part, "group": -1 - part, "length": 0, "tokens": tokens, "words": words})
    return pa.concat_tables([texts, pa.Table.from_pylist(done, asked.schema)])


def count_class(counts: np.ndarray) -> np.ndarray:
    return (2 * np.log2(np.maximum(counts, 1))).astype(np.int64)


def collect_answers(order: int, parts: int):
    """A group's texts with the counts of its n-grams, and how often its contexts were followed by something new."""
    dealer = Dealer(parts)

    def counted(answers: pa.Table) -> pa.Table:
        schema = pa.schema([("group", pa.int64()), ("words", pa.binary()), ("texts", answers.schema.field("texts").type),
                            ("counts", pa.list_(pa.binary())), ("followed", pa.list_(pa.list_(pa.int64()))),
                            ("fresh", pa.list_(pa.list_(pa.int64()))), ("total", pa.int64()), ("distinct", pa.int64())])
        group = answers.filter(pc.equal(answers["length"], 0)).to_pylist()[0]
        if group["group"] < 0:
            return pa.Table.from_pylist([{"group": group["group"], "total": group["tokens"], "distinct": group["words"]}], schema)
        words = unpack(group["counts"], group["texts"])
        marks = np.frombuffer(group["keys"], np.uint16).astype(np.uint64) << np.uint64(48)
        trained, grams = trained_tokens(group["texts"]), grams_of(words, len(marks), order)
        counts, followed, fresh = [], [], []
        for length, (gram, mark) in enumerate(zip(grams, hashes_of(grams, marks), strict=True), 1):
            dealt, bounds, _ = dealer.deal(mark)
            total = np.zeros(len(gram), np.int64)
            found = answers.filter(pc.equal(answers["length"], length))
            for part, column in zip(found["part"].to_pylist(), found["counts"].to_pylist(), strict=True):
                total[dealt[bounds[part]:bounds[part + 1]]] = widen(column, int(bounds[part + 1] - bounds[part]))
            if length == 1:
                # Texts start as often as they end.
                total[0] = total[1]
            else:
                own, before = own_counts(gram, trained), counts[-1][gram.context]
                more = before > 1
                classes = count_class(before[more] - 1)
                followed.append(np.bincount(classes, own[more], CLASSES).astype(np.int64).tolist())
                fresh.append(np.bincount(classes, own[more] * (total[more] == 1), CLASSES).astype(np.int64).tolist())
            counts.append(total)
        row = {"group": group["group"], "words": group["counts"], "texts": group["texts"], "counts": [narrow(count) for count in counts],
               "followed": followed, "fresh": fresh}
        if not followed:
            row |= {"followed": [], "fresh": []}
        return pa.Table.from_pylist([row], schema)

    return counted


class Automaton:
    """The states and arcs that a group of texts can use.

    Every n-gram that training has is the arc that reads its last word after its context, with the weight ``arcs``.  A
    context is a state; its failure arc, to the state without its first word, has the weight ``failures``.  Weights are
    logarithms to base 10.
    """

    def __init__(self, grams: list[Grams], counts: list[np.ndarray], total: int, distinct: int, novelty: np.ndarray):
        self.grams, self.counts = grams, counts
        chance = (counts[0] + 0.5) / (total + 0.5 * (distinct + 1))
        self.arcs, self.failures = [np.log10(chance)], []
        for gram, count, context_count, new in zip(grams[1:], counts[1:], counts, novelty, strict=False):
            # A context that training lacks is no state: a text is in that of its suffix already, and backs off freely.
            back_off = np.where(context_count > 0, new[count_class(context_count)], 1.0)
            weight = back_off[gram.context]
            chance = (1 - weight) * count / np.maximum(context_count[gram.context], 1) + weight * chance[gram.suffix]
            self.arcs.append(np.log10(chance))
            self.failures.append(np.log10(back_off))

    def walk(self) -> np.ndarray:
        """The weight of reading each token of the texts in its turn.

        A text's state at a token is the longest n-gram before it.  The numbers of the n-grams at each token so tell
        the arcs that it takes: failure arcs, until a state has one for the token.
        """
        weights = np.zeros(len(self.grams[0].at))
        waiting = np.arange(len(weights))
        for length in range(len(self.grams), 0, -1):
            number = self.grams[length - 1].at[waiting]
            there = number >= 0
            if length > 1:
                read = there & (self.counts[length - 1][number] > 0)
                failed = there & ~read
                weights[waiting[failed]] += self.failures[length - 2][self.grams[length - 1].context[number[failed]]]
            else:
                read = there
            weights[waiting[read]] += self.arcs[length - 1][number[read]]
            waiting = waiting[~read]
        return weights


def score_groups(counted: DataFrame, order: int, total: int, distinct: int, novelty: np.ndarray) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                texts, words = row["texts"], unpack(row["words"], row["texts"])
                grams = grams_of(words, int(words.max()) + 1, order)
                counts = [widen(count, len(gram)) for count, gram in zip(row["counts"], grams, strict=True)]
                automaton = Automaton(grams, counts, total, distinct, novelty)
                tokens = np.array([text["tokens"] for text in texts])
                # Nothing is read at the start of a text.
                read, begin = words != 0, np.cumsum(tokens) - tokens
                sums = [np.add.reduceat(values[read], begin) for values in ((counts[0][words] > 0).astype(np.int64), automaton.arcs[0][words], automaton.walk())]
                yield pa.RecordBatch.from_arrays([
                    pa.array([text["doc_id"] for text in texts], pa.int64()), pa.array([text["held_out"] for text in texts], pa.bool_()),
                    pa.array(tokens, pa.int64()), pa.array(sums[0], pa.int64()), pa.array(np.full(len(texts), total), pa.int64()),
                    pa.array(sums[1], pa.float64()), pa.array(sums[2], pa.float64())], schema=schema)

    columns = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return counted.select("words", "texts", "counts").mapInArrow(scored, columns)


def score_texts(docs: DataFrame, held_out: Column, order: int = ORDER) -> DataFrame:
    """Scores of every text of ``docs`` (doc_id, text) under a model of those that are not ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known (tokens that training has), train_tokens, base_score (by single words
    alone) and score, both logarithms to base 10.  ``docs`` must give the same rows in the same order when read again,
    as stored tables do.
    """
    size = docs.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    parts = 1 << ceil(log2(max(LEAST_PARTS, size / PART_BYTES)))
    asked = ask(docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out")), order, parts)
    answered = asked.groupBy("part").applyInArrow(answer, PARCEL)
    counted = materialize(answered.groupBy("group").applyInArrow(collect_answers(order, parts), COUNTED), "counted-ngrams")
    totals = counted.agg(F.sum("total").alias("total"), F.sum("distinct").alias("distinct")).first()
    # Two numbers for each class of contexts.
    novelty = np.full((order - 1, CLASSES), 0.5)
    pairs = F.posexplode(F.arrays_zip("followed", "fresh")).alias("length", "pair")
    classes = counted.where("group >= 0").select(pairs).select("length", F.posexplode(F.arrays_zip("pair.followed", "pair.fresh")).alias("class", "n"))
    for row in classes.groupBy("length", "class").agg(F.sum("n.followed").alias("followed"), F.sum("n.fresh").alias("fresh")).collect():
        novelty[row["length"], row["class"]] = (row["fresh"] + 0.5) / (row["followed"] + 1)
    return score_groups(counted.where("group >= 0"), order, totals["total"] or 0, totals["distinct"] or 0, novelty)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the documents of a folder; a fifth of them is kept out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
