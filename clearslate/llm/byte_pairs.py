"""Byte-level BPE from a file of ranks: encoding and decoding without a tokenizer library.

Most pre-tokens are vocabulary entries.  A minimal perfect hash finds these in one
step.  The others are merged from single bytes: segments linked to their neighbours,
and a heap that gives the pair with the lowest rank next.

Null texts count as empty and give no ids.  Repeated rows, empty tables and other
columns need no care: both operators are column expressions.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearslate.llm.word_encoding import WordCache, in_runs, tokenizer_path

RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts are split: contractions, then letters, digits or marks with the space before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class PerfectHash:
    """Gives each of a fixed set of keys a slot of its own, with no slot to spare.

    Keys are dealt into buckets.  Each bucket, the largest first, gets the first shift that
    sends its keys to free slots; those with one key name their slot outright.
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.buckets = len(keys), max(len(keys) // 2, 1)
        dealt: list[list[int]] = [[] for _ in range(self.buckets)]
        hashes = [xxhash.xxh64_intdigest(key) for key in keys]
        for i, value in enumerate(hashes):
            dealt[value % self.buckets].append(i)
        self.shifts, self.slots = [0] * self.buckets, [-1] * self.size
        order = sorted((b for b in range(self.buckets) if dealt[b]), key=lambda b: -len(dealt[b]))
        several = [b for b in order if len(dealt[b]) > 1]
        for bucket in several:
            shift = 1
            while True:
                taken = {self._slot(hashes[i], shift) for i in dealt[bucket]}
                if len(taken) == len(dealt[bucket]) and all(self.slots[slot] < 0 for slot in taken):
                    break
                shift += 1
            self.shifts[bucket] = shift
            for i in dealt[bucket]:
                self.slots[self._slot(hashes[i], shift)] = i
        free = (slot for slot in range(self.size) if self.slots[slot] < 0)
        for bucket in order[len(several):]:
            slot = next(free)
            self.shifts[bucket], self.slots[slot] = -slot - 1, dealt[bucket][0]
        self.keys = [keys[i] for i in self.slots]

    def _slot(self, value: int, shift: int) -> int:
        return ((value >> 20) + shift * (value >> 41 | 1)) % self.size

    def find(self, key: bytes) -> int:
        """The key's index in the list, or -1."""
        value = xxhash.xxh64_intdigest(key)
        shift = self.shifts[value % self.buckets]
        slot = -shift - 1 if shift < 0 else self._slot(value, shift)
        return self.slots[slot] if self.keys[slot] == key else -1


class BytePairs(WordCache):
    """Encodes texts by merge ranks, and decodes."""

    def __init__(self, ranks_file: str, pattern: str = PATTERN):
        super().__init__()
        with open(ranks_file, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = list(self.ranks)
        self.hash, self.ids = PerfectHash(tokens), list(self.ranks.values())
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pattern = regex.compile(pattern)

    def encode_piece(self, piece: str) -> bytes:
        return b"".join([self._encode_token(match) for match in self.pattern.findall(piece)])

    def encode_letters(self, letters: str, spaced: bool) -> bytes:
        return self._encode_token(" " + letters if spaced else letters)

    def _encode_token(self, token: str) -> bytes:
        key = token.encode()
        whole = self.hash.find(key)
        ids = [self.ids[whole]] if whole >= 0 else self.merge(key)
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def merge(self, key: bytes) -> list[int]:
        """Merge single bytes, the pair with the lowest rank first and the leftmost of equals."""
        rank, size = self.ranks.get, len(key)
        after, before = list(range(1, size + 1)), list(range(-1, size))
        heap = [(r, i, i + 2) for i in range(size - 1) if (r := rank(key[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = after[start]
            if middle < 0 or middle >= size or after[middle] != end:
                continue  # one of the two has been merged meanwhile
            after[start], after[middle], before[end] = end, -1, start
            if end < size and (r := rank(key[start:after[end]])) is not None:
                heappush(heap, (r, start, after[end]))
            left = before[start]
            if left >= 0 and (r := rank(key[left:end])) is not None:
                heappush(heap, (r, left, end))
        ids, start = [], 0
        while start < size:
            ids.append(self.ranks[key[start:after[start]]])
            start = after[start]
        return ids


@lru_cache(maxsize=2)
def _byte_pairs(ranks_file: str) -> BytePairs:
    return BytePairs(ranks_file)


def _as_lists(rows: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(row) // 4 for row in rows], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), "<i4")))


def encode(text: Column, ranks_file: str | None = None) -> Column:
    """Token ids of a text, without special tokens."""
    file = ranks_file or tokenizer_path(RANKS)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = _byte_pairs(file)
        return _as_lists([ids for run in in_runs(value.as_py() for value in texts) for ids in encoder.encode_all(run)])

    return ids.asNondeterministic()(text)  # else decoding in the same query would encode again


def decode(ids: Column, ranks_file: str | None = None) -> Column:
    """The bytes that token ids stand for."""
    file = ranks_file or tokenizer_path(RANKS)

    @F.arrow_udf("binary")
    def joined(lists: pa.Array) -> pa.Array:
        token = _byte_pairs(file).tokens.__getitem__
        return pa.array([b"".join(map(token, row.values.to_numpy().tolist())) if row.is_valid else None for row in lists],
                        pa.binary())

    return joined(ids)


def encode_and_decode(text: Column, ranks_file: str | None = None) -> Column:
    """``encode`` and then ``decode`` in one worker process: a struct of ids and decoded."""
    file = ranks_file or tokenizer_path(RANKS)

    @F.arrow_udf("ids array<int>, decoded binary")
    def both(texts: pa.Array) -> pa.Array:
        encoder, rows, decoded = _byte_pairs(file), [], []
        token = encoder.tokens.__getitem__
        for run in in_runs(value.as_py() for value in texts):
            encoded = encoder.encode_all(run)
            rows += encoded
            decoded += [b"".join(map(token, np.frombuffer(ids, "<i4").tolist())) for ids in encoded]
        return pa.StructArray.from_arrays([_as_lists(rows), pa.array(decoded, pa.binary())], names=["ids", "decoded"])

    return both.asNondeterministic()(text)  # else each use of its fields would encode again


def round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document of a folder and decode its ids: their number and digests of both."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", encode_and_decode(F.col("text")).alias("trip"))
    return docs.select(
        "doc_id", F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("trip.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"))
