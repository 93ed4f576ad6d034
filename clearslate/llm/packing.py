"""Packing documents into training sequences so that alike documents share a sequence.

Each document's tokens are hashed into a vector and projected to three dimensions.
Its place on a Hilbert curve through that space is its sort key: documents close on
the curve are close in space.  The corpus is range-sorted by the key and cut along the
curve into sequences of equal length.  What is left at the end of a partition is cut
at powers of two, so no sequence needs padding.

Null and empty texts hold their end token alone.  Rows with equal ids are packed
separately.  An empty corpus gives no pieces.  Other columns are not carried.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearslate.llm.word_encoding import in_runs, tokenizer_path, word_encoder
from clearslate.operators.materialize import materialize

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
SEQUENCE_TOKENS = 1024

BUCKETS = 4096
DIMENSIONS = 3
BITS = 16

PIECE_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
])
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
PIECES_AT_ONCE = 2_000


@lru_cache(maxsize=1)
def _projection() -> np.ndarray:
    return np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS)).astype(np.float32)


def project(tokens: np.ndarray) -> np.ndarray:
    """A document's point in the unit cube."""
    buckets = (tokens * np.uint32(2654435769)) >> np.uint32(20)
    vector = np.sqrt(np.bincount(buckets, minlength=BUCKETS).astype(np.float32))
    point = vector @ _projection() / max(float(np.linalg.norm(vector)), 1.0)
    return np.clip((point + 4) / 8, 0, 1)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of cells (one row each) in a cube of side ``2 ** bits``.

    The axes are turned and swapped level by level, then Gray-coded and interleaved.
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= turn
    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    return keys


def place_on_curve(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit) and curve key of each document."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer_file), end_id.to_bytes(4, "little")
        for batch in batches:
            done = 0
            for texts in in_runs(text.as_py() for text in batch.column(1)):
                ids = [encoded + end for encoded in encoder.encode_all(texts)]
                points = np.array([project(np.frombuffer(x, "<u4")) for x in ids])
                keys = hilbert_keys((points * ((1 << BITS) - 1)).astype(np.int64), BITS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(ids)), pa.array(keys), pa.array(ids, pa.binary())],
                    names=["doc_id", "curve_key", "ids"])
                done += len(ids)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(placed, "doc_id long, curve_key long, ids binary")


def cut_sequences(documents: Iterator[tuple[int, bytes]], size: int, first_id: int) -> Iterator[tuple]:
    """Pieces of (doc_id, ids) documents in sequences of ``size`` tokens, the last ones powers of two."""
    sequence, held, filled = first_id, [], 0
    for doc_id, ids in documents:
        start, tokens = 0, len(ids) // 4
        while start < tokens:
            length = min(size - filled, tokens - start)
            held.append((doc_id, start, length, tokens, sequence, filled, ids[4 * start:4 * (start + length)]))
            start, filled = start + length, filled + length
            if filled == size:
                yield from held
                sequence, held, filled = sequence + 1, [], 0
    room = 1 << filled.bit_length() >> 1
    offset = 0
    for doc_id, start, length, tokens, _, _, ids in held:
        taken = 0
        while taken < length:
            part = min(room - offset, length - taken)
            yield doc_id, start + taken, part, tokens, sequence, offset, ids[4 * taken:4 * (taken + part)]
            taken, offset = taken + part, offset + part
            if offset == room:
                filled -= room
                sequence, offset, room = sequence + 1, 0, 1 << filled.bit_length() >> 1


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Pieces of the documents (doc_id, text) in training sequences.

    Per piece: doc_id; start, its document's tokens before it; length; doc_tokens, the
    document's length with its end token; sequence_id and offset, its place; ids, as
    little-endian unsigned 32-bit integers.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = ((row[0].as_py(), row[1].as_py()) for batch in batches
                     for row in zip(batch.column(0), batch.column(1), strict=True))
        rows = []
        for row in cut_sequences(documents, sequence_tokens, TaskContext.get().partitionId() << 33):
            rows.append(row)
            if len(rows) == PIECES_AT_ONCE:
                yield _piece_batch(rows)
                rows = []
        if rows:
            yield _piece_batch(rows)

    # Stored, since both the sampling of key ranges and the sort read it.
    placed = materialize(place_on_curve(docs, tokenizer_file or tokenizer_path(TOKENIZER), end_id), "curve")
    along = placed.repartitionByRange("curve_key", "doc_id").sortWithinPartitions("curve_key", "doc_id")
    return along.select("doc_id", "ids").mapInArrow(pieces, PIECES)


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), PIECE_SCHEMA.types, strict=True)],
        schema=PIECE_SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents of a folder; each piece with the CRC-32 of its ids instead of the ids."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
