"""Token ids of a corpus in files that can be searched without unpacking them.

Documents are ordered by ``doc_id``, encoded, and cut into shards of about a
million tokens.  Each shard is one row of a Parquet table: a wavelet matrix of its
tokens (``clearslate.llm.wavelet``) with the ids and lengths of its documents.
``read_documents`` gives the documents back, ``count_token`` and ``find_token``
answer from the bit planes alone.

Null texts count as empty.  Every row becomes a document of its own, also where ids
repeat; rows without an id come first.  An empty corpus gives an empty table.
Columns other than the id and the text are not stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearslate.llm.wavelet import WaveletMatrix
from clearslate.llm.word_encoding import in_runs, tokenizer_path, word_encoder
from clearslate.operators.materialize import new_table_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
TOKENS_PER_SHARD = 1 << 20
SHARDS = ("part int, part_start long, length int, planes binary, zeros array<long>, doc_ids array<long>,"
          " doc_lengths array<int>")
DOCUMENTS = "part int, part_start long, doc_id long, ids binary"


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write their shards to ``path``.

    Every document ends with ``end_id``.
    """
    file = tokenizer_file or tokenizer_path(TOKENIZER)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = word_encoder(file), TaskContext.get().partitionId(), 0
        bits = max(encoder.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        end = end_id.to_bytes(4, "little")
        doc_ids, documents, held = [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(documents), "<u4"), bits)
            row = {"part": part, "part_start": start, "length": matrix.length, "planes": matrix.planes.tobytes(),
                   "zeros": matrix.zeros.tolist(), "doc_ids": doc_ids, "doc_lengths": [len(d) // 4 for d in documents]}
            return pa.RecordBatch.from_pylist([row], schema=SHARD_SCHEMA)

        for batch in batches:
            ids = iter(batch.column(0).to_pylist())
            for texts in in_runs(text.as_py() for text in batch.column(1)):
                for encoded in encoder.encode_all(texts):
                    documents.append(encoded + end)
                    doc_ids.append(next(ids))
                    held += len(documents[-1]) // 4
                    if held >= TOKENS_PER_SHARD:
                        yield shard()
                        start += held
                        doc_ids, documents, held = [], [], 0
        if documents:
            yield shard()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(shards, SHARDS).write.option("compression", "zstd").parquet(path)


SHARD_SCHEMA = pa.schema([
    ("part", pa.int32()), ("part_start", pa.int64()), ("length", pa.int32()), ("planes", pa.binary()),
    ("zeros", pa.list_(pa.int64())), ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int32())),
])


def _matrix(shard: dict) -> WaveletMatrix:
    planes = np.frombuffer(shard["planes"], np.uint8).reshape(len(shard["zeros"]), -1)
    return WaveletMatrix(shard["length"], planes, np.array(shard["zeros"], np.int64))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (tokens of all documents before it), n_tokens and ids (little-endian unsigned 32-bit)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            lengths = np.array(shard["doc_lengths"], np.int64)
            ends = np.cumsum(lengths)
            ids = _matrix(shard).decode().astype("<u4").tobytes()
            n = len(lengths)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(n, shard["part"], np.int32)), pa.array(shard["part_start"] + ends - lengths),
                pa.array(shard["doc_ids"], pa.int64()),
                pa.array([ids[4 * a:4 * b] for a, b in zip(ends - lengths, ends, strict=True)], pa.binary()),
            ], names=["part", "part_start", "doc_id", "ids"])

    shards = spark.read.schema(SHARDS).parquet(path)
    # One row for each part of the files, however many documents they hold.
    parts = shards.groupBy("part").agg(F.sum("length").alias("tokens")).selectExpr(
        "part", "sum(tokens) OVER (ORDER BY part) - tokens AS before")
    return shards.mapInArrow(documents, DOCUMENTS).join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"),
        F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids")


def count_token(spark: SparkSession, path: str, token: int) -> int:
    """How often a token occurs in the whole corpus."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            yield pa.RecordBatch.from_pydict({"n": [_matrix(shard).rank(token, shard["length"])]})

    columns = spark.read.schema(SHARDS).parquet(path).select("length", "planes", "zeros")
    return columns.mapInArrow(counts, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """doc_id and position in the document of every occurrence of a token."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            matrix = _matrix(shard)
            at = np.array([matrix.select(token, n) for n in range(matrix.rank(token, matrix.length))], np.int64)
            ends = np.cumsum(shard["doc_lengths"])
            doc = np.searchsorted(ends, at, side="right")
            starts = ends - np.array(shard["doc_lengths"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard["doc_ids"][i] for i in doc], pa.int64()), pa.array(at - starts[doc])],
                names=["doc_id", "position"])

    return spark.read.schema(SHARDS).parquet(path).mapInArrow(found, "doc_id long, position long")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the documents of a folder into a token store and return what its files hold.

    Per document: doc_id, start, n_tokens and the CRC-32 of its ids.
    """
    path = new_table_path(spark, "token-store")
    write_token_store(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
