"""Exact deduplication that shuffles only rows that may have a copy.

A first pass over the texts sets four bits for each in a Bloom filter and keeps the
bits that two or more texts set.  The filter's 64-bit words are ordinary rows, at
most ``filter_words`` of them, so they can be broadcast.  In a second pass a text
with a bit that no other text set is unique and goes straight through.  Only the
others are grouped by SHA-256.  A corpus too large for the filter stays exact; more
of its rows are then grouped.

Null texts count as empty.  Of equal texts the row with the largest ``doc_id`` stays.
Rows that repeat a text and its largest id are all marked as kept, and
``drop_copies`` leaves one of them.  An empty corpus stays empty.  Other columns pass
through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearslate.llm.bloom import FILTER_WORDS, place


def _keyed(docs: DataFrame, filter_words: int) -> DataFrame:
    """Each row as ``doc``, with the SHA-256 of its text and its word and bits in the filter."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.sha2(text, 256).alias("sha256"), F.xxhash64(text).alias("h"),
    ).select("doc", "id", "sha256", *place(F.col("h"), filter_words))


def repeated_bits(keyed: DataFrame) -> DataFrame:
    """The words of the filter with the bits that two or more rows set."""
    # Copies of a text are summed before they meet, so a text with many copies is one row here.
    texts = keyed.groupBy("word", "bits").agg(F.count(F.lit(1)).alias("n"))
    repeated = """aggregate(collect_list(struct(bits, n)), struct(0L AS once, 0L AS twice), (seen, x) -> struct(
        seen.once | x.bits AS once, seen.twice | (seen.once & x.bits) | if(x.n > 1, x.bits, 0L) AS twice), seen -> seen.twice)"""
    return texts.groupBy("word").agg(F.expr(repeated).alias("repeated")).where("repeated != 0")


def _tested(docs: DataFrame, filter_words: int) -> DataFrame:
    """Each row as ``doc``, with ``possible``: false if its text has no copy."""
    keyed = _keyed(docs, filter_words)
    return keyed.join(F.broadcast(repeated_bits(keyed)), "word", "left").withColumn(
        "possible", F.expr("coalesce(repeated & bits = bits, false)"))


def mark_copies(docs: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """Each row of ``docs`` (doc_id, text, ...) as ``doc`` with keep_id, group_size, kept and text_sha256."""
    tested = _tested(docs, filter_words)
    unique = tested.where(~F.col("possible")).select(
        "doc", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
        F.col("sha256").alias("text_sha256"))
    possible = tested.where("possible")
    groups = possible.groupBy("sha256").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    grouped = possible.join(groups, "sha256").select(
        "doc", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha256").alias("text_sha256"))
    return unique.unionByName(grouped)


def drop_copies(docs: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """``docs`` with one row for each distinct text."""
    tested = _tested(docs, filter_words)
    # Each task picks its own row of a text first, so the copies never meet.  A null id in a struct comes before all others.
    kept = tested.where("possible").groupBy("sha256").agg(F.max_by("doc", F.struct("id")).alias("doc"))
    return tested.where("NOT possible").select("doc").unionByName(kept.select("doc")).select("doc.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of a folder: the copy that stays, and how many there are."""
    marked = mark_copies(spark.read.parquet(f"{folder}/documents.parquet"))
    return marked.select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")
