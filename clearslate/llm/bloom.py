"""Bloom filters kept as rows: one for each 64-bit word that has a bit set.

All four bits of a value lie in one word, so a join on the word tests them.  A filter has
at most ``words`` rows, whatever it was made from, and can be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit words of a filter: 16 MB of bits.
FILTER_WORDS = 1 << 21


def place(value: Column, words: int = FILTER_WORDS) -> list[Column]:
    """The ``word`` and ``bits`` of a 64-bit hash."""
    bits = F.lit(0).cast("long")
    for shift in (40, 46, 52, 58):
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(value, shift).bitwiseAND(63).cast("int")))
    return [F.pmod(value, F.lit(words)).alias("word"), bits.alias("bits")]


def sift(rows: DataFrame, others: DataFrame, column: Column | str) -> DataFrame:
    """Each of ``rows`` as ``doc``, with ``possible``: false if its ``column`` isn't among the values of ``others``.

    Equal numbers of different types have different hashes, so ``column`` must have one type in both.
    """
    held = others.select(*place(F.xxhash64(column))).groupBy("word").agg(F.bit_or("bits").alias("held"))
    placed = rows.select(F.struct("*").alias("doc"), *place(F.xxhash64(column)))
    return placed.join(F.broadcast(held), "word", "left").selectExpr("doc", "coalesce(held & bits = bits, false) AS possible")
