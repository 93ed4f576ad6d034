"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task.  Some keys are hot: the
defendant with no name, birth date or gender links a large share of all
dockets, and a single docket may carry a very large number of charges.  The
join of such a key to its one lookup row (a profile, a period, a docket's
inputs) would then run in one task holding a large share of the data.

The plans already count the rows of every key (a profile counts its person's
dockets, the docket table counts a docket's charges), so hot keys are known
without another pass over the data:

* ``hot_keys`` keeps the keys with more than ``rows_per_split`` rows and gives
  each ``ceil(rows / rows_per_split)`` splits.  At most
  ``total_rows / rows_per_split`` keys qualify;
* ``assign_split`` tags every row of the large side with a split number -- a
  hash of a spreading column (the docket or charge id) modulo its key's
  splits, or 0 for ordinary keys;
* ``replicate`` copies the lookup row of a hot key once per split;
* the shuffle join then runs on (key, split): every task receives at most
  about ``rows_per_split`` rows of one key, and ordinary keys join as before.

``fetch_hot_keys`` evaluates the list once per snapshot into a small table, so the
plan branches that use it do not re-aggregate, and returns ``None`` when no key is
hot; the helpers then leave the join as it is.  Spark broadcasts the table while it
is small.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearslate.operators.materialize import materialize

SPLIT = "_split"
SPLITS = "_splits"

# Rows of one join key that one task handles before the key is split.
DEFAULT_ROWS_PER_SPLIT = 200_000


def hot_keys(counts: DataFrame, keys: Sequence[str], count_col: str,
             rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Keys of ``counts`` holding more than ``rows_per_split`` rows, with their number of splits."""
    if rows_per_split < 1:
        raise ValueError("rows_per_split must be positive")
    return counts.where(F.col(count_col) > F.lit(rows_per_split)).select(
        *keys, F.ceil(F.col(count_col) / F.lit(rows_per_split)).cast("int").alias(SPLITS)
    )


def fetch_hot_keys(counts: DataFrame, keys: Sequence[str], count_col: str,
                   rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame | None:
    """``hot_keys`` evaluated once, as a stored table; ``None`` when no key is hot."""
    hot = materialize(hot_keys(counts, keys, count_col, rows_per_split), "hot-keys")
    return None if hot.isEmpty() else hot


def split_columns(hot: DataFrame | None) -> list[str]:
    """The extra join column when keys are split, else none."""
    return [] if hot is None else [SPLIT]


def assign_split(many: DataFrame, keys: Sequence[str], hot: DataFrame | None, spread: str) -> DataFrame:
    """``many`` with a ``_split`` column: 0 for ordinary keys, hash(spread) mod splits for hot ones.

    Without hot keys ``many`` is returned as it is.
    """
    if hot is None:
        return many
    tagged = many.join(hot, list(keys), "left")
    split = F.when(F.col(SPLITS).isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(F.col(spread)), F.col(SPLITS).cast("long")).cast("int")
    )
    return tagged.withColumn(SPLIT, split).drop(SPLITS)


def replicate(one: DataFrame, keys: Sequence[str], hot: DataFrame | None) -> DataFrame:
    """``one`` with a ``_split`` column, the row of a hot key repeated for each of its splits.

    Without hot keys ``one`` is returned as it is.
    """
    if hot is None:
        return one
    tagged = one.join(hot, list(keys), "left")
    count = F.coalesce(F.col(SPLITS), F.lit(1))
    return tagged.withColumn(SPLIT, F.explode(F.sequence(F.lit(0), count - F.lit(1)))).drop(SPLITS)


def split_hot_join(many: DataFrame, one: DataFrame, keys: Sequence[str], hot: DataFrame | None, spread: str,
                   how: str = "inner") -> DataFrame:
    """Join ``many`` to ``one`` (at most one row per key) on ``keys``, spreading hot keys.

    ``how`` is ``inner`` or ``left`` (``many`` is the left side).  The result
    equals ``many.join(one, keys, how)``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    on = [*keys, *split_columns(hot)]
    joined = assign_split(many, keys, hot, spread).join(replicate(one, keys, hot), on, how)
    return joined.drop(SPLIT)
