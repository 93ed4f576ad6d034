"""Presentation helpers: display labels and the lifetime profile as JSON.

Fact tables keep the lifetime profile as typed columns.  Systems that store it
as one text column (a relational export, a notebook) get it with
``profile_to_json`` and read it back with ``profile_from_json``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearslate.functions.classify import PROFILE_FLAG_NAMES

# Keys of the exported profile: the three conviction counts, then the flags.
PROFILE_COUNT_KEYS = (("Ms", "ms"), ("Fs", "fs"), ("M1s", "m1s"))
PROFILE_JSON_SCHEMA = T.StructType(
    [T.StructField(key, T.IntegerType()) for key, _ in PROFILE_COUNT_KEYS]
    + [T.StructField("specific_lifetime_conviction", T.BooleanType())]
    + [T.StructField(name, T.BooleanType()) for name in PROFILE_FLAG_NAMES]
)


def display_county(county: Column) -> Column:
    """County name with its first letter upper-cased and the rest as stored."""
    return F.concat(F.upper(F.substring(county, 1, 1)), county.substr(F.lit(2), F.length(county)))


def flag_label(key: Column) -> Column:
    """``abuse_of_a_corpse_5510`` -> ``Abuse Of A Corpse``: words capitalised, number dropped."""
    words = F.regexp_replace(F.regexp_replace(key, r"_[0-9]+$", ""), "_", " ")
    return F.trim(F.initcap(words))


def profile_to_json(df: DataFrame) -> Column:
    """The lifetime profile columns of a sealing fact row as one JSON object."""
    fields = [F.col(col).alias(key) for key, col in PROFILE_COUNT_KEYS]
    fields += [F.col("specific_lifetime_conviction")] + [F.col(name) for name in PROFILE_FLAG_NAMES]
    return F.to_json(F.struct(*fields))


def profile_from_json(text: Column) -> Column:
    return F.from_json(text, PROFILE_JSON_SCHEMA)


def profile_flag_counts(df: DataFrame, json_column: str) -> DataFrame:
    """Rows whose JSON profile sets each listed-offence flag: (flag, label, rows), one row per flag."""
    parsed = df.select(profile_from_json(F.col(json_column)).alias("p"))
    totals = parsed.agg(*[F.count_if(F.col(f"p.{name}")).alias(name) for name in PROFILE_FLAG_NAMES])
    stacked = totals.unpivot([], list(PROFILE_FLAG_NAMES), "flag", "rows")
    return stacked.select("flag", flag_label(F.col("flag")).alias("label"), F.col("rows").cast("long").alias("rows"))
