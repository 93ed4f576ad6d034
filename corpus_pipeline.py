"""A pipeline from raw documents to training sequences.

Documents of poor quality or unknown language go, exact and near copies are reduced to one,
and what is left is packed.  Every stage takes (spark, docs, folder), with ``docs`` the
columns of the documents table, and its result is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clearslate.llm.exact_dedup import drop_copies
from clearslate.llm.language_id import drop_unidentified, train_on
from clearslate.llm.near_dedup import drop_near_copies
from clearslate.llm.packing import pack_documents
from clearslate.llm.quality_rules import drop_poor
from clearslate.operators.materialize import materialize


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_poor(docs)


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_unidentified(docs, train_on(docs))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_copies(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("language", language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of a folder through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
