"""Language identification by the nearest of several centroids per language.

A text becomes a vector of its letter pairs and triples, hashed, weighted by TF-IDF and
scaled to length one.  Training clusters the vectors of each language, as registers
differ within it.  A text gets the language of the centroid nearest by cosine.  It is
rejected if it lies much further from that centroid than nearly all training texts with
about as many different letter groups do from theirs: few groups are like no centroid.

Training takes at most about ``SAMPLE`` texts of each language; rows without a text or
a language are left out.  Texts that are null or without letters are ``und`` with score
0, and rejected.  Without any training text every text is.  Ties go to the language
that comes first in the alphabet.  Other columns pass through, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearslate.operators.materialize import materialize

UNKNOWN = "und"
BUCKETS = 4096
CLUSTERS = 4
#: Share of a language's training texts that a cluster needs.  Else one text in two languages could claim the other one.
SMALLEST = 0.05
#: Training texts taken of each language, about.
SAMPLE = 600
#: A text is rejected below ``SLACK`` times the similarity that all but the ``LOW`` share of training texts reach.
LOW, SLACK = 0.01, 0.5
#: Training texts that a floor should rest on; classes with fewer borrow from their neighbours.
ENOUGH = 50
CHARS_AT_ONCE = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The letter itself for each letter, else a space; for all code points."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], np.uint32)


def count_grams(text: str) -> np.ndarray | None:
    """Hashed counts of a text's letter pairs and triples; None if it has no letter."""
    counts, found = np.zeros(BUCKETS, np.int64), False
    for start in range(0, len(text), CHARS_AT_ONCE):
        part = text[max(start - 2, 0):start + CHARS_AT_ONCE].lower()
        points = _letters()[np.frombuffer(f" {part} ".encode("utf-32-le", "replace"), "<u4")]
        found = found or bool((points != 32).any())
        pairs = points[:-1] * np.uint32(0x9E3779B1) + points[1:]
        triples = pairs[:-1] * np.uint32(0x85EBCA6B) + points[2:]
        for grams in (pairs[pairs != np.uint32(32 * 0x9E3779B1 + 32 & 0xFFFFFFFF)], triples):
            counts += np.bincount((grams * np.uint32(0xC2B2AE35)) >> np.uint32(20), minlength=BUCKETS)
    return counts if found else None


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    floors: np.ndarray  # the least similarity accepted in each class of variety
    weights: np.ndarray  # inverse document frequencies

    def nearest(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid, and whether the text is rejected."""
        counts = count_grams(text) if text else None
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, True
        near = self.centroids @ unit(np.log1p(counts) * self.weights)
        best = int(near.argmax())
        return self.languages[best], float(np.clip(near[best], 0, 1)), bool(near[best] < self.floors[variety(counts)])


def unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)).astype(np.float32)


def variety(counts: np.ndarray) -> np.ndarray | int:
    """The class of texts by their number of different letter groups, in powers of two."""
    return np.log2(np.maximum((counts > 0).sum(axis=-1), 1)).astype(int)


def similarity_floors(classes: np.ndarray, near: np.ndarray) -> np.ndarray:
    """The floor of each class of variety, from the training texts' classes and similarities."""
    floors = np.zeros(BUCKETS.bit_length())
    for i in range(len(floors) if len(near) else 0):
        apart = np.abs(classes - i)
        reach = np.sort(apart)[min(ENOUGH, len(near)) - 1]
        floors[i] = SLACK * np.quantile(near[apart <= reach], LOW)
    return floors


def cluster(vectors: np.ndarray, clusters: int = CLUSTERS) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors by cosine, and each vector's similarity to the nearest."""
    # They start at texts from near the mean to far from it, none at an outlier.
    order = np.argsort(vectors @ unit(vectors.mean(axis=0)), kind="stable")
    centroids = vectors[order[np.unique((2 * np.arange(clusters) + 1) * len(vectors) // (2 * clusters))]]
    for _ in range(10):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        used = np.flatnonzero(np.bincount(nearest) >= max(1, SMALLEST * len(vectors)))
        centroids = unit(np.array([vectors[nearest == i].mean(axis=0) for i in used]))
    return centroids, (vectors @ centroids.T).max(axis=1)


def train(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit the centroids on ``labelled`` (text, lang)."""
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    taken = labelled.sampleBy("lang", {lang: min(1.0, sample / n) for lang, n in sizes.items()}, seed=11)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, counts.astype("<u4").tobytes()) for text, lang in zip(*map(pa.Array.to_pylist, batch.columns), strict=True)
                     if (counts := count_grams(text)) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.binary())],
                                             names=["lang", "counts"])

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for counts in batch.column(0):
                present[:-1] += np.frombuffer(counts.as_py(), "<u4") > 0
                present[-1] += 1
        yield pa.RecordBatch.from_pydict({"present": [present.tolist()]})

    vectors = materialize(taken.mapInArrow(counted, "lang string, counts binary"), "language-sample")
    present = np.sum([row.present for row in vectors.select("counts").mapInArrow(frequencies, "present array<long>").collect()]
                     or [np.zeros(BUCKETS + 1)], axis=0)
    weights = np.log((1 + present[-1]) / (1 + present[:-1])) + 0.1

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.array([np.frombuffer(row, "<u4") for row in group["counts"]])
        found, near = cluster(unit(np.log1p(counts) * weights))
        return pd.DataFrame({"lang": group["lang"].iloc[:1], "centroids": [found.tobytes()],
                             "classes": [variety(counts)], "near": [near.astype(float)]})

    kind = "lang string, centroids binary, classes array<long>, near array<double>"
    rows = vectors.groupBy("lang").applyInPandas(centroids, kind).toPandas().sort_values("lang")
    matrices = [np.frombuffer(row, np.float32).reshape(-1, BUCKETS) for row in rows["centroids"]]
    floors = similarity_floors(np.concatenate([[], *rows["classes"]]), np.concatenate([[], *rows["near"]]))
    return LanguageModel([lang for lang, matrix in zip(rows["lang"], matrices, strict=True) for _ in matrix],
                         np.vstack([np.zeros((0, BUCKETS), np.float32), *matrices]), floors, weights)


def identify(text: Column, model: LanguageModel) -> Column:
    """The text's lang_pred, score (0 to 1) and whether it is rejected, as a struct."""

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def nearest(texts: pa.Array) -> pa.Array:
        rows = [model.nearest(value.as_py()) for value in texts]
        kinds = (pa.string(), pa.float64(), pa.bool_())
        return pa.StructArray.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)],
                                          names=["lang_pred", "score", "rejected"])

    return nearest.asNondeterministic()(text)  # else a later filter would run it twice


def held_out(doc_id: Column) -> Column:
    """The third of all documents that is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def train_on(docs: DataFrame) -> LanguageModel:
    """Fit on the documents (doc_id, text, lang) that are not held out."""
    return train(docs.where(~held_out(F.col("doc_id"))))


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the rows whose language can't be told."""
    found = docs.select(F.struct("*").alias("doc"), identify(F.col("text"), model).alias("found"))
    return found.where("NOT found.rejected").select("doc.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(F.col("text"), train_on(docs)).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
