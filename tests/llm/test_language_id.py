import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

from clearslate.llm.language_id import UNKNOWN, document_languages, drop_unidentified, held_out, identify, train, train_on

# Made-up words from each language's common endings and articles.
PARTS = {"de": ["der", "und", "ung", "keit", "sch", "lich", "ein", "für"], "en": ["the", "and", "ing", "tion", "of", "ly", "with", "ness"],
         "es": ["el", "los", "ción", "que", "ando", "para", "ñ", "mente"]}


def texts(count: int) -> list[tuple]:
    draw, rows = random.Random(5), []
    for i in range(count):
        lang = draw.choice(list(PARTS))
        rows.append((i, " ".join("".join(draw.choices(PARTS[lang], k=draw.randint(1, 2))) for _ in range(draw.randint(8, 60))), lang))
    return rows


def test_held_out_texts_are_identified(spark):
    docs = spark.createDataFrame(texts(400), "doc_id long, text string, lang string")
    found = docs.where(held_out(F.col("doc_id"))).select("lang", identify(F.col("text"), train_on(docs)).alias("found")).collect()
    assert len(found) > 80
    assert sum(row.lang == row.found.lang_pred for row in found) >= 0.98 * len(found)
    assert all(0 < row.found.score <= 1 and not row.found.rejected for row in found)


def test_odd_texts(spark):
    model = train(spark.createDataFrame([*texts(60), (0, None, "en"), (1, "x", None), (2, "12", "en")], "doc_id long, text string, lang string"))
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 %% \n", "en"), (4, "the and of " * 200_000, None), (5, "漢字仮名交じり文" * 5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    found = {row.doc_id: row.new for row in docs.select("doc_id", identify(F.col("text"), model).alias("new")).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == [UNKNOWN] * 3 + ["en"]
    assert [found[i].rejected for i in (1, 2, 3, 4, 5)] == [True, True, True, False, True]
    assert [row.doc_id for row in drop_unidentified(docs, model).collect()] == [4]
    assert drop_unidentified(docs, model).columns == docs.columns
    nothing = train(docs.selectExpr("text", "cast(null as string) AS lang"))
    assert docs.select(identify(F.col("text"), nothing).alias("new")).where("new.lang_pred != 'und'").count() == 0


@pytest.mark.parametrize("unlearned", ["de", "en", "es", "fr"])
def test_paragraphs_in_an_unlearned_language_are_rejected(spark, data_dir, unlearned):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).where("lang IS NOT NULL AND n_chars >= 200")
    model = train_on(docs.where(F.col("lang") != unlearned))
    found = docs.where(held_out(F.col("doc_id"))).select("lang", identify(F.col("text"), model).alias("found")).collect()
    strange = [row.found.rejected for row in found if row.lang == unlearned]
    known = [not row.found.rejected and row.found.lang_pred == row.lang for row in found if row.lang != unlearned]
    assert sum(strange) >= 0.9 * len(strange) > 0
    assert sum(known) >= 0.98 * len(known) > 0


def test_document_languages_has_a_row_for_each_document(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = {row.doc_id: row for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = document_languages(spark, folder).collect()
    assert sorted(row.doc_id for row in found) == sorted(docs)
    for row in found:
        text = docs[row.doc_id].text
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert (row.lang_pred == UNKNOWN) == (not any(map(str.isalpha, text or "")))
        assert 0 <= row.score <= 1
