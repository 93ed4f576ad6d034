import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_clean_documents_reach_the_sequences_once(spark, tmp_path):
    clean = {i: " ".join(f"{word}{suffix}" for word in ("the", "and", "with", "thing", "nation") for suffix in ("", "ly", "ing", f" w{i} x{i}"))
             for i in range(1, 30)}
    copies = {100: clean[1], 50: clean[2] + " more"}
    poor = {200: None, 201: "", 202: "too short", 203: "12 34 56 78 90 11 22 33 44 55 66 77"}
    rows = [(i, text, "en" if i % 2 else None, None if i % 5 else "a.example", None) for i, text in (clean | copies | poor).items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Of equal texts the largest id stays, of near copies the smallest.
    assert {piece.doc_id for piece in pieces} == {*clean, 100} - {1}
    assert sum(piece.length for piece in pieces) == sum({piece.doc_id: piece.doc_tokens for piece in pieces}.values())


def test_stages_keep_the_columns_of_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns and left.count() == 0
