import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clearslate.llm import token_store
from clearslate.llm.wavelet import WaveletMatrix
from clearslate.llm.word_encoding import WordTable, tokenizer_path

TEXTS = {
    1: "The cat sat.\nThe cat, again!", 2: None, 3: "", 4: "tabs\tand  runs of   space \n\n end ", 5: "don't  ÉTÉ <|endoftext|> 12,5",
    6: "word " * 30_000, 7: "İstanbul, DİYARBAKIR ve İzmir", 9: "The cat sat.\nThe cat, again!",
}


def test_wavelet_matrix_answers_like_the_plain_sequence():
    rng = np.random.default_rng(1)
    for length, top in ((0, 8), (1, 8), (513, 5), (5000, 300)):
        tokens = rng.integers(0, top, length).astype(np.uint32)
        matrix = WaveletMatrix.build(tokens, 9)
        assert matrix.decode().tolist() == tokens.tolist()
        assert [matrix.access(i) for i in range(0, length, 7)] == tokens[::7].tolist()
        for token in (0, 3, 299, 511, 512):
            at = np.flatnonzero(tokens == token)
            assert [matrix.rank(token, i) for i in range(0, length + 1, 101)] == [
                int((at < i).sum()) for i in range(0, length + 1, 101)]
            assert [matrix.select(token, n) for n in range(0, len(at), 3)] == at[::3].tolist()
            with pytest.raises(IndexError):
                matrix.select(token, len(at))


def test_documents_come_back_from_the_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "TOKENS_PER_SHARD", 50)
    rows = [(i, text, "x") for i, text in TEXTS.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    path = str(tmp_path / "store")
    token_store.write_token_store(docs, path)
    found = token_store.read_documents(spark, path).orderBy("doc_id").collect()
    library = Tokenizer.from_file(tokenizer_path(token_store.TOKENIZER))
    library.encode_special_tokens = True
    start = 0
    for row, (doc_id, text) in zip(found, TEXTS.items(), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    cat = library.encode("cat", add_special_tokens=False).ids[0]
    assert token_store.count_token(spark, path, cat) == 4
    places = sorted(map(tuple, token_store.find_token(spark, path, cat).collect()))
    assert [doc for doc, _ in places] == [1, 1, 9, 9] and places[0][1] == 1


def test_store_of_no_documents_and_of_repeated_and_missing_ids(spark, tmp_path):
    docs = spark.createDataFrame([(5, "a"), (5, "a"), (None, "b")], "doc_id long, text string")
    token_store.write_token_store(docs, str(tmp_path / "odd"))
    rows = token_store.read_documents(spark, str(tmp_path / "odd")).orderBy("start").collect()
    assert [(r.doc_id, r.start) for r in rows] == [(None, 0), (5, 2), (5, 4)]
    token_store.write_token_store(docs.where("false"), str(tmp_path / "none"))
    assert token_store.read_documents(spark, str(tmp_path / "none")).count() == 0


def test_checksums_of_a_folder(spark, tmp_path):
    spark.createDataFrame([(2, "b a"), (1, "a")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = token_store.stored_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    ids = np.frombuffer(token_store.word_encoder(tokenizer_path(token_store.TOKENIZER)).encode("a"), "<u4").tolist()
    assert rows[0].ids_crc32 == zlib.crc32(np.array([*ids, 1], "<u4").tobytes())
    assert rows[1].start == 2


def test_words_are_found_again_wherever_they_stand():
    table = WordTable()
    words = ["the", "cat", "The", "", "the cat", "cät", "x" * 5000]
    first = table.hash(pa.array(words, pa.large_string()))
    assert len(set(first.tolist())) == len(words)
    numbers = table.add(first, [bytes(4 * i) if i != 3 else None for i in range(len(words))])
    again = table.find(table.hash(pa.array(["new", *reversed(words)], pa.large_string())))
    assert again.tolist() == [-1, *reversed(numbers.tolist())]
    ids, without = table.gather(again[1:])
    assert [len(word) // 4 for word in ids.to_pylist()] == [6, 5, 4, 0, 2, 1, 0]
    assert without.tolist() == [False, False, False, True, False, False, False]
