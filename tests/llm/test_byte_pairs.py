import base64
import hashlib
import os
from collections import Counter

import tiktoken
from pyspark.sql import functions as F

from clearslate.llm.byte_pairs import PATTERN, RANKS, BytePairs, PerfectHash, decode, encode, round_trip
from clearslate.llm.word_encoding import tokenizer_path

TEXTS = ["The cat sat.\nThe cat, again!", None, "", "tabs\tand  runs of   space \n\n end ", "don't  ÉTÉ <|endoftext|> 12,5",
         "zqxjk" * 4000, "日本語 ثلاثة 🙂🙂 á", "\x00\x1c a\x85b", "same", "same", "!!! ??? ... 'll 's", " a", "a \n b"]


def reference() -> tiktoken.Encoding:
    with open(tokenizer_path(RANKS), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_perfect_hash_finds_its_keys_alone():
    keys = [str(i).encode() for i in range(3000)]
    table = PerfectHash(keys)
    assert [table.find(key) for key in keys] == list(range(3000))
    assert all(table.find(str(-i).encode()) == -1 for i in range(1, 2000))
    assert sorted(table.slots) == list(range(3000))


def test_ids_equal_the_library(spark):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "id int, text string, ids string")
    found = docs.select("id", encode(F.col("text")).alias("ids")).select("id", "ids", decode(F.col("ids")).alias("decoded"))
    library = reference()
    for row in found.collect():
        text = TEXTS[row.id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert found.where("false").count() == 0


def test_merging_alone_equals_the_library():
    pairs, library = BytePairs(tokenizer_path(RANKS)), reference()
    for word in (" thtionatly", "Erwhinly", "aaaaaaaaaaa", "ünübertrefflich"):
        assert pairs.merge(word.encode()) == library.encode_ordinary(word)


def test_digests_of_a_folder_equal_the_library(spark, data_dir):
    folder, library = os.path.join(data_dir, "odd"), reference()
    texts = Counter((row.doc_id, row.text or "") for row in spark.read.parquet(f"{folder}/documents.parquet").collect())
    want = Counter()
    for (doc_id, text), n in texts.items():
        ids = library.encode_ordinary(text)
        digests = (hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
        want[doc_id, len(ids), *digests] += n
    assert Counter(map(tuple, round_trip(spark, folder).collect())) == want
