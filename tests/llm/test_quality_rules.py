import random
import re

from clearslate.llm.quality_rules import drop_poor, judge, measured

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_measures(text: str) -> tuple:
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(covered))


def test_measures_equal_a_plain_count(spark):
    draw = random.Random(3)
    texts = ["", None, " \n\t ", "a b c d e a b c d e", "a a a a a a a a", "x\x0by\x0cz\r\nx\x85y\xa0z", "#1 <b> 🙂 é\n\n#1 <b> 🙂 é\n#1 <b> 🙂 é "]
    texts += ["".join(draw.choice(["a", "b", " ", " ", "\n", "#"]) for _ in range(draw.randint(1, 400))) for _ in range(60)]
    docs = spark.createDataFrame([(i, text, "h", "x") for i, text in enumerate(texts)], "doc_id int, text string, source string, found string")
    rows = measured(docs).select("doc.doc_id", "found.*", "base_failed").collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = plain_measures(texts[row.doc_id] or "")
        assert tuple(row)[1:6] == want, texts[row.doc_id]
        assert row.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])


def test_hosts_with_many_failures_are_rejected_whole(spark):
    good, bad = " ".join(f"w{i}" for i in range(50)), "too short"
    rows = [("bad.example", good if i % 10 == 0 else bad) for i in range(200)]
    rows += [(f"host{i % 8}.example", bad if i % 40 == 0 else good) for i in range(400)]
    rows += [("small.example", bad), ("small.example", good), (None, good), (None, bad), ("long.example", good + " tail" * 3 + " z" * 40_000)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id int, source string, text string")
    verdicts = {row.id: row.kept for row in judge(measured(docs)).selectExpr("doc.doc_id AS id", "kept").collect()}
    assert len(verdicts) == len(rows)
    for i, (host, text) in enumerate(rows):
        assert verdicts[i] == (text == good and host != "bad.example")
    left = drop_poor(docs)
    assert left.columns == docs.columns and left.count() == sum(verdicts.values())
    assert drop_poor(docs.where("false")).count() == 0
