import datetime as dt

import pytest
from pyspark.sql import functions as F

from clearslate.llm.revisits import RENEWED, canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, body string, day string"


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour)


RECORDS = [
    (1, "http://www.A.example/x/", at(0), "response", {"ETag": '"1"', "Content-Type": "text/html", "Date": "d0"}, "one"),
    (2, "https://a.example:443/x#top", at(0, 5), "revisit", {"etag": 'W/"1"', "DATE": "d1", "Content-Length": "0"}, None),
    (3, "http://a.example/x", at(3), "response", {"ETag": '"2"', "Last-Modified": "m2"}, "two"),
    (4, "http://a.example/x", at(3), "revisit", {"ETag": '"1"'}, None),  # the response at the same instant isn't earlier
    (5, "http://a.example/x", at(9), "revisit", {"ETag": '"1"'}, None),
    (6, "http://a.example/x", at(9), "revisit", {"Last-Modified": "m2"}, None),
    (7, "http://a.example/x", at(9), "revisit", None, None),
    (8, "http://b.example/", at(9), "revisit", {"ETag": '"1"'}, None),
    (9, None, at(9), "revisit", {"ETag": '"1"'}, None), (10, "http://a.example/x", None, "revisit", {}, None),
    (11, "http://a.example/x", at(10), None, {}, "not a capture"), (2, "https://a.example:443/x#top", at(0, 5), "revisit", {"ETag": '"1"', "Date": "d1"}, None),
    (12, "http://c.example", at(1), "response", {"A": "1", "a": "2"}, "long " * 50_000), (13, "http://c.example/", at(2), "revisit", {"x": None}, None),
]


def test_revisits_get_the_latest_earlier_page(spark):
    records = spark.createDataFrame([(*record, "x") for record in RECORDS], SCHEMA)
    rows = resolve_revisits(records).collect()
    assert len(rows) == sum(record[3] == "revisit" for record in RECORDS)
    found = {row.record_id: (row.outcome, row.refers_to, row.body and row.body[:3]) for row in rows}
    assert found == {
        2: ("resolved", 1, "one"), 4: ("resolved", 1, "one"), 5: ("changed", None, None), 6: ("resolved", 3, "two"), 7: ("unchecked", 3, "two"),
        8: ("missing", None, None), 9: ("missing", None, None), 10: ("missing", None, None), 13: ("unchecked", 12, "lon")}
    headers = {row.record_id: row.headers for row in rows if row.record_id != 2}
    assert headers[4] == {"etag": '"1"', "content-type": "text/html", "date": "d0"} and set(headers[13]) == {"a"}
    assert {row.headers["date"] for row in rows if row.record_id == 2} == {"d1"} and "content-length" not in RENEWED
    assert resolve_revisits(records.where("false")).count() == 0


@pytest.mark.parametrize("url,key", [("HTTP://WWW2.Ex.org:80/A/?q=1#f", "ex.org/A?q=1"), ("//ex.org", "ex.org"), ("https://u:p@ex.org:8080/", "ex.org:8080")])
def test_canonical_urls(spark, url, key):
    assert spark.range(1).select(canonical_url(F.lit(url)).alias("key")).first().key == key
