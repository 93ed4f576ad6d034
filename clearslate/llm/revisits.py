"""Giving archived "not modified" captures the page that they stand for.

A crawler that gets status 304 stores a revisit record without a body.  Its page is the
latest earlier full response for the same canonical URL, if that still has the validators
(ETag, else Last-Modified) that the revisit names.  The server may have renewed some
headers with the 304; these replace the stored ones.

The as-of join works in days: within a day a window carries the last response forward,
and a second, small one carries each day's last response to later days.  So a URL with
very many captures is spread over many tasks.  Only ids and validators go through the
windows; bodies are joined last.

Revisits without a URL or time, or with no earlier response, have outcome ``missing``;
with other validators, ``changed``; without validators to compare, ``unchecked``, and
they still get the page.  A response at the same instant isn't earlier; of responses at
one instant the largest id counts.  Repeated records are answered each; of responses that
share an id one is used.  Header names are compared and returned in lower case; of
repeated names the last counts.  No records give no rows.  Other columns are not carried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 response may renew.
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: Column) -> Column:
    """A URL without scheme, ``www``, default port, fragment and final slash; its host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?@]*@)?([^/?]*)", 1))
    rest = F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?]*(.*)$", 1)
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)$", ""), r"^www\d*\.", "")
    return F.concat(host, F.regexp_replace(rest, r"/+(?=$|\?)", ""))


def lower_headers(headers: Column) -> Column:
    """A map of headers with lower-case names, the last of repeated ones."""
    names = F.transform(F.map_keys(headers), F.lower)
    entries = F.arrays_zip(names.alias("name"), F.map_values(headers).alias("value"))
    last = F.filter(entries, lambda entry, i: F.array_position(F.slice(names, i + 2, F.size(names)), entry["name"]) == 0)
    return F.coalesce(F.map_from_entries(last), F.create_map().cast("map<string,string>"))


def latest_responses(captures: DataFrame) -> DataFrame:
    """Each revisit of ``captures`` with ``found``, the id and validators of the latest earlier response."""
    response = F.when(F.col("is_response"), F.struct("captured_at", "record_id", "etag", "modified"))
    captures = captures.withColumn("response", response).withColumn("day", F.to_date("captured_at"))
    # At one instant revisits come first, as a response then isn't earlier.
    within = Window.partitionBy("url_key", "day").orderBy("captured_at", "is_response", "record_id")
    same_day = captures.withColumn("found", F.last("response", ignorenulls=True).over(within)).where("NOT is_response")
    days = captures.groupBy("url_key", "day").agg(F.max("response").alias("last"))
    before = Window.partitionBy("url_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("url_key", "day", F.last("last", ignorenulls=True).over(before).alias("earlier"))
    return same_day.join(days, ["url_key", "day"]).withColumn("found", F.coalesce("found", "earlier"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """The page behind each revisit.

    ``records``: record_id, url, captured_at, kind (``response`` or ``revisit``), headers (a map
    of strings) and body.  Per revisit: record_id, outcome, refers_to, headers and body.
    """
    records = records.where("kind IN ('response', 'revisit')").select(
        "record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", (F.col("kind") == "response").alias("is_response"),
        lower_headers(F.col("headers")).alias("headers"), "body")
    renewed = F.map_filter("headers", lambda name, _: name.isin(*RENEWED))
    captures = records.select(
        "record_id", "url_key", "captured_at", "is_response", F.when(~F.col("is_response"), renewed).alias("renewed"),
        F.regexp_replace(F.col("headers")["etag"], "^W/", "").alias("etag"), F.col("headers")["last-modified"].alias("modified"))
    placed = "url_key IS NOT NULL AND captured_at IS NOT NULL"
    same = F.when(F.col("etag").isNotNull() & F.col("found.etag").isNotNull(), F.col("etag") == F.col("found.etag")).otherwise(
        F.col("modified") == F.col("found.modified"))
    outcome = F.when(F.col("found").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unchecked")
    judged = latest_responses(captures.where(placed)).select("record_id", "renewed", "found.record_id", outcome.alias("outcome")).toDF(
        "record_id", "renewed", "refers_to", "outcome")
    judged = judged.withColumn("refers_to", F.when(F.col("outcome").isin("resolved", "unchecked"), F.col("refers_to")))
    lost = captures.where(f"NOT ({placed}) AND NOT is_response").select(
        "record_id", "renewed", F.lit(None).cast(captures.schema["record_id"].dataType).alias("refers_to"), F.lit("missing").alias("outcome"))
    pages = records.where("is_response").select(F.col("record_id").alias("refers_to"), "headers", "body").dropDuplicates(["refers_to"])
    kept = F.map_filter("headers", lambda name, _: ~F.map_contains_key("renewed", name))
    return judged.unionByName(lost).join(pages, "refers_to", "left").select(
        "record_id", "outcome", "refers_to", F.when(F.col("headers").isNotNull(), F.map_concat(kept, "renewed")).alias("headers"), "body")


def resolved_digests(records: DataFrame) -> DataFrame:
    """Outcome of each revisit with its headers and the digest of its page."""
    return resolve_revisits(records).select("record_id", "outcome", "refers_to", "headers", F.sha2("body", 256).alias("body_sha256"))
