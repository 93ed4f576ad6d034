"""Approximate summaries within their bounds, person clusters against union-find, and the
disposition classifier's held-out accuracy."""

import datetime as dt
import os

from pyspark.sql import functions as F

from clearslate.functions.classify import UNKNOWN, disposition_category
from clearslate.functions.identity import person_id, person_key
from clearslate.operators import disposition_model
from clearslate.operators.clusters import person_clusters
from clearslate.plans import estimates
from clearslate.sources.court import Court
from clearslate.sources.schemas import COURT_CASES
from frames import case


def test_people_estimate_within_two_percent(spark, data_dir):
    court = Court.open(spark, os.path.join(data_dir, "sf0.1"))
    key = person_key(person_id(F.col("first_name"), F.col("last_name"), F.col("dob"), F.col("gender")))
    exact = {r.county: r.n for r in court.cases.groupBy("county").agg(F.count_distinct(key).alias("n")).collect()}
    for r in estimates.approx_people_by_county(court).collect():
        assert abs(r.people - exact[r.county]) <= 0.02 * exact[r.county]


def test_delay_quantiles_within_rank_error(spark, data_dir):
    court = Court.open(spark, os.path.join(data_dir, "sf0.01"))
    cases = court.cases.where(F.lower("status").isin("closed", "adjudicated", "adjudicated/closed"))
    delays = (court.charges.join(cases.select("county", "docket_number", "filing_date"), ["county", "docket_number"])
              .where(F.col("disposition_date").isNotNull() & F.col("filing_date").isNotNull())
              .select("county", F.datediff("disposition_date", "filing_date").alias("delay")))
    by_county = {}
    for r in delays.collect():
        by_county.setdefault(r.county, []).append(r.delay)
    for r in estimates.approx_disposition_delay_quantiles(court).collect():
        values = sorted(by_county[r.county])
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in values
            share = sum(1 for v in values if v <= got) / len(values)
            below = sum(1 for v in values if v < got) / len(values)
            assert below - 0.01 <= q <= share + 0.01


def test_clusters_match_union_find(spark):
    # Invented people: spelling variants link through name and birth date; the unknown
    # defendant's dockets form one cluster; a person with no birth date links only by key.
    dob = dt.date(1970, 5, 6)
    rows = [
        case("D1", "adams", first="Ann", last="Lee", dob=dob, gender="Female"),
        case("D2", "berks", first="ann ", last="LEE", dob=dob, gender=None),
        case("D3", "adams", first="ANN", last="Lee ", dob=dob, gender="Male"),
        case("D4", "adams", first="Bob", last="Ray", dob=None, gender="Male"),
        case("D5", "berks", first="bob", last="ray", dob=None, gender="male"),
        case("D6", "adams", first=None, last=None, dob=None, gender=None),
        case("D7", "berks", first=None, last=None, dob=None, gender=None),
        case("D8", "adams", first="Cy", last="Orr", dob=dt.date(1980, 1, 1), gender="Male"),
        case("D9", "adams", first="Cy", last="Orr", dob=dt.date(1981, 1, 1), gender="Male"),
    ]
    cases = spark.createDataFrame(rows, COURT_CASES)
    got = {r.docket_number: (r.cluster_id, r.cluster_size) for r in person_clusters(cases).collect()}

    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    def pid(r):
        first = r[4] if r[4] is not None else "_NONE"
        parts = [r[5], r[7].strftime("%m-%d-%Y") if r[7] else None, r[6]]
        return (first + "".join("_" + p if p is not None else "_NONE" for p in parts)).lower()

    for a in rows:
        for b in rows:
            same_key = pid(a) == pid(b)
            same_name = all(v is not None for v in (a[4], a[5], a[7], b[4], b[5], b[7])) and (
                a[4].strip().lower(), a[5].strip().lower(), a[7]) == (b[4].strip().lower(), b[5].strip().lower(), b[7])
            if same_key or same_name:
                union(a[0], b[0])
    want = {}
    for r in rows:
        members = [x[0] for x in rows if find(x[0]) == find(r[0])]
        want[r[0]] = (min(members), len(members))
    assert got == want
    assert got["D1"] == ("D1", 3) and got["D6"] == ("D6", 2) and got["D4"] == ("D4", 2) and got["D9"] == ("D9", 1)
    # Every key with more than one docket spread over several tasks gives the same clusters.
    split = {r.docket_number: (r.cluster_id, r.cluster_size) for r in person_clusters(cases, rows_per_split=1).collect()}
    assert split == want


def test_classifier_held_out_accuracy(spark, data_dir):
    charges = Court.open(spark, os.path.join(data_dir, "sf0.01")).charges
    known = charges.where(disposition_category(F.col("disposition")) != F.lit(UNKNOWN))
    train, test = known.randomSplit([0.8, 0.2], seed=7)
    model = disposition_model.train(train)
    scored = disposition_model.predict(model, test).join(
        test.select("charge_id", disposition_category(F.col("disposition")).alias("truth")), "charge_id")
    total = scored.count()
    right = scored.where(F.col("predicted_category") == F.col("truth")).count()
    assert total > 0 and right / total >= 0.95
    unknown = disposition_model.classify_unknown(charges)
    assert unknown.count() == charges.where(disposition_category(F.col("disposition")) == F.lit(UNKNOWN)).count()
    assert unknown.where(~F.col("probability").between(0.5, 1.0)).count() == 0
