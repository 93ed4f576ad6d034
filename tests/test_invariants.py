"""Relations that must hold between reports, whatever the data."""

import os

import pytest
from pyspark.sql import functions as F

from clearslate.operators.materialize import materialize
from clearslate.plans import facts
from clearslate.plans import sealing_reports as sr
from clearslate.sources.court import Court


@pytest.fixture(scope="module")
def court(spark, data_dir):
    return Court.open(spark, os.path.join(data_dir, "sf0.01"))


def _by_county(df, col):
    return {r.county: r[col] for r in df.collect()}


def test_sealing_routes_are_disjoint(court):
    routes = {r.county: r for r in sr.seal_by_route(court).collect()}
    total = _by_county(sr.seal_all(court), "charges")
    for county, r in routes.items():
        assert r.non_conviction + r.misdemeanor + r.summary == total.get(county, 0)


def test_case_breakdown_covers_all_dockets(court):
    from clearslate.plans.facts import sealing_facts
    per_county = sealing_facts(court).groupBy("county").agg(F.count_distinct("docket_number").alias("n"))
    dockets = {r.county: r["n"] for r in per_county.collect()}
    for r in sr.seal_case_breakdown(court).collect():
        assert r.full + r.partial + r.ineligible == dockets[r.county]


def test_but_for_counts_agree(court):
    assert _by_county(sr.seal_but_for_wait_charges(court), "charges") == {
        k: v for k, v in _by_county(sr.seal_but_for_wait(court), "charges_eligible").items() if v}
    assert _by_county(sr.seal_but_for_offense_charges(court), "charges") == {
        k: v for k, v in _by_county(sr.seal_but_for_offense(court), "charges_eligible").items() if v}


def test_shorter_wait_never_lowers_eligibility(court):
    by_wait = {}
    for r in sr.seal_levels_by_wait(court).collect():
        by_wait.setdefault(r.wait_days, {})[r.county] = r.charges_eligible
    for county, n in by_wait[3650].items():
        assert by_wait[2555][county] >= n and by_wait[1825][county] >= by_wait[2555][county]
    assert by_wait[3650] == _by_county(sr.seal_levels(court), "charges_eligible")


def test_but_for_levels_are_dealt_out_after_the_sums_of_dockets(court):
    stored = Court.from_frames(court.spark, {}, court.policy)
    stored.provide("sealing_facts", materialize(facts.sealing_facts(court), "facts"))
    together = sr.seal_but_for_levels_excluding_county(stored)
    plan = together._jdf.queryExecution().optimizedPlan().toString().splitlines()
    dealt_out = max(i for i, line in enumerate(plan) if "Generate" in line and "but_for_wait" in line)
    assert sum("Aggregate" in line for line in plan[dealt_out:]) >= 2
    alone = sr.seal_but_for_wait(court).where(F.col("county") != court.policy.excluded_county)
    assert sorted(together.where("report = 'but_for_wait'").drop("report").collect()) == sorted(alone.select(*together.drop("report").columns).collect())
