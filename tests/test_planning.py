"""Relief planning on small invented records: other counties' convictions, coming years, funds and diversion."""

import datetime as dt
import os
from dataclasses import replace
from decimal import Decimal

import pytest
from frames import case, charge, court
from pyspark.sql import functions as F

from clearslate.operators.ranking import with_running_total
from clearslate.plans import clinic, forecast, reoffending, sealing_reports, statewide
from clearslate.policy import DEFAULT_POLICY
from clearslate.sources.court import Court
from clearslate.sources.schemas import DIVERSION_LOG

DAY = dt.date


def by_key(df, key):
    return {row[key]: row for row in df.collect()}


def test_conviction_in_another_county_bars_sealing(spark):
    cases = [case("A", "adams", filing=DAY(2000, 1, 1)), case("B", "berks", status="Active", filing=DAY(2001, 1, 1)),
             case("C", "adams", filing=DAY(2000, 1, 1), first="Bea"), case("D", "adams", filing=DAY(2000, 1, 1), first="ANN", last="EXAMPLE")]
    charges = [charge(1, "A", "adams"), charge(2, "B", "berks", grade="F1"), charge(3, "C", "adams"),
               charge(4, "D", "adams", disposition="Dismissed")]
    found = by_key(statewide.statewide_sealing_recheck(court(spark, cases, charges)), "charge_id")
    assert (found[1].county_s_any, found[1].statewide_s_any, found[1].lifetime_bar) == (1, 0, True)
    assert (found[3].county_s_any, found[3].statewide_s_any) == (1, 1)
    # Without a conviction, the rest of the record doesn't matter.
    assert (found[4].county_s_any, found[4].statewide_s_any) == (1, 1)
    assert set(found) == {1, 3, 4}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_statewide_history_never_helps_and_splits_hot_people(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    whole = statewide.statewide_sealing_recheck(Court.open(spark, root))
    assert whole.where("statewide_s_any > county_s_any").isEmpty()
    split = statewide.statewide_sealing_recheck(Court.open(spark, root, policy=replace(DEFAULT_POLICY, rows_per_split=1)))
    assert sorted(map(str, split.collect())) == sorted(map(str, whole.collect()))


@pytest.mark.parametrize("years", [0, 4, 10])
def test_forecast_equals_rules_judged_on_the_date(spark, data_dir, years):
    root = os.path.join(data_dir, "sf0.001")
    date = DEFAULT_POLICY.years_after(years)
    found = by_key(forecast.relief_forecast(Court.open(spark, root)).where(F.col("as_of") == date), "county")
    later = Court.open(spark, root, policy=replace(DEFAULT_POLICY, as_of=date))
    levels = by_key(sealing_reports.seal_levels(later), "county")
    relief = by_key(sealing_reports.relief_any_by_county(later), "county")
    assert set(found) == set(levels)
    for county, row in found.items():
        assert (row.sealable, row.records_sealable) == (levels[county].charges_eligible, levels[county].records_fully_eligible)
        assert (row.expungeable, row.either) == (relief[county].expunge_only + relief[county].both, relief[county].either)


def test_forecast_turns_on_the_very_day(spark):
    cases = [case("A", filing=DAY(2015, 3, 30)), case("B", filing=DAY(2010, 1, 1), first="Bea", dob=DAY(1954, 3, 28)),
             case("C", filing=DAY(2012, 3, 27), first="Cy")]
    charges = [charge(1, "A"), charge(2, "B", disposition="Guilty", grade="F1"), charge(3, "C", grade="S")]
    rows = forecast.relief_forecast(court(spark, cases, charges)).orderBy("as_of").collect()
    # 3650 days after the filing of A is 2025-03-27; C is anchored on the first cut-off, so it waits a year.
    assert [row.sealable for row in rows] == [0, 1, 1, 2, 2, 2, 2, 2, 2, 2, 2]
    # C after five years without arrest at once; Bea turns 70 a day after the date in 2024, Ann on the first day of 2030.
    assert [row.expungeable for row in rows] == [1, 1, 1, 2, 2, 2, 2, 2, 3, 3, 3]


def test_fund_pays_each_docket_once_and_only_for_whole_records(spark):
    old = DAY(2000, 1, 1)
    cases = [case("A", filing=old, restitution=100), case("B", "berks", filing=old, restitution=50),
             case("C", filing=old, first="Bea", restitution=10), case("D", filing=old, first="Cy", restitution=150),
             case("E", filing=old, first="Dee", restitution=0), case("F", filing=old, first="Bea", restitution=5)]
    charges = [charge(1, "A", grade="S"), charge(2, "A", seq=2, grade="S"), charge(3, "B", "berks"), charge(4, "C"),
               charge(5, "F", grade=None), charge(6, "D"), charge(7, "E")]
    rows = clinic.restitution_fund_plan(court(spark, cases, charges)).orderBy("place").collect()
    # Bea has a charge that no payment clears, and Dee owes nothing.
    assert [(row.person_key.split("_")[0], row.dockets, row.owed, row.running_total) for row in rows] == [
        ("ann", 2, Decimal(150), Decimal(150)), ("cy", 1, Decimal(150), Decimal(300))]


def test_running_total_over_many_ranges(spark):
    amounts = [(i, Decimal(i % 7)) for i in range(1000)]
    df = spark.createDataFrame(amounts, "id int, amount decimal(12,2)").repartition(5)
    with_places = with_running_total(df, ["amount", "id"], "amount").orderBy("place").collect()
    total = 0
    for place, (row, (amount, number)) in enumerate(zip(with_places, sorted((a, i) for i, a in amounts), strict=True), 1):
        total += amount
        assert (row.place, row.id, row.running_total) == (place, number, total)


def test_worklist_counts_each_charge_once(spark):
    cases = [case("A", filing=DAY(2015, 1, 1), fees=0), case("B", filing=DAY(2015, 1, 1), first="Bea", restitution=9)]
    charges = [charge(1, "A", disposition="Withdrawn"), charge(2, "A", seq=2), charge(3, "B", disposition="Guilty")]
    rows = clinic.relief_worklist(court(spark, cases, charges)).collect()
    # A withdrawn charge can be both expunged and sealed; it counts as expungeable.
    assert [(r.docket_number, r.charges, r.expungeable, r.sealable, r.remaining, r.clears_case) for r in rows] == [("A", 2, 1, 0, 1, False)]
    assert rows[0].next_sealing_date == DAY(2015, 1, 1) + dt.timedelta(3650)


def test_gravest_event_of_the_last_day_decides_diversion(spark):
    logged = dt.datetime(2022, 1, 1)
    log = [("A", "adams", " completed ", DAY(2020, 5, 1), logged), ("A", "adams", "Admitted", DAY(2020, 5, 1), logged),
           ("B", "adams", "Completed", DAY(2020, 5, 1), logged), ("B", "adams", "REVOKED", DAY(2020, 5, 1), logged),
           ("C", "adams", "Completed", DAY(2020, 5, 1), logged), ("C", "adams", "Revoked", None, logged), ("C", "adams", "Lost", DAY(2021, 1, 1), logged),
           ("D", "berks", "Completed", DAY(2020, 5, 1), logged)]
    cases = [case(name, filing=DAY(2020, 1, 1), first=name, fees=3 if name == "C" else None) for name in "ABCD"]
    charges = [charge(i, name, disposition="ARD - County") for i, name in enumerate("ABCD")] + [charge(9, "A", seq=2, disposition="Regarded guilty of: Dismissed")]
    records = court(spark, cases, charges)
    records._tables["diversion_log"] = spark.createDataFrame(log + log[:2], DIVERSION_LOG)
    found = by_key(clinic.diversion_expungement(records), "charge_id")
    assert {key: (row.ard_status, row.completed_on, row.x_any, row.gained) for key, row in found.items()} == {
        0: ("ARD Completed", DAY(2020, 5, 1), 1, 1), 1: ("ARD Pending", None, 0, 0),
        2: ("ARD Completed", DAY(2020, 5, 1), 0, 0), 3: ("ARD Pending", None, 0, 0)}


def test_share_free_of_new_cases(spark):
    day = DEFAULT_POLICY.as_of
    ago = lambda days: day - dt.timedelta(days)
    # Spells of 100 days with a new case, then 300 cut off; 500 cut off; 400 with a new case, then 0.
    cases = [case("A", filing=ago(400)), case("B", filing=ago(300)), case("C", filing=ago(300)), case("D", filing=ago(500), first="Bea"),
             case("E", filing=ago(400), first="Cy"), case("F", filing=day, first="Cy"), case("G", filing=ago(9), first=None), case("H", filing=None)]
    rows = reoffending.time_to_next_case(court(spark, cases, [])).orderBy("years").collect()
    assert len(rows) == 20
    assert (rows[0].at_risk, rows[0].share_free) == (2, pytest.approx(3 / 4))
    assert (rows[1].at_risk, rows[1].share_free) == (0, None)
