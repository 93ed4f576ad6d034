"""How many charges and records will qualify for relief in each of the coming years, if nobody gets a new case.

Without new cases a charge that qualifies once keeps qualifying: waits run out and people age.  So
every charge has a first forecast date on which it qualifies, found in one pass, and
each date counts the charges whose first date is no later.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce
from operator import add
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearslate.functions.classify import CONVICTION, NON_CONVICTION, disposition_category, flag, is_true, prohibited_offense
from clearslate.functions.identity import age_at
from clearslate.operators.materialize import materialize
from clearslate.operators.relations import DOCKET_KEY
from clearslate.operators.rollups import placement_order
from clearslate.plans.facts import DOCKET_INPUTS, arrest_free_period, charges_with_info, sealing_dockets, with_arrest_free_periods
from clearslate.sources.court import Court

FORECAST_YEARS = 10


def dates_until(holds: Sequence[Column]) -> Column:
    """Number of forecast dates before the first on which a lasting condition holds; all of them if it never does."""
    return reduce(add, [F.lit(1) - flag(condition) for condition in holds])


def first_relief(court: Court, dates: Sequence[dt.date]) -> DataFrame:
    """Every charge of a closed case with the number of ``dates`` before it can be expunged and sealed."""
    policy, never = court.policy, F.lit(len(dates))
    reached = lambda day: dates_until([day <= F.lit(date) for date in dates])
    cutoffs = [replace(policy, as_of=date).summary_seal_cutoff for date in dates]
    sealing = sealing_dockets(court).select(
        *DOCKET_INPUTS, "same_case_bar", "lifetime_bar", reached(F.col("ten_year_from")).alias("conviction_free"),
        dates_until([F.col("case_anchor_date") < F.lit(cutoff) for cutoff in cutoffs]).alias("old_summary"),
        dates_until([age_at(F.col("dob"), date) >= policy.elder_age for date in dates]).alias("old_age"))
    closed = with_arrest_free_periods(court, sealing, ("five_year_from", "ten_year_from"))
    joined = charges_with_info(court, court.charges, closed)
    category, grade = disposition_category(F.col("c.disposition")), F.lower("c.grade")
    clear = lambda amount: F.col(amount).isNull() | (F.col(amount) == 0)
    ended_well, summary = category == NON_CONVICTION, (category == CONVICTION) & (grade == "s")
    sealable_grade = (category == CONVICTION) & grade.isin("m", "m2", "m3")
    barred = prohibited_offense(F.col("c.statute")).isNotNull() | F.col("same_case_bar") | F.col("lifetime_bar")
    sealable = F.when(ended_well, 0).when(~clear("restitution"), never).when(summary, F.col("old_summary"))
    rows = joined.select(
        "i.county", "i.docket_number", F.lower("person_id").alias("person_key"), "filing_date",
        arrest_free_period().alias("period"), "old_age", ended_well.alias("ended_well"), is_true(summary).alias("summary"),
        clear("fines_and_fees").alias("no_fees"),
        sealable.when(sealable_grade & ~barred, F.col("conviction_free")).otherwise(never).alias("sealable")).select("*", "period.*")
    five_years, elder = reached(F.col("five_year_from")), F.greatest(reached(F.col("ten_year_from")), F.col("old_age"))
    expungeable = F.when(F.col("ended_well"), 0).when(~F.col("no_fees"), never).when(F.col("summary"), F.least(five_years, elder))
    return rows.select("county", "docket_number", "person_key", "filing_date", expungeable.otherwise(elder).alias("expungeable"), "sealable")


def relief_forecast(court: Court) -> DataFrame:
    """Per forecast date and county: charges that can be expunged, sealed or either, and records that can be sealed whole."""
    dates = [court.policy.years_after(years) for years in range(FORECAST_YEARS + 1)]
    per_docket = materialize(
        first_relief(court, dates).groupBy("county", "docket_number", "person_key", "filing_date", "expungeable", "sealable").count(), "first-relief")
    charges = per_docket.groupBy("county", "expungeable", "sealable").agg(F.sum("count").alias("charges"), F.lit(0).cast("long").alias("records"))
    people = per_docket.groupBy("person_key").agg(F.max("sealable").alias("sealable"), F.min_by("county", placement_order()).alias("county"))
    records = people.groupBy("county", F.lit(len(dates)).alias("expungeable"), "sealable").agg(
        F.lit(0).cast("long").alias("charges"), F.count(F.lit(1)).alias("records"))
    as_of = F.posexplode(F.array(*[F.lit(date) for date in dates])).alias("n", "as_of")
    by_date = charges.unionByName(records).select("*", as_of)
    total = lambda qualifies, column: F.sum(F.when(qualifies, F.col(column)).otherwise(0)).cast("long")
    expungeable, sealable = F.col("expungeable") <= F.col("n"), F.col("sealable") <= F.col("n")
    return by_date.groupBy("as_of", "county").agg(
        total(expungeable, "charges").alias("expungeable"), total(sealable, "charges").alias("sealable"),
        total(expungeable | sealable, "charges").alias("either"), total(sealable, "records").alias("records_sealable"))
