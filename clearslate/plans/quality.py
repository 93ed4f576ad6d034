"""Data-quality and snapshot-comparison reports.

These point at the dirt that silently changes relief results: charges without
a case, re-inserted charge rows, impossible dates, incomplete identities that
merge unrelated people, and fact rows an interrupted run left half written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearslate.functions.classify import CONVICTION, disposition_category
from clearslate.functions.identity import person_id, person_key
from clearslate.operators import relations
from clearslate.operators.relations import DOCKET_KEY
from clearslate.plans.caseload import case_charges
from clearslate.sources.court import Court

CHARGE_CONTENT = ["county", "docket_number", "sequence_number", "statute", "grade", "disposition", "disposition_date"]


def duplicate_charge_rows(court: Court) -> DataFrame:
    """Charge contents stored more than once under different ids (nulls equal to nulls)."""
    return (
        court.charges.groupBy(*CHARGE_CONTENT)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("charge_id").alias("first_charge_id"))
        .where(F.col("copies") >= 2)
    )


def orphan_charges(court: Court) -> DataFrame:
    return (
        court.derived("orphan_charges", lambda: relations.orphan_charges(court.cases, court.charges))
        .groupBy("county")
        .agg(F.count(F.lit(1)).alias("charges"), F.count_distinct("docket_number").alias("dockets"))
    )


def disposition_before_filing(court: Court) -> DataFrame:
    joined = case_charges(court).where(F.col("disposition_date") < F.col("filing_date"))
    return joined.groupBy("county").agg(
        F.count(F.lit(1)).alias("charges"),
        F.count_distinct("docket_number").alias("dockets"),
        F.max(F.datediff(F.col("filing_date"), F.col("disposition_date"))).alias("worst_gap_days"),
    )


def identity_gaps_by_county(court: Court) -> DataFrame:
    parts = ["first_name", "last_name", "dob", "gender"]
    names = {"first_name": "no_first", "last_name": "no_last", "dob": "no_dob", "gender": "no_gender"}
    all_missing = F.col(parts[0]).isNull()
    for c in parts[1:]:
        all_missing = all_missing & F.col(c).isNull()
    return court.cases.groupBy("county").agg(
        F.count(F.lit(1)).alias("dockets"),
        *[F.count_if(F.col(c).isNull()).alias(names[c]) for c in parts],
        F.count_if(all_missing).alias("all_missing"),
    )


def case_status_changes(court: Court) -> DataFrame:
    """(previous, current) status pairs that differ between the snapshots, with dockets."""
    prev = court.previous_cases.select("docket_number", F.col("status").alias("previous_status"))
    cur = court.cases.select("docket_number", F.col("status").alias("current_status"))
    return (
        prev.join(cur, "docket_number", "inner")
        .where(~F.col("previous_status").eqNullSafe(F.col("current_status")))
        .groupBy("previous_status", "current_status")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def new_dockets_since_snapshot(court: Court) -> DataFrame:
    new = court.cases.join(court.previous_cases.select("docket_number"), "docket_number", "left_anti")
    return new.groupBy("county", F.year("filing_date").alias("year")).agg(F.count(F.lit(1)).alias("n"))


def pending_dockets(court: Court) -> DataFrame:
    return relations.pending_dockets(court.cases, court.stored_keys, court.policy)


def half_written_dockets(court: Court) -> DataFrame:
    """Per fact kind, dockets whose stored charges are some but not all of their charges."""
    charges = court.charges.select("charge_id", *DOCKET_KEY)
    totals = charges.groupBy(*DOCKET_KEY).agg(F.count(F.lit(1)).alias("total"))
    stored = (
        court.stored_keys.select("fact_kind", "charge_id").distinct()
        .join(charges, "charge_id", "inner")
        .groupBy("fact_kind", *DOCKET_KEY)
        .agg(F.count(F.lit(1)).alias("stored"))
    )
    return (
        stored.join(totals, DOCKET_KEY, "inner")
        .where((F.col("stored") > 0) & (F.col("stored") < F.col("total")))
        .select("fact_kind", "county", "docket_number", "stored", "total")
    )


def stale_stored_keys(court: Court) -> DataFrame:
    stale = court.stored_keys.join(court.charges.select("charge_id"), "charge_id", "left_anti")
    return stale.groupBy("fact_kind").agg(
        F.count_distinct("charge_id").alias("keys"), F.count(F.lit(1)).alias("rows")
    )


def person_records(court: Court) -> DataFrame:
    """One row per person and county: dockets, charge rows, convictions and filing span.

    Charges are reduced to per-docket counts before meeting the cases, and
    dockets without charges still count as dockets.
    """
    per_docket = court.charges.groupBy(*DOCKET_KEY).agg(
        F.count(F.lit(1)).alias("charges"),
        F.count_if(disposition_category(F.col("disposition")) == F.lit(CONVICTION)).alias("convictions"),
    )
    cases = court.cases.select(
        *DOCKET_KEY,
        "filing_date",
        person_key(person_id(F.col("first_name"), F.col("last_name"), F.col("dob"), F.col("gender"))).alias("person_key"),
    )
    return (
        cases.join(per_docket, DOCKET_KEY, "left")
        .groupBy("county", "person_key")
        .agg(
            F.count(F.lit(1)).alias("dockets"),
            F.coalesce(F.sum("charges"), F.lit(0)).cast("long").alias("charges"),
            F.coalesce(F.sum("convictions"), F.lit(0)).cast("long").alias("convictions"),
            F.min("filing_date").alias("first_filing"),
            F.max("filing_date").alias("last_filing"),
        )
    )
