"""Caseload and disposition reports on the raw court snapshots.

"Year" is the case's filing year.  Reports by year start at the policy's first
report year; the combined-county versions are zero-filled on a fixed year spine.
Every charge row counts, re-inserted copies included, because these reports
describe the snapshot as scraped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearslate.functions.classify import disposition_flags
from clearslate.operators import relations, rollups
from clearslate.operators.materialize import materialize
from clearslate.sources.court import Court


def _year() -> Column:
    return F.year(F.col("filing_date")).alias("year")


def closed_charges(court: Court) -> DataFrame:
    """Charge rows of closed cases with the case's filing date."""
    return court.derived(
        "closed_charges",
        lambda: relations.case_charges(
            relations.closed_cases(court.cases, court.policy).select("county", "docket_number", "filing_date"),
            court.charges.select("county", "docket_number", "disposition"),
        ),
    )


def case_charges(court: Court) -> DataFrame:
    """Charge rows of every known case with the case's filing date."""
    return court.derived(
        "case_charges",
        lambda: relations.case_charges(
            court.cases.select("county", "docket_number", "filing_date"),
            court.charges.select("county", "docket_number", "disposition", "disposition_date"),
        ),
    )


def share_case_charges(court: Court) -> None:
    """Join the charges to their cases once, for all reports that ``court`` will give.

    Each report needs other columns of that join, so that Spark would run it anew for each.
    """
    joined = materialize(relations.charges_with_cases(court.cases, court.charges, court.policy), "charges-with-cases")
    known = joined.where("has_case")
    court.provide("case_charges", known)
    court.provide("closed_charges", known.where("closed"))
    court.provide("orphan_charges", joined.where("not has_case"))


def _flagged_closed(court: Court, test: str) -> DataFrame:
    return closed_charges(court).where(disposition_flags(F.col("disposition"))[test])


def _from_floor(df: DataFrame, court: Court) -> DataFrame:
    return df.select("*", _year()).where(F.col("year") >= F.lit(court.policy.first_report_year))


# ---------------------------------------------------------------- counts per county

def cases_by_county(court: Court) -> DataFrame:
    return court.cases.groupBy("county").agg(F.count(F.lit(1)).alias("cases"))


def charges_by_county(court: Court) -> DataFrame:
    return court.charges.groupBy("county").agg(F.count(F.lit(1)).alias("charges"))


def charged_cases_by_county(court: Court) -> DataFrame:
    return court.charges.groupBy("county").agg(F.count_distinct("docket_number").alias("cases"))


def removed_cases(court: Court) -> DataFrame:
    return relations.removed_cases(court.not_found, court.previous_cases)


def removed_cases_by_county(court: Court) -> DataFrame:
    since = court.policy.removed_since_year
    return (
        removed_cases(court)
        .where(F.year("filing_date") >= F.lit(since))
        .groupBy("county")
        .agg(F.count(F.lit(1)).alias("cases"))
    )


# ---------------------------------------------------------------- by year

def cases_by_year(court: Court) -> DataFrame:
    p = court.policy
    counts = _from_floor(court.cases, court).groupBy("county", "year").agg(F.count(F.lit(1)).alias("cases"))
    return rollups.first_years(counts, "county", p.years_per_county)


def charges_by_year(court: Court) -> DataFrame:
    p = court.policy
    counts = _from_floor(case_charges(court), court).groupBy("county", "year").agg(F.count(F.lit(1)).alias("charges"))
    return rollups.first_years(counts, "county", p.years_per_county)


def _per_county_and_combined(court: Court, test: str) -> DataFrame:
    """Counted charges per (county, year), plus county-null rows for all counties
    together on the zero-filled spine (later years left out)."""
    p = court.policy
    per_county = (
        _from_floor(_flagged_closed(court, test), court)
        .groupBy("county", "year")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Each count goes to its county and to all counties; the charges are joined once.
    both = per_county.select(F.explode(F.array("county", F.lit(None))).alias("county"), "year", "n")
    spine = court.spark.range(1).select(
        F.lit(None).cast("string").alias("county"),
        F.explode(F.sequence(F.lit(p.first_report_year), F.lit(p.last_spine_year))).alias("year"),
        F.lit(0).cast("long").alias("n"),
    )
    summed = both.unionByName(spine).groupBy("county", "year").agg(F.sum("n").alias("n"))
    return summed.where(F.col("county").isNotNull() | (F.col("year") <= F.lit(p.last_spine_year)))


def favorable_by_year(court: Court) -> DataFrame:
    return _per_county_and_combined(court, "favorable")


def missing_disposition_by_year(court: Court) -> DataFrame:
    return _per_county_and_combined(court, "missing")


def unclear_disposition_by_year(court: Court) -> DataFrame:
    return _per_county_and_combined(court, "procedural")


def withdrawn_charges_by_year(court: Court) -> DataFrame:
    return (
        _from_floor(_flagged_closed(court, "withdrawn"), court)
        .groupBy("county", "year")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def withdrawn_cases_by_year(court: Court) -> DataFrame:
    return (
        _from_floor(_flagged_closed(court, "withdrawn"), court)
        .groupBy("county", "year")
        .agg(F.count_distinct("docket_number").alias("n"))
    )


def quashed_by_year(court: Court, compat: bool = False) -> DataFrame:
    """All counties together on an extended spine (later years with a count kept).

    ``compat`` merges the per-county counts as a set union first (see
    ``rollups.union_county_counts``).
    """
    p = court.policy
    per_county = (
        _from_floor(_flagged_closed(court, "quashed"), court).groupBy("county", "year").agg(F.count(F.lit(1)).alias("n"))
    )
    counts = rollups.union_county_counts(per_county, ["year"], distinct=compat)
    return rollups.year_spine_fill(counts, p.first_report_year, p.last_spine_year, keep_later=True)


def migrated_by_year(court: Court) -> DataFrame:
    """Per county with a migrated charge: every spine year zero-filled, plus later counted years."""
    p = court.policy
    counts = (
        _from_floor(_flagged_closed(court, "migrated"), court)
        .groupBy("county", "year")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return rollups.year_spine_fill(
        counts, p.first_report_year, p.last_spine_year, keep_later=True, per="county"
    ).select("county", "year", "n")


def seal_non_conviction_by_year(court: Court, compat: bool = False) -> DataFrame:
    """Favourably ended charges in closed cases, all counties, by filing year (null year kept).

    ``compat`` merges the per-county counts as a set union first.
    """
    per_county = _flagged_closed(court, "favorable").groupBy("county", _year()).agg(F.count(F.lit(1)).alias("n"))
    return rollups.union_county_counts(per_county, ["year"], distinct=compat)


# ---------------------------------------------------------------- dispositions

def top_dispositions(court: Court) -> DataFrame:
    p = court.policy
    groups = rollups.disposition_groups(closed_charges(court), ["county"])
    return rollups.top_k(
        groups, "county", [F.col("n").desc(), F.col("disposition").asc_nulls_last()], p.top_dispositions
    ).select("county", "disposition", "n")


def _dispositions_passing(court: Court, test: str) -> DataFrame:
    groups = rollups.disposition_groups(closed_charges(court))
    return groups.where(disposition_flags(F.col("disposition"))[test]).select("disposition", "n")


def non_guilty_dispositions(court: Court) -> DataFrame:
    return _dispositions_passing(court, "non_guilty")


def favorable_dispositions(court: Court, compat: bool = False) -> DataFrame:
    """Totals of each favourable disposition over all counties.

    ``compat`` counts per county first and merges those counts as a set union,
    so equal per-county counts of one disposition collapse.
    """
    if not compat:
        return _dispositions_passing(court, "favorable")
    per_county = rollups.disposition_groups(closed_charges(court), ["county"])
    merged = rollups.union_county_counts(per_county, ["disposition"], distinct=True)
    regrouped = merged.groupBy(F.lower(F.col("disposition")).alias("_group")).agg(
        F.min("disposition").alias("disposition"), F.sum("n").cast("long").alias("n")
    )
    return regrouped.where(disposition_flags(F.col("disposition"))["favorable"]).select("disposition", "n")


def top_non_guilty_dispositions(court: Court, k: int = 15) -> DataFrame:
    return non_guilty_dispositions(court).orderBy(F.col("n").desc(), F.col("disposition").asc_nulls_last()).limit(k)


def top_favorable_dispositions(court: Court, k: int = 10) -> DataFrame:
    return favorable_dispositions(court).orderBy(F.col("n").desc(), F.col("disposition").asc_nulls_last()).limit(k)
