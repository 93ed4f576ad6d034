"""Runnable reports: each function takes a SparkSession and a snapshot folder.

A snapshot folder holds the court tables as ``<name>.parquet``.  Every function
returns a DataFrame.  Most reports first write the docket table to the shared
checkpoint folder; jobs and streams write the tables they keep.  Functions here
only open the tables with the default policy and hand them to the plan modules,
where the logic lives.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from clearslate.plans import (
    caseload,
    clinic,
    estimates,
    expungement_reports,
    facts,
    forecast,
    jobs,
    people,
    quality,
    reoffending,
    sealing_reports,
    statewide,
    upkeep,
)
from clearslate.session import checkpoint_root
from clearslate.sources import fact_store, table_set
from clearslate.sources.court import Court, table_path
from clearslate.sources.schemas import EXPUNGEMENT_FACT_COLUMNS, SEALING_FACT_COLUMNS
from clearslate.streaming import facts_stream, intake


def _court(spark: SparkSession, root: str) -> Court:
    return Court.open(spark, root)


# ---------------------------------------------------------------- rule inputs

def charge_disposition_category(spark: SparkSession, root: str) -> DataFrame:
    """Conviction, Non-Conviction or Unknown for every charge row."""
    return facts.charge_disposition_category(_court(spark, root))


def charge_prohibited_offense(spark: SparkSession, root: str) -> DataFrame:
    """Barred offence group of every charge's statute, or null."""
    return facts.charge_prohibited_offense(_court(spark, root))


def disposition_text_flags(spark: SparkSession, root: str) -> DataFrame:
    """The seven disposition text tests of the caseload reports, per charge."""
    return facts.disposition_text_flags(_court(spark, root))


def docket_person_identity(spark: SparkSession, root: str) -> DataFrame:
    """Person id and age on the as-of date of every docket."""
    return facts.docket_person_identity(_court(spark, root))


def arrest_free_periods(spark: SparkSession, root: str) -> DataFrame:
    """Five- and ten-year arrest-free status and date per charge of a closed case."""
    return facts.arrest_free_periods(_court(spark, root))


def conviction_free_periods(spark: SparkSession, root: str) -> DataFrame:
    """Case anchor and ten-year conviction-free status and date per closed docket."""
    return facts.conviction_free_periods(_court(spark, root))


def same_case_bar(spark: SparkSession, root: str) -> DataFrame:
    """Whether each charged docket holds a conviction graded M1 or higher."""
    return facts.same_case_bar(_court(spark, root))


def lifetime_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Conviction counts, listed-offence flags and lifetime bar per person and county."""
    return facts.lifetime_profiles(_court(spark, root)).select(
        "county", "person_key", "fs", "m1s", "ms", "abuse_of_a_corpse_5510", "paramilitary_training_5515",
        "inmate_weapon_5122", "sex_with_animal_3129", "indecent_exposure_3127",
        "fail_register_sex_offender_4915", "specific_lifetime_conviction", "lifetime_bar",
    )


def expungement_facts(spark: SparkSession, root: str) -> DataFrame:
    """One expungement fact row per charge of a closed case."""
    return facts.expungement_facts(_court(spark, root))


def sealing_facts(spark: SparkSession, root: str) -> DataFrame:
    """One sealing fact row per charge of a closed case."""
    return facts.sealing_facts(_court(spark, root))


def expungement_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Route flags and 0/1 verdict per expungement fact row."""
    return facts.expungement_eligibility(_court(spark, root))


def sealing_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Route flags, misdemeanour gates and 0/1 verdict per sealing fact row."""
    return facts.sealing_eligibility(_court(spark, root))


# ---------------------------------------------------------------- snapshot and caseload

def pending_dockets(spark: SparkSession, root: str) -> DataFrame:
    """Closed dockets a restarted sealing run still has to process."""
    return quality.pending_dockets(_court(spark, root))


def removed_cases(spark: SparkSession, root: str) -> DataFrame:
    """Vanished dockets matched to the earlier snapshot."""
    return caseload.removed_cases(_court(spark, root))


def removed_cases_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Vanished dockets filed in 2005 or later, per county."""
    return caseload.removed_cases_by_county(_court(spark, root))


def cases_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Case rows per county."""
    return caseload.cases_by_county(_court(spark, root))


def charges_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Charge rows per county."""
    return caseload.charges_by_county(_court(spark, root))


def charged_cases_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Distinct dockets per county in the charges table."""
    return caseload.charged_cases_by_county(_court(spark, root))


def cases_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Case rows per county and filing year, first thirty years from 1990."""
    return caseload.cases_by_year(_court(spark, root))


def charges_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Charge rows per county and case filing year, first thirty years from 1990."""
    return caseload.charges_by_year(_court(spark, root))


def top_dispositions(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen most frequent dispositions per county, closed cases."""
    return caseload.top_dispositions(_court(spark, root))


def non_guilty_dispositions(spark: SparkSession, root: str) -> DataFrame:
    """Totals of each non-guilty disposition, closed cases of all counties."""
    return caseload.non_guilty_dispositions(_court(spark, root))


def favorable_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Favourably ended charges by filing year, per county and combined."""
    return caseload.favorable_by_year(_court(spark, root))


def missing_disposition_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Charges without a disposition by filing year, per county and combined."""
    return caseload.missing_disposition_by_year(_court(spark, root))


def withdrawn_charges_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Withdrawn charges per county and filing year."""
    return caseload.withdrawn_charges_by_year(_court(spark, root))


def withdrawn_cases_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Cases with a withdrawn charge per county and filing year."""
    return caseload.withdrawn_cases_by_year(_court(spark, root))


def quashed_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Quashed-and-dismissed charges of all counties by filing year."""
    return caseload.quashed_by_year(_court(spark, root))


def migrated_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Charges with a migrated disposition per county and filing year."""
    return caseload.migrated_by_year(_court(spark, root))


def unclear_disposition_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Charges with a procedural, non-final disposition by filing year."""
    return caseload.unclear_disposition_by_year(_court(spark, root))


def favorable_dispositions(spark: SparkSession, root: str) -> DataFrame:
    """Totals of each favourable disposition, closed cases of all counties."""
    return caseload.favorable_dispositions(_court(spark, root))


def seal_non_conviction_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Favourably ended charges of all counties by filing year, no floor or zero-fill."""
    return caseload.seal_non_conviction_by_year(_court(spark, root))


# ---------------------------------------------------------------- data quality

def duplicate_charge_rows(spark: SparkSession, root: str) -> DataFrame:
    """Charges stored more than once under different ids."""
    return quality.duplicate_charge_rows(_court(spark, root))


def orphan_charges(spark: SparkSession, root: str) -> DataFrame:
    """Charge rows whose docket has no case row, per county."""
    return quality.orphan_charges(_court(spark, root))


def disposition_before_filing(spark: SparkSession, root: str) -> DataFrame:
    """Charges disposed before their case was filed, per county."""
    return quality.disposition_before_filing(_court(spark, root))


def identity_gaps_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Dockets with incomplete defendant identity, per county."""
    return quality.identity_gaps_by_county(_court(spark, root))


def case_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """How case statuses moved between the two snapshots."""
    return quality.case_status_changes(_court(spark, root))


def new_dockets_since_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Dockets the earlier snapshot lacked, per county and filing year."""
    return quality.new_dockets_since_snapshot(_court(spark, root))


def half_written_dockets(spark: SparkSession, root: str) -> DataFrame:
    """Dockets an interrupted run stored only in part."""
    return quality.half_written_dockets(_court(spark, root))


def stale_stored_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stored fact keys whose charge no longer exists, per fact kind."""
    return quality.stale_stored_keys(_court(spark, root))


def person_records(spark: SparkSession, root: str) -> DataFrame:
    """Dockets, charges, convictions and filing span per person and county."""
    return quality.person_records(_court(spark, root))


# ---------------------------------------------------------------- expungement reports

def expunge_non_conviction(spark: SparkSession, root: str) -> DataFrame:
    """Charges per county expungeable because they ended without a conviction."""
    return expungement_reports.expunge_non_conviction(_court(spark, root))


def expunge_summary(spark: SparkSession, root: str) -> DataFrame:
    """Charges per county expungeable as summary convictions after five arrest-free years."""
    return expungement_reports.expunge_summary(_court(spark, root))


def expunge_over_70(spark: SparkSession, root: str) -> DataFrame:
    """Charges per county expungeable for people 70 or older, ten years arrest-free."""
    return expungement_reports.expunge_over_70(_court(spark, root))


def expunge_all(spark: SparkSession, root: str) -> DataFrame:
    """Charges per county expungeable by any route."""
    return expungement_reports.expunge_all(_court(spark, root))


def expunge_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Expungeable charges per county by route, side by side."""
    return expungement_reports.expunge_by_route(_court(spark, root))


def expunge_levels(spark: SparkSession, root: str) -> DataFrame:
    """Expungeable charges, cases and records per county."""
    return expungement_reports.expunge_levels(_court(spark, root))


def expunge_but_for_fees(spark: SparkSession, root: str) -> DataFrame:
    """Charges, cases and records expungeable but for fees, by amount owed."""
    return expungement_reports.expunge_but_for_fees(_court(spark, root))


def expunge_over_70_but_for_fees(spark: SparkSession, root: str) -> DataFrame:
    """Elderly people's convictions blocked only by fees, by amount owed."""
    return expungement_reports.expunge_over_70_but_for_fees(_court(spark, root))


def expunge_over_70_blocked(spark: SparkSession, root: str) -> DataFrame:
    """People and charges over 70 blocked only by owed fees (one row)."""
    return expungement_reports.expunge_over_70_blocked(_court(spark, root))


# ---------------------------------------------------------------- sealing reports

def seal_non_conviction(spark: SparkSession, root: str) -> DataFrame:
    """Charges per county sealable because they ended without a conviction."""
    return sealing_reports.seal_non_conviction(_court(spark, root))


def seal_summary(spark: SparkSession, root: str) -> DataFrame:
    """Charges per county sealable as old summary convictions."""
    return sealing_reports.seal_summary(_court(spark, root))


def seal_misdemeanor(spark: SparkSession, root: str) -> DataFrame:
    """Charges per county sealable as misdemeanours passing all five gates."""
    return sealing_reports.seal_misdemeanor(_court(spark, root))


def seal_all(spark: SparkSession, root: str) -> DataFrame:
    """Charges per county sealable by any route."""
    return sealing_reports.seal_all(_court(spark, root))


def seal_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Sealable charges per county by route, side by side."""
    return sealing_reports.seal_by_route(_court(spark, root))


def seal_levels(spark: SparkSession, root: str) -> DataFrame:
    """Sealable charges, fully and partly sealable cases and wholly sealable records per county."""
    return sealing_reports.seal_levels(_court(spark, root))


def seal_levels_by_wait(spark: SparkSession, root: str) -> DataFrame:
    """Sealing levels if the conviction-free wait were five, seven or ten years."""
    return sealing_reports.seal_levels_by_wait(_court(spark, root))


def seal_levels_excluding_county(spark: SparkSession, root: str) -> DataFrame:
    """Sealing levels with the excluded county removed after the record rollup."""
    return sealing_reports.seal_levels_excluding_county(_court(spark, root))


def seal_but_for_levels_excluding_county(spark: SparkSession, root: str) -> DataFrame:
    """Every "but for" sealing levels report (by ``report``) with the excluded county removed."""
    return sealing_reports.seal_but_for_levels_excluding_county(_court(spark, root))


def seal_case_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Cases fully, partly and not at all sealable per county."""
    return sealing_reports.seal_case_breakdown(_court(spark, root))


def seal_record_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """People with wholly sealable records and the others, per county."""
    return sealing_reports.seal_record_breakdown(_court(spark, root))


def seal_but_for_wait_charges(spark: SparkSession, root: str) -> DataFrame:
    """Misdemeanour convictions blocked only by the conviction-free wait."""
    return sealing_reports.seal_but_for_wait_charges(_court(spark, root))


def seal_within_five_years(spark: SparkSession, root: str) -> DataFrame:
    """Wait-blocked misdemeanour convictions whose wait ends within five years."""
    return sealing_reports.seal_within_five_years(_court(spark, root))


def seal_summary_pending_10y(spark: SparkSession, root: str) -> DataFrame:
    """Levels of summary convictions anchored after the ten-year cut-off."""
    return sealing_reports.seal_summary_pending_10y(_court(spark, root))


def seal_summary_pending_5y(spark: SparkSession, root: str) -> DataFrame:
    """Levels of summary convictions anchored within the last five years."""
    return sealing_reports.seal_summary_pending_5y(_court(spark, root))


def seal_but_for_offense_charges(spark: SparkSession, root: str) -> DataFrame:
    """Misdemeanour convictions blocked only by a barred offence, per county."""
    return sealing_reports.seal_but_for_offense_charges(_court(spark, root))


def seal_but_for_offense(spark: SparkSession, root: str) -> DataFrame:
    """Levels of misdemeanour convictions blocked only by a barred offence."""
    return sealing_reports.seal_but_for_offense(_court(spark, root))


def seal_but_for_restitution(spark: SparkSession, root: str) -> DataFrame:
    """Charges, cases and records sealable but for restitution, by amount owed."""
    return sealing_reports.seal_but_for_restitution(_court(spark, root))


def seal_records_but_for_restitution(spark: SparkSession, root: str) -> DataFrame:
    """Whole records sealable but for restitution, by amount owed."""
    return sealing_reports.seal_records_but_for_restitution(_court(spark, root))


def seal_but_for_same_case(spark: SparkSession, root: str) -> DataFrame:
    """Misdemeanour convictions and cases blocked only by a serious conviction on the case."""
    return sealing_reports.seal_but_for_same_case(_court(spark, root))


def seal_but_for_wait(spark: SparkSession, root: str) -> DataFrame:
    """Levels of misdemeanour convictions blocked only by the ten-year wait."""
    return sealing_reports.seal_but_for_wait(_court(spark, root))


def seal_if_wait_halved(spark: SparkSession, root: str) -> DataFrame:
    """Levels of wait-blocked convictions whose ten-year date falls in the next five years."""
    return sealing_reports.seal_if_wait_halved(_court(spark, root))


def seal_but_for_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """Levels of misdemeanour convictions blocked only by the lifetime record."""
    return sealing_reports.seal_but_for_lifetime(_court(spark, root))


def seal_lifetime_offenses(spark: SparkSession, root: str) -> DataFrame:
    """Cases blocked only by the lifetime record, per listed offence."""
    return sealing_reports.seal_lifetime_offenses(_court(spark, root))


def record_blockers(spark: SparkSession, root: str) -> DataFrame:
    """Per person: fact rows, sealable rows and rows held back by each gate."""
    return sealing_reports.record_blockers(_court(spark, root))


def relief_any_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Charges per county expungeable only, sealable only, both, or either."""
    return sealing_reports.relief_any_by_county(_court(spark, root))


# ---------------------------------------------------------------- jobs
#
# ``target`` names the folder of the table that a job or stream keeps.  A later run with the
# same folder goes on from what is there; without one, each run starts a table of its own.

def _run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the cluster's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/clearslate-runs/{name}-{uuid.uuid4().hex}"


def court_table_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the court tables county-partitioned with declared schemas; rows stored per table and county."""
    return jobs.court_table_load(spark, root, target or _run_folder(spark, "court-store"))


def expungement_fact_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild the expungement fact table and return its stored rows."""
    return jobs.expungement_fact_load(spark, root, target or _run_folder(spark, "expungement-facts"))


def sealing_fact_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild the sealing fact table and return its stored rows."""
    return jobs.sealing_fact_load(spark, root, target or _run_folder(spark, "sealing-facts"))


def _counties(spark: SparkSession, root: str) -> list[str]:
    """The counties holding cases: one value per court, a list bounded by the courts of the state."""
    rows = _court(spark, root).cases.select("county").distinct().collect()
    return sorted(r["county"] for r in rows)


def _load_county_by_county(spark: SparkSession, root: str, target: str, load, columns: tuple[str, ...]) -> DataFrame:
    """Run a one-county fact rebuild for every county into one table, as a nightly run would over
    the counties with new rows.  The tables are parted by county first, so all runs together read
    them once.  After the first, which starts the table, several counties run at a time."""
    store = _run_folder(spark, "court-store")
    jobs.court_table_load(spark, root, store, tables=("court_cases", "court_charges"))
    store = table_set.current_folder(spark, store)
    counties = _counties(spark, store)
    for county in counties[:1]:
        load(spark, store, target, county)
    with ThreadPoolExecutor(table_set.AT_ONCE) as pool:
        list(pool.map(lambda county: load(spark, store, target, county), counties[1:]))
    return fact_store.read_current(spark, target).select(*columns)


def sealing_fact_load_by_county(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild the sealing facts one county at a time into one table; return the stored table."""
    return _load_county_by_county(spark, root, target or _run_folder(spark, "sealing-facts-by-county"), jobs.sealing_fact_load_by_county,
                                  SEALING_FACT_COLUMNS)


def expungement_fact_load_by_county(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild the expungement facts one county at a time into one table; return the stored table."""
    return _load_county_by_county(spark, root, target or _run_folder(spark, "expungement-facts-by-county"),
                                  jobs.expungement_fact_load_by_county, EXPUNGEMENT_FACT_COLUMNS)


def expungement_fact_append(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append expungement facts whose charge is not stored yet; return the appended rows."""
    return jobs.expungement_fact_append(spark, root, target or _run_folder(spark, "expungement-facts"))


def sealing_fact_resume(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build and append sealing facts of closed dockets not stored yet; return the appended rows."""
    return jobs.sealing_fact_resume(spark, root, target or _run_folder(spark, "sealing-facts"))


def general_report_book(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write every caseload and data-quality report; return the index of written reports."""
    return jobs.general_report_book(spark, root, target or _run_folder(spark, "general-reports"))


def expungement_report_book(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build expungement facts once and write every expungement report; return the index."""
    return jobs.expungement_report_book(spark, root, target or _run_folder(spark, "expungement-reports"))


def sealing_report_book(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build sealing facts once and write every sealing report; return the index."""
    return jobs.sealing_report_book(spark, root, target or _run_folder(spark, "sealing-reports"))


# ---------------------------------------------------------------- streams

def charge_intake_by_day_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Charge rows per county and scrape day, counted from the charges read as a stream."""
    return intake.run_charge_intake(spark, table_path(root, "court_charges"), target or _run_folder(spark, "charge-intake"))


def sealing_facts_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The sealing fact table maintained from case and charge streams."""
    return facts_stream.sealing_facts_stream(
        spark, table_path(root, "court_cases"), table_path(root, "court_charges"),
        target or _run_folder(spark, "sealing-facts-stream"),
    )


def expungement_facts_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The expungement fact table maintained from case and charge streams."""
    return facts_stream.expungement_facts_stream(
        spark, table_path(root, "court_cases"), table_path(root, "court_charges"),
        target or _run_folder(spark, "expungement-facts-stream"),
    )


def seal_levels_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The flagship sealing levels maintained from case and charge streams."""
    return facts_stream.seal_levels_stream(
        spark, table_path(root, "court_cases"), table_path(root, "court_charges"),
        target or _run_folder(spark, "seal-levels-stream"),
    )


# ---------------------------------------------------------------- estimates and people

def approx_people_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct people per county (within two percent)."""
    return estimates.approx_people_by_county(_court(spark, root))


def approx_disposition_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50/90/99th percentile days from filing to disposition per county."""
    return estimates.approx_disposition_delay_quantiles(_court(spark, root))


def approx_top_statutes(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most charged statutes over all counties."""
    return estimates.approx_top_statutes(_court(spark, root))


def cross_county_person_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Dockets grouped into likely people across counties."""
    return people.cross_county_person_clusters(_court(spark, root))


def unknown_disposition_classifier(spark: SparkSession, root: str) -> DataFrame:
    """A learned Conviction / Non-Conviction guess for charges the rules leave Unknown."""
    return people.unknown_disposition_classifier(_court(spark, root))


# ---------------------------------------------------------------- published variants

def expunge_levels_excluding_county(spark: SparkSession, root: str) -> DataFrame:
    """Expungement levels with the excluded county removed after the record rollup."""
    return expungement_reports.expunge_levels_excluding_county(_court(spark, root))


def top_non_guilty_dispositions(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen most frequent non-guilty dispositions over all counties."""
    return caseload.top_non_guilty_dispositions(_court(spark, root))


def top_favorable_dispositions(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent favourable dispositions over all counties."""
    return caseload.top_favorable_dispositions(_court(spark, root))


def expunge_by_route_excluding_county(spark: SparkSession, root: str) -> DataFrame:
    """Expungeable charges by route, without the excluded county."""
    return expungement_reports.expunge_by_route_excluding_county(_court(spark, root))


def seal_but_for_same_case_excluding_county(spark: SparkSession, root: str) -> DataFrame:
    """Convictions blocked only by a serious one on the same case, without the excluded county."""
    return sealing_reports.seal_but_for_same_case_excluding_county(_court(spark, root))


# ---------------------------------------------------------------- planning relief

def statewide_sealing_recheck(spark: SparkSession, root: str) -> DataFrame:
    """Every sealing verdict by one county's history and by that of all counties."""
    return statewide.statewide_sealing_recheck(_court(spark, root))


def relief_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Charges and whole records that qualify for relief in each of the next ten years."""
    return forecast.relief_forecast(_court(spark, root))


def relief_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Dockets that can be petitioned for now, with what a petition clears and leaves."""
    return clinic.relief_worklist(_court(spark, root))


def restitution_fund_plan(spark: SparkSession, root: str) -> DataFrame:
    """Whole records that paying restitution would unlock, cheapest first."""
    return clinic.restitution_fund_plan(_court(spark, root))


def diversion_expungement(spark: SparkSession, root: str) -> DataFrame:
    """Charges that the completed diversion programme lets be expunged."""
    return clinic.diversion_expungement(_court(spark, root))


def time_to_next_case(spark: SparkSession, root: str) -> DataFrame:
    """Share of people still free of a new case after 1 to 20 years."""
    return reoffending.time_to_next_case(_court(spark, root))


# ---------------------------------------------------------------- keeping the tables right

def case_version_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store both case snapshots and the log of vanished dockets as dated case versions; return them."""
    return upkeep.case_version_history(_court(spark, root), target or _run_folder(spark, "case-versions"))


def clean_charge_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store tidy charges without copies, and the quarantined rows; return the charges."""
    return upkeep.clean_charge_load(_court(spark, root), target or _run_folder(spark, "clean-charges"))


def removed_record_purge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the tables without the dockets that the court has removed; return what was deleted for each."""
    return upkeep.removed_record_purge(_court(spark, root), target or _run_folder(spark, "purged-tables"))
