"""Batch jobs that read the court tables and write tables.

* ``court_table_load`` stores the scraper's tables, validated against their
  declared schemas, as one county-partitioned store;
* ``*_fact_load`` rebuild a fact table in full as a new snapshot;
* ``*_fact_load_by_county`` rebuild one county's part of a fact table,
  reading only that county's rows (histories are linked within a county, so
  no other county can change its facts);
* ``expungement_fact_append`` and ``sealing_fact_resume`` restart an
  interrupted run: they add only what is not stored yet, first write wins;
* the report books build a fact table once and derive every report from the
  stored copy.

Input tables are always read with declared schemas and never-null columns are
checked; a failed read fails the job (Spark does not skip corrupt or missing
files here).
"""

from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearslate.operators import relations
from clearslate.plans import caseload, expungement_reports, facts, quality, sealing_reports
from clearslate.sources import fact_store, table_set
from clearslate.sources.court import Court, read_store_table, read_table, table_path
from clearslate.sources.schemas import EXPUNGEMENT_FACT_COLUMNS, SEALING_FACT_COLUMNS

COURT_LOAD_TABLES = ("court_cases", "court_charges", "previous_cases", "not_found")


def court_table_load(spark: SparkSession, root: str, store: str,
                     tables: tuple[str, ...] = COURT_LOAD_TABLES) -> DataFrame:
    """Store each table of ``root`` below ``store``, partitioned by county.

    Every load is a new snapshot folder, current once all its tables are written
    (``table_set.current_folder``).  A job that opens it for one county reads that
    county's files alone.

    Rows are stored exactly as read (repeats included).  Returns the rows stored
    per (table_name, county), counted from the stored copy.
    """
    folder = table_set.write_set(
        spark, {name: read_table(spark, table_path(root, name), name, validate=True) for name in tables}, store, ("county",))
    counts = [read_store_table(spark, folder, name).groupBy("county").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "county", "rows") for name in tables]
    return reduce(DataFrame.unionByName, counts)


def _validated_court(spark: SparkSession, root: str) -> Court:
    return Court.open(spark, root, validate=True)


def _read_facts(spark: SparkSession, target: str, template: DataFrame, columns: tuple[str, ...]) -> DataFrame | None:
    stored = fact_store.read_current(spark, target, template.schema)
    return None if stored is None else stored.select(*columns)


def expungement_fact_load(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Rebuild the expungement fact table in full as a new snapshot of ``target``."""
    rows = facts.expungement_facts(_validated_court(spark, root))
    path = fact_store.write_snapshot(rows, target)
    return spark.read.schema(rows.schema).option("basePath", path).parquet(path).select(*EXPUNGEMENT_FACT_COLUMNS)


def sealing_fact_load(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Rebuild the sealing fact table in full as a new snapshot of ``target``."""
    rows = facts.sealing_facts(_validated_court(spark, root))
    path = fact_store.write_snapshot(rows, target)
    return spark.read.schema(rows.schema).option("basePath", path).parquet(path).select(*SEALING_FACT_COLUMNS)


def expungement_fact_load_by_county(spark: SparkSession, root: str, target: str, county: str) -> DataFrame:
    """Rebuild the expungement facts of ``county`` as that county's part of ``target``; return them."""
    court = Court.open(spark, root, validate=True, counties=(county,))
    return fact_store.replace_county(facts.expungement_facts(court).select(*EXPUNGEMENT_FACT_COLUMNS), target, county)


def sealing_fact_load_by_county(spark: SparkSession, root: str, target: str, county: str) -> DataFrame:
    """Rebuild the sealing facts of ``county`` as that county's part of ``target``; return them.

    Only ``county``'s cases and charges are read (the filter reaches the
    Parquet scan), so a nightly run over the counties whose courts published
    new rows costs what those counties hold, not what the whole table holds.
    """
    court = Court.open(spark, root, validate=True, counties=(county,))
    return fact_store.replace_county(facts.sealing_facts(court).select(*SEALING_FACT_COLUMNS), target, county)


def expungement_fact_append(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Append the expungement fact rows whose charge is not stored yet; return them.

    A charge counts as stored when the stored-keys log names it for the
    expungement table or the table at ``target`` already holds it.  Stored rows
    are never rewritten, so the first write wins.
    """
    court = _validated_court(spark, root)
    rows = facts.expungement_facts(court)
    stored = court.stored_keys.where(F.col("fact_kind") == F.lit("expungement")).select("charge_id")
    existing = _read_facts(spark, target, rows, EXPUNGEMENT_FACT_COLUMNS)
    if existing is not None:
        stored = stored.unionByName(existing.select("charge_id"))
    pending = court.charges.join(stored.distinct(), "charge_id", "left_anti")
    new_rows = fact_store.stage(facts.expungement_facts_of(court, pending), target)
    fact_store.append_rows(new_rows, target)
    return new_rows


def sealing_fact_resume(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Build and append the sealing facts of closed dockets not stored yet; return them.

    A docket counts as done when any stored sealing key, or any row of the
    table at ``target``, names it -- so a half-written docket is not revisited.
    Histories, profiles and bars still use the whole input.
    """
    court = _validated_court(spark, root)
    done = court.stored_keys.where(F.col("fact_kind") == F.lit("sealing")).select("docket_number")
    template = facts.sealing_facts(court)
    existing = _read_facts(spark, target, template, SEALING_FACT_COLUMNS)
    if existing is not None:
        done = done.unionByName(existing.select("docket_number"))
    closed = relations.closed_cases(court.cases, court.policy).select("docket_number")
    pending = closed.join(done.distinct(), "docket_number", "left_anti")
    new_rows = fact_store.stage(facts.sealing_facts_for(court, only=pending), target)
    fact_store.append_rows(new_rows, target)
    return new_rows


# ---------------------------------------------------------------- report books

ReportFn = Callable[[Court], DataFrame]

GENERAL_REPORTS: dict[str, ReportFn] = {
    "cases_by_county": caseload.cases_by_county,
    "charges_by_county": caseload.charges_by_county,
    "charged_cases_by_county": caseload.charged_cases_by_county,
    "removed_cases_by_county": caseload.removed_cases_by_county,
    "cases_by_year": caseload.cases_by_year,
    "charges_by_year": caseload.charges_by_year,
    "top_dispositions": caseload.top_dispositions,
    "non_guilty_dispositions": caseload.non_guilty_dispositions,
    "top_non_guilty_dispositions": caseload.top_non_guilty_dispositions,
    "favorable_by_year": caseload.favorable_by_year,
    "missing_disposition_by_year": caseload.missing_disposition_by_year,
    "withdrawn_charges_by_year": caseload.withdrawn_charges_by_year,
    "withdrawn_cases_by_year": caseload.withdrawn_cases_by_year,
    "quashed_by_year": caseload.quashed_by_year,
    "migrated_by_year": caseload.migrated_by_year,
    "unclear_disposition_by_year": caseload.unclear_disposition_by_year,
    "favorable_dispositions": caseload.favorable_dispositions,
    "top_favorable_dispositions": caseload.top_favorable_dispositions,
    "orphan_charges": quality.orphan_charges,
    "disposition_before_filing": quality.disposition_before_filing,
    "identity_gaps_by_county": quality.identity_gaps_by_county,
    "case_status_changes": quality.case_status_changes,
    "new_dockets_since_snapshot": quality.new_dockets_since_snapshot,
}

EXPUNGEMENT_REPORTS: dict[str, ReportFn] = {
    "expunge_non_conviction": expungement_reports.expunge_non_conviction,
    "expunge_summary": expungement_reports.expunge_summary,
    "expunge_over_70": expungement_reports.expunge_over_70,
    "expunge_all": expungement_reports.expunge_all,
    "expunge_by_route": expungement_reports.expunge_by_route,
    "expunge_levels": expungement_reports.expunge_levels,
    "expunge_levels_excluding_county": expungement_reports.expunge_levels_excluding_county,
    "expunge_but_for_fees": expungement_reports.expunge_but_for_fees,
    "expunge_over_70_but_for_fees": expungement_reports.expunge_over_70_but_for_fees,
    "expunge_over_70_blocked": expungement_reports.expunge_over_70_blocked,
}

SEALING_REPORTS: dict[str, ReportFn] = {
    "seal_non_conviction": sealing_reports.seal_non_conviction,
    "seal_summary": sealing_reports.seal_summary,
    "seal_misdemeanor": sealing_reports.seal_misdemeanor,
    "seal_all": sealing_reports.seal_all,
    "seal_by_route": sealing_reports.seal_by_route,
    "seal_levels": sealing_reports.seal_levels,
    "seal_levels_excluding_county": sealing_reports.seal_levels_excluding_county,
    "seal_case_breakdown": sealing_reports.seal_case_breakdown,
    "seal_record_breakdown": sealing_reports.seal_record_breakdown,
    "seal_but_for_wait_charges": sealing_reports.seal_but_for_wait_charges,
    "seal_within_five_years": sealing_reports.seal_within_five_years,
    "seal_summary_pending_10y": sealing_reports.seal_summary_pending_10y,
    "seal_summary_pending_5y": sealing_reports.seal_summary_pending_5y,
    "seal_but_for_offense_charges": sealing_reports.seal_but_for_offense_charges,
    "seal_but_for_offense": sealing_reports.seal_but_for_offense,
    "seal_but_for_restitution": sealing_reports.seal_but_for_restitution,
    "seal_records_but_for_restitution": sealing_reports.seal_records_but_for_restitution,
    "seal_but_for_same_case": sealing_reports.seal_but_for_same_case,
    "seal_but_for_wait": sealing_reports.seal_but_for_wait,
    "seal_if_wait_halved": sealing_reports.seal_if_wait_halved,
    "seal_but_for_lifetime": sealing_reports.seal_but_for_lifetime,
    "seal_lifetime_offenses": sealing_reports.seal_lifetime_offenses,
    "record_blockers": sealing_reports.record_blockers,
}


def _write_book(court: Court, reports: dict[str, ReportFn], out: str) -> DataFrame:
    """Write every report as one set below ``out`` and return an index of (report, rows, path).

    Readers see the reports of one run together; a later run adds a new set.
    """
    spark = court.spark
    folder = table_set.write_set(spark, {name: build(court) for name, build in reports.items()}, out)
    paths = {name: f"{folder}/{name}.parquet" for name in reports}
    return spark.createDataFrame([(name, spark.read.parquet(path).count(), path) for name, path in paths.items()],
                                 "report string, rows bigint, path string")


def general_report_book(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Every caseload and data-quality table of the court snapshots, written under ``out``."""
    court = Court.open(spark, root)
    caseload.share_case_charges(court)
    return _write_book(court, GENERAL_REPORTS, out)


def expungement_report_book(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Build the expungement facts once, store them, and derive every expungement report."""
    court = Court.open(spark, root)
    stored = expungement_fact_load(spark, root, f"{out.rstrip('/')}/_facts")
    court.provide("expungement_facts", stored)
    return _write_book(court, EXPUNGEMENT_REPORTS, out)


def sealing_report_book(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Build the sealing facts once, store them, and derive every sealing report."""
    court = Court.open(spark, root)
    stored = sealing_fact_load(spark, root, f"{out.rstrip('/')}/_facts")
    court.provide("sealing_facts", stored)
    sealing_reports.share_levels(court)
    return _write_book(court, SEALING_REPORTS, out)

