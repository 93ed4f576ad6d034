"""Load jobs: snapshots, first-write-wins appends, resumes and the county-partitioned store."""

import os
import tempfile
import threading
import time
from collections import Counter
from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from clearslate import runs
from clearslate.operators import dockets
from clearslate.plans import caseload, facts, jobs, quality, sealing_reports
from clearslate.sources import fact_store, table_set
from clearslate.sources.county_tables import scan_county_tables
from clearslate.sources.court import Court, read_store_table, read_table, table_path
from clearslate.sources.schemas import EXPUNGEMENT_FACT_COLUMNS, SEALING_FACT_COLUMNS


def _rows(df, columns=None):
    return Counter(tuple(r) for r in (df.select(*columns) if columns else df).collect())


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_fact_load_writes_new_snapshot_and_keeps_old(spark, root):
    target = tempfile.mkdtemp(prefix="facts-")
    first = jobs.expungement_fact_load(spark, root, target)
    want = _rows(facts.expungement_facts(Court.open(spark, root)))
    assert _rows(first) == want
    second = jobs.sealing_fact_load(spark, root, tempfile.mkdtemp(prefix="sfacts-"))
    assert _rows(second) == _rows(facts.sealing_facts(Court.open(spark, root)))
    again = jobs.expungement_fact_load(spark, root, target)
    assert fact_store.complete_snapshots(spark, target) == [1, 2]
    assert _rows(again) == want
    older = spark.read.parquet(fact_store.snapshot_path(target, 1))
    assert _rows(older, EXPUNGEMENT_FACT_COLUMNS) == want


def test_append_skips_stored_keys_and_second_run_adds_nothing(spark, root):
    target = tempfile.mkdtemp(prefix="append-")
    court = Court.open(spark, root)
    stored = court.stored_keys.where(F.col("fact_kind") == "expungement").select("charge_id").distinct()
    want = facts.expungement_facts(court).join(stored, "charge_id", "left_anti")
    first = jobs.expungement_fact_append(spark, root, target)
    assert _rows(first, EXPUNGEMENT_FACT_COLUMNS) == _rows(want, EXPUNGEMENT_FACT_COLUMNS)
    second = jobs.expungement_fact_append(spark, root, target)
    assert second.count() == 0
    table = fact_store.read_current(spark, target)
    assert table.count() == first.count()


def test_resume_processes_pending_dockets_once(spark, root):
    target = tempfile.mkdtemp(prefix="resume-")
    court = Court.open(spark, root)
    done = court.stored_keys.where(F.col("fact_kind") == "sealing").select("docket_number").distinct()
    want = facts.sealing_facts(court).join(done, "docket_number", "left_anti")
    first = jobs.sealing_fact_resume(spark, root, target)
    assert _rows(first, SEALING_FACT_COLUMNS) == _rows(want, SEALING_FACT_COLUMNS)
    assert jobs.sealing_fact_resume(spark, root, target).count() == 0


def test_court_store_keeps_every_row(spark, root):
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "court")
    counts = {(r.table_name, r.county): r.rows for r in jobs.court_table_load(spark, root, store).collect()}
    for name in jobs.COURT_LOAD_TABLES:
        original = read_table(spark, table_path(root, name), name)
        stored = read_store_table(spark, table_set.current_folder(spark, store), name)
        assert _rows(stored, original.columns) == _rows(original)
        per_county = {r.county: r["count"] for r in original.groupBy("county").count().collect()}
        assert {c: n for (t, c), n in counts.items() if t == name} == per_county


def test_null_in_required_column_fails_the_load(spark, root):
    # A made-up case row with no county, which the declared table forbids.
    folder = tempfile.mkdtemp(prefix="bad-")
    cases = read_table(spark, table_path(root, "court_cases"), "court_cases")
    cases.limit(5).withColumn("county", F.lit(None).cast("string")).write.parquet(f"{folder}/court_cases.parquet")
    with pytest.raises(Exception, match="court_cases.county is null"):
        jobs.court_table_load(spark, folder, os.path.join(folder, "store"), tables=("court_cases",)).collect()


def test_single_docket_lookup_pushes_filters(spark, root):
    from clearslate.operators.relations import case_charges, docket_charges

    court = Court.open(spark, root)
    some = court.charges.select("county", "docket_number").first()
    one = docket_charges(court.cases, court.charges, some.county, some.docket_number)
    want = case_charges(court.cases, court.charges).where(
        (F.col("county") == some.county) & (F.col("docket_number") == some.docket_number))
    assert _rows(one) == _rows(want.select(*one.columns))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(county), IsNotNull(docket_number), EqualTo(county" in plan


def _copy_snapshot(spark, root, change_charges=None, change_cases=None):
    """A copy of the snapshot folder, with its charges or cases altered for the test."""
    folder = tempfile.mkdtemp(prefix="snap-")
    for name in ("court_cases", "court_charges", "previous_cases", "not_found", "stored_fact_keys"):
        df = read_table(spark, table_path(root, name), name)
        if name == "court_charges" and change_charges is not None:
            df = change_charges(df)
        if name == "court_cases" and change_cases is not None:
            df = change_cases(df)
        df.write.parquet(table_path(folder, name))
    return folder


def test_county_by_county_rebuild_equals_full_table(spark, root):
    target = tempfile.mkdtemp(prefix="bycounty-")
    counties = sorted(r.county for r in Court.open(spark, root).cases.select("county").distinct().collect())
    for county in counties:
        part = jobs.sealing_fact_load_by_county(spark, root, target, county)
        assert {r.county for r in part.select("county").distinct().collect()} <= {county}
    table = fact_store.read_current(spark, target).select(*SEALING_FACT_COLUMNS)
    assert _rows(table) == _rows(facts.sealing_facts(Court.open(spark, root)), SEALING_FACT_COLUMNS)


def test_county_rebuild_replaces_only_that_county(spark, root):
    target = tempfile.mkdtemp(prefix="replace-")
    full = jobs.expungement_fact_load(spark, root, target)
    before = _rows(full)
    county = full.groupBy("county").count().orderBy(F.desc("count"), "county").first().county
    # Half of this county's charges disappear from the newer snapshot.
    newer = _copy_snapshot(spark, root, change_charges=lambda df: df.where(
        (F.col("county") != county) | (F.col("charge_id") % 2 == 0)))
    part = jobs.expungement_fact_load_by_county(spark, newer, target, county)
    want = facts.expungement_facts(Court.open(spark, newer)).where(F.col("county") == county)
    assert _rows(part) == _rows(want, EXPUNGEMENT_FACT_COLUMNS)
    assert fact_store.complete_snapshots(spark, target) == [1]
    table = _rows(fact_store.read_current(spark, target).select(*EXPUNGEMENT_FACT_COLUMNS))
    county_at = EXPUNGEMENT_FACT_COLUMNS.index("county")
    assert {k: n for k, n in table.items() if k[county_at] != county} == \
        {k: n for k, n in before.items() if k[county_at] != county}
    assert {k: n for k, n in table.items() if k[county_at] == county} == _rows(want, EXPUNGEMENT_FACT_COLUMNS)


def test_county_left_without_facts_is_dropped(spark, root):
    target = tempfile.mkdtemp(prefix="emptied-")
    full = jobs.sealing_fact_load(spark, root, target)
    before = _rows(full)
    county = full.select("county").orderBy("county").first().county
    # The county's cases are all gone from the newer snapshot.
    newer = _copy_snapshot(spark, root, change_cases=lambda df: df.where(F.col("county") != county))
    assert jobs.sealing_fact_load_by_county(spark, newer, target, county).count() == 0
    county_at = SEALING_FACT_COLUMNS.index("county")
    table = _rows(fact_store.read_current(spark, target).select(*SEALING_FACT_COLUMNS))
    assert table == {k: n for k, n in before.items() if k[county_at] != county}


def test_county_scope_reaches_the_scan(spark, root):
    court = Court.open(spark, root, counties=("beaver",))
    plan = court.charges._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(county), EqualTo(county,beaver)]" in plan
    assert {r.county for r in court.cases.select("county").distinct().collect()} <= {"beaver"}


def test_failed_writes_neither_hide_the_table_nor_block_the_next(spark):
    target = tempfile.mkdtemp(prefix="failed-")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "charge_id long, county string")
    broken = rows.withColumn("charge_id", F.when(F.col("county") == "b", F.raise_error(F.lit("made to fail"))).otherwise(1))
    fact_store.write_snapshot(rows, target)
    for write in (lambda: fact_store.write_snapshot(broken, target), lambda: fact_store.replace_county(broken, target, "b")):
        with pytest.raises(Exception, match="made to fail"):
            write()
        assert _rows(fact_store.read_current(spark, target), ["charge_id", "county"]) == {(1, "a"): 1, (2, "b"): 1}
    fact_store.replace_county(rows.where("county = 'b'").selectExpr("charge_id + 1 AS charge_id", "county"), target, "b")
    fact_store.append_rows(rows.selectExpr("charge_id + 9 AS charge_id", "county"), target)
    assert _rows(fact_store.read_current(spark, target), ["charge_id", "county"]) == {(1, "a"): 1, (3, "b"): 1, (10, "a"): 1, (11, "b"): 1}
    fact_store.write_snapshot(rows, target)
    assert fact_store.read_current(spark, target).count() == 2


def test_files_that_lack_a_column_or_have_another_type_fail_the_load(spark, root):
    cases = read_table(spark, table_path(root, "court_cases"), "court_cases").limit(3)
    for name, wrong in (("missing", cases.drop("status")), ("type", cases.withColumn("filing_date", F.col("filing_date").cast("string")))):
        folder = tempfile.mkdtemp(prefix=f"{name}-")
        wrong.write.parquet(f"{folder}/court_cases.parquet")
        with pytest.raises(ValueError, match="status is missing|filing_date is string"):
            jobs.court_table_load(spark, folder, f"{folder}/store", tables=("court_cases",))
        wrong.drop("county").write.parquet(f"{folder}/bucks_court_cases.parquet")
        with pytest.raises(ValueError, match="status is missing|filing_date is string"):
            scan_county_tables(spark, folder, "court_cases", ["bucks"])


def test_a_kept_table_is_not_appended_to_twice(spark, root):
    for run in (runs.expungement_fact_append, runs.sealing_fact_resume):
        target = tempfile.mkdtemp(prefix="kept-")
        assert run(spark, root, target).count() > 0
        assert run(spark, root, target).count() == 0


def test_court_store_can_be_loaded_again_after_a_failure(spark, root):
    store = tempfile.mkdtemp(prefix="reload-")
    broken = _copy_snapshot(spark, root, change_charges=lambda df: df.withColumn("docket_number", F.lit(None).cast("string")))
    first = _rows(jobs.court_table_load(spark, root, store))
    folder = table_set.current_folder(spark, store)
    with pytest.raises(Exception, match="court_charges.docket_number is null"):
        jobs.court_table_load(spark, broken, store)
    assert table_set.current_folder(spark, store) == folder
    assert _rows(jobs.court_table_load(spark, root, store)) == first
    assert table_set.current_folder(spark, store) > folder


def test_a_table_without_rows_is_stored(spark, root):
    folder = tempfile.mkdtemp(prefix="no-rows-")
    read_table(spark, table_path(root, "not_found"), "not_found").where("false").write.parquet(f"{folder}/not_found.parquet")
    assert jobs.court_table_load(spark, folder, f"{folder}/store", tables=("not_found",)).count() == 0


@pytest.mark.parametrize("book,reports", [
    (runs.general_report_book, jobs.GENERAL_REPORTS), (runs.expungement_report_book, jobs.EXPUNGEMENT_REPORTS),
    (runs.sealing_report_book, jobs.SEALING_REPORTS)])
def test_report_books_hold_what_each_report_gives(spark, root, book, reports):
    target = tempfile.mkdtemp(prefix="book-")
    index = {row.report: row for row in book(spark, root, target).collect()}
    assert set(index) == set(reports)
    court = Court.open(spark, root)
    for name, build in reports.items():
        stored = spark.read.parquet(index[name].path)
        assert _rows(stored) == _rows(build(court)), name
        assert stored.count() == index[name].rows


def test_a_report_book_can_be_written_again_after_a_failure(spark, root, monkeypatch):
    target = tempfile.mkdtemp(prefix="rebook-")
    few = {name: jobs.GENERAL_REPORTS[name] for name in ("cases_by_county", "cases_by_year")}
    monkeypatch.setattr(jobs, "GENERAL_REPORTS", few)
    first = {row.report: row for row in jobs.general_report_book(spark, root, target).collect()}
    fails = lambda court: court.cases.select(F.raise_error(F.lit("made to fail")).cast("string").alias("county"))
    monkeypatch.setattr(jobs, "GENERAL_REPORTS", {**few, "cases_by_year": fails})
    with pytest.raises(Exception, match="made to fail"):
        jobs.general_report_book(spark, root, target)
    monkeypatch.setattr(jobs, "GENERAL_REPORTS", few)
    again = {row.report: row for row in jobs.general_report_book(spark, root, target).collect()}
    assert {name: row.rows for name, row in again.items()} == {name: row.rows for name, row in first.items()}
    assert all(again[name].path > first[name].path for name in few)


def test_reports_of_the_general_book_share_one_join_of_charges_and_cases(spark, root):
    court, alone = Court.open(spark, root), Court.open(spark, root)
    caseload.share_case_charges(court)
    for report in (caseload.charges_by_year, caseload.top_dispositions, caseload.favorable_by_year, caseload.withdrawn_cases_by_year,
                   quality.orphan_charges, quality.disposition_before_filing):
        shared = report(court)
        assert "Join" not in shared._jdf.queryExecution().optimizedPlan().toString()
        assert sorted(map(str, shared.collect())) == sorted(map(str, report(alone).collect()))


def test_append_and_relief_rows_shuffle_people_by_number(spark, root):
    court = Court.open(spark, root)
    for rows in (facts.expungement_facts(court), facts.judged_relief_rows(court), facts.sealing_facts(court)):
        plan = rows._jdf.queryExecution().sparkPlan().toString()
        joins = [line for line in plan.splitlines() if "Join" in line]
        assert any("person_number" in line for line in joins)
        assert not any("person_key" in line for line in joins)


def test_people_whose_numbers_clash_get_other_numbers(spark, monkeypatch):
    people = spark.createDataFrame([("adams", "ann"), ("adams", "bea"), ("berks", "ann"), ("berks", "ann")], "county string, person_key string")
    whole = F.xxhash64
    narrow = lambda salt, *columns: F.when(salt == 0, F.lit(7).cast("long")).otherwise(whole(salt, *columns))
    monkeypatch.setattr(dockets.F, "xxhash64", narrow)
    found = dockets.number_people(people).select("county", "person_key", "person_number").distinct().collect()
    assert len(found) == len({row.person_number for row in found}) == 3


def test_append_builds_facts_of_missing_charges_only(spark, root, monkeypatch):
    given, build = [], facts.expungement_facts_of
    monkeypatch.setattr(facts, "expungement_facts_of", lambda court, charges: given.append(charges) or build(court, charges))
    jobs.expungement_fact_append(spark, root, tempfile.mkdtemp(prefix="append-"))
    stored = Court.open(spark, root).stored_keys.where("fact_kind = 'expungement'").select("charge_id")
    assert given[-1].join(stored, "charge_id").isEmpty()


class Busy:
    """Counts how many calls run at the same time."""

    def __init__(self):
        self.lock, self.now, self.most = threading.Lock(), 0, 0

    def __enter__(self):
        with self.lock:
            self.now += 1
            self.most = max(self.most, self.now)
        time.sleep(0.3)

    def __exit__(self, *_):
        with self.lock:
            self.now -= 1


def test_tables_of_a_set_are_written_at_the_same_time(spark):
    busy = Busy()

    class Table:
        write = property(lambda self: self)
        mode = partitionBy = lambda self, *_: self

        def parquet(self, path):
            with busy:
                os.makedirs(path)

    folder = table_set.write_set(spark, {"a": Table(), "b": Table(), "c": Table()}, tempfile.mkdtemp(prefix="set-"))
    assert busy.most > 1
    assert {"a.parquet", "b.parquet", "c.parquet", "_COMPLETE"} <= set(os.listdir(folder))


def test_counties_are_rebuilt_several_at_a_time(spark, root):
    busy, done = Busy(), []

    def load(spark, store, target, county):
        with busy:
            if not done:
                spark.createDataFrame([(county,)], "county string").write.parquet(fact_store.snapshot_path(target, 1))
            done.append(county)

    runs._load_county_by_county(spark, root, tempfile.mkdtemp(prefix="counties-"), load, ("county",))
    assert busy.most > 1
    assert sorted(done) == sorted(r.county for r in Court.open(spark, root).cases.select("county").distinct().collect())


def test_arrest_free_periods_are_found_without_shuffling_charges_by_person(spark, root):
    plan = facts.expungement_facts(Court.open(spark, root))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    at = next(i for i, line in enumerate(plan) if "Join" in line and "anchor" in line)
    below = takewhile(lambda line: depth(line) > depth(plan[at]), plan[at + 1:])
    assert not any("charge_id" in line for line in below)


def test_reports_of_the_sealing_book_share_one_rollup(spark, root):
    court, alone = Court.open(spark, root), Court.open(spark, root)
    sealing_reports.share_levels(court)
    for report in (sealing_reports.seal_all, sealing_reports.seal_levels, sealing_reports.seal_within_five_years,
                   sealing_reports.seal_but_for_wait, sealing_reports.seal_summary_pending_5y, sealing_reports.seal_records_but_for_restitution):
        shared = report(court)
        assert "Aggregate" not in shared._jdf.queryExecution().optimizedPlan().toString()
        assert shared.columns == report(alone).columns and _rows(shared) == _rows(report(alone))
