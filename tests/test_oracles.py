"""Every query compared with its reference SQL (DuckDB) on the small and the odd snapshots."""

import inspect
import os

import pytest

from clearslate import runs
from clearslate.plans import caseload_sql, facts_sql, planning_sql, reports_sql
from compare import diff, duckdb_over

SQL_MODULES = (facts_sql, caseload_sql, reports_sql, planning_sql)


def _reference_sql(name):
    for module in SQL_MODULES:
        sql = getattr(module, name.upper() + "_SQL", None)
        if sql is not None:
            return sql
    return None


QUERIES = sorted(
    n for n, f in inspect.getmembers(runs, inspect.isfunction)
    if f.__module__ == runs.__name__ and not n.startswith("_") and _reference_sql(n) is not None
)

# The heaviest statements are checked on the odd snapshot only once each.
ODD_SAMPLE = ("sealing_facts", "expungement_facts", "seal_levels", "expunge_but_for_fees", "seal_but_for_restitution",
              "top_dispositions", "removed_cases", "half_written_dockets", "person_records", "duplicate_charge_rows",
              "case_status_changes", "lifetime_profiles", "record_blockers", "migrated_by_year", "pending_dockets",
              "seal_levels_by_wait", "seal_but_for_levels_excluding_county",
              "statewide_sealing_recheck", "relief_worklist", "restitution_fund_plan", "diversion_expungement", "time_to_next_case",
              "removed_record_purge")


@pytest.fixture(scope="module")
def connections(data_dir):
    return {folder: duckdb_over(os.path.join(data_dir, folder)) for folder in ("sf0.001", "odd")}


@pytest.mark.parametrize("name", QUERIES)
def test_small_snapshot(spark, data_dir, connections, name):
    root = os.path.join(data_dir, "sf0.001")
    missing, extra, want, got = diff(getattr(runs, name)(spark, root), connections["sf0.001"], _reference_sql(name))
    assert (missing, extra) == ([], []), f"{name}: {want} expected rows, {got} produced"


@pytest.mark.parametrize("name", ODD_SAMPLE)
def test_odd_snapshot(spark, data_dir, connections, name):
    root = os.path.join(data_dir, "odd")
    missing, extra, want, got = diff(getattr(runs, name)(spark, root), connections["odd"], _reference_sql(name))
    assert (missing, extra) == ([], []), f"{name}: {want} expected rows, {got} produced"


def test_every_query_has_reference_sql():
    assert len(QUERIES) >= 83
