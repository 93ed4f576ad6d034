"""Free periods on the real snapshots, checked against a literal walk in plain Python."""

import datetime as dt
import os

import pandas as pd
import pytest

from clearslate import runs
from walk_reference import walk

T = dt.date(2022, 3, 27)


def _none(v):
    return None if v is None or v is pd.NaT or (isinstance(v, float) and pd.isna(v)) else v


def _person_id(row):
    def part(v):
        return "_NONE" if _none(v) is None else "_" + v
    dob = _none(row.dob)
    return ((row.first_name if _none(row.first_name) is not None else "_NONE") + part(row.last_name)
            + ("_NONE" if dob is None else "_" + dob.strftime("%m-%d-%Y")) + part(row.gender))


# Every disposition of the snapshots in lower case, with the outcome that it stands for.
CONVICTIONS = {"guilty", "guilty plea", "guilty plea - negotiated", "nolo contendere"}
OTHERS = {
    # ended without a conviction
    "demurrer sustained", "dismissed", "dismissed (lower court)", "dismissed - rule 600 (speedy trial)", "guilty plea - dismissed",
    "judgment of acquittal", "mistrial", "nolle prossed", "not guilty", "not guilty - acquitted by jury", "quashed",
    "quashed, dismissed, demurrer sustained", "withdrawn", "withdrawn (lower court)",
    # undecided, diverted or unclear
    "ard", "ard - county", "charge changed", "charge withdrawn", "disposed at lower court", "found guilty in absence", "held for court",
    "held for court (lower court)", "information filed", "migrated disposition", "proceed to court", "waived for court (lower court)",
}


def _convicted(text) -> bool:
    text = (_none(text) or "migrated disposition").rstrip().lower()
    assert text in CONVICTIONS | OTHERS
    return text in CONVICTIONS


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_walks_match(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    cases = pd.read_parquet(f"{root}/court_cases.parquet")
    charges = pd.read_parquet(f"{root}/court_charges.parquet")
    cases["pk"] = [_person_id(r).lower() for r in cases.itertuples()]
    j = charges.merge(cases[["county", "docket_number", "filing_date", "status", "pk"]], on=["county", "docket_number"])
    j["restarts"] = [
        _convicted(d) and isinstance(g, str) and (g == "M" or g.startswith(("M1", "M2", "H", "F")))
        for d, g in zip(j.disposition, j.grade)
    ]
    history = {}
    for r in j.itertuples():
        history.setdefault((r.county, r.pk), []).append((_none(r.filing_date), r.restarts))
    closed = j[j.status.str.lower().isin(["closed", "adjudicated", "adjudicated/closed"]).fillna(False)]

    want = {}
    for r in closed.itertuples():
        anchor = _none(r.disposition_date) or _none(r.filing_date)
        all_rows = [(d, True) for d, _ in history[(r.county, r.pk)]]
        five, ten = walk(anchor, all_rows, 1825, T), walk(anchor, all_rows, 3650, T)
        want[r.charge_id] = (*five, *ten)
    got = {r.charge_id: (r.five_year_status, r.five_year_date, r.ten_year_status, r.ten_year_date)
           for r in runs.arrest_free_periods(spark, root).collect()}
    assert got == want

    first = closed.sort_values(["sequence_number", "charge_id"]).groupby("docket_number").head(1)
    want_dockets = {
        r.docket_number: walk(_none(r.disposition_date) or _none(r.filing_date), history[(r.county, r.pk)], 3650, T)
        for r in first.itertuples()
    }
    got_dockets = {r.docket_number: (r.ten_year_status, r.ten_year_date)
                   for r in runs.conviction_free_periods(spark, root).collect()}
    assert got_dockets == want_dockets
