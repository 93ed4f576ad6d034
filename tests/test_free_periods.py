"""The free-period walk: boundary cases and a property test against a literal walk."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clearslate.operators.history import free_periods
from walk_reference import walk

T = dt.date(2022, 3, 27)
D = dt.date


def _run(spark, cases, days):
    """cases: list of (anchor, [(filing date, qualifies)]) -> list of (status, date)."""
    anchors, dates = [], {}
    for i, (anchor, history) in enumerate(cases):
        key = f"p{i}"
        anchors.append(("c", key, anchor))
        for d, q in history:
            rows, qual = dates.get((key, d), (0, 0))
            dates[(key, d)] = (rows + 1, qual + (1 if q else 0))
    anchor_df = spark.createDataFrame(anchors, "county string, person_key string, anchor date")
    date_rows = [("c", k, d, n, q) for (k, d), (n, q) in dates.items()]
    dates_df = spark.createDataFrame(
        date_rows, "county string, person_key string, filing_date date, rows long, qualifying long"
    )
    out = free_periods(anchor_df, dates_df, "qualifying", {"w": days}, T).collect()
    got = {(r.person_key, r.anchor): (r.w_status, r.w_date) for r in out}
    return [got.get((f"p{i}", a), (None, None)) for i, (a, _) in enumerate(cases)]


def test_unit_cases(spark):
    c = [
        (D(2010, 1, 1), []),
        (D(2017, 3, 28), []),
        (D(2017, 3, 29), []),
        (D(2005, 1, 1), [(D(2004, 1, 1), True)]),
        (D(2005, 1, 1), [(D(2008, 1, 1), True)]),
        (D(2005, 1, 1), [(D(2009, 12, 31), True)]),
        (D(2005, 1, 1), [(D(2009, 12, 30), True)]),
        (D(2000, 1, 1), [(D(2021, 1, 1), True)]),
        (D(2015, 1, 1), [(D(2018, 1, 1), True), (D(2021, 1, 1), True)]),
    ]
    expected = [
        ("True", D(2014, 12, 31)),
        ("True", D(2022, 3, 27)),
        ("Not Enough Time", D(2022, 3, 28)),
        ("True", D(2009, 12, 31)),
        ("True", D(2012, 12, 30)),
        ("True", D(2009, 12, 31)),
        ("True", D(2014, 12, 29)),
        ("True", D(2004, 12, 30)),
        ("Not Enough Time", D(2025, 12, 31)),
    ]
    assert _run(spark, c, 1825) == expected


def test_conviction_only_cases(spark):
    c = [
        (D(2010, 1, 1), [(D(2015, 1, 1), False)]),
        (D(2010, 1, 1), [(D(2015, 1, 1), True), (D(2020, 1, 1), False)]),
        (D(2010, 1, 1), [(D(2015, 1, 1), True), (D(2015, 1, 1), True), (D(2020, 1, 1), False)]),
    ]
    expected = [
        ("True", D(2019, 12, 30)),
        ("Not Enough Time", D(2024, 12, 29)),
        ("Not Enough Time", D(2029, 12, 29)),
    ]
    assert _run(spark, c, 3650) == expected


def test_null_anchor_gives_nulls(spark):
    assert _run(spark, [(None, [(D(2015, 1, 1), True)])], 1825) == [(None, None)]


_day = st.integers(min_value=0, max_value=365 * 40).map(lambda n: D(1982, 1, 1) + dt.timedelta(days=n))
_history = st.lists(st.tuples(_day, st.booleans()), max_size=8)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(_day, _history), min_size=1, max_size=40), st.sampled_from([400, 1825, 3650]))
def test_matches_literal_walk(spark, cases, days):
    got = _run(spark, cases, days)
    want = [walk(a, h, days, T) for a, h in cases]
    assert got == want
