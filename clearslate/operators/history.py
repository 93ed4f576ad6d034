"""Arrest-free and conviction-free periods.

The rule walks a person's filing dates in ascending order from an anchor date
``a`` with a clock that starts at ``a``; for each date ``f``, the first fitting
step applies:

1. ``f < clock``: skip it;
2. ``clock + D > T``: stop with ``Not Enough Time`` and ``last + D`` (``last`` is
   the person's latest filing date of any kind);
3. ``f < clock + D``: the clock moves to ``f``;
4. otherwise stop with ``True`` and ``clock + D``.

When the dates run out the date is ``clock + D`` and the status is ``True`` if
that is on or before ``T``.

Walking every history once per charge is quadratic in a person's size.  The
walk has an exact closed form instead, evaluated for every anchor at once:

* the person's qualifying dates form *islands*: runs of distinct dates in which
  each date follows the previous one by less than ``D`` days;
* ``n`` is the first qualifying date on or after ``a``.  If there is none, or
  ``n - a >= D``, the clock never moves (``end = a``); otherwise it runs to the
  end of ``n``'s island, which is the first island end on or after ``a``;
* the status is ``True`` exactly when ``end + D <= T``;
* otherwise the walk stopped early (date ``last + D``) unless the clock reached
  the very last qualifying row before the check failed, which happens exactly
  when ``greatest(a, q2) + D <= T``, where ``q2`` is the date of the
  second-latest qualifying row (duplicates count as rows).

Everything is computed on per-person *distinct dates*, which are bounded by the
calendar rather than by the data volume, with one sort per person: the anchors
and the dates are unioned and scanned in descending date order, so "first date
on or after ``a``" is a running minimum and "next qualifying date" is the last
non-null value over the preceding rows (both linear, unlike following-rows
frames, which Spark evaluates in quadratic time).
"""

from __future__ import annotations

import datetime as dt
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERSON = ["county", "person_key"]

TRUE_STATUS = "True"
WAITING_STATUS = "Not Enough Time"


def free_periods(
    anchors: DataFrame,
    dates: DataFrame,
    qualifying: str,
    waits: Mapping[str, int],
    as_of: dt.date,
    person: Sequence[str] = PERSON,
) -> DataFrame:
    """Status and date of each free period for every distinct (county, person_key, anchor).

    ``anchors`` has columns county, person_key, anchor (null anchors are left
    out; callers join back with a left join so they get null results).
    ``dates`` has one row per (county, person_key, filing_date) with a column
    ``qualifying`` counting the rows of that date that restart the clock.
    ``waits`` maps an output prefix to a period in days; the result has
    ``<prefix>_status``, ``<prefix>_date`` and ``<prefix>_from`` for each.  The
    last is the day from which the status is ``True``, whatever the as-of date.
    ``person`` names the columns that tell people apart in both frames.

    One exchange and one sort per person: anchors and dates are scanned in
    descending date order by two window passes over the same ordering.
    """
    history = dates.select(
        *person,
        F.col("filing_date").alias("d"),
        F.lit(1).alias("kind"),
        F.col(qualifying).cast("long").alias("n_q"),
    )
    anchor_rows = (
        anchors.where(F.col("anchor").isNotNull())
        .select(*person, F.col("anchor").alias("d"))
        .distinct()
        .select(*person, "d", F.lit(0).alias("kind"), F.lit(0).cast("long").alias("n_q"))
    )
    order = Window.partitionBy(*person).orderBy(F.col("d").desc(), F.col("kind").desc())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = F.col("d")
    qualifies = (F.col("kind") == 1) & (F.col("n_q") > 0)

    # Pass 1: the next qualifying date above each row, and each qualifying row's
    # rank from the latest.
    first_pass = history.unionByName(anchor_rows).select(
        "*",
        F.last(F.when(qualifies, d), ignorenulls=True).over(before).alias("next_q"),
        F.sum(F.when(qualifies, 1).otherwise(0)).over(running).alias("q_rank"),
    )
    # Pass 2 (same ordering, no new sort): island ends, the first qualifying date
    # and first island end on or after each anchor, the latest filing date and
    # the second-latest qualifying row.
    island_end = {
        name: qualifies & (F.col("next_q").isNull() | (F.datediff(F.col("next_q"), d) >= F.lit(days)))
        for name, days in waits.items()
    }
    latest_q = F.max(F.when(qualifies, d)).over(whole)
    latest_q_rows = F.max(F.when(qualifies & (F.col("q_rank") == 1), F.col("n_q"))).over(whole)
    second_q = F.max(F.when(qualifies & (F.col("q_rank") == 2), d)).over(whole)
    scanned = first_pass.select(
        *person,
        "d",
        "kind",
        F.min(F.when(qualifies, d)).over(running).alias("next_qualifying"),
        *[F.min(F.when(cond, d)).over(running).alias(f"end_{name}") for name, cond in island_end.items()],
        F.max(F.when(F.col("kind") == 1, d)).over(whole).alias("last_filing"),
        F.when(latest_q_rows >= 2, latest_q).otherwise(second_q).alias("second_last"),
    ).where(F.col("kind") == 0)

    outputs: list[Column] = []
    for name, days in waits.items():
        status, date, free_from = _walk_result(
            F.col("d"), F.col("next_qualifying"), F.col(f"end_{name}"),
            F.col("last_filing"), F.col("second_last"), days, as_of,
        )
        outputs += [status.alias(f"{name}_status"), date.alias(f"{name}_date"), free_from.alias(f"{name}_from")]
    return scanned.select(*person, F.col("d").alias("anchor"), *outputs)


def _walk_result(anchor: Column, first_next: Column, island_end: Column, last: Column,
                 second_last: Column, days: int, as_of: dt.date) -> tuple[Column, Column, Column]:
    moves = first_next.isNotNull() & (F.datediff(first_next, anchor) < F.lit(days))
    end = F.when(moves, island_end).otherwise(anchor)
    end_plus = F.date_add(end, days)
    done = end_plus <= F.lit(as_of)
    status = F.when(done, F.lit(TRUE_STATUS)).otherwise(F.lit(WAITING_STATUS))
    stopped_early = first_next.isNotNull() & (F.date_add(F.greatest(anchor, second_last), days) > F.lit(as_of))
    date = F.when(done, end_plus).when(stopped_early, F.date_add(last, days)).otherwise(end_plus)
    return status, date, end_plus
