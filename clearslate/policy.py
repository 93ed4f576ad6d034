"""The parameters of the relief rules and reports.

A rule set is evaluated on a fixed as-of date so that runs repeat.  Every
cut-off date used by the reports is derived from that date here, so a what-if
run only has to build a different ``Policy``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


def _shift_years(day: dt.date, years: int) -> dt.date:
    """Same month and day ``years`` later (28 February for a 29 February)."""
    try:
        return day.replace(year=day.year + years)
    except ValueError:
        return day.replace(year=day.year + years, day=28)


@dataclass(frozen=True)
class Policy:
    # Date on which eligibility is judged.
    as_of: dt.date = dt.date(2022, 3, 27)
    # Arrest-free periods of the expungement routes, in days (five and ten years of 365 days).
    short_arrest_free_days: int = 1825
    long_arrest_free_days: int = 3650
    # Conviction-free period of the sealing misdemeanour route, in days.
    conviction_free_days: int = 3650
    # Age from which the elderly expungement route applies.
    elder_age: int = 70
    # Case statuses, lower-cased and untrimmed, that make a case closed.
    closed_statuses: tuple[str, ...] = ("closed", "adjudicated", "adjudicated/closed")
    # Calendar years before the as-of date that a summary conviction must be anchored to be sealable.
    summary_seal_years: int = 10
    # Inclusive upper limits of the amount-owed buckets; an "All" bucket follows them.
    debt_limits: tuple[int, ...] = (100, 250, 500, 1000, 5000)
    # Caseload reports by year start at this filing year.
    first_report_year: int = 1990
    # Zero-filled year spines end at this year.
    last_spine_year: int = 2020
    # Reports by year keep this many smallest years per county.
    years_per_county: int = 30
    # Size of the per-county most frequent dispositions list.
    top_dispositions: int = 15
    # Removed-case report counts dockets filed in this year or later.
    removed_since_year: int = 2005
    # County left out of the published versions of the level reports.
    excluded_county: str = "allegheny"
    # Rows of one person or docket that a join task takes before the key is split over several tasks.
    rows_per_split: int = 200_000

    def years_before(self, years: int) -> dt.date:
        return _shift_years(self.as_of, -years)

    def years_after(self, years: int) -> dt.date:
        return _shift_years(self.as_of, years)

    @property
    def summary_seal_cutoff(self) -> dt.date:
        """Summary convictions anchored strictly before this date can be sealed."""
        return self.years_before(self.summary_seal_years)

    def debt_labels(self) -> list[str]:
        return [f"${limit} or Less" for limit in self.debt_limits] + ["All"]


DEFAULT_POLICY = Policy()
