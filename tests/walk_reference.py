"""A literal, one-date-at-a-time version of the free-period walk, for tests only."""

from __future__ import annotations

import datetime as dt

TRUE_STATUS = "True"
WAITING_STATUS = "Not Enough Time"


def walk(anchor: dt.date | None, history: list[tuple[dt.date, bool]], days: int, as_of: dt.date):
    """Walk ``history`` ((filing date, restarts the clock) rows) from ``anchor``.

    Returns (status, date), or (None, None) for a missing anchor.
    """
    if anchor is None:
        return None, None
    span = dt.timedelta(days=days)
    dates = sorted(d for d, _ in history if d is not None)
    last = dates[-1] if dates else None
    clock = anchor
    for f, qualifies in sorted((h for h in history if h[0] is not None), key=lambda h: h[0]):
        if not qualifies:
            continue
        if f < clock:
            continue
        if clock + span > as_of:
            return WAITING_STATUS, last + span
        if f < clock + span:
            clock = f
            continue
        return TRUE_STATUS, clock + span
    end = clock + span
    return (TRUE_STATUS if end <= as_of else WAITING_STATUS), end
