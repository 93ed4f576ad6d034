"""Helpers that build small court tables for tests.  All people and dockets are invented."""

from __future__ import annotations

import datetime as dt
import decimal

from clearslate.sources.court import Court
from clearslate.sources.schemas import COURT_CASES, COURT_CHARGES

_TS = dt.datetime(2022, 1, 1)


def case(docket, county="adams", status="Closed", filing=None, first="Ann", last="Example",
         gender="Female", dob=dt.date(1960, 1, 1), fees=None, restitution=None):
    money = lambda v: None if v is None else decimal.Decimal(str(v)).quantize(decimal.Decimal("0.01"))
    return (docket, county, status, filing, first, last, gender, dob, money(fees), money(restitution), _TS)


def charge(charge_id, docket, county="adams", seq=1, statute="18 § 3921 §§ A", grade="M2",
           disposition="Guilty Plea", disposition_date=None):
    return (charge_id, docket, county, seq, statute, grade, disposition, disposition_date, None, _TS)


def court(spark, cases, charges) -> Court:
    frames = {
        "court_cases": spark.createDataFrame(cases, COURT_CASES),
        "court_charges": spark.createDataFrame(charges, COURT_CHARGES),
    }
    return Court.from_frames(spark, frames)
