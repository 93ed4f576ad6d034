"""Person identity and age.

The court data has no person table: a defendant is the tuple (first name, last
name, birth date, gender) of a case.  ``person_id`` renders that tuple as text;
``person_key`` is its lower-cased form, on which histories are linked, so
spellings that differ only in case belong to one person and missing parts match
each other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_PART = "_NONE"


def _part(value: Column) -> Column:
    return F.coalesce(F.concat(F.lit("_"), value), F.lit(MISSING_PART))


def person_id(first_name: Column, last_name: Column, dob: Column, gender: Column) -> Column:
    """``First_Last_MM-DD-YYYY_Gender``; each missing part reads ``_NONE``.

    Text is kept as stored (case and spaces), so all four parts missing give
    ``_NONE_NONE_NONE_NONE``.
    """
    return F.concat(
        F.coalesce(first_name, F.lit(MISSING_PART)),
        _part(last_name),
        _part(F.date_format(dob, "MM-dd-yyyy")),
        _part(gender),
    )


def person_key(person: Column) -> Column:
    """Linking key of a person: the lower-cased person id."""
    return F.lower(person)


def age_at(dob: Column, as_of: dt.date) -> Column:
    """Completed years from ``dob`` to ``as_of``; null for a null birth date."""
    not_yet = (F.month(dob) > F.lit(as_of.month)) | (
        (F.month(dob) == F.lit(as_of.month)) & (F.dayofmonth(dob) > F.lit(as_of.day))
    )
    return (F.lit(as_of.year) - F.year(dob) - F.when(not_yet, F.lit(1)).otherwise(F.lit(0))).cast("int")
