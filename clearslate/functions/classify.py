"""Column expressions that classify charges and cases.

All of them are built-in Spark expressions (``lower``, ``startswith``,
``contains``, ``when``), so they run inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONVICTION = "Conviction"
NON_CONVICTION = "Non-Conviction"
UNKNOWN = "Unknown"

# Lower-cased text found anywhere in a disposition that ended without a conviction.
NON_CONVICTION_WORDS = ("nolle", "dismiss", "quashed")
# Lower-cased openings of a disposition that ended without a conviction.
NON_CONVICTION_OPENINGS = ("not guilty", "withdrawn", "judgment of acquittal", "mistrial", "demurrer sustained")
# Lower-cased openings of a disposition that is a conviction.
CONVICTION_OPENINGS = ("guilty", "nolo contendere")

# Upper-cased grades of a conviction that bars sealing the other charges of its case.
SAME_CASE_BAR_GRADES = ("M1", "F", "F1", "F2", "F3", "H1", "H2", "H3")

# Statute prefix shared by every barred or listed offence (title 18, the crimes code).
CRIMES_CODE = "18 § "

# Barred offence groups for sealing, in the order they are tested; each section is
# a prefix of what follows "18 § " in the raw statute.
BARRED_OFFENSE_GROUPS = (
    ("Part II Article B", ("23", "25", "26", "27", "28", "29", "30", "31", "32")),
    ("Part II Article D", ("43",)),
    ("Firearms", ("61",)),
    ("Cruelty to Animals", ("5533",)),
    ("Corruption of Minors", ("6301",)),
)
# Sex offences, tested last, on the statute with surrounding white space removed;
# each is a prefix of what follows "18 § ".
SEX_OFFENSE_LABEL = "Sex Offense"
SEX_OFFENSE_SECTIONS = (
    "1591", "1801", "2241", "2242", "2243", "2244", "2251", "2252", "2260", "2421",
    "2422 §§ A", "2422 §§ B", "2423 §§ A", "2423 §§ B", "2423 §§ C", "2424", "2425",
    "2901 §§ A1", "2902 §§ B", "2903 §§ B", "2904", "2910", "3011 §§ B", "3121",
    "3122.1 §§ A2", "3122.1 §§ B", "3123", "3124.2 §§ A", "3125", "3126 §§ A", "4302 §§ B",
    "5902 §§ B", "5903 §§ A3ii", "5903 §§ A4ii", "5903 §§ A5ii", "5903 §§ A6",
    "6301 §§ A1ii", "6312", "6318", "6320", "7507.1",
)

# Anchored pattern of the sex-offence sections, each quoted literally.
SEX_OFFENSE_PATTERN = r"^\s*" + CRIMES_CODE + "(?:" + "|".join(r"\Q" + s + r"\E" for s in SEX_OFFENSE_SECTIONS) + ")"

# Lifetime-record offences: (profile flag, section prefix after "18 § ").
LIFETIME_OFFENSE_PREFIXES = (
    ("abuse_of_a_corpse_5510", "5510"),
    ("paramilitary_training_5515", "5515"),
    ("inmate_weapon_5122", "5122"),
    ("sex_with_animal_3129", "3129"),
    ("indecent_exposure_3127", "3127"),
)
# Lifetime-record offence matched on the whole statute: failing to register as a sex offender.
FAIL_REGISTER_FLAG = "fail_register_sex_offender_4915"
FAIL_REGISTER_STATUTES = ("18 § 4915 §§ A1", "18 § 4915 §§ A2")
PROFILE_FLAG_NAMES = tuple(name for name, _ in LIFETIME_OFFENSE_PREFIXES) + (FAIL_REGISTER_FLAG,)

# Disposition texts (compared ignoring case) of the caseload data-quality tests.
QUASHED_DISPOSITION = "Quashed, Dismissed, Demurrer Sustained"
PROCEDURAL_DISPOSITIONS = (
    "Disposed at Lower Court", "Charge Changed", "Proceed to Court", "Information Filed",
    "Waived for Court (Lower Court)", "Held for Court (Lower Court)", "Held for Court",
)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def is_true(condition: Column) -> Column:
    """A predicate that is false, never null, when its input is null."""
    return F.coalesce(condition, F.lit(False))


def flag(condition: Column) -> Column:
    """0/1 integer flag; a test on a null value gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def is_closed(status: Column, closed_statuses: Iterable[str]) -> Column:
    """Closed case: the lower-cased, untrimmed status is one of ``closed_statuses``."""
    return is_true(F.lower(status).isin(*closed_statuses))


def disposition_category(disposition: Column) -> Column:
    """Conviction, Non-Conviction or Unknown; the first matching rule wins.

    Works on the lower-cased, untrimmed text, so leading spaces defeat the
    opening tests.
    """
    text = F.lower(disposition)
    non_conviction = any_of(
        [text.contains(w) for w in NON_CONVICTION_WORDS]
        + [text.startswith(p) for p in NON_CONVICTION_OPENINGS]
    )
    conviction = any_of([text.startswith(p) for p in CONVICTION_OPENINGS])
    return (
        F.when(text.isNull(), F.lit(UNKNOWN))
        .when(non_conviction, F.lit(NON_CONVICTION))
        .when(conviction, F.lit(CONVICTION))
        .otherwise(F.lit(UNKNOWN))
    )


def ard_status(category: Column, status: Column) -> Column:
    """Diversion status: completed when the case is closed or adjudicated, else pending.

    Only a category of ``ARD`` leads to a diversion status; the disposition
    categories above never produce it, so fact rows always read ``No``.
    """
    finished = is_true(F.lower(status).isin("closed", "adjudicated"))
    return (
        F.when(category == F.lit("ARD"), F.when(finished, F.lit("ARD Completed")).otherwise(F.lit("ARD Pending")))
        .otherwise(F.lit("No"))
    )


def prohibited_offense(statute: Column) -> Column:
    """Barred offence group of a statute, or null; the first matching group wins.

    The sex-offence test applies to the statute with surrounding white space
    removed.  Since no listed prefix ends in white space, that equals one
    anchored pattern on the raw text that skips leading white space, so each row
    is matched once instead of once per listed section.
    """
    expr = None
    for label, sections in BARRED_OFFENSE_GROUPS:
        test = any_of([statute.startswith(CRIMES_CODE + s) for s in sections])
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.when(statute.rlike(SEX_OFFENSE_PATTERN), F.lit(SEX_OFFENSE_LABEL))


def restarts_conviction_clock(grade: Column) -> Column:
    """Raw grade (case-sensitive, untrimmed) of a conviction that restarts the sealing wait."""
    return is_true(
        (grade == F.lit("M"))
        | grade.startswith("M1")
        | grade.startswith("M2")
        | grade.startswith("H")
        | grade.startswith("F")
    )


def bars_same_case(grade: Column) -> Column:
    """Grade that, on a conviction, bars sealing the rest of the case."""
    return is_true(F.upper(grade).isin(*SAME_CASE_BAR_GRADES))


def lifetime_grade_counts(conviction: Column, grade: Column) -> dict[str, Column]:
    """Per-row 0/1 contributions to the lifetime conviction counts."""
    g = F.upper(grade)
    return {
        "fs": flag(conviction & (g.startswith("F") | g.startswith("H"))),
        "m1s": flag(conviction & (g == F.lit("M1"))),
        "ms": flag(conviction & g.startswith("M") & ~g.startswith("M3")),
    }


def lifetime_offense_flags(conviction: Column, statute: Column) -> dict[str, Column]:
    """Per-row booleans of the listed lifetime-record offences; a null statute matches nothing."""
    flags = {
        name: is_true(conviction & statute.startswith(CRIMES_CODE + section))
        for name, section in LIFETIME_OFFENSE_PREFIXES
    }
    flags[FAIL_REGISTER_FLAG] = is_true(conviction & statute.isin(*FAIL_REGISTER_STATUTES))
    return flags


def disposition_flags(disposition: Column) -> dict[str, Column]:
    """The seven caseload text tests; case is ignored, nothing is trimmed, never null."""
    text = F.lower(disposition)
    procedural = [p.lower() for p in PROCEDURAL_DISPOSITIONS]
    return {
        "favorable": is_true(
            text.contains("nolle") | text.contains("dismiss") | text.contains("withdraw")
            | text.startswith("not guilty")
        ),
        "non_guilty": is_true(text.isNull() | ~text.contains("guilty") | text.startswith("not guilty")),
        "missing": text.isNull(),
        "withdrawn": is_true(text.contains("withdraw")),
        "quashed": is_true(text == F.lit(QUASHED_DISPOSITION.lower())),
        "migrated": is_true(text.contains("migrated")),
        "procedural": is_true(text.isin(*procedural)),
    }
