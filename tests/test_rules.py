"""Unit cases for the column-level rules at their boundaries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clearslate.functions import classify, identity


def _eval(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "text, category, favorable, non_guilty",
    [
        ("Guilty Plea", "Conviction", False, False),
        ("Nolo Contendere", "Conviction", False, True),
        ("Not Guilty", "Non-Conviction", True, True),
        ("Guilty Plea - Dismissed", "Non-Conviction", True, False),
        ("Charge Withdrawn", "Unknown", True, True),
        ("Judgment of Acquittal", "Non-Conviction", False, True),
        ("ARD", "Unknown", False, True),
        ("ARD - County", "Unknown", False, True),
        (None, "Unknown", False, True),
        (" Guilty", "Unknown", False, False),
        ("NOLLE PROSSED", "Non-Conviction", True, True),
        ("quashed", "Non-Conviction", False, True),
    ],
)
def test_disposition_tests(spark, text, category, favorable, non_guilty):
    df = spark.createDataFrame([(text,)], "d string")
    flags = classify.disposition_flags(F.col("d"))
    row = df.select(
        classify.disposition_category(F.col("d")).alias("c"),
        flags["favorable"].alias("f"),
        flags["non_guilty"].alias("n"),
    ).first()
    assert (row.c, row.f, row.n) == (category, favorable, non_guilty)


def test_flags_never_null(spark):
    df = spark.createDataFrame([(None,), ("Held for Court",), ("QUASHED, DISMISSED, DEMURRER SUSTAINED",),
                                ("Migrated Disposition",)], "d string")
    flags = classify.disposition_flags(F.col("d"))
    rows = df.select(*[c.alias(n) for n, c in flags.items()]).collect()
    assert all(v is not None for r in rows for v in r)
    assert rows[0].missing and not rows[0].favorable and rows[0].non_guilty
    assert rows[1].procedural and rows[2].quashed and rows[3].migrated


def test_person_id(spark):
    df = spark.createDataFrame(
        [("Ann", "Example", dt.date(1980, 2, 3), "Female"), (None, None, None, None), (None, "Last", None, "Male")],
        "f string, l string, d date, g string",
    )
    got = [r[0] for r in df.select(identity.person_id(F.col("f"), F.col("l"), F.col("d"), F.col("g"))).collect()]
    assert got == ["Ann_Example_02-03-1980_Female", "_NONE_NONE_NONE_NONE", "_NONE_Last_NONE_Male"]


def test_age_boundaries(spark):
    got = _eval(spark, [dt.date(1952, 3, 27), dt.date(1952, 3, 28), None, dt.date(1952, 2, 29)],
                lambda c: identity.age_at(c, dt.date(2022, 3, 27)), "date")
    assert got == [70, 69, None, 70]
    leap = _eval(spark, [dt.date(1952, 2, 29)], lambda c: identity.age_at(c, dt.date(2022, 2, 28)), "date")
    assert leap == [69]


def test_ard_status(spark):
    df = spark.createDataFrame([("ARD", "Closed"), ("ARD", "Adjudicated/Closed"), ("Unknown", "Closed"),
                                ("ARD", None)], "c string, s string")
    got = [r[0] for r in df.select(classify.ard_status(F.col("c"), F.col("s"))).collect()]
    assert got == ["ARD Completed", "ARD Pending", "No", "ARD Pending"]


def test_prohibited_offense(spark):
    got = _eval(spark, ["18 § 3121", " 18 § 3121", "18 § 6312", "18 § 5902 §§ A", None, "18 § 6301 §§ A1ii",
                        " 18 § 6301 §§ A1ii", "18 § 6106", "18 § 4302 §§ B", "18 §  2301"],
                classify.prohibited_offense)
    assert got == ["Part II Article B", "Sex Offense", "Sex Offense", None, None, "Corruption of Minors",
                   "Sex Offense", "Firearms", "Part II Article D", None]


def test_clock_restarting_grades(spark):
    got = _eval(spark, ["M", "M1", "M2", "F3", "H1", "M3", "S", "m2", "XF", None, " M1"],
                classify.restarts_conviction_clock)
    assert got == [True, True, True, True, True, False, False, False, False, False, False]


def test_same_case_grades(spark):
    got = _eval(spark, ["M1", "f1", "H3", "M2", " M1", None, "F"], classify.bars_same_case)
    assert got == [True, True, True, False, False, False, True]


def test_every_barred_statute(spark):
    groups = {
        "18 § 2301": "Part II Article B", "18 § 2501": "Part II Article B", "18 § 2601": "Part II Article B",
        "18 § 2701": "Part II Article B", "18 § 2801": "Part II Article B", "18 § 2901": "Part II Article B",
        "18 § 3001": "Part II Article B", "18 § 3101": "Part II Article B", "18 § 3201": "Part II Article B",
        "18 § 4304": "Part II Article D", "18 § 6105": "Firearms", "18 § 5533": "Cruelty to Animals",
        "18 § 6301 §§ A1": "Corruption of Minors", "18 § 2401": None, "18 § 3301": None, "18 § 3921 §§ A": None,
        "75 § 2301": None, "18 § 5534": None, None: None,
    }
    # A white space in front hides a statute from the groups above, but not from the sex offences.
    sex_offences = """1591; 1801; 2241; 2242; 2243; 2244; 2251; 2252; 2260; 2421; 2422 §§ A; 2422 §§ B; 2423 §§ A; 2423 §§ B;
        2423 §§ C; 2424; 2425; 2901 §§ A1; 2902 §§ B; 2903 §§ B; 2904; 2910; 3011 §§ B; 3121; 3122.1 §§ A2; 3122.1 §§ B; 3123;
        3124.2 §§ A; 3125; 3126 §§ A; 4302 §§ B; 5902 §§ B; 5903 §§ A3ii; 5903 §§ A4ii; 5903 §§ A5ii; 5903 §§ A6; 6301 §§ A1ii;
        6312; 6318; 6320; 7507.1"""
    groups |= {f" 18 § {section.strip()}": "Sex Offense" for section in sex_offences.split(";")}
    groups |= {" 18 § 2422 §§ C": None, " 18 § 2901 §§ A2": None, " 18 § 3126 §§ B": None, " 18 § 2701": None}
    rows = spark.createDataFrame([(statute,) for statute in groups], "statute string")
    found = rows.select("statute", classify.prohibited_offense(F.col("statute")).alias("offence")).collect()
    assert {row.statute: row.offence for row in found} == groups


def test_every_disposition_phrase(spark):
    outcomes = {
        "Nolle Prossed": "Non-Conviction", "Charges Dismissed": "Non-Conviction", "Case quashed": "Non-Conviction",
        "Not Guilty": "Non-Conviction", "Withdrawn": "Non-Conviction", "Judgment of Acquittal": "Non-Conviction",
        "Mistrial": "Non-Conviction", "Demurrer Sustained": "Non-Conviction", "Guilty Plea": "Conviction",
        "Nolo Contendere": "Conviction", "Found Guilty": "Unknown", "ARD": "Unknown", None: "Unknown",
    }
    rows = spark.createDataFrame([(text,) for text in outcomes], "disposition string")
    found = rows.select("disposition", classify.disposition_category(F.col("disposition")).alias("category")).collect()
    assert {row.disposition: row.category for row in found} == outcomes
