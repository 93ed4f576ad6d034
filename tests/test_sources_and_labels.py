"""Per-county table families, profile JSON round trip, display labels and the union option."""

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from clearslate.functions import labels
from clearslate.operators import rollups
from clearslate.plans import caseload, facts
from clearslate.sources.county_tables import bind_query, scan_county_tables
from clearslate.sources.court import Court, read_table, table_path


def test_county_table_family_reads_as_one_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    cases = read_table(spark, table_path(root, "court_cases"), "court_cases")
    counties = [r.county for r in cases.select("county").distinct().collect()]
    folder = tempfile.mkdtemp(prefix="counties-")
    for county in counties:
        cases.where(F.col("county") == county).drop("county").write.parquet(f"{folder}/{county}_court_cases.parquet")
    family = scan_county_tables(spark, folder, "court_cases", counties)
    assert family.columns == cases.columns
    assert Counter(tuple(r) for r in family.collect()) == Counter(tuple(r) for r in cases.collect())


def test_bound_query(spark, data_dir):
    cases = read_table(spark, table_path(os.path.join(data_dir, "sf0.001"), "court_cases"), "court_cases")
    county = cases.select("county").first().county
    got = bind_query(spark, "SELECT count(*) AS n FROM c WHERE county = :county", {"c": cases}, {"county": county})
    assert got.first().n == cases.where(F.col("county") == county).count()


def test_profile_json_round_trip(spark, data_dir):
    court = Court.open(spark, os.path.join(data_dir, "sf0.01"))
    rows = facts.sealing_facts(court).select("*", labels.profile_to_json(facts.sealing_facts(court)).alias("profile"))
    back = rows.select(labels.profile_from_json(F.col("profile")).alias("p"), "ms", "fs", "m1s",
                       "sex_with_animal_3129", "specific_lifetime_conviction")
    mismatched = back.where(
        (F.col("p.Ms") != F.col("ms")) | (F.col("p.Fs") != F.col("fs")) | (F.col("p.M1s") != F.col("m1s"))
        | (F.col("p.sex_with_animal_3129") != F.col("sex_with_animal_3129"))
        | (F.col("p.specific_lifetime_conviction") != F.col("specific_lifetime_conviction"))
    )
    assert mismatched.count() == 0
    counts = {r.flag: (r.label, r.rows) for r in labels.profile_flag_counts(rows, "profile").collect()}
    assert counts["abuse_of_a_corpse_5510"][0] == "Abuse Of A Corpse"
    assert counts["sex_with_animal_3129"][1] == rows.where(F.col("sex_with_animal_3129")).count()


def test_display_county(spark):
    df = spark.createDataFrame([("allegheny",), ("st. mary",), ("x",)], "c string")
    assert [r[0] for r in df.select(labels.display_county(F.col("c"))).collect()] == ["Allegheny", "St. mary", "X"]


def test_union_option_collapses_equal_county_counts(spark):
    # Two counties each with (2001, 3): a plain sum gives 6, the set union 3.
    per_county = spark.createDataFrame([("a", 2001, 3), ("b", 2001, 3), ("b", 2002, 1)], "county string, year int, n long")
    plain = {r.year: r.n for r in rollups.union_county_counts(per_county, ["year"]).collect()}
    union = {r.year: r.n for r in rollups.union_county_counts(per_county, ["year"], distinct=True).collect()}
    assert plain == {2001: 6, 2002: 1} and union == {2001: 3, 2002: 1}


def test_union_option_on_reports(spark, data_dir):
    court = Court.open(spark, os.path.join(data_dir, "sf0.01"))
    for report in (caseload.quashed_by_year, caseload.seal_non_conviction_by_year, caseload.favorable_dispositions):
        plain = {tuple(r)[:-1]: r[-1] for r in report(court).collect()}
        union = {tuple(r)[:-1]: r[-1] for r in report(court, compat=True).collect()}
        assert sum(union.values()) <= sum(plain.values())
