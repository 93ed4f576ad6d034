"""Jobs that keep the stored court tables right: versions of cases, clean charges, and removal for good.

Each job writes its tables as one set (``sources/table_set``), so a run that fails changes nothing
that readers see and can simply be repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearslate.operators.materialize import materialize
from clearslate.operators.relations import DOCKET_KEY
from clearslate.sources import table_set
from clearslate.sources.court import Court
from clearslate.sources.schemas import CASE_FIELDS, COURT_CHARGES

CASE_VALUES = [name for name, _ in CASE_FIELDS if name not in ("docket_number", "updated_at")]


def case_version_history(court: Court, target: str) -> DataFrame:
    """Every case as dated versions, from two snapshots and the log of vanished dockets; stored below ``target``.

    A case that changed between the snapshots has two versions, any other has one.  A version is valid from its
    row's scrape to the next version's.  One that the court no longer has ends with the first search that missed it.
    """
    row = F.struct(*CASE_VALUES, "updated_at")
    earlier = court.previous_cases.select("docket_number", row.alias("earlier"))
    current = court.cases.select("docket_number", row.alias("current"))
    missed = court.not_found.groupBy("docket_number").agg(F.min("checked_at").alias("missed_at"))
    both = earlier.join(current, "docket_number", "full").join(missed, "docket_number", "left")
    same = reduce(Column.__and__, [F.col(f"earlier.{name}").eqNullSafe(F.col(f"current.{name}")) for name in CASE_VALUES])
    old, new = F.col("earlier"), F.col("current")
    version = lambda n, values, until: F.struct(F.lit(n).alias("version"), values.alias("values"), until.cast("timestamp_ntz").alias("valid_to"))
    never = F.lit(None)
    versions = (
        F.when(new.isNull(), F.array(version(1, old, F.col("missed_at"))))
        .when(old.isNull(), F.array(version(1, new, never)))
        .when(same, F.array(version(1, old, never)))
        .otherwise(F.array(version(1, old, new["updated_at"]), version(2, new, never)))
    )
    history = both.select("docket_number", F.inline(versions)).select(
        "docket_number", "version", *[F.col(f"values.{name}").alias(name) for name in CASE_VALUES],
        F.col("values.updated_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))
    folder = table_set.write_set(court.spark, {"case_versions": history}, target)
    return court.spark.read.schema(history.schema).parquet(f"{folder}/case_versions.parquet")


def tidy(text: Column) -> Column:
    """Text without outer white space, with one space for each inner run; null if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(text, "[ \t\n\r]+", " ")), F.lit(""))


def clean_charge_load(court: Court, target: str) -> DataFrame:
    """Charges with tidy text and without re-inserted copies; stored below ``target``, next to the rows left out.

    ``quarantined_charges`` has rows that can't be right as they came, each with its reason: ``orphan`` without a case, or
    ``early_disposition`` if it ended before its case was filed.  Of copies the one scraped last stays, and counts them.
    """
    filed = court.cases.select(*DOCKET_KEY, "filing_date", F.lit(True).alias("has_case"))
    columns = COURT_CHARGES.fieldNames()
    judged = court.charges.join(filed, DOCKET_KEY, "left").withColumn(
        "reason", F.when(F.col("has_case").isNull(), "orphan").when(F.col("disposition_date") < F.col("filing_date"), "early_disposition"))
    judged = materialize(judged.select(*columns, "reason"), "judged-charges")
    tidied = judged.where("reason IS NULL").select("*", *[tidy(F.col(name)).alias(f"tidy_{name}") for name in ("statute", "grade", "disposition")])
    tidied = tidied.withColumn("tidy_grade", F.upper("tidy_grade"))
    same = [*DOCKET_KEY, "sequence_number", "tidy_statute", "tidy_grade", "tidy_disposition", "disposition_date"]
    # Only ids and times meet per group of copies; the rows themselves are fetched by the unique id.
    latest = tidied.groupBy(*same).agg(F.max(F.struct("updated_at", "charge_id")).alias("last"), F.count(F.lit(1)).alias("copies"))
    kept = tidied.join(latest.select(F.col("last.charge_id").alias("charge_id"), "copies"), "charge_id")
    clean = kept.select(*[F.col(f"tidy_{name}").alias(name) if f"tidy_{name}" in kept.columns else name for name in columns], "copies")
    tables = {"clean_charges": clean.select("charge_id", *columns[1:], "copies"), "quarantined_charges": judged.where("reason IS NOT NULL")}
    folder = table_set.write_set(court.spark, tables, target)
    return court.spark.read.schema(tables["clean_charges"].schema).parquet(f"{folder}/clean_charges.parquet")


#: Tables with traces of a docket, and the column that counts those deleted from each.
PURGED = {"previous_cases": "snapshot_rows", "court_charges": "charge_rows", "stored_fact_keys": "fact_key_rows", "diversion_log": "diversion_rows"}


def removed_record_purge(court: Court, target: str) -> DataFrame:
    """Write the stored tables below ``target`` without the dockets that the court has removed; count what went, per docket.

    A docket is removed if a search missed it and the current cases lack it.  A later run into the same ``target`` goes on
    from the tables there.  Older copies, the snapshot that was read among them, still hold the records: delete
    them once the purge is complete.
    """
    spark = court.spark
    before = table_set.current_folder(spark, target)
    stored = {name: table_set.read_from_set(spark, before, name) if before else court.table(name) for name in PURGED}
    removed = materialize(court.not_found.select("docket_number").distinct().join(court.cases, "docket_number", "left_anti"), "removed-dockets")
    deleted = [table.select("docket_number").join(removed, "docket_number", "left_semi").groupBy("docket_number").agg(
        *[(F.count(F.lit(1)) if other == name else F.lit(0).cast("long")).alias(column) for other, column in PURGED.items()])
        for name, table in stored.items()]
    counts = reduce(DataFrame.unionByName, deleted).groupBy("docket_number").agg(*[F.sum(column).alias(column) for column in PURGED.values()])
    # Counted before the new tables become current; this copy goes when the application ends.
    counts = materialize(counts, "purged-dockets")
    table_set.write_set(spark, {name: table.join(removed, "docket_number", "left_anti").select(*table.columns) for name, table in stored.items()}, target)
    return counts
