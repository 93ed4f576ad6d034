"""Keep a fact table -- sealing or expungement -- (and the flagship sealing
levels) current while case and charge rows arrive as streams.

Both tables are read as file streams with their declared schemas and merged
into one stream whose rows hold either a case or a charge, so one query checkpoint tracks the progress of both sources and a
restart resumes both without loss or duplication.

Each micro-batch:

1. appends its rows to an input store, one folder per batch (rewritten
   as-is if the batch is replayed), and takes the newest version of every key;
2. finds the *affected person buckets*: a fact row depends only on its
   person's dockets in one county (history, profile, bars), so a new or changed
   case touches its person -- before and after the change -- and a charge
   touches its docket's person;
3. rebuilds the fact rows of every person in those buckets from the stored
   input with the batch fact plan and overwrites just those (county, bucket)
   partitions of the fact table (dynamic partition overwrite), so the write
   grows with the batch, not with the table.  The rows of a bucket are brought
   together first, so that it has one file, or a few if it is large.  Every affected bucket also gets
   a marker row, so a bucket left without facts is still replaced.  Rows
   arriving late, or charges arriving before their case, are handled like any
   other row;
4. optionally recomputes the sealing levels, kept as one small snapshot per
   batch.

A replayed batch rewrites the same partitions from the same inputs, so the
table ends as if every batch ran once.  Readers between two batches see each
bucket either before or after the batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearslate.functions.identity import person_id, person_key
from clearslate.operators.materialize import materialize
from clearslate.plans import facts as fact_plans
from clearslate.plans import sealing_reports
from clearslate.policy import DEFAULT_POLICY, Policy
from clearslate.sources.court import Court
from clearslate.sources.schemas import COURT_CASES, COURT_CHARGES, EXPUNGEMENT_FACT_COLUMNS, SEALING_FACT_COLUMNS
from clearslate.sources import fact_store
from clearslate.streaming.sources import read_stream

BUCKET = "person_bucket"
MARKER = "bucket_marker"

#: Stored input (compressed) for each shuffle partition of a batch.
PARTITION_BYTES = 8 * 2**20


@dataclass(frozen=True)
class FactKind:
    """A fact table the maintainer can keep: its batch plan and columns."""

    name: str
    plan: Callable[[Court], DataFrame]
    columns: tuple[str, ...]

    @property
    def schema(self) -> T.StructType:
        return _fact_schema(self.columns)


SEALING = FactKind("sealing_facts", fact_plans.sealing_facts, SEALING_FACT_COLUMNS)
EXPUNGEMENT = FactKind("expungement_facts", fact_plans.expungement_facts, EXPUNGEMENT_FACT_COLUMNS)


def person_bucket(county: Column, key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(county, key), F.lit(buckets)).cast("int")


#: The streamed tables with their schema and key.
INPUTS = {"court_cases": (COURT_CASES, "docket_number"), "court_charges": (COURT_CHARGES, "charge_id")}


def _envelope(df: DataFrame, table: str) -> DataFrame:
    """Rows of ``table`` in a column of that name, next to an empty one for each other table."""
    return df.select(*[(F.struct(*df.columns) if name == table else F.lit(None).cast(schema)).alias(name) for name, (schema, _) in INPUTS.items()])


def _latest(df: DataFrame, key: str) -> DataFrame:
    """Newest version of each key (by scrape time, then batch).

    Only keys with several versions have to be sorted, so the others are not shuffled.
    """
    repeated = materialize(df.groupBy(F.col(key).alias("_key")).count().where("count > 1").select("_key"), "repeated-keys")
    if repeated.isEmpty():
        return df
    has_versions = F.col(key).eqNullSafe(F.col("_key"))
    w = Window.partitionBy(key).orderBy(F.col("updated_at").desc(), F.col("batch_id").desc())
    newest = df.join(repeated, has_versions, "left_semi").withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return df.join(repeated, has_versions, "left_anti").unionByName(newest.drop("_rank"))


def _deal_by_size(spark: SparkSession, folder: str) -> None:
    """Give ``spark``, the private session of a stream, shuffle partitions enough for the files in ``folder``.

    A stream keeps the number of partitions that it was first started with, however much a
    later batch brings or the stored input has grown.  Adaptive execution merges those that stay small.
    """
    fs, path = fact_store.file_system(spark, folder)
    needed = -(-fs.getContentSummary(path).getLength() // PARTITION_BYTES)
    if needed > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", str(needed))


class FactMaintainer:
    """foreachBatch handler that maintains the ``kind`` fact table under ``work``.

    ``with_levels`` (sealing facts only) also keeps the sealing levels.
    """

    def __init__(self, work: str, kind: FactKind = SEALING, policy: Policy = DEFAULT_POLICY, buckets: int = 64,
                 with_levels: bool = False):
        if with_levels and kind is not SEALING:
            raise ValueError("levels are kept for the sealing facts only")
        self.work = work.rstrip("/")
        self.kind = kind
        self.policy = policy
        self.buckets = buckets
        self.with_levels = with_levels

    # storage layout
    def _raw(self, name: str) -> str:
        return f"{self.work}/input/{name}"

    def _facts_path(self) -> str:
        return f"{self.work}/facts"

    def _bucket_of_case(self, cases: DataFrame) -> DataFrame:
        pid = person_id(F.col("first_name"), F.col("last_name"), F.col("dob"), F.col("gender"))
        return cases.withColumn(BUCKET, person_bucket(F.col("county"), person_key(pid), self.buckets))

    def _stored(self, spark: SparkSession, name: str, schema: T.StructType, upto: int) -> DataFrame:
        path = self._raw(name)
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        stored = spark.read.schema(full).option("basePath", path).parquet(path)
        return stored.where(F.col("batch_id") <= upto)

    def facts_schema(self) -> T.StructType:
        return T.StructType(
            [f for f in self.kind.schema.fields if f.name != "county"]
            + [T.StructField(MARKER, T.BooleanType()), T.StructField("county", T.StringType()),
               T.StructField(BUCKET, T.IntegerType())]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        for name in INPUTS:
            rows = batch.where(F.col(name).isNotNull()).select(f"{name}.*")
            rows.write.mode("overwrite").option("compression", "zstd").parquet(f"{self._raw(name)}/batch_id={batch_id}")
        _deal_by_size(spark, f"{self.work}/input")

        stored = {name: self._stored(spark, name, schema, batch_id) for name, (schema, _) in INPUTS.items()}
        cases_all, charges_all = stored["court_cases"], stored["court_charges"]
        cases, charges = (_latest(stored[name], key) for name, (_, key) in INPUTS.items())
        cases = self._bucket_of_case(cases)

        case_versions = self._bucket_of_case(cases_all)
        if batch_id == 0:  # all rows are new, so every bucket is built
            affected = case_versions.select("county", BUCKET).distinct()
            scope_cases, scope_charges = cases, charges
        else:
            affected = materialize(self._affected(case_versions, cases_all, charges_all, batch_id), "affected-buckets")
            scope_cases = cases.join(affected, ["county", BUCKET], "left_semi")
            scope_charges = materialize(
                charges.join(scope_cases.select("county", "docket_number"), ["county", "docket_number"], "left_semi"), "affected-charges")
        court = Court.from_frames(
            spark,
            {"court_cases": scope_cases.select(*COURT_CASES.fieldNames()),
             "court_charges": scope_charges.select(*COURT_CHARGES.fieldNames())},
            self.policy,
        )
        rebuilt = self.kind.plan(court).withColumn(
            BUCKET, person_bucket(F.col("county"), F.lower(F.col("person_id")), self.buckets)
        )
        markers = affected.select("county", BUCKET, F.lit(True).alias(MARKER))
        table = rebuilt.withColumn(MARKER, F.lit(False)).unionByName(markers, allowMissingColumns=True)
        (
            table.hint("rebalance", "county", BUCKET)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy("county", BUCKET)
            .parquet(self._facts_path())
        )

        if self.with_levels:
            current = self.read_facts(spark)
            levels_court = Court.from_frames(spark, {}, self.policy)
            levels_court.provide(self.kind.name, current)
            levels = sealing_reports.seal_levels(levels_court)
            levels.write.mode("overwrite").parquet(f"{self.work}/levels/batch-{batch_id}")

    def _affected(self, case_versions: DataFrame, cases: DataFrame, charges: DataFrame, batch_id: int) -> DataFrame:
        """Buckets of every docket that a row of the batch names, or that an earlier version of
        one of its rows named.

        A charge can move to another docket and a docket to another county or person; their old
        places are rebuilt too.
        """
        touched = [
            versions.join(versions.where(F.col("batch_id") == batch_id).select(key).distinct(), key, "left_semi")
            .select("county", "docket_number")
            for versions, key in ((cases, "docket_number"), (charges, "charge_id"))
        ]
        return (
            case_versions.join(touched[0].union(touched[1]).distinct(), ["county", "docket_number"], "left_semi")
            .select("county", BUCKET).distinct()
        )

    def read_facts(self, spark: SparkSession, with_bucket: bool = False) -> DataFrame | None:
        """The maintained fact table, or None before the first batch has committed."""
        path = self._facts_path()
        fs, table = fact_store.file_system(spark, path)
        if not fs.exists(table):
            return None
        df = spark.read.schema(self.facts_schema()).option("basePath", path).parquet(path)
        columns = list(self.kind.columns) + ([BUCKET] if with_bucket else [])
        return df.where(~F.col(MARKER)).select(*columns)

    def read_levels(self, spark: SparkSession) -> DataFrame | None:
        fs, folder = fact_store.file_system(spark, f"{self.work}/levels")
        names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
        batches = [int(name.removeprefix("batch-")) for name in names if fact_store.exists(spark, f"{self.work}/levels/{name}/_SUCCESS")]
        return spark.read.parquet(f"{self.work}/levels/batch-{max(batches)}") if batches else None


def _fact_schema(columns: tuple[str, ...]) -> T.StructType:
    """Stored types of the fact columns (the others are strings)."""
    string, date, boolean, integer, long = T.StringType(), T.DateType(), T.BooleanType(), T.IntegerType(), T.LongType()
    money = T.DecimalType(12, 2)
    types = {
        "total_charges": long, "charge_no": integer, "charge_id": long, "filing_date": date, "age": integer,
        "disposition_date": date, "five_year_date": date, "ten_year_date": date,
        "same_case_bar": boolean, "lifetime_bar": boolean,
        "fs": integer, "m1s": integer, "ms": integer, "fines_and_fees": money, "restitution": money,
        "abuse_of_a_corpse_5510": boolean, "paramilitary_training_5515": boolean, "inmate_weapon_5122": boolean,
        "sex_with_animal_3129": boolean, "indecent_exposure_3127": boolean,
        "fail_register_sex_offender_4915": boolean, "specific_lifetime_conviction": boolean,
    }
    return T.StructType([T.StructField(c, types.get(c, string)) for c in columns])


def run_facts_stream(spark: SparkSession, kind: FactKind, cases_source: str, charges_source: str, work: str,
                     policy: Policy = DEFAULT_POLICY, buckets: int = 64, with_levels: bool = False,
                     files_per_trigger: int | None = None) -> FactMaintainer:
    """Process every case and charge file available and return the maintainer of ``work``."""
    cases = read_stream(spark, cases_source, COURT_CASES, files_per_trigger)
    charges = read_stream(spark, charges_source, COURT_CHARGES, files_per_trigger)
    events = _envelope(cases, "court_cases").unionByName(_envelope(charges, "court_charges"))
    maintainer = FactMaintainer(work, kind, policy, buckets, with_levels)
    query = (
        events.writeStream.foreachBatch(maintainer.process)
        .option("checkpointLocation", f"{work.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return maintainer


def run_sealing_facts_stream(spark: SparkSession, cases_source: str, charges_source: str, work: str,
                             policy: Policy = DEFAULT_POLICY, buckets: int = 64, with_levels: bool = False,
                             files_per_trigger: int | None = None) -> FactMaintainer:
    return run_facts_stream(spark, SEALING, cases_source, charges_source, work, policy, buckets, with_levels,
                            files_per_trigger)


def run_expungement_facts_stream(spark: SparkSession, cases_source: str, charges_source: str, work: str,
                                 policy: Policy = DEFAULT_POLICY, buckets: int = 64,
                                 files_per_trigger: int | None = None) -> FactMaintainer:
    return run_facts_stream(spark, EXPUNGEMENT, cases_source, charges_source, work, policy, buckets,
                            files_per_trigger=files_per_trigger)


def sealing_facts_stream(spark: SparkSession, cases_source: str, charges_source: str, work: str,
                         policy: Policy = DEFAULT_POLICY, buckets: int = 64) -> DataFrame:
    """The maintained sealing fact table after every available row has been processed."""
    maintainer = run_sealing_facts_stream(spark, cases_source, charges_source, work, policy, buckets)
    current = maintainer.read_facts(spark)
    return current if current is not None else spark.createDataFrame([], SEALING.schema)


def expungement_facts_stream(spark: SparkSession, cases_source: str, charges_source: str, work: str,
                             policy: Policy = DEFAULT_POLICY, buckets: int = 64) -> DataFrame:
    """The maintained expungement fact table after every available row has been processed."""
    maintainer = run_expungement_facts_stream(spark, cases_source, charges_source, work, policy, buckets)
    current = maintainer.read_facts(spark)
    return current if current is not None else spark.createDataFrame([], EXPUNGEMENT.schema)


def seal_levels_stream(spark: SparkSession, cases_source: str, charges_source: str, work: str,
                       policy: Policy = DEFAULT_POLICY, buckets: int = 64) -> DataFrame:
    """The flagship sealing levels, kept current as cases and charges arrive."""
    maintainer = run_sealing_facts_stream(spark, cases_source, charges_source, work, policy, buckets,
                                          with_levels=True)
    levels = maintainer.read_levels(spark)
    if levels is None:
        return spark.createDataFrame(
            [], "county string, charges_eligible long, cases_fully_eligible long, "
                "cases_partially_eligible long, records_fully_eligible long")
    return levels
