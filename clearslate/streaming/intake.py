"""Charge intake per county and scrape day, from the charges read as a stream.

The scraper writes rows in any order of ``updated_at``, some of them months late.  Each
micro-batch is counted on its own and its counts are stored under its number; reading the
result sums them.  So no row is too late to count, no state grows, and a batch that is
replayed after a failure replaces its own counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearslate.sources import fact_store
from clearslate.sources.schemas import COURT_CHARGES
from clearslate.streaming.sources import read_stream

COUNTS = "county string, day date, charges long"


def intake_counts(charges: DataFrame) -> DataFrame:
    """Charge rows per county and calendar date of ``updated_at``, which has no time zone."""
    return charges.groupBy("county", F.to_date("updated_at").alias("day")).agg(F.count(F.lit(1)).alias("charges"))


def run_charge_intake(spark: SparkSession, source: str, work: str, files_per_trigger: int | None = None) -> DataFrame:
    """Process every charge file available under ``source`` and return the counts.

    ``work`` holds the query checkpoint (``work/checkpoint``) and the counts of each
    micro-batch (``work/counts``); running again with the same ``work`` resumes.
    """
    query = (
        read_stream(spark, source, COURT_CHARGES, files_per_trigger).writeStream
        .foreachBatch(lambda batch, batch_id: intake_counts(batch).write.mode("overwrite").parquet(f"{work}/counts/batch={batch_id}"))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_intake(spark, work)


def read_intake(spark: SparkSession, work: str) -> DataFrame:
    """The counts so far: one row per county and day."""
    if not fact_store.exists(spark, f"{work}/counts"):
        return spark.createDataFrame([], COUNTS)
    stored = spark.read.schema(f"{COUNTS}, batch long").parquet(f"{work}/counts")
    return stored.groupBy("county", "day").agg(F.sum("charges").alias("charges"))
