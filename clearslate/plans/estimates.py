"""Approximate summaries that stay cheap at any scale.

* distinct people per county: HyperLogLog++ sketches, merged map-side, so the
  cost does not grow with the number of distinct people;
* disposition delay quantiles: Greenwald-Khanna summaries per county
  (``percentile_approx``), whose answers are values actually observed;
* the most charged statutes: statute counts combined map-side.  Statute codes
  are a small domain, so exact counts cost no more than a sketch and satisfy
  any approximation bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearslate.functions.identity import person_id, person_key
from clearslate.operators import relations
from clearslate.sources.court import Court

# Relative standard deviation of the distinct-count sketch; 0.5% keeps a 2%
# bound at four standard deviations.
PEOPLE_RSD = 0.005
# Accuracy of the quantile summaries: rank error at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_people_by_county(court: Court) -> DataFrame:
    key = person_key(person_id(F.col("first_name"), F.col("last_name"), F.col("dob"), F.col("gender")))
    return court.cases.groupBy("county").agg(F.approx_count_distinct(key, PEOPLE_RSD).cast("double").alias("people"))


def approx_disposition_delay_quantiles(court: Court) -> DataFrame:
    """Per county: charges with both dates in closed cases, and the 50/90/99th percentile delays."""
    closed = relations.closed_case_charges(court.cases.select("county", "docket_number", "status", "filing_date"),
                                           court.charges.select("county", "docket_number", "disposition_date"),
                                           court.policy)
    delays = closed.where(F.col("disposition_date").isNotNull() & F.col("filing_date").isNotNull()).select(
        "county", F.datediff(F.col("disposition_date"), F.col("filing_date")).alias("delay")
    )
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return delays.groupBy("county").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "county", "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_top_statutes(court: Court, k: int = 20) -> DataFrame:
    """The ``k`` most charged statutes (stored text, nulls left out); ties by statute."""
    counts = (
        court.charges.where(F.col("statute").isNotNull())
        .groupBy("statute").agg(F.count(F.lit(1)).alias("charges"))
    )
    return counts.orderBy(F.col("charges").desc(), F.col("statute").asc()).limit(k)
