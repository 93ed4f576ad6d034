"""How long people stay free of a new case: the evidence behind the waiting periods of the relief rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clearslate.functions.identity import person_id, person_key
from clearslate.sources.court import Court

YEARS = 20


def time_to_next_case(court: Court) -> DataFrame:
    """Share of people without a new case after each of 20 years, per county, as a Kaplan-Meier estimate.

    Each day on which a person has a filing starts a spell; the next such day ends it, and the as-of date cuts the
    last one off.  Dockets without a full identity, whose spells would mix people, are left out.  Spells are counted by
    length in days first, so everything after that is as large as the calendar.
    """
    as_of = F.lit(court.policy.as_of)
    identity = ["first_name", "last_name", "dob", "gender"]
    cases = court.cases.dropna(subset=[*identity, "filing_date"]).where(F.col("filing_date") <= as_of)
    key = person_key(person_id(*[F.col(name) for name in identity])).alias("person_key")
    starts = cases.select("county", key, "filing_date").distinct()
    following = F.lead("filing_date").over(Window.partitionBy("county", "person_key").orderBy("filing_date"))
    spells = starts.select("county", F.datediff(F.coalesce(following, as_of), "filing_date").alias("days"), following.isNotNull().alias("ended"))
    lengths = spells.groupBy("county", "days").agg(F.count(F.lit(1)).alias("spells"), F.count_if("ended").alias("events"))
    longest_first = Window.partitionBy("county").orderBy(F.col("days").desc())
    at_risk = lengths.withColumn("at_risk", F.sum("spells").over(longest_first))
    per_year = at_risk.select("*", F.explode(F.sequence(F.lit(1), F.lit(YEARS))).alias("years"))
    until, reached = F.col("years") * 365, F.col("days") >= F.col("years") * 365
    free = F.when((F.col("days") > 0) & (F.col("days") <= until), 1 - F.col("events") / F.col("at_risk")).otherwise(1.0)
    found = per_year.groupBy("county", "years").agg(F.sum(F.when(reached, F.col("spells")).otherwise(0)).alias("at_risk"), F.product(free).alias("share"))
    return found.select("county", "years", "at_risk", F.when(F.col("at_risk") > 0, F.col("share")).alias("share_free"))
