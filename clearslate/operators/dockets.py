"""One row per charged docket.

Every per-docket input of the relief rules -- the charge count, the same-case
bar, the first charge's disposition date and the docket's share of the lifetime
profile -- is an aggregate that Spark combines map-side, so a docket with a very
large number of charges never has to sit in one task.  The docket table then
joins each aggregate row to its case and attaches the person key.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearslate.functions.classify import (
    CONVICTION,
    PROFILE_FLAG_NAMES,
    bars_same_case,
    disposition_category,
    is_closed,
    lifetime_grade_counts,
    lifetime_offense_flags,
    restarts_conviction_clock,
)
from clearslate.functions.identity import age_at, person_id, person_key
from clearslate.operators.relations import DOCKET_KEY
from clearslate.policy import Policy

PERSON = ("county", "person_key")


def charge_order(sequence_number: Column, charge_id: Column) -> Column:
    """Exact numeric key ordering charges by (sequence_number, charge_id).

    Both are shifted to be non-negative and packed into a decimal(38,0)
    (at most 2**96), which, unlike a struct, fits Spark's hash-aggregation
    buffer, so ``min_by`` over it combines map-side without a sort.
    """
    def big(n: int) -> Column:
        return F.lit(Decimal(n)).cast("decimal(38,0)")

    seq = sequence_number.cast("decimal(38,0)") + big(2**31)
    cid = charge_id.cast("decimal(38,0)") + big(2**63)
    return (seq * big(2**64) + cid).cast("decimal(38,0)")


def docket_stats(charges: DataFrame) -> DataFrame:
    """Per (county, docket_number): charge counts, bars and profile contributions."""
    conviction = F.col("conviction")
    counts = lifetime_grade_counts(conviction, F.col("grade"))
    flags = lifetime_offense_flags(conviction, F.col("statute"))
    classified = charges.select(
        *DOCKET_KEY, "sequence_number", "charge_id", "grade", "statute", "disposition_date",
        (disposition_category(F.col("disposition")) == F.lit(CONVICTION)).alias("conviction"),
    )
    return classified.groupBy(*DOCKET_KEY).agg(
        F.count(F.lit(1)).alias("total_charges"),
        F.count_if(conviction).alias("convictions"),
        F.count_if(conviction & restarts_conviction_clock(F.col("grade"))).alias("clock_restarts"),
        F.bool_or(conviction & bars_same_case(F.col("grade"))).alias("same_case_bar"),
        F.min_by("disposition_date", charge_order(F.col("sequence_number"), F.col("charge_id")))
        .alias("first_disposition_date"),
        *[F.sum(c).alias(name) for name, c in counts.items()],
        *[F.bool_or(c).alias(name) for name, c in flags.items()],
    )


def docket_table(cases: DataFrame, charges: DataFrame, policy: Policy) -> DataFrame:
    """Charged dockets with case columns, person id and key, age, closed flag and case anchor.

    The case anchor is the disposition date of the docket's first charge (lowest
    sequence number, then charge id), or else the case's filing date.
    """
    stats = docket_stats(charges)
    pid = person_id(F.col("first_name"), F.col("last_name"), F.col("dob"), F.col("gender"))
    return (
        cases.join(stats, DOCKET_KEY, "inner")
        .withColumn("person_id", pid)
        .withColumn("person_key", person_key(F.col("person_id")))
        .withColumn("age", age_at(F.col("dob"), policy.as_of))
        .withColumn("closed", is_closed(F.col("status"), policy.closed_statuses))
        .withColumn("case_anchor_date", F.coalesce(F.col("first_disposition_date"), F.col("filing_date")))
    )


def number_people(dockets: DataFrame, salt: int = 0) -> DataFrame:
    """``dockets`` with a ``person_number`` that tells people (county, person_key) apart.

    It is a hash, checked on all people: if two of them share a number, another salt is taken.
    """
    numbered = dockets.withColumn("person_number", F.xxhash64(F.lit(salt), *PERSON))
    per_person = numbered.select("person_number", *PERSON).distinct()
    clash = per_person.groupBy("person_number").count().where("count > 1")
    return numbered if clash.isEmpty() else number_people(dockets, salt + 1)


def person_dates(dockets: DataFrame, person: Sequence[str] = PERSON) -> DataFrame:
    """A person's history: per (county, person_key, filing date) the number of charge
    rows filed that day and how many of them restart the conviction clock.  ``person``
    names the columns that tell people apart.

    Dates are a calendar domain, so a person never has more rows here than there
    are days in the filing range, however many charges they hold.
    """
    return (
        dockets.where(F.col("filing_date").isNotNull())
        .groupBy(*person, "filing_date")
        .agg(
            F.sum("total_charges").alias("rows"),
            F.sum("clock_restarts").alias("clock_restarts"),
        )
    )


def person_profiles(dockets: DataFrame, person: Sequence[str] = PERSON) -> DataFrame:
    """Lifetime profile per person and county over all their dockets, any status.

    ``dockets`` counts the person's dockets; joins use it to spread people with
    very many dockets over several tasks.
    """
    return (
        dockets.groupBy(*person)
        .agg(
            F.count(F.lit(1)).alias("dockets"),
            *[F.sum(c).cast("int").alias(c) for c in ("fs", "m1s", "ms")],
            *[F.bool_or(c).alias(c) for c in PROFILE_FLAG_NAMES],
        )
        .withColumn("specific_lifetime_conviction", F.greatest(*[F.col(c) for c in PROFILE_FLAG_NAMES]))
        .withColumn(
            "lifetime_bar",
            (F.col("ms") >= 4) | (F.col("fs") >= 1) | (F.col("m1s") >= 2) | F.col("specific_lifetime_conviction"),
        )
    )
