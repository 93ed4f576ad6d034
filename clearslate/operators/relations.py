"""Joins between the court tables.

Charges belong to a docket through (county, docket_number).  Joins are plain
equi-joins left to Catalyst and adaptive execution: the planner chooses the
strategy from runtime sizes, and AQE splits a hot key on the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearslate.functions.classify import is_closed
from clearslate.policy import Policy

DOCKET_KEY = ["county", "docket_number"]


def case_charges(cases: DataFrame, charges: DataFrame) -> DataFrame:
    """Every charge row with its case's columns; cases without charges and charges
    without a case drop out."""
    case_cols = [c for c in cases.columns if c not in ("county", "docket_number", "updated_at")]
    return charges.drop("updated_at").join(cases.select(*DOCKET_KEY, *case_cols), DOCKET_KEY, "inner")


def charges_with_cases(cases: DataFrame, charges: DataFrame, policy: Policy) -> DataFrame:
    """Every charge row with its case's filing date and whether it is ``closed``; ``has_case`` is false without a case."""
    known = cases.select(*DOCKET_KEY, "filing_date", is_closed(F.col("status"), policy.closed_statuses).alias("closed"),
                         F.lit(True).alias("has_case"))
    joined = charges.select(*DOCKET_KEY, "disposition", "disposition_date").join(known, DOCKET_KEY, "left")
    return joined.withColumn("has_case", F.col("has_case").isNotNull())


def closed_case_charges(cases: DataFrame, charges: DataFrame, policy: Policy) -> DataFrame:
    """Charge rows of closed cases (the filter is applied to cases before the join)."""
    return case_charges(closed_cases(cases, policy), charges)


def closed_cases(cases: DataFrame, policy: Policy) -> DataFrame:
    return cases.where(is_closed(F.col("status"), policy.closed_statuses))


def pending_dockets(cases: DataFrame, stored_keys: DataFrame, policy: Policy) -> DataFrame:
    """Closed dockets that no stored sealing fact names yet, in any county.

    A docket with only some charges stored counts as done.  The stored side is
    reduced to distinct docket numbers before the anti-join.
    """
    done = stored_keys.where(F.col("fact_kind") == F.lit("sealing")).select("docket_number").distinct()
    return closed_cases(cases, policy).select("docket_number", "county").join(done, "docket_number", "left_anti")


def removed_cases(not_found: DataFrame, previous_cases: DataFrame) -> DataFrame:
    """Vanished dockets matched to their row in the earlier snapshot.

    Repeated log rows count once; the county comes from the log.
    """
    logged = not_found.select("docket_number", "county").distinct()
    earlier = previous_cases.select("docket_number", "filing_date", "status")
    return logged.join(earlier, "docket_number", "inner").select("docket_number", "county", "filing_date", "status")


def orphan_charges(cases: DataFrame, charges: DataFrame) -> DataFrame:
    """Charge rows whose (county, docket_number) has no case row."""
    return charges.join(cases.select(*DOCKET_KEY), DOCKET_KEY, "left_anti")


def docket_charges(cases: DataFrame, charges: DataFrame, county: str, docket_number: str) -> DataFrame:
    """All charges of one docket with its case's columns.

    The equality filters sit directly on both scans, so Parquet row groups and
    county partitions that cannot hold the docket are skipped.
    """
    key = (F.col("county") == F.lit(county)) & (F.col("docket_number") == F.lit(docket_number))
    return case_charges(cases.where(key), charges.where(key))
