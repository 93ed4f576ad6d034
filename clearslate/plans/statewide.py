"""Sealing verdicts rechecked against a person's record in all counties.

The facts link a history within one county, as its court sees it.  Convictions elsewhere bar
sealing just the same, so a petition that rests on one county's view can fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearslate.functions.classify import disposition_category, prohibited_offense
from clearslate.operators.relations import DOCKET_KEY
from clearslate.plans.facts import charges_with_info, judge_sealing, sealing_dockets
from clearslate.sources.court import Court

#: What the person's history decides about a docket.
FROM_HISTORY = ("ten_year_status", "ten_year_date", "lifetime_bar")


def statewide_sealing_recheck(court: Court) -> DataFrame:
    """Every charge's sealing verdict by the county's history and by that of all counties.

    Both histories are worked out per docket, then the charges are joined and judged once for each.
    """
    statewide = sealing_dockets(court, person=("person_key",)).select(
        *DOCKET_KEY, *[F.col(name).alias(f"statewide_{name}") for name in FROM_HISTORY])
    info = sealing_dockets(court).join(statewide, DOCKET_KEY)
    rows = charges_with_info(court, court.charges.drop("updated_at", "sentence"), info).select(
        "c.charge_id", "i.county", "i.docket_number", disposition_category(F.col("c.disposition")).alias("disposition_category"),
        F.upper("c.grade").alias("charge_grade"), F.col("i.case_anchor_date").alias("disposition_date"), "i.same_case_bar",
        prohibited_offense(F.col("c.statute")).alias("prohibited_offense"), "i.restitution", *[f"i.{name}" for name in FROM_HISTORY],
        *[f"i.statewide_{name}" for name in FROM_HISTORY])
    inputs = rows.columns[:-len(FROM_HISTORY)]
    by_county = judge_sealing(rows, court.policy).select(*rows.columns, F.col("s_any").alias("county_s_any"))
    everywhere = by_county.drop(*FROM_HISTORY).withColumnsRenamed({f"statewide_{name}": name for name in FROM_HISTORY})
    return judge_sealing(everywhere.select(*inputs, "county_s_any"), court.policy).select(
        "charge_id", "county", "docket_number", "county_s_any", F.col("s_any").alias("statewide_s_any"), *FROM_HISTORY)
