"""Lists for people who help others to clear their records: whom to petition for, and what it takes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearslate.functions.classify import UNKNOWN, flag
from clearslate.operators.ranking import with_running_total
from clearslate.operators.relations import DOCKET_KEY
from clearslate.operators.skew import split_hot_join
from clearslate.plans.facts import expungement_facts_of, hot_dockets, judge_expungement, judged_relief_rows, judged_sealing_facts, misdemeanor_but_for
from clearslate.sources.court import Court

#: Diversion programme events in the order in which they decide on one day.
DIVERSION_EVENTS = ("admitted", "completed", "revoked")


def relief_worklist(court: Court) -> DataFrame:
    """Dockets with a charge that can be cleared now, with what a petition clears and what it leaves.

    A charge that can be expunged is not sealed as well.  ``next_sealing_date`` is the day from which a charge
    that stays can be sealed, if it only has to wait.
    """
    expungeable, sealable = F.col("x_any") == 1, (F.col("x_any") == 0) & (F.col("s_any") == 1)
    left = ~expungeable & ~sealable
    per_docket = judged_relief_rows(court).groupBy(*DOCKET_KEY, "person_id", "fines_and_fees", "restitution").agg(
        F.count(F.lit(1)).alias("charges"), F.count_if(expungeable).alias("expungeable"), F.count_if(sealable).alias("sealable"),
        F.count_if(left).alias("remaining"), F.max(F.when(left & misdemeanor_but_for("wait"), F.col("ten_year_date"))).alias("next_sealing_date"))
    return per_docket.where(F.col("remaining") < F.col("charges")).select(
        "docket_number", "county", "person_id", "charges", "expungeable", "sealable", "remaining",
        (F.col("remaining") == 0).alias("clears_case"), "fines_and_fees", "restitution", "next_sealing_date")


def restitution_fund_plan(court: Court) -> DataFrame:
    """People whose whole record could be sealed if their restitution were paid, cheapest first, with the running cost."""
    rows = judged_sealing_facts(court)
    old_summary = (F.lower("charge_grade") == "s") & (F.col("disposition_category") == "Conviction") & (
        F.col("disposition_date") < F.lit(court.policy.summary_seal_cutoff))
    needs = flag((F.col("restitution") > 0) & (F.col("s_any") == 0) & (old_summary | misdemeanor_but_for("restitution")))
    per_docket = rows.select(*DOCKET_KEY, F.lower("person_id").alias("person_key"), "restitution", "s_any", needs.alias("needs")).groupBy(
        *DOCKET_KEY, "person_key", "restitution").agg(F.min(F.col("s_any") + F.col("needs")).alias("clears"), F.max("needs").alias("needs"))
    paid = F.when(F.col("needs") == 1, F.col("restitution"))
    people = per_docket.groupBy("person_key").agg(
        F.count(paid).alias("dockets"), F.sum(paid).cast("decimal(38,2)").alias("owed"), F.min("clears").alias("clears"))
    listed = people.where("clears = 1 AND dockets > 0").select("person_key", "dockets", "owed")
    return with_running_total(listed, ["owed", "person_key"], "owed")


def diversion_states(log: DataFrame) -> DataFrame:
    """The deciding event of each docket in the diversion log: the latest, and on one day the gravest."""
    event = F.lower(F.trim("event"))
    rank = F.array_position(F.array(*[F.lit(name) for name in DIVERSION_EVENTS]), event)
    # A number that sorts by day, then by event, combines before the shuffle.
    order = F.unix_date("event_date") * 4 + rank
    return log.where((rank > 0) & F.col("event_date").isNotNull()).groupBy(*DOCKET_KEY).agg(F.max(order).alias("last")).select(
        *DOCKET_KEY, (F.pmod("last", F.lit(4)) == 2).alias("completed"), F.date_from_unix_date(F.floor(F.col("last") / 4).cast("int")).alias("decided_on"))


def diversion_expungement(court: Court) -> DataFrame:
    """Charges that ended in the diversion programme (ARD), with its outcome and whether that lets them be expunged.

    ``gained`` marks charges that only the completed programme makes expungeable.
    """
    diverted = court.charges.where(F.lower("disposition").contains("ard"))
    facts = expungement_facts_of(court, diverted).where(F.col("disposition_category") == UNKNOWN)
    known = split_hot_join(facts, diversion_states(court.table("diversion_log")), DOCKET_KEY, hot_dockets(court), "charge_id", "left")
    completed = F.coalesce("completed", F.lit(False))
    without = judge_expungement(known, court.policy.elder_age).withColumnRenamed("x_any", "without")
    status = F.when(completed, "ARD Completed").otherwise("ARD Pending")
    judged = judge_expungement(without.withColumn("ard_status", status), court.policy.elder_age)
    return judged.select("charge_id", "county", "docket_number", "person_id", "ard_status", F.when(completed, F.col("decided_on")).alias("completed_on"),
                         "x_any", flag((F.col("x_any") == 1) & (F.col("without") == 0)).alias("gained"))
