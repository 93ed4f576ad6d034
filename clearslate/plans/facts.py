"""Fact tables: one row per charge of a closed case, holding every rule input.

Plan shape (both jobs):

* charges are pre-aggregated per docket (map-side combine) and joined to their
  case: the *docket table*, one row per charged docket;
* a person's history is built from docket rows, never from charge rows, and
  the free-period walk runs per person on distinct dates;
* the results are assembled at docket grain and joined to the charge rows
  **once**, however many rule inputs a fact row carries; arrest-free periods,
  which count from each charge's own date, are a map by date on the docket.

Open cases produce no fact row but still shape the histories and profiles.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearslate.functions.classify import (
    CONVICTION,
    NON_CONVICTION,
    ard_status,
    disposition_category,
    disposition_flags,
    flag,
    is_true,
    prohibited_offense,
)
from clearslate.functions.identity import age_at, person_id
from clearslate.operators.dockets import docket_table, number_people, person_dates, person_profiles
from clearslate.operators.history import free_periods
from clearslate.operators.materialize import materialize
from clearslate.operators.skew import SPLIT, assign_split, fetch_hot_keys, replicate, split_columns
from clearslate.operators.relations import DOCKET_KEY
from clearslate.sources.court import Court
from clearslate.sources.schemas import EXPUNGEMENT_FACT_COLUMNS, PROFILE_COLUMNS, SEALING_FACT_COLUMNS

PERSON = ["county", "person_key"]
#: The same people told apart by one number, which is much smaller to shuffle.
PERSON_NUMBER = ["person_number"]


def dockets(court: Court) -> DataFrame:
    """The docket table of ``court`` (one row per charged docket).

    Histories, profiles and fact rows all start from it, so it is materialised
    once instead of being recomputed from the charges in every branch.
    """
    return court.derived(
        "dockets", lambda: number_people(materialize(docket_table(court.cases, court.charges, court.policy), "dockets"))
    )


def history_dates(court: Court, person: Sequence[str] = PERSON_NUMBER) -> DataFrame:
    return court.derived(f"history_dates by {person}", lambda: person_dates(dockets(court), person))


def lifetime_profiles(court: Court, person: Sequence[str] = PERSON) -> DataFrame:
    """Per person and county: conviction counts, listed-offence flags and the lifetime bar.

    Like the other histories, they span all counties if ``person`` is the key alone.
    """
    return court.derived(f"profiles by {person}", lambda: person_profiles(dockets(court), person))


def hot_people(court: Court, person: Sequence[str] = PERSON_NUMBER) -> DataFrame | None:
    """People with more dockets than one join task should take, with their number of splits (None if none)."""
    return court.derived(
        f"hot_people by {person}",
        lambda: fetch_hot_keys(lifetime_profiles(court, person), person, "dockets", court.policy.rows_per_split),
    )


def hot_dockets(court: Court) -> DataFrame | None:
    """Dockets with more charges than one join task should take, with their number of splits (None if none)."""
    return court.derived(
        "hot_dockets",
        lambda: fetch_hot_keys(dockets(court), DOCKET_KEY, "total_charges", court.policy.rows_per_split),
    )


def charges_with_info(court: Court, charges: DataFrame, info: DataFrame) -> DataFrame:
    """Charges (alias ``c``) joined to one info row per docket (alias ``i``), hot dockets spread by charge id."""
    hot = hot_dockets(court)
    c = assign_split(charges, DOCKET_KEY, hot, "charge_id").alias("c")
    i = replicate(info, DOCKET_KEY, hot).alias("i")
    cond = (F.col("c.county") == F.col("i.county")) & (F.col("c.docket_number") == F.col("i.docket_number"))
    if hot is not None:
        cond = cond & (F.col(f"c.{SPLIT}") == F.col(f"i.{SPLIT}"))
    return c.join(i, cond, "inner")


# ---------------------------------------------------------------- per-row inputs

def charge_disposition_category(court: Court) -> DataFrame:
    return court.charges.select("charge_id", disposition_category(F.col("disposition")).alias("disposition_category"))


def charge_prohibited_offense(court: Court) -> DataFrame:
    return court.charges.select("charge_id", prohibited_offense(F.col("statute")).alias("prohibited_offense"))


def disposition_text_flags(court: Court) -> DataFrame:
    flags = disposition_flags(F.col("disposition"))
    return court.charges.select("charge_id", *[c.alias(n) for n, c in flags.items()])


def docket_person_identity(court: Court) -> DataFrame:
    """Every docket's person id and age on the as-of date (cases without charges too)."""
    cases = court.cases
    return cases.select(
        "docket_number",
        "county",
        person_id(F.col("first_name"), F.col("last_name"), F.col("dob"), F.col("gender")).alias("person_id"),
        age_at(F.col("dob"), court.policy.as_of).alias("age"),
    )


def same_case_bar(court: Court) -> DataFrame:
    return dockets(court).select("docket_number", "county", "same_case_bar")


# ---------------------------------------------------------------- expungement

#: Columns of a closed docket that expungement rests on, besides its person's history.
DOCKET_INPUTS = (*DOCKET_KEY, *PERSON_NUMBER, "person_id", "dob", "age", "filing_date", "total_charges", "fines_and_fees",
                 "restitution", "status")


#: What the arrest-free periods of a docket are told apart by: its person and the date from which they count.
PERIOD_KEY = (*PERSON_NUMBER, "anchor")
ARREST_FREE = ("five_year_status", "five_year_date", "ten_year_status", "ten_year_date")


def arrest_free_anchors(court: Court) -> DataFrame:
    """The dates from which the charges of each closed docket count: their disposition date, or else the filing date."""
    # A set per docket meets the docket in the shuffle that gathers it.  Structs keep the missing date.
    dates = court.charges.groupBy(*DOCKET_KEY).agg(F.collect_set(F.struct("disposition_date")).alias("dates"))
    return (
        dockets(court).where(F.col("closed")).select(*DOCKET_KEY, *PERSON_NUMBER, "filing_date").join(dates, DOCKET_KEY, "inner")
        .select(*DOCKET_KEY, *PERSON_NUMBER, "filing_date", F.explode("dates.disposition_date").alias("disposition_date"))
        .select(*DOCKET_KEY, *PERSON_NUMBER, F.coalesce("disposition_date", "filing_date").alias("anchor"))
        .where(F.col("anchor").isNotNull())
        .distinct()
    )


def with_arrest_free_periods(court: Court, closed: DataFrame, found: Sequence[str] = ARREST_FREE) -> DataFrame:
    """Closed dockets with the arrest-free periods of their charges, in a map ``arrest_free`` (see ``arrest_free_period``).

    ``found`` names the columns of ``free_periods`` that the map holds.
    The periods go from the person to the docket, which has few dates, so that
    the charges are not shuffled by person.
    """
    p = court.policy
    waits = {"five_year": p.short_arrest_free_days, "ten_year": p.long_arrest_free_days}
    anchors = court.derived("arrest_free_anchors", lambda: materialize(arrest_free_anchors(court), "anchors"))
    periods = free_periods(anchors, history_dates(court), "rows", waits, p.as_of, PERSON_NUMBER)
    hot = hot_people(court)
    per_docket = (
        assign_split(anchors, PERSON_NUMBER, hot, "docket_number")
        .join(replicate(periods, PERSON_NUMBER, hot), [*PERIOD_KEY, *split_columns(hot)], "inner")
        .groupBy(*DOCKET_KEY)
        .agg(F.map_from_entries(F.collect_list(F.struct(F.struct(*PERIOD_KEY), F.struct(*found)))).alias("arrest_free"))
    )
    return closed.join(per_docket, DOCKET_KEY, "left")


def arrest_free_period() -> Column:
    """The arrest-free periods of a charge (``c``) joined to its docket (``i``): a struct, or null without a date."""
    anchor = F.coalesce(F.col("c.disposition_date"), F.col("i.filing_date"))
    return F.try_element_at("i.arrest_free", F.struct(F.col("i.person_number"), anchor.alias("anchor")))


def expungement_facts(court: Court) -> DataFrame:
    return court.derived("expungement_facts", lambda: expungement_facts_of(court, court.charges))


def expungement_facts_of(court: Court, charges: DataFrame) -> DataFrame:
    """Expungement fact rows of some of the court's charges; histories still use all."""
    closed = with_arrest_free_periods(court, dockets(court).where(F.col("closed")).select(*DOCKET_INPUTS))
    joined = charges_with_info(court, charges, closed)
    category = disposition_category(F.col("c.disposition"))
    rows = joined.select(
        arrest_free_period().alias("period"),
        F.col("i.docket_number").alias("docket_number"),
        F.col("i.person_id").alias("person_id"),
        F.col("i.county").alias("county"),
        F.col("i.total_charges").alias("total_charges"),
        F.col("c.sequence_number").alias("charge_no"),
        F.col("c.charge_id").alias("charge_id"),
        F.col("i.filing_date").alias("filing_date"),
        category.alias("disposition_category"),
        F.upper(F.col("c.grade")).alias("charge_grade"),
        ard_status(category, F.col("i.status")).alias("ard_status"),
        F.col("i.age").alias("age"),
        F.col("i.fines_and_fees").alias("fines_and_fees"),
        F.col("i.restitution").alias("restitution"),
    )
    return rows.select("*", "period.*").select(*EXPUNGEMENT_FACT_COLUMNS)


def arrest_free_periods(court: Court) -> DataFrame:
    return expungement_facts(court).select(
        "charge_id", "five_year_status", "five_year_date", "ten_year_status", "ten_year_date"
    )


def judge_expungement(facts: DataFrame, elder_age: int) -> DataFrame:
    """Fact rows with their expungement route flags (0/1; a test on null gives 0)."""
    category = F.col("disposition_category")
    fees = F.col("fines_and_fees")
    return (
        facts.withColumn("nonconv", flag(category == F.lit(NON_CONVICTION)))
        .withColumn(
            "x_summary",
            flag(
                (F.lower(F.col("charge_grade")) == F.lit("s"))
                & (F.lower(category) == F.lit(CONVICTION.lower()))
                & (F.lower(F.col("five_year_status")) == F.lit("true"))
            ),
        )
        .withColumn("x_ard", flag(F.lower(F.col("ard_status")) == F.lit("ard completed")))
        .withColumn(
            "x_age",
            flag((F.col("age") >= F.lit(elder_age)) & (F.lower(F.col("ten_year_status")) == F.lit("true"))),
        )
        .withColumn("fees_clear", flag(fees.isNull() | (fees == F.lit(0))))
        .withColumn(
            "x_any",
            flag(
                (F.col("nonconv") == 1)
                | ((F.col("fees_clear") == 1)
                   & ((F.col("x_summary") == 1) | (F.col("x_ard") == 1) | (F.col("x_age") == 1)))
            ),
        )
    )


EXPUNGEMENT_FLAGS = ("nonconv", "x_summary", "x_ard", "x_age", "fees_clear", "x_any")


def judged_expungement_facts(court: Court) -> DataFrame:
    return court.derived(
        "judged_expungement", lambda: judge_expungement(expungement_facts(court), court.policy.elder_age)
    )


def expungement_eligibility(court: Court) -> DataFrame:
    return judged_expungement_facts(court).select("charge_id", "county", "docket_number", *EXPUNGEMENT_FLAGS)


# ---------------------------------------------------------------- sealing

def sealing_dockets(court: Court, only: DataFrame | None = None,
                     waits: Mapping[str, int] | None = None, person: Sequence[str] = PERSON_NUMBER) -> DataFrame:
    """Closed dockets with case anchor, conviction-free period, same-case bar and profile.

    ``only`` optionally limits the dockets (by docket_number) whose rows are
    produced; histories and profiles still use every docket.  ``waits`` names
    the conviction-free waits to evaluate (``<name>_status``, ``<name>_date``);
    by default the policy's wait as ``ten_year``.  ``person`` names the columns
    that link a history.
    """
    p = court.policy
    waits = waits or {"ten_year": p.conviction_free_days}
    closed = dockets(court).where(F.col("closed")).select(
        *dict.fromkeys([*DOCKET_INPUTS, *person]), "same_case_bar", "case_anchor_date"
    )
    if only is not None:
        closed = closed.join(only.select("docket_number").distinct(), "docket_number", "left_semi")
    periods = free_periods(
        closed.select(*person, F.col("case_anchor_date").alias("anchor")),
        history_dates(court, person),
        "clock_restarts",
        waits,
        p.as_of,
        person,
    ).withColumnRenamed("anchor", "case_anchor_date")
    hot = hot_people(court, person)
    profiles = lifetime_profiles(court, person).drop("dockets")
    return (
        assign_split(closed, person, hot, "docket_number")
        .join(replicate(periods, person, hot), [*person, "case_anchor_date", *split_columns(hot)], "left")
        .join(replicate(profiles, person, hot), [*person, *split_columns(hot)], "left")
        .drop(SPLIT)
    )


def conviction_free_periods(court: Court) -> DataFrame:
    return sealing_dockets(court).select(
        "docket_number", "county", "case_anchor_date", "ten_year_status", "ten_year_date"
    )


def sealing_facts_for(court: Court, only: DataFrame | None = None) -> DataFrame:
    """Sealing fact rows of all closed dockets, or of the dockets listed in ``only``."""
    info = sealing_dockets(court, only)
    charges = court.charges.drop("updated_at", "sentence")
    joined = charges_with_info(court, charges, info)
    return _sealing_rows(joined, F.col("i.ten_year_status"), F.col("i.ten_year_date"))


def sealing_facts_by_wait(court: Court, waits: Sequence[int]) -> DataFrame:
    """Sealing fact rows once per conviction-free wait (days) in ``waits``, with ``wait_days``.

    One walk evaluates every wait, and the charges are joined to their docket
    once; each joined row is then repeated per wait, so a what-if over several
    waits costs one shuffle of the charges rather than one per wait.
    """
    names = {f"wait_{days}": days for days in waits}
    info = sealing_dockets(court, waits=names)
    charges = court.charges.drop("updated_at", "sentence")
    per_wait = F.explode(F.array(*[
        F.struct(
            F.lit(days).alias("wait_days"),
            F.col(f"i.{name}_status").alias("status"),
            F.col(f"i.{name}_date").alias("date"),
        )
        for name, days in names.items()
    ])).alias("w")
    joined = charges_with_info(court, charges, info).select("*", per_wait)
    return _sealing_rows(joined, F.col("w.status"), F.col("w.date"), wait_days=F.col("w.wait_days"))


def _sealing_rows(joined: DataFrame, status: Column, date: Column, wait_days: Column | None = None) -> DataFrame:
    """Sealing fact columns from charges (``c``) joined to sealing docket inputs (``i``).

    With ``wait_days`` the rows lead with that column.
    """
    lead = [] if wait_days is None else [wait_days.alias("wait_days")]
    return joined.select(
        *lead,
        F.col("i.docket_number").alias("docket_number"),
        F.col("i.person_id").alias("person_id"),
        F.col("i.county").alias("county"),
        F.col("i.total_charges").alias("total_charges"),
        F.col("c.sequence_number").alias("charge_no"),
        F.col("c.charge_id").alias("charge_id"),
        F.col("i.filing_date").alias("filing_date"),
        F.col("i.case_anchor_date").alias("disposition_date"),
        disposition_category(F.col("c.disposition")).alias("disposition_category"),
        F.lower(F.col("c.disposition")).alias("disposition"),
        F.upper(F.col("c.grade")).alias("charge_grade"),
        status.alias("ten_year_status"),
        date.alias("ten_year_date"),
        F.col("i.same_case_bar").alias("same_case_bar"),
        F.col("i.lifetime_bar").alias("lifetime_bar"),
        *[F.col(f"i.{c}").alias(c) for c in PROFILE_COLUMNS],
        prohibited_offense(F.col("c.statute")).alias("prohibited_offense"),
        F.col("i.fines_and_fees").alias("fines_and_fees"),
        F.col("i.restitution").alias("restitution"),
    ).select(*(["wait_days"] if lead else []), *SEALING_FACT_COLUMNS)


def sealing_facts(court: Court) -> DataFrame:
    return court.derived("sealing_facts", lambda: sealing_facts_for(court))


def judge_sealing(facts: DataFrame, policy) -> DataFrame:
    """Fact rows with sealing route flags and the five gates of the misdemeanour route."""
    grade = F.lower(F.col("charge_grade"))
    conviction = F.lower(F.col("disposition_category")) == F.lit(CONVICTION.lower())
    restitution = F.col("restitution")
    status = F.col("ten_year_status")
    cutoff = F.lit(policy.summary_seal_cutoff)
    gates_pass = ["wait_pass", "restitution_pass", "offense_pass", "same_case_pass", "lifetime_pass"]
    return (
        facts.withColumn("nonconv", flag(F.col("disposition_category") == F.lit(NON_CONVICTION)))
        .withColumn("restitution_pass", flag(restitution.isNull() | (restitution == F.lit(0))))
        .withColumn(
            "s_summary",
            flag((grade == F.lit("s")) & conviction & (F.col("disposition_date") < cutoff)
                 & (F.col("restitution_pass") == 1)),
        )
        .withColumn("misd_base", flag(grade.isin("m", "m2", "m3") & conviction))
        .withColumn("wait_pass", flag(F.lower(status) == F.lit("true")))
        .withColumn("offense_pass", flag(F.col("prohibited_offense").isNull()))
        .withColumn("same_case_pass", flag(~F.col("same_case_bar")))
        .withColumn("lifetime_pass", flag(~F.col("lifetime_bar")))
        .withColumn("wait_blocked", flag(status.isNotNull() & ~is_true(F.lower(status) == F.lit("true"))))
        .withColumn("restitution_blocked", flag(restitution > F.lit(0)))
        .withColumn("offense_blocked", flag(F.col("prohibited_offense").isNotNull()))
        .withColumn("same_case_blocked", flag(F.col("same_case_bar")))
        .withColumn("lifetime_blocked", flag(F.col("lifetime_bar")))
        .withColumn("s_misd", flag((F.col("misd_base") == 1) & _all_one(gates_pass)))
        .withColumn(
            "s_any",
            flag((F.col("nonconv") == 1) | (F.col("s_summary") == 1) | (F.col("s_misd") == 1)),
        )
    )


def _all_one(columns: list[str]):
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(c) == 1)
    return cond


SEALING_FLAGS = (
    "nonconv", "s_summary", "misd_base", "wait_pass", "restitution_pass", "offense_pass",
    "same_case_pass", "lifetime_pass", "wait_blocked", "restitution_blocked", "offense_blocked",
    "same_case_blocked", "lifetime_blocked", "s_misd", "s_any",
)
SEALING_GATES = ("wait", "restitution", "offense", "same_case", "lifetime")


def judged_sealing_facts(court: Court) -> DataFrame:
    return court.derived("judged_sealing", lambda: judge_sealing(sealing_facts(court), court.policy))


def sealing_eligibility(court: Court) -> DataFrame:
    return judged_sealing_facts(court).select("charge_id", "county", "docket_number", *SEALING_FLAGS)


def misdemeanor_but_for(gate: str):
    """Flag of rows on the misdemeanour route blocked by ``gate`` and passing the other four."""
    cond = (F.col("misd_base") == 1) & (F.col(f"{gate}_blocked") == 1)
    for other in SEALING_GATES:
        if other != gate:
            cond = cond & (F.col(f"{other}_pass") == 1)
    return cond


def judged_relief_rows(court: Court) -> DataFrame:
    """Every charge of a closed case with both verdicts (``x_any``, ``s_any``) and the sealing inputs and flags.

    The charges meet their docket with its sealing inputs, and then the arrest-free
    periods of its person, instead of being joined for each fact table by itself.
    """
    closed = with_arrest_free_periods(court, sealing_dockets(court).select(
        *DOCKET_INPUTS,
        F.col("ten_year_status").alias("seal_wait_status"),
        F.col("ten_year_date").alias("seal_wait_date"),
        "case_anchor_date",
        "same_case_bar",
        "lifetime_bar",
    ))
    joined = charges_with_info(court, court.charges, closed)
    category = disposition_category(F.col("c.disposition"))
    rows = joined.select(
        arrest_free_period().alias("period"),
        F.col("i.county").alias("county"),
        F.col("i.docket_number").alias("docket_number"),
        F.col("i.person_id").alias("person_id"),
        F.col("c.charge_id").alias("charge_id"),
        category.alias("disposition_category"),
        F.upper(F.col("c.grade")).alias("charge_grade"),
        ard_status(category, F.col("i.status")).alias("ard_status"),
        F.col("i.age").alias("age"),
        F.col("i.fines_and_fees").alias("fines_and_fees"),
        F.col("i.restitution").alias("restitution"),
        F.col("i.seal_wait_status").alias("seal_wait_status"),
        F.col("i.seal_wait_date").alias("seal_wait_date"),
        F.col("i.case_anchor_date").alias("case_anchor_date"),
        F.col("i.same_case_bar").alias("same_case_bar"),
        F.col("i.lifetime_bar").alias("lifetime_bar"),
        prohibited_offense(F.col("c.statute")).alias("prohibited_offense"),
    ).select("*", "period.*")
    expunged = judge_expungement(rows, court.policy.elder_age).select(
        "county", "docket_number", "person_id", "charge_id", "x_any", "disposition_category", "charge_grade",
        "fines_and_fees", "restitution", F.col("seal_wait_status").alias("ten_year_status"),
        F.col("seal_wait_date").alias("ten_year_date"), F.col("case_anchor_date").alias("disposition_date"),
        "same_case_bar", "lifetime_bar", "prohibited_offense",
    )
    return judge_sealing(expunged, court.policy)
