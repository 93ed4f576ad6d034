"""Sealing reports, derived from the judged sealing facts.

The three sealing routes (non-conviction, old summary conviction, misdemeanour
passing five gates) are disjoint.  A "but for" report takes the misdemeanour
route with one gate swapped for its blocked form: the charges that paying,
waiting or a rule change would make sealable.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearslate.functions.classify import CONVICTION
from clearslate.operators import rollups
from clearslate.operators.materialize import materialize
from clearslate.plans.facts import (
    judge_sealing,
    judged_relief_rows,
    judged_sealing_facts,
    misdemeanor_but_for,
    sealing_facts_by_wait,
)
from clearslate.sources.court import Court

# Display labels of the lifetime-record offences, one per profile flag.
LIFETIME_OFFENSE_LABELS = (
    ("abuse_of_a_corpse_5510", "Abuse Of A Corpse"),
    ("paramilitary_training_5515", "Paramilitary Training"),
    ("inmate_weapon_5122", "Inmate Weapon"),
    ("sex_with_animal_3129", "Bestiality"),
    ("indecent_exposure_3127", "Indecent Exposure"),
    ("fail_register_sex_offender_4915", "Fail Register Sex Offender"),
)


def _one(name: str):
    return F.col(name) == 1


def _facts(court: Court) -> DataFrame:
    return judged_sealing_facts(court)


def _charges(court: Court, name: str) -> DataFrame:
    """Charges per county with the flag ``name`` of ``FLAGS``."""
    return court.derived(f"sealing charges: {name}", lambda: rollups.count_by_county(_facts(court), FLAGS[name](court)))


def _levels(court: Court, name: str) -> DataFrame:
    """Levels of the flag ``name`` of ``FLAGS``."""
    return court.derived(f"sealing levels: {name}", lambda: rollups.levels(_facts(court), FLAGS[name](court)))


def share_levels(court: Court) -> None:
    """Roll the facts up once for all flags and all reports that ``court`` will give.

    By itself each report judges and groups all fact rows anew.
    """
    levels = materialize(rollups.levels_by_flag(_facts(court), {name: flag(court) for name, flag in FLAGS.items()}, "flag"), "sealing-levels")
    for name in FLAGS:
        own = levels.where(F.col("flag") == F.lit(name)).drop("flag")
        court.provide(f"sealing levels: {name}", own)
        court.provide(f"sealing charges: {name}",
                      own.where(F.col("charges_eligible") > 0).select("county", F.col("charges_eligible").alias("charges")))
    court.provide("sealing by restitution", materialize(seal_but_for_restitution(court).coalesce(1), "by-restitution"))


def seal_non_conviction(court: Court) -> DataFrame:
    return _charges(court, "non_conviction")


def seal_summary(court: Court) -> DataFrame:
    return _charges(court, "summary")


def seal_misdemeanor(court: Court) -> DataFrame:
    return _charges(court, "misdemeanor")


def seal_all(court: Court) -> DataFrame:
    return _charges(court, "any")


def seal_by_route(court: Court) -> DataFrame:
    return rollups.route_counts(
        _facts(court),
        {"non_conviction": _one("nonconv"), "misdemeanor": _one("s_misd"), "summary": _one("s_summary")},
    )


def seal_levels(court: Court) -> DataFrame:
    """Per county: sealable charges, fully and partly sealable cases, wholly sealable records."""
    return _levels(court, "any")


def seal_levels_excluding_county(court: Court) -> DataFrame:
    """``seal_levels`` without the excluded county's row.

    Records are placed before the county is removed, so persons placed there
    vanish rather than move to another county.
    """
    return seal_levels(court).where(F.col("county") != F.lit(court.policy.excluded_county))


def seal_levels_by_wait(court: Court, waits: tuple[int, ...] = (1825, 2555, 3650)) -> DataFrame:
    """What-if: ``seal_levels`` with the conviction-free wait set to each of ``waits`` days.

    Only the wait differs between the variants, so one walk evaluates every
    wait, the charges are joined to their dockets once, and the levels are
    rolled up per (wait, county) in one pass.
    """
    judged = judge_sealing(sealing_facts_by_wait(court, waits), court.policy)
    return rollups.levels(judged, _one("s_any"), by=["wait_days"])


def seal_case_breakdown(court: Court) -> DataFrame:
    return rollups.case_breakdown(_facts(court), _one("s_any"))


def seal_record_breakdown(court: Court) -> DataFrame:
    return rollups.record_breakdown(_facts(court), _one("s_any"))


def seal_but_for_wait_charges(court: Court) -> DataFrame:
    return _charges(court, "but_for_wait")


def seal_within_five_years(court: Court) -> DataFrame:
    """Wait-blocked misdemeanour convictions whose wait ends within five years."""
    return _charges(court, "within_five_years")


def _within_five_years_flag(court: Court):
    return misdemeanor_but_for("wait") & (F.col("ten_year_date") < F.lit(court.policy.years_after(5)))


def _summary_pending_flag(court: Court, years: int):
    return (
        (F.lower(F.col("charge_grade")) == F.lit("s"))
        & (F.col("disposition_category") == F.lit(CONVICTION))
        & (F.col("disposition_date") > F.lit(court.policy.years_before(years)))
        & _one("restitution_pass")
    )


def seal_summary_pending_10y(court: Court) -> DataFrame:
    """Levels of summary convictions anchored after the ten-year cut-off: not yet sealable by age."""
    return _levels(court, "summary_pending_10y")


def seal_summary_pending_5y(court: Court) -> DataFrame:
    """Levels of summary convictions anchored within the last five years."""
    return _levels(court, "summary_pending_5y")


def seal_but_for_offense_charges(court: Court) -> DataFrame:
    return _charges(court, "but_for_offense")


def seal_but_for_offense(court: Court) -> DataFrame:
    return _levels(court, "but_for_offense")


def _restitution_flag(court: Court):
    old_summary = (
        (F.lower(F.col("charge_grade")) == F.lit("s"))
        & (F.col("disposition_category") == F.lit(CONVICTION))
        & (F.col("disposition_date") < F.lit(court.policy.summary_seal_cutoff))
    )
    misdemeanor = (
        _one("misd_base") & _one("wait_pass") & _one("offense_pass") & _one("same_case_pass") & _one("lifetime_pass")
    )
    return (F.col("restitution") > F.lit(0)) & (old_summary | misdemeanor)


def seal_but_for_restitution(court: Court) -> DataFrame:
    p = court.policy
    return court.derived("sealing by restitution", lambda: rollups.debt_buckets(
        _facts(court), _restitution_flag(court), "restitution", p.debt_limits, p.debt_labels()))


def seal_records_but_for_restitution(court: Court) -> DataFrame:
    return seal_but_for_restitution(court).select("amount", F.col("records_fully_eligible").alias("records"))


def seal_but_for_same_case(court: Court) -> DataFrame:
    """Per county: rows blocked only by a serious conviction on the same case, and their cases.

    Such a case is never fully eligible, as the barring conviction is never flagged.
    """
    per_docket = rollups.docket_rollup(_facts(court), misdemeanor_but_for("same_case")).where(F.col("flagged") > 0)
    return per_docket.groupBy("county").agg(
        F.count_if(F.col("flagged") < F.col("rows")).alias("cases_partially_eligible"),
        F.sum("flagged").cast("long").alias("charges_eligible"),
    )


def seal_but_for_same_case_excluding_county(court: Court) -> DataFrame:
    """``seal_but_for_same_case`` without the excluded county."""
    return seal_but_for_same_case(court).where(F.lower("county") != F.lit(court.policy.excluded_county.lower()))


def seal_but_for_wait(court: Court) -> DataFrame:
    return _levels(court, "but_for_wait")


def _wait_halved_flag(court: Court):
    p = court.policy
    within = F.col("ten_year_date").between(F.lit(p.as_of), F.lit(p.years_after(5)))
    return misdemeanor_but_for("wait") & within


def seal_if_wait_halved(court: Court) -> DataFrame:
    """Wait-blocked misdemeanour convictions whose ten-year date falls in the next five years."""
    return _levels(court, "if_wait_halved")


def seal_but_for_lifetime(court: Court) -> DataFrame:
    return _levels(court, "but_for_lifetime")


#: What the reports of levels and of charges per county flag.
FLAGS: dict[str, Callable[[Court], Column]] = {
    "non_conviction": lambda court: _one("nonconv"),
    "summary": lambda court: _one("s_summary"),
    "misdemeanor": lambda court: _one("s_misd"),
    "any": lambda court: _one("s_any"),
    "within_five_years": _within_five_years_flag,
    "but_for_offense": lambda court: misdemeanor_but_for("offense"),
    "but_for_wait": lambda court: misdemeanor_but_for("wait"),
    "if_wait_halved": _wait_halved_flag,
    "but_for_lifetime": lambda court: misdemeanor_but_for("lifetime"),
    "summary_pending_10y": lambda court: _summary_pending_flag(court, 10),
    "summary_pending_5y": lambda court: _summary_pending_flag(court, 5),
}


def seal_lifetime_offenses(court: Court) -> DataFrame:
    """Dockets blocked only by the lifetime record, counted per listed offence (six rows).

    The profile is per person and county, so it is the same on every row of a
    docket; a docket counts under every offence its profile lists.
    """
    flagged = _facts(court).where(misdemeanor_but_for("lifetime"))
    per_docket = flagged.groupBy("county", "docket_number").agg(
        *[F.bool_or(name).alias(name) for name, _ in LIFETIME_OFFENSE_LABELS]
    )
    totals = per_docket.agg(*[F.count_if(F.col(name)).alias(name) for name, _ in LIFETIME_OFFENSE_LABELS])
    stack_args = ", ".join(f"'{label}', `{name}`" for name, label in LIFETIME_OFFENSE_LABELS)
    return totals.selectExpr(f"stack({len(LIFETIME_OFFENSE_LABELS)}, {stack_args}) as (crime, cases)")


def record_blockers(court: Court) -> DataFrame:
    """Per person across counties: fact rows, sealable rows and rows held back by each gate."""
    facts = _facts(court)
    gates = ("wait", "restitution", "offense", "same_case", "lifetime")
    return (
        facts.groupBy(F.lower(F.col("person_id")).alias("person_key"))
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.count_if(_one("s_any")).alias("eligible"),
            *[F.count_if(_one("misd_base") & _one(f"{g}_blocked")).alias(f"blocked_{g}") for g in gates],
        )
        .withColumn("fully_eligible", F.col("eligible") == F.col("fact_rows"))
    )


def relief_any_by_county(court: Court) -> DataFrame:
    """Per county: charges expungeable only, sealable only, both, or either."""
    rows = judged_relief_rows(court)
    return rows.groupBy("county").agg(
        F.count_if((F.col("x_any") == 1) & (F.col("s_any") == 0)).alias("expunge_only"),
        F.count_if((F.col("x_any") == 0) & (F.col("s_any") == 1)).alias("seal_only"),
        F.count_if((F.col("x_any") == 1) & (F.col("s_any") == 1)).alias("both"),
    ).withColumn("either", F.col("expunge_only") + F.col("seal_only") + F.col("both"))


def seal_but_for_levels_excluding_county(court: Court) -> DataFrame:
    """Every "but for" sealing levels report, labelled by ``report``, without the excluded county.

    The reports differ only in which fact rows they flag, so one pass over the
    facts sums all flags per docket and person.  As in
    ``seal_levels_excluding_county``, persons are placed before the county is
    removed.
    """
    names = ("but_for_offense", "but_for_wait", "if_wait_halved", "but_for_lifetime", "summary_pending_10y", "summary_pending_5y")
    reports = {name: FLAGS[name](court) for name in names}
    levels = rollups.levels_by_flag(_facts(court), reports, "report")
    return levels.where(F.col("county") != F.lit(court.policy.excluded_county))
