"""Reference SQL (DuckDB dialect) for the expungement and sealing reports.

Each statement is built on the literal fact statements of ``facts_sql`` and
states a report's result as plainly as possible; the tests compare the Spark
reports with them on small inputs.
"""

from __future__ import annotations

from clearslate.plans.facts_sql import JUDGED_EXPUNGEMENT_SQL, JUDGED_SEALING_SQL, P, judged_sealing_sql

_GATES = ("wait", "restitution", "offense", "same_case", "lifetime")


def count_sql(source: str, cond: str) -> str:
    return f"SELECT county, count(*) AS charges FROM ({source}) WHERE {cond} GROUP BY county"


def _flagged(source: str, cond: str) -> str:
    return f"SELECT *, CASE WHEN {cond} THEN 1 ELSE 0 END AS fl FROM ({source})"


def levels_sql(source: str, cond: str) -> str:
    return f"""
WITH f AS ({_flagged(source, cond)}),
d AS (SELECT county, docket_number, sum(fl) AS flagged, count(*) AS rows FROM f GROUP BY county, docket_number),
c AS (
    SELECT county, CAST(sum(flagged) AS BIGINT) AS charges_eligible,
           count(*) FILTER (WHERE flagged = rows) AS cases_fully_eligible,
           count(*) FILTER (WHERE flagged > 0 AND flagged < rows) AS cases_partially_eligible
    FROM d GROUP BY county
),
placed AS (
    SELECT pk, county FROM (
        SELECT lower(person_id) AS pk, county,
               row_number() OVER (PARTITION BY lower(person_id)
                                  ORDER BY filing_date NULLS LAST, county, docket_number) AS rn
        FROM f
    ) WHERE rn = 1
),
whole AS (SELECT lower(person_id) AS pk FROM f GROUP BY lower(person_id) HAVING min(fl) = 1),
r AS (SELECT placed.county, count(*) AS records FROM placed JOIN whole USING (pk) GROUP BY placed.county)
SELECT c.county, c.charges_eligible, c.cases_fully_eligible, c.cases_partially_eligible,
       CAST(coalesce(r.records, 0) AS BIGINT) AS records_fully_eligible
FROM c LEFT JOIN r ON r.county = c.county
"""


def buckets_sql(source: str, cond: str, amount: str) -> str:
    labels = P.debt_labels()
    values = ", ".join(
        f"({i}, '{label}', {limit if limit is not None else 'NULL'})"
        for i, (label, limit) in enumerate(zip(labels, list(P.debt_limits) + [None]))
    )
    return f"""
WITH f AS ({_flagged(source, cond)}),
b(idx, label, lim) AS (VALUES {values}),
d AS (
    SELECT county, docket_number, sum(fl) AS flagged, count(*) AS rows, max({amount}) AS amount
    FROM f GROUP BY county, docket_number
),
placed AS (
    SELECT pk, {amount} AS amount FROM (
        SELECT lower(person_id) AS pk, {amount},
               row_number() OVER (PARTITION BY lower(person_id)
                                  ORDER BY filing_date NULLS LAST, county, docket_number) AS rn
        FROM f
    ) WHERE rn = 1
),
whole AS (SELECT lower(person_id) AS pk FROM f GROUP BY lower(person_id) HAVING min(fl) = 1),
cb AS (
    SELECT b.idx, CAST(sum(d.flagged) AS BIGINT) AS charges_eligible,
           count(*) FILTER (WHERE d.flagged = d.rows) AS cases_fully_eligible,
           count(*) FILTER (WHERE d.flagged < d.rows) AS cases_partially_eligible
    FROM d JOIN b ON b.lim IS NULL OR d.amount <= b.lim
    WHERE d.flagged > 0
    GROUP BY b.idx
),
rb AS (
    SELECT b.idx, count(*) AS records
    FROM placed JOIN whole USING (pk) JOIN b ON b.lim IS NULL OR placed.amount <= b.lim
    GROUP BY b.idx
)
SELECT b.label AS amount,
       CAST(coalesce(cb.charges_eligible, 0) AS BIGINT) AS charges_eligible,
       CAST(coalesce(cb.cases_fully_eligible, 0) AS BIGINT) AS cases_fully_eligible,
       CAST(coalesce(cb.cases_partially_eligible, 0) AS BIGINT) AS cases_partially_eligible,
       CAST(coalesce(rb.records, 0) AS BIGINT) AS records_fully_eligible
FROM b LEFT JOIN cb ON cb.idx = b.idx LEFT JOIN rb ON rb.idx = b.idx
"""


def but_for(gate: str) -> str:
    others = " AND ".join(f"{g}_pass = 1" for g in _GATES if g != gate)
    return f"misd_base = 1 AND {gate}_blocked = 1 AND {others}"


X = JUDGED_EXPUNGEMENT_SQL
S = JUDGED_SEALING_SQL
_AS_OF = f"DATE '{P.as_of.isoformat()}'"
_PLUS5 = f"DATE '{P.years_after(5).isoformat()}'"

EXPUNGE_NON_CONVICTION_SQL = count_sql(X, "nonconv = 1")
EXPUNGE_SUMMARY_SQL = count_sql(X, "x_summary = 1 AND fees_clear = 1")
EXPUNGE_OVER_70_SQL = count_sql(X, "x_age = 1 AND fees_clear = 1")
EXPUNGE_ALL_SQL = count_sql(X, "x_any = 1")
EXPUNGE_BY_ROUTE_SQL = f"""
SELECT county,
       count(*) FILTER (WHERE nonconv = 1) AS non_conviction,
       count(*) FILTER (WHERE x_summary = 1 AND fees_clear = 1) AS summary,
       count(*) FILTER (WHERE x_age = 1 AND fees_clear = 1) AS over_70
FROM ({X}) GROUP BY county
"""
EXPUNGE_LEVELS_SQL = levels_sql(X, "x_any = 1")
EXPUNGE_BUT_FOR_FEES_SQL = buckets_sql(
    X, "fines_and_fees > 0 AND (x_summary = 1 OR x_ard = 1 OR x_age = 1)", "fines_and_fees"
)
EXPUNGE_OVER_70_BUT_FOR_FEES_SQL = buckets_sql(
    X, "disposition_category = 'Conviction' AND x_age = 1 AND fines_and_fees > 0", "fines_and_fees"
)
EXPUNGE_OVER_70_BLOCKED_SQL = f"""
SELECT count(DISTINCT lower(person_id)) AS people, count(*) AS charges
FROM ({X})
WHERE disposition_category IN ('Conviction', 'Unknown') AND x_age = 1 AND fines_and_fees > 0
"""

SEAL_NON_CONVICTION_SQL = count_sql(S, "nonconv = 1")
SEAL_SUMMARY_SQL = count_sql(S, "s_summary = 1")
SEAL_MISDEMEANOR_SQL = count_sql(S, "s_misd = 1")
SEAL_ALL_SQL = count_sql(S, "s_any = 1")
SEAL_BY_ROUTE_SQL = f"""
SELECT county,
       count(*) FILTER (WHERE nonconv = 1) AS non_conviction,
       count(*) FILTER (WHERE s_misd = 1) AS misdemeanor,
       count(*) FILTER (WHERE s_summary = 1) AS summary
FROM ({S}) GROUP BY county
"""
SEAL_LEVELS_SQL = levels_sql(S, "s_any = 1")
SEAL_LEVELS_EXCLUDING_COUNTY_SQL = f"SELECT * FROM ({SEAL_LEVELS_SQL}) WHERE county <> '{P.excluded_county}'"
SEAL_CASE_BREAKDOWN_SQL = f"""
WITH d AS (
    SELECT county, docket_number, sum(CASE WHEN s_any = 1 THEN 1 ELSE 0 END) AS flagged, count(*) AS rows
    FROM ({S}) GROUP BY county, docket_number
)
SELECT county,
       count(*) FILTER (WHERE flagged = rows) AS "full",
       count(*) FILTER (WHERE flagged > 0 AND flagged < rows) AS partial,
       count(*) FILTER (WHERE flagged = 0) AS ineligible,
       CAST(sum(flagged) AS BIGINT) AS charges
FROM d GROUP BY county
"""
SEAL_RECORD_BREAKDOWN_SQL = f"""
WITH f AS ({S}),
placed AS (
    SELECT pk, county FROM (
        SELECT lower(person_id) AS pk, county,
               row_number() OVER (PARTITION BY lower(person_id)
                                  ORDER BY filing_date NULLS LAST, county, docket_number) AS rn
        FROM f
    ) WHERE rn = 1
),
whole AS (SELECT lower(person_id) AS pk, min(s_any) = 1 AS all_flagged FROM f GROUP BY lower(person_id))
SELECT county, count(*) FILTER (WHERE all_flagged) AS eligible, count(*) FILTER (WHERE NOT all_flagged) AS ineligible,
       count(*) AS total
FROM placed JOIN whole USING (pk) GROUP BY county
"""
SEAL_BUT_FOR_WAIT_CHARGES_SQL = count_sql(S, but_for("wait"))
SEAL_WITHIN_FIVE_YEARS_SQL = count_sql(S, f"{but_for('wait')} AND ten_year_date < {_PLUS5}")
SEAL_SUMMARY_PENDING_10Y_SQL = levels_sql(
    S, f"lower(charge_grade) = 's' AND disposition_category = 'Conviction' "
       f"AND disposition_date > DATE '{P.years_before(10).isoformat()}' AND restitution_pass = 1"
)
SEAL_SUMMARY_PENDING_5Y_SQL = levels_sql(
    S, f"lower(charge_grade) = 's' AND disposition_category = 'Conviction' "
       f"AND disposition_date > DATE '{P.years_before(5).isoformat()}' AND restitution_pass = 1"
)
SEAL_BUT_FOR_OFFENSE_CHARGES_SQL = count_sql(S, but_for("offense"))
SEAL_BUT_FOR_OFFENSE_SQL = levels_sql(S, but_for("offense"))
_RESTITUTION_COND = (
    f"restitution > 0 AND ((lower(charge_grade) = 's' AND disposition_category = 'Conviction' "
    f"AND disposition_date < DATE '{P.summary_seal_cutoff.isoformat()}') OR (misd_base = 1 AND wait_pass = 1 "
    f"AND offense_pass = 1 AND same_case_pass = 1 AND lifetime_pass = 1))"
)
SEAL_BUT_FOR_RESTITUTION_SQL = buckets_sql(S, _RESTITUTION_COND, "restitution")
SEAL_RECORDS_BUT_FOR_RESTITUTION_SQL = (
    f"SELECT amount, records_fully_eligible AS records FROM ({SEAL_BUT_FOR_RESTITUTION_SQL})"
)
SEAL_BUT_FOR_SAME_CASE_SQL = f"""
WITH d AS (
    SELECT county, docket_number, sum(CASE WHEN {but_for('same_case')} THEN 1 ELSE 0 END) AS flagged,
           count(*) AS rows
    FROM ({S}) GROUP BY county, docket_number
)
SELECT county, count(*) FILTER (WHERE flagged < rows) AS cases_partially_eligible,
       CAST(sum(flagged) AS BIGINT) AS charges_eligible
FROM d WHERE flagged > 0 GROUP BY county
"""
SEAL_BUT_FOR_WAIT_SQL = levels_sql(S, but_for("wait"))
SEAL_IF_WAIT_HALVED_SQL = levels_sql(S, f"{but_for('wait')} AND ten_year_date BETWEEN {_AS_OF} AND {_PLUS5}")
SEAL_BUT_FOR_LIFETIME_SQL = levels_sql(S, but_for("lifetime"))
SEAL_LIFETIME_OFFENSES_SQL = f"""
WITH d AS (
    SELECT DISTINCT county, docket_number, abuse_of_a_corpse_5510, paramilitary_training_5515, inmate_weapon_5122,
           sex_with_animal_3129, indecent_exposure_3127, fail_register_sex_offender_4915
    FROM ({S}) WHERE {but_for('lifetime')}
)
SELECT 'Abuse Of A Corpse' AS crime, count(*) FILTER (WHERE abuse_of_a_corpse_5510) AS cases FROM d
UNION ALL SELECT 'Paramilitary Training', count(*) FILTER (WHERE paramilitary_training_5515) FROM d
UNION ALL SELECT 'Inmate Weapon', count(*) FILTER (WHERE inmate_weapon_5122) FROM d
UNION ALL SELECT 'Bestiality', count(*) FILTER (WHERE sex_with_animal_3129) FROM d
UNION ALL SELECT 'Indecent Exposure', count(*) FILTER (WHERE indecent_exposure_3127) FROM d
UNION ALL SELECT 'Fail Register Sex Offender', count(*) FILTER (WHERE fail_register_sex_offender_4915) FROM d
"""
RECORD_BLOCKERS_SQL = f"""
SELECT lower(person_id) AS person_key, count(*) AS fact_rows, count(*) FILTER (WHERE s_any = 1) AS eligible,
       {", ".join(f"count(*) FILTER (WHERE misd_base = 1 AND {g}_blocked = 1) AS blocked_{g}" for g in _GATES)},
       count(*) FILTER (WHERE s_any = 1) = count(*) AS fully_eligible
FROM ({S}) GROUP BY lower(person_id)
"""
RELIEF_ANY_BY_COUNTY_SQL = f"""
WITH j AS (
    SELECT x.county, x.x_any, s.s_any FROM ({X}) x JOIN ({S}) s ON s.charge_id = x.charge_id
)
SELECT county,
       count(*) FILTER (WHERE x_any = 1 AND s_any = 0) AS expunge_only,
       count(*) FILTER (WHERE x_any = 0 AND s_any = 1) AS seal_only,
       count(*) FILTER (WHERE x_any = 1 AND s_any = 1) AS both,
       count(*) FILTER (WHERE x_any = 1 OR s_any = 1) AS either
FROM j GROUP BY county
"""

SEAL_LEVELS_BY_WAIT_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({days} AS INTEGER) AS wait_days, * FROM ({levels_sql(judged_sealing_sql(days), 's_any = 1')})"
    for days in (1825, 2555, 3650)
)
EXPUNGE_LEVELS_EXCLUDING_COUNTY_SQL = f"SELECT * FROM ({EXPUNGE_LEVELS_SQL}) WHERE county <> '{P.excluded_county}'"

# The "but for" levels reports side by side, without the excluded county.
SEAL_BUT_FOR_LEVELS_EXCLUDING_COUNTY_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS report, * FROM ({sql}) WHERE county <> '{P.excluded_county}'"
    for label, sql in (
        ("but_for_offense", SEAL_BUT_FOR_OFFENSE_SQL),
        ("but_for_wait", SEAL_BUT_FOR_WAIT_SQL),
        ("if_wait_halved", SEAL_IF_WAIT_HALVED_SQL),
        ("but_for_lifetime", SEAL_BUT_FOR_LIFETIME_SQL),
        ("summary_pending_10y", SEAL_SUMMARY_PENDING_10Y_SQL),
        ("summary_pending_5y", SEAL_SUMMARY_PENDING_5Y_SQL),
    )
)
EXPUNGE_BY_ROUTE_EXCLUDING_COUNTY_SQL = f"SELECT * FROM ({EXPUNGE_BY_ROUTE_SQL}) WHERE lower(county) <> '{P.excluded_county}'"
SEAL_BUT_FOR_SAME_CASE_EXCLUDING_COUNTY_SQL = (
    f"SELECT * FROM ({SEAL_BUT_FOR_SAME_CASE_SQL}) WHERE lower(county) <> '{P.excluded_county}'"
)
