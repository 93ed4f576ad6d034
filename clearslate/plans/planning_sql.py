"""Reference SQL (DuckDB dialect) for the relief planning lists and the upkeep jobs.

Built on the literal fact statements of ``facts_sql``: the forecast, for instance, judges every charge
anew on each date.
"""

from __future__ import annotations

from clearslate.plans.facts_sql import (
    AS_OF,
    JUDGED_EXPUNGEMENT_SQL,
    JUDGED_SEALING_SQL,
    PERSON_ID_SQL,
    SUMMARY_CUTOFF,
    P,
    judged_sealing_sql,
)
from clearslate.plans.reports_sql import levels_sql

X, S = JUDGED_EXPUNGEMENT_SQL, JUDGED_SEALING_SQL

STATEWIDE_SEALING_RECHECK_SQL = f"""
SELECT charge_id, a.county, a.docket_number, a.s_any AS county_s_any, b.s_any AS statewide_s_any,
       b.ten_year_status, b.ten_year_date, b.lifetime_bar
FROM ({S}) a JOIN ({judged_sealing_sql(P.conviction_free_days, "''")}) b USING (charge_id)
"""


def judged_on(sql: str, years: int) -> str:
    """A statement with the as-of date, and the cut-off that follows from it, some years later."""
    later = f"DATE '{P.years_after(years).isoformat()}'"
    cutoff = f"DATE '{P.years_before(P.summary_seal_years - years).isoformat()}'"
    return sql.replace(SUMMARY_CUTOFF, "the cut-off").replace(AS_OF, later).replace("the cut-off", cutoff)


def forecast_sql(years: int) -> str:
    return f"""
SELECT DATE '{P.years_after(years).isoformat()}' AS as_of, county, count(*) FILTER (WHERE x_any = 1) AS expungeable,
       count(*) FILTER (WHERE s_any = 1) AS sealable, count(*) FILTER (WHERE x_any = 1 OR s_any = 1) AS either,
       any_value(records_fully_eligible) AS records_sealable
FROM (SELECT charge_id, x_any FROM ({judged_on(X, years)})) JOIN (SELECT charge_id, county, s_any FROM ({judged_on(S, years)})) USING (charge_id)
JOIN ({levels_sql(judged_on(S, years), "s_any = 1")}) USING (county)
GROUP BY county
"""


RELIEF_FORECAST_SQL = " UNION ALL ".join(f"({forecast_sql(years)})" for years in range(11))

RELIEF_WORKLIST_SQL = f"""
WITH rows AS (
    SELECT s.*, x.x_any, x.fines_and_fees AS fees FROM ({S}) s JOIN ({X}) x USING (charge_id)
)
SELECT docket_number, county, any_value(person_id) AS person_id, count(*) AS charges,
       count(*) FILTER (WHERE x_any = 1) AS expungeable, count(*) FILTER (WHERE x_any = 0 AND s_any = 1) AS sealable,
       count(*) FILTER (WHERE x_any = 0 AND s_any = 0) AS remaining,
       count(*) FILTER (WHERE x_any = 0 AND s_any = 0) = 0 AS clears_case,
       any_value(fees) AS fines_and_fees, any_value(restitution) AS restitution,
       max(ten_year_date) FILTER (WHERE x_any = 0 AND s_any = 0 AND misd_base = 1 AND wait_blocked = 1 AND restitution_pass = 1
           AND offense_pass = 1 AND same_case_pass = 1 AND lifetime_pass = 1) AS next_sealing_date
FROM rows GROUP BY county, docket_number HAVING max(greatest(x_any, s_any)) = 1
"""

RESTITUTION_FUND_PLAN_SQL = f"""
WITH rows AS (
    SELECT *, lower(person_id) AS person_key,
           s_any = 0 AND restitution > 0 AND ((lower(charge_grade) = 's' AND disposition_category = 'Conviction' AND disposition_date < {SUMMARY_CUTOFF})
               OR (misd_base = 1 AND wait_pass = 1 AND offense_pass = 1 AND same_case_pass = 1 AND lifetime_pass = 1)) IS TRUE AS needs
    FROM ({S})
),
listed AS (SELECT person_key FROM rows GROUP BY person_key HAVING bool_and(s_any = 1 OR needs) AND bool_or(needs)),
owing AS (SELECT DISTINCT person_key, county, docket_number, restitution FROM rows JOIN listed USING (person_key) WHERE needs),
people AS (SELECT person_key, count(*) AS dockets, sum(restitution) AS owed FROM owing GROUP BY person_key)
SELECT *, row_number() OVER (ORDER BY owed, person_key) AS place, sum(owed) OVER (ORDER BY owed, person_key) AS running_total FROM people
"""

DIVERSION_EXPUNGEMENT_SQL = f"""
WITH events AS (
    SELECT county, docket_number, event_date, list_position(['admitted', 'completed', 'revoked'], lower(trim(event, ' '))) AS weight
    FROM diversion_log WHERE event_date IS NOT NULL
),
deciding AS (
    SELECT county, docket_number, event_date, weight FROM events WHERE weight > 0
    QUALIFY row_number() OVER (PARTITION BY county, docket_number ORDER BY event_date DESC, weight DESC) = 1
),
rows AS (
    SELECT x.*, coalesce(weight = 2, false) AS completed, event_date FROM ({X}) x JOIN court_charges c USING (charge_id)
    LEFT JOIN deciding d ON d.county = x.county AND d.docket_number = x.docket_number
    WHERE x.disposition_category = 'Unknown' AND contains(lower(c.disposition), 'ard')
)
SELECT charge_id, county, docket_number, person_id, CASE WHEN completed THEN 'ARD Completed' ELSE 'ARD Pending' END AS ard_status,
       CASE WHEN completed THEN event_date END AS completed_on,
       CASE WHEN x_any = 1 OR (completed AND fees_clear = 1) THEN 1 ELSE 0 END AS x_any,
       CASE WHEN x_any = 0 AND completed AND fees_clear = 1 THEN 1 ELSE 0 END AS gained
FROM rows
"""

TIME_TO_NEXT_CASE_SQL = f"""
WITH starts AS (
    SELECT DISTINCT county, lower({PERSON_ID_SQL}) AS person_key, filing_date FROM court_cases
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND dob IS NOT NULL AND gender IS NOT NULL AND filing_date <= {AS_OF}
),
spells AS (
    SELECT county, lead(filing_date) OVER w AS next, coalesce(lead(filing_date) OVER w, {AS_OF}) - filing_date AS days
    FROM starts WINDOW w AS (PARTITION BY county, person_key ORDER BY filing_date)
),
ends AS (SELECT county, days AS d, count(*) AS events FROM spells WHERE next IS NOT NULL GROUP BY county, days),
factors AS (
    SELECT e.county, e.d, 1 - any_value(e.events) / count(*) AS free FROM ends e JOIN spells s ON s.county = e.county AND s.days >= e.d GROUP BY e.county, e.d
),
risk AS (
    SELECT county, years, count(*) FILTER (WHERE days >= 365 * years) AS at_risk
    FROM spells, (SELECT CAST(unnest(range(1, 21)) AS INTEGER) AS years) GROUP BY county, years
)
SELECT r.county, r.years, r.at_risk, CASE WHEN r.at_risk > 0 THEN coalesce(product(f.free), 1) END AS share_free
FROM risk r LEFT JOIN factors f ON f.county = r.county AND f.d <= 365 * r.years GROUP BY r.county, r.years, r.at_risk
"""

_CASE_COLUMNS = "county, status, filing_date, first_name, last_name, gender, dob, fines_and_fees, restitution"
CASE_VERSION_HISTORY_SQL = f"""
WITH rows AS (
    SELECT 1 AS snapshot, docket_number, {_CASE_COLUMNS}, updated_at FROM previous_cases
    UNION ALL SELECT 2, docket_number, {_CASE_COLUMNS}, updated_at FROM court_cases
),
changed AS (
    SELECT * FROM rows
    QUALIFY row_number() OVER (PARTITION BY docket_number, {_CASE_COLUMNS} ORDER BY snapshot) = 1
),
versions AS (
    SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(updated_at) OVER w AS next FROM changed
    WINDOW w AS (PARTITION BY docket_number ORDER BY snapshot)
),
vanished AS (
    SELECT docket_number, min(checked_at) AS missed_at FROM not_found
    WHERE docket_number NOT IN (SELECT docket_number FROM court_cases) GROUP BY docket_number
)
SELECT docket_number, version, {_CASE_COLUMNS}, updated_at AS valid_from, coalesce(next, missed_at) AS valid_to,
       coalesce(next, missed_at) IS NULL AS is_current
FROM versions LEFT JOIN vanished USING (docket_number)
"""


def _tidy(column: str) -> str:
    return f"nullif(trim(regexp_replace({column}, '[ \\t\\n\\r]+', ' ', 'g'), ' '), '')"


CLEAN_CHARGE_LOAD_SQL = f"""
WITH sound AS (
    SELECT ch.* REPLACE ({_tidy("statute")} AS statute, upper({_tidy("grade")}) AS grade, {_tidy("disposition")} AS disposition)
    FROM court_charges ch JOIN court_cases c ON c.county = ch.county AND c.docket_number = ch.docket_number
    WHERE coalesce(disposition_date >= filing_date, true)
)
SELECT *, count(*) OVER (PARTITION BY county, docket_number, sequence_number, statute, grade, disposition, disposition_date) AS copies
FROM sound
QUALIFY row_number() OVER (PARTITION BY county, docket_number, sequence_number, statute, grade, disposition, disposition_date
                           ORDER BY updated_at DESC, charge_id DESC) = 1
"""

_PURGED = {"snapshot_rows": "previous_cases", "charge_rows": "court_charges", "fact_key_rows": "stored_fact_keys", "diversion_rows": "diversion_log"}
REMOVED_RECORD_PURGE_SQL = f"""
WITH removed AS (SELECT DISTINCT docket_number FROM not_found WHERE docket_number NOT IN (SELECT docket_number FROM court_cases)),
counted AS (
    SELECT docket_number, {", ".join(f"(SELECT count(*) FROM {table} t WHERE t.docket_number = removed.docket_number) AS {column}"
                                     for column, table in _PURGED.items())}
    FROM removed
)
SELECT * FROM counted WHERE {" + ".join(_PURGED)} > 0
"""
