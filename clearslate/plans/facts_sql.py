"""Reference SQL (DuckDB dialect) for the rule inputs and fact tables.

These statements state what the Spark plans in ``facts`` compute, in the most
literal way: the free-period walk is a recursive query that steps through a
person's history one row at a time.  They run over views named after the court
tables and serve as test oracles for small inputs; they are not meant to scale.
"""

from __future__ import annotations

from clearslate.functions.classify import (
    BARRED_OFFENSE_GROUPS,
    CONVICTION_OPENINGS,
    CRIMES_CODE,
    FAIL_REGISTER_STATUTES,
    LIFETIME_OFFENSE_PREFIXES,
    NON_CONVICTION_OPENINGS,
    NON_CONVICTION_WORDS,
    PROCEDURAL_DISPOSITIONS,
    QUASHED_DISPOSITION,
    SAME_CASE_BAR_GRADES,
    SEX_OFFENSE_SECTIONS,
)
from clearslate.policy import DEFAULT_POLICY

P = DEFAULT_POLICY
AS_OF = f"DATE '{P.as_of.isoformat()}'"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _in_list(values) -> str:
    return ", ".join(_q(v) for v in values)


def closed_sql(status: str = "status") -> str:
    return f"coalesce(lower({status}) IN ({_in_list(P.closed_statuses)}), false)"


def category_sql(col: str = "disposition") -> str:
    t = f"lower({col})"
    non = " OR ".join(
        [f"contains({t}, {_q(w)})" for w in NON_CONVICTION_WORDS]
        + [f"starts_with({t}, {_q(o)})" for o in NON_CONVICTION_OPENINGS]
    )
    conv = " OR ".join(f"starts_with({t}, {_q(o)})" for o in CONVICTION_OPENINGS)
    return (
        f"CASE WHEN {col} IS NULL THEN 'Unknown' WHEN {non} THEN 'Non-Conviction' "
        f"WHEN {conv} THEN 'Conviction' ELSE 'Unknown' END"
    )


def prohibited_sql(col: str = "statute") -> str:
    parts = []
    for label, sections in BARRED_OFFENSE_GROUPS:
        test = " OR ".join(f"starts_with({col}, {_q(CRIMES_CODE + s)})" for s in sections)
        parts.append(f"WHEN {test} THEN {_q(label)}")
    stripped = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    sex = " OR ".join(f"starts_with({stripped}, {_q(CRIMES_CODE + s)})" for s in SEX_OFFENSE_SECTIONS)
    parts.append(f"WHEN {sex} THEN 'Sex Offense'")
    return "CASE " + " ".join(parts) + " END"


def flags_sql(col: str = "disposition") -> dict[str, str]:
    t = f"lower({col})"
    procedural = _in_list([p.lower() for p in PROCEDURAL_DISPOSITIONS])
    return {
        "favorable": f"coalesce(contains({t}, 'nolle') OR contains({t}, 'dismiss') OR contains({t}, 'withdraw') "
                     f"OR starts_with({t}, 'not guilty'), false)",
        "non_guilty": f"coalesce({col} IS NULL OR NOT contains({t}, 'guilty') OR starts_with({t}, 'not guilty'), false)",
        "missing": f"({col} IS NULL)",
        "withdrawn": f"coalesce(contains({t}, 'withdraw'), false)",
        "quashed": f"coalesce({t} = {_q(QUASHED_DISPOSITION.lower())}, false)",
        "migrated": f"coalesce(contains({t}, 'migrated'), false)",
        "procedural": f"coalesce({t} IN ({procedural}), false)",
    }


PERSON_ID_SQL = (
    "coalesce(first_name, '_NONE') || coalesce('_' || last_name, '_NONE') "
    "|| coalesce('_' || strftime(dob, '%m-%d-%Y'), '_NONE') || coalesce('_' || gender, '_NONE')"
)
AGE_SQL = (
    f"CAST(year({AS_OF}) - year(dob) - CASE WHEN month(dob) > {P.as_of.month} OR "
    f"(month(dob) = {P.as_of.month} AND day(dob) > {P.as_of.day}) THEN 1 ELSE 0 END AS INTEGER)"
)

CHARGE_DISPOSITION_CATEGORY_SQL = f"SELECT charge_id, {category_sql()} AS disposition_category FROM court_charges"
CHARGE_PROHIBITED_OFFENSE_SQL = f"SELECT charge_id, {prohibited_sql()} AS prohibited_offense FROM court_charges"
DISPOSITION_TEXT_FLAGS_SQL = "SELECT charge_id, " + ", ".join(
    f"{expr} AS {name}" for name, expr in flags_sql().items()
) + " FROM court_charges"
DOCKET_PERSON_IDENTITY_SQL = (
    f"SELECT docket_number, county, {PERSON_ID_SQL} AS person_id, {AGE_SQL} AS age FROM court_cases"
)

# Common table expressions shared by the fact statements: cases with identity,
# charges joined to their cases, and each person's history rows.
def _base_ctes(history_county: str) -> str:
    """``history_county`` is what a person's dockets must share to be one history: the county, or a constant."""
    return f"""
cs AS (
    SELECT *, {history_county} AS history_county, {PERSON_ID_SQL} AS person_id, lower({PERSON_ID_SQL}) AS person_key,
           {AGE_SQL} AS age, {closed_sql()} AS closed
    FROM court_cases
),
cc AS (
    SELECT ch.charge_id, ch.county, ch.docket_number, ch.sequence_number, ch.statute, ch.grade,
           ch.disposition, ch.disposition_date, {category_sql('ch.disposition')} AS category,
           cs.history_county, cs.person_id, cs.person_key, cs.filing_date, cs.closed, cs.age, cs.status,
           cs.fines_and_fees, cs.restitution
    FROM court_charges ch JOIN cs ON ch.county = cs.county AND ch.docket_number = cs.docket_number
),
tot AS (SELECT county, docket_number, count(*) AS total_charges FROM court_charges GROUP BY county, docket_number),
person_last AS (
    SELECT history_county AS county, person_key, max(filing_date) AS last FROM cc WHERE filing_date IS NOT NULL
    GROUP BY history_county, person_key
)"""


_BASE_CTES = _base_ctes("county")


def _walk_ctes(name: str, anchors: str, rows: str, days: int) -> str:
    """Recursive walk: one step per history row, stopping at the first decisive row."""
    t = AS_OF
    return f"""
{name}_walk(aid, county, person_key, clock, idx, status, dt) AS (
    SELECT aid, county, person_key, anchor, 0, CAST(NULL AS VARCHAR), CAST(NULL AS DATE)
    FROM {anchors} WHERE anchor IS NOT NULL
    UNION ALL
    SELECT w.aid, w.county, w.person_key,
           CASE WHEN h.d >= w.clock AND w.clock + {days} <= {t} AND h.d < w.clock + {days} THEN h.d ELSE w.clock END,
           w.idx + 1,
           CASE WHEN h.d < w.clock THEN NULL
                WHEN w.clock + {days} > {t} THEN 'Not Enough Time'
                WHEN h.d < w.clock + {days} THEN NULL
                ELSE 'True' END,
           CASE WHEN h.d < w.clock THEN NULL
                WHEN w.clock + {days} > {t} THEN h.last + {days}
                WHEN h.d < w.clock + {days} THEN NULL
                ELSE w.clock + {days} END
    FROM {name}_walk w
    JOIN {rows} h ON h.county = w.county AND h.person_key = w.person_key AND h.idx = w.idx + 1
    WHERE w.status IS NULL
),
{name} AS (
    SELECT aid,
           coalesce(max(status), CASE WHEN arg_max(clock, idx) + {days} <= {t} THEN 'True'
                                      ELSE 'Not Enough Time' END) AS status,
           coalesce(max(dt), arg_max(clock, idx) + {days}) AS dt
    FROM {name}_walk GROUP BY aid
)"""


EXPUNGEMENT_FACTS_SQL = f"""
WITH RECURSIVE {_BASE_CTES},
hist AS (
    SELECT cc.county, cc.person_key, cc.filing_date AS d, pl.last,
           row_number() OVER (PARTITION BY cc.county, cc.person_key ORDER BY cc.filing_date) AS idx
    FROM cc JOIN person_last pl ON pl.county = cc.county AND pl.person_key = cc.person_key
    WHERE cc.filing_date IS NOT NULL
),
anchors AS (
    SELECT charge_id AS aid, county, person_key, coalesce(disposition_date, filing_date) AS anchor
    FROM cc WHERE closed
),
{_walk_ctes('five', 'anchors', 'hist', P.short_arrest_free_days)},
{_walk_ctes('ten', 'anchors', 'hist', P.long_arrest_free_days)}
SELECT cc.docket_number, cc.person_id, cc.county, tot.total_charges, cc.sequence_number AS charge_no,
       cc.charge_id, cc.filing_date, cc.category AS disposition_category, upper(cc.grade) AS charge_grade,
       five.status AS five_year_status, five.dt AS five_year_date, 'No' AS ard_status, cc.age,
       ten.status AS ten_year_status, ten.dt AS ten_year_date, cc.fines_and_fees, cc.restitution
FROM cc
JOIN tot ON tot.county = cc.county AND tot.docket_number = cc.docket_number
LEFT JOIN five ON five.aid = cc.charge_id
LEFT JOIN ten ON ten.aid = cc.charge_id
WHERE cc.closed
"""

ARREST_FREE_PERIODS_SQL = f"""
SELECT charge_id, five_year_status, five_year_date, ten_year_status, ten_year_date
FROM ({EXPUNGEMENT_FACTS_SQL})
"""

_LIFETIME_FLAGS = [
    (name, f"bool_or(category = 'Conviction' AND starts_with(statute, {_q(CRIMES_CODE + s)}))")
    for name, s in LIFETIME_OFFENSE_PREFIXES
] + [
    ("fail_register_sex_offender_4915",
     f"bool_or(category = 'Conviction' AND statute IN ({_in_list(FAIL_REGISTER_STATUTES)}))"),
]

def _sealing_ctes(days: int, history_county: str = "county") -> str:
    return f"""
WITH RECURSIVE {_base_ctes(history_county)},
qual AS (
    SELECT cc.history_county AS county, cc.person_key, cc.filing_date AS d, pl.last,
           row_number() OVER (PARTITION BY cc.history_county, cc.person_key ORDER BY cc.filing_date) AS idx
    FROM cc JOIN person_last pl ON pl.county = cc.history_county AND pl.person_key = cc.person_key
    WHERE cc.filing_date IS NOT NULL AND cc.category = 'Conviction'
      AND (cc.grade = 'M' OR starts_with(cc.grade, 'M1') OR starts_with(cc.grade, 'M2')
           OR starts_with(cc.grade, 'H') OR starts_with(cc.grade, 'F'))
),
first_charge AS (
    SELECT * FROM (
        SELECT cc.*, row_number() OVER (PARTITION BY county, docket_number ORDER BY sequence_number, charge_id) AS rn
        FROM cc WHERE closed
    ) WHERE rn = 1
),
docket_anchor AS (
    SELECT docket_number AS aid, history_county AS county, person_key, coalesce(disposition_date, filing_date) AS anchor
    FROM first_charge
),
{_walk_ctes('wait', 'docket_anchor', 'qual', days)},
bar AS (
    SELECT county, docket_number,
           coalesce(bool_or(category = 'Conviction' AND upper(grade) IN ({_in_list(SAME_CASE_BAR_GRADES)})), false)
               AS same_case_bar
    FROM cc GROUP BY county, docket_number
),
prof AS (
    SELECT history_county AS county, person_key,
           CAST(count(*) FILTER (WHERE category = 'Conviction' AND (starts_with(upper(grade), 'F')
                OR starts_with(upper(grade), 'H'))) AS INTEGER) AS fs,
           CAST(count(*) FILTER (WHERE category = 'Conviction' AND upper(grade) = 'M1') AS INTEGER) AS m1s,
           CAST(count(*) FILTER (WHERE category = 'Conviction' AND starts_with(upper(grade), 'M')
                AND NOT starts_with(upper(grade), 'M3')) AS INTEGER) AS ms,
           {", ".join(f"coalesce({expr}, false) AS {name}" for name, expr in _LIFETIME_FLAGS)}
    FROM cc GROUP BY history_county, person_key
),
profile AS (
    SELECT *, ({" OR ".join(name for name, _ in _LIFETIME_FLAGS)}) AS specific_lifetime_conviction,
           (ms >= 4 OR fs >= 1 OR m1s >= 2 OR {" OR ".join(name for name, _ in _LIFETIME_FLAGS)}) AS lifetime_bar
    FROM prof
)"""


_SEALING_CTES = _sealing_ctes(P.conviction_free_days)

LIFETIME_PROFILES_SQL = f"""{_SEALING_CTES}
SELECT county, person_key, fs, m1s, ms, abuse_of_a_corpse_5510, paramilitary_training_5515, inmate_weapon_5122,
       sex_with_animal_3129, indecent_exposure_3127, fail_register_sex_offender_4915,
       specific_lifetime_conviction, lifetime_bar
FROM profile
"""

CONVICTION_FREE_PERIODS_SQL = f"""{_SEALING_CTES}
SELECT a.aid AS docket_number, a.county, a.anchor AS case_anchor_date,
       wait.status AS ten_year_status, wait.dt AS ten_year_date
FROM docket_anchor a LEFT JOIN wait ON wait.aid = a.aid
"""

SAME_CASE_BAR_SQL = f"""{_SEALING_CTES}
SELECT docket_number, county, same_case_bar FROM bar
"""

def sealing_facts_sql(days: int, history_county: str = "county") -> str:
    return f"""{_sealing_ctes(days, history_county)}
SELECT cc.docket_number, cc.person_id, cc.county, tot.total_charges, cc.sequence_number AS charge_no,
       cc.charge_id, cc.filing_date, a.anchor AS disposition_date, cc.category AS disposition_category,
       lower(cc.disposition) AS disposition, upper(cc.grade) AS charge_grade,
       wait.status AS ten_year_status, wait.dt AS ten_year_date, bar.same_case_bar, profile.lifetime_bar,
       profile.fs, profile.m1s, profile.ms, profile.abuse_of_a_corpse_5510, profile.paramilitary_training_5515,
       profile.inmate_weapon_5122, profile.sex_with_animal_3129, profile.indecent_exposure_3127,
       profile.fail_register_sex_offender_4915, profile.specific_lifetime_conviction,
       {prohibited_sql('cc.statute')} AS prohibited_offense, cc.fines_and_fees, cc.restitution
FROM cc
JOIN tot ON tot.county = cc.county AND tot.docket_number = cc.docket_number
JOIN docket_anchor a ON a.aid = cc.docket_number
LEFT JOIN wait ON wait.aid = cc.docket_number
JOIN bar ON bar.county = cc.county AND bar.docket_number = cc.docket_number
JOIN profile ON profile.county = cc.history_county AND profile.person_key = cc.person_key
WHERE cc.closed
"""


SEALING_FACTS_SQL = sealing_facts_sql(P.conviction_free_days)


def _flag(cond: str) -> str:
    return f"CASE WHEN {cond} THEN 1 ELSE 0 END"


JUDGED_EXPUNGEMENT_SQL = f"""
SELECT *,
       {_flag("nonconv = 1 OR (fees_clear = 1 AND (x_summary = 1 OR x_ard = 1 OR x_age = 1))")} AS x_any
FROM (
    SELECT *,
           {_flag("disposition_category = 'Non-Conviction'")} AS nonconv,
           {_flag("lower(charge_grade) = 's' AND lower(disposition_category) = 'conviction' "
                  "AND lower(five_year_status) = 'true'")} AS x_summary,
           {_flag("lower(ard_status) = 'ard completed'")} AS x_ard,
           {_flag(f"age >= {P.elder_age} AND lower(ten_year_status) = 'true'")} AS x_age,
           {_flag("fines_and_fees IS NULL OR fines_and_fees = 0")} AS fees_clear
    FROM ({EXPUNGEMENT_FACTS_SQL})
)
"""

EXPUNGEMENT_ELIGIBILITY_SQL = f"""
SELECT charge_id, county, docket_number, nonconv, x_summary, x_ard, x_age, fees_clear, x_any
FROM ({JUDGED_EXPUNGEMENT_SQL})
"""

_GATES = ("wait", "restitution", "offense", "same_case", "lifetime")
SUMMARY_CUTOFF = f"DATE '{P.summary_seal_cutoff.isoformat()}'"

def judged_sealing_sql(days: int, history_county: str = "county") -> str:
    return f"""
SELECT *,
       {_flag("nonconv = 1 OR s_summary = 1 OR s_misd = 1")} AS s_any
FROM (
    SELECT *,
           {_flag("misd_base = 1 AND " + " AND ".join(f"{g}_pass = 1" for g in _GATES))} AS s_misd
    FROM (
        SELECT *,
               {_flag(f"lower(charge_grade) = 's' AND lower(disposition_category) = 'conviction' "
                      f"AND disposition_date < {SUMMARY_CUTOFF} AND (restitution IS NULL OR restitution = 0)")}
                   AS s_summary
        FROM (
            SELECT *,
                   {_flag("disposition_category = 'Non-Conviction'")} AS nonconv,
                   {_flag("restitution IS NULL OR restitution = 0")} AS restitution_pass,
                   {_flag("lower(charge_grade) IN ('m', 'm2', 'm3') AND lower(disposition_category) = 'conviction'")}
                       AS misd_base,
                   {_flag("lower(ten_year_status) = 'true'")} AS wait_pass,
                   {_flag("prohibited_offense IS NULL")} AS offense_pass,
                   {_flag("NOT same_case_bar")} AS same_case_pass,
                   {_flag("NOT lifetime_bar")} AS lifetime_pass,
                   {_flag("ten_year_status IS NOT NULL AND lower(ten_year_status) <> 'true'")} AS wait_blocked,
                   {_flag("restitution > 0")} AS restitution_blocked,
                   {_flag("prohibited_offense IS NOT NULL")} AS offense_blocked,
                   {_flag("same_case_bar")} AS same_case_blocked,
                   {_flag("lifetime_bar")} AS lifetime_blocked
            FROM ({sealing_facts_sql(days, history_county)})
        )
    )
)
"""


JUDGED_SEALING_SQL = judged_sealing_sql(P.conviction_free_days)

SEALING_ELIGIBILITY_SQL = f"""
SELECT charge_id, county, docket_number, nonconv, s_summary, misd_base, wait_pass, restitution_pass, offense_pass,
       same_case_pass, lifetime_pass, wait_blocked, restitution_blocked, offense_blocked, same_case_blocked,
       lifetime_blocked, s_misd, s_any
FROM ({JUDGED_SEALING_SQL})
"""
