"""Reference SQL (DuckDB dialect) for the caseload and data-quality reports."""

from __future__ import annotations

from clearslate.plans.facts_sql import P, PERSON_ID_SQL, category_sql, closed_sql, flags_sql

_FLAGS = flags_sql("disposition")
_FLOOR = P.first_report_year
_LAST = P.last_spine_year

_CLOSED_CHARGES = f"""
SELECT ch.county, ch.docket_number, ch.disposition, cs.filing_date
FROM court_charges ch
JOIN court_cases cs ON ch.county = cs.county AND ch.docket_number = cs.docket_number
WHERE {closed_sql('cs.status')}
"""

CASES_BY_COUNTY_SQL = "SELECT county, count(*) AS cases FROM court_cases GROUP BY county"
CHARGES_BY_COUNTY_SQL = "SELECT county, count(*) AS charges FROM court_charges GROUP BY county"
CHARGED_CASES_BY_COUNTY_SQL = (
    "SELECT county, count(DISTINCT docket_number) AS cases FROM court_charges GROUP BY county"
)

CASES_BY_YEAR_SQL = f"""
SELECT county, year, cases FROM (
    SELECT county, year, cases, row_number() OVER (PARTITION BY county ORDER BY year) AS rk
    FROM (
        SELECT county, CAST(year(filing_date) AS INTEGER) AS year, count(*) AS cases
        FROM court_cases WHERE year(filing_date) >= {_FLOOR} GROUP BY ALL
    )
) WHERE rk <= {P.years_per_county}
"""

CHARGES_BY_YEAR_SQL = f"""
SELECT county, year, charges FROM (
    SELECT county, year, charges, row_number() OVER (PARTITION BY county ORDER BY year) AS rk
    FROM (
        SELECT ch.county, CAST(year(cs.filing_date) AS INTEGER) AS year, count(*) AS charges
        FROM court_charges ch JOIN court_cases cs ON ch.county = cs.county AND ch.docket_number = cs.docket_number
        WHERE year(cs.filing_date) >= {_FLOOR} GROUP BY ALL
    )
) WHERE rk <= {P.years_per_county}
"""

TOP_DISPOSITIONS_SQL = f"""
SELECT county, disposition, n FROM (
    SELECT county, disposition, n,
           row_number() OVER (PARTITION BY county ORDER BY n DESC, disposition ASC NULLS LAST) AS rk
    FROM (
        SELECT county, min(disposition) AS disposition, count(*) AS n
        FROM ({_CLOSED_CHARGES}) GROUP BY county, lower(disposition)
    )
) WHERE rk <= {P.top_dispositions}
"""


def _dispositions_passing(test: str) -> str:
    return f"""
SELECT disposition, n FROM (
    SELECT min(disposition) AS disposition, count(*) AS n
    FROM ({_CLOSED_CHARGES}) GROUP BY lower(disposition)
) WHERE {_FLAGS[test]}
"""


NON_GUILTY_DISPOSITIONS_SQL = _dispositions_passing("non_guilty")
FAVORABLE_DISPOSITIONS_SQL = _dispositions_passing("favorable")


def _per_county_and_combined(test: str) -> str:
    return f"""
WITH per AS (
    SELECT county, CAST(year(filing_date) AS INTEGER) AS year, count(*) AS n
    FROM ({_CLOSED_CHARGES})
    WHERE {_FLAGS[test]} AND year(filing_date) >= {_FLOOR}
    GROUP BY ALL
),
spine AS (SELECT CAST(range AS INTEGER) AS year FROM range({_FLOOR}, {_LAST + 1}))
SELECT county, year, n FROM per
UNION ALL
SELECT CAST(NULL AS VARCHAR) AS county, spine.year, CAST(coalesce(sum(per.n), 0) AS BIGINT) AS n
FROM spine LEFT JOIN per ON per.year = spine.year GROUP BY spine.year
"""


FAVORABLE_BY_YEAR_SQL = _per_county_and_combined("favorable")
MISSING_DISPOSITION_BY_YEAR_SQL = _per_county_and_combined("missing")
UNCLEAR_DISPOSITION_BY_YEAR_SQL = _per_county_and_combined("procedural")

WITHDRAWN_CHARGES_BY_YEAR_SQL = f"""
SELECT county, CAST(year(filing_date) AS INTEGER) AS year, count(*) AS n
FROM ({_CLOSED_CHARGES}) WHERE {_FLAGS['withdrawn']} AND year(filing_date) >= {_FLOOR} GROUP BY ALL
"""
WITHDRAWN_CASES_BY_YEAR_SQL = f"""
SELECT county, CAST(year(filing_date) AS INTEGER) AS year, count(DISTINCT docket_number) AS n
FROM ({_CLOSED_CHARGES}) WHERE {_FLAGS['withdrawn']} AND year(filing_date) >= {_FLOOR} GROUP BY ALL
"""

QUASHED_BY_YEAR_SQL = f"""
WITH per AS (
    SELECT county, CAST(year(filing_date) AS INTEGER) AS year, count(*) AS n
    FROM ({_CLOSED_CHARGES}) WHERE {_FLAGS['quashed']} AND year(filing_date) >= {_FLOOR} GROUP BY ALL
),
years AS (
    SELECT CAST(range AS INTEGER) AS year FROM range({_FLOOR}, {_LAST + 1})
    UNION SELECT year FROM per
)
SELECT years.year, CAST(coalesce(sum(per.n), 0) AS BIGINT) AS n
FROM years LEFT JOIN per ON per.year = years.year GROUP BY years.year
"""

MIGRATED_BY_YEAR_SQL = f"""
WITH per AS (
    SELECT county, CAST(year(filing_date) AS INTEGER) AS year, count(*) AS n
    FROM ({_CLOSED_CHARGES}) WHERE {_FLAGS['migrated']} AND year(filing_date) >= {_FLOOR} GROUP BY ALL
),
grid AS (
    SELECT c.county, CAST(r.range AS INTEGER) AS year
    FROM (SELECT DISTINCT county FROM per) c, range({_FLOOR}, {_LAST + 1}) r
    UNION SELECT county, year FROM per
)
SELECT grid.county, grid.year, CAST(coalesce(per.n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN per ON per.county = grid.county AND per.year = grid.year
"""

SEAL_NON_CONVICTION_BY_YEAR_SQL = f"""
SELECT CAST(year(filing_date) AS INTEGER) AS year, count(*) AS n
FROM ({_CLOSED_CHARGES}) WHERE {_FLAGS['favorable']} GROUP BY ALL
"""

REMOVED_CASES_SQL = """
SELECT nf.docket_number, nf.county, pc.filing_date, pc.status
FROM (SELECT DISTINCT docket_number, county FROM not_found) nf
JOIN previous_cases pc ON pc.docket_number = nf.docket_number
"""
REMOVED_CASES_BY_COUNTY_SQL = f"""
SELECT county, count(*) AS cases FROM ({REMOVED_CASES_SQL})
WHERE year(filing_date) >= {P.removed_since_year} GROUP BY county
"""

DUPLICATE_CHARGE_ROWS_SQL = """
SELECT county, docket_number, sequence_number, statute, grade, disposition, disposition_date,
       count(*) AS copies, min(charge_id) AS first_charge_id
FROM court_charges GROUP BY ALL HAVING count(*) >= 2
"""
ORPHAN_CHARGES_SQL = """
SELECT ch.county, count(*) AS charges, count(DISTINCT ch.docket_number) AS dockets
FROM court_charges ch
WHERE NOT EXISTS (SELECT 1 FROM court_cases cs WHERE cs.county = ch.county AND cs.docket_number = ch.docket_number)
GROUP BY ch.county
"""
DISPOSITION_BEFORE_FILING_SQL = """
SELECT ch.county, count(*) AS charges, count(DISTINCT ch.docket_number) AS dockets,
       CAST(max(cs.filing_date - ch.disposition_date) AS INTEGER) AS worst_gap_days
FROM court_charges ch JOIN court_cases cs ON ch.county = cs.county AND ch.docket_number = cs.docket_number
WHERE ch.disposition_date < cs.filing_date
GROUP BY ch.county
"""
IDENTITY_GAPS_BY_COUNTY_SQL = """
SELECT county, count(*) AS dockets,
       count(*) FILTER (WHERE first_name IS NULL) AS no_first,
       count(*) FILTER (WHERE last_name IS NULL) AS no_last,
       count(*) FILTER (WHERE dob IS NULL) AS no_dob,
       count(*) FILTER (WHERE gender IS NULL) AS no_gender,
       count(*) FILTER (WHERE first_name IS NULL AND last_name IS NULL AND dob IS NULL AND gender IS NULL)
           AS all_missing
FROM court_cases GROUP BY county
"""
CASE_STATUS_CHANGES_SQL = """
SELECT p.status AS previous_status, c.status AS current_status, count(*) AS n
FROM previous_cases p JOIN court_cases c ON c.docket_number = p.docket_number
WHERE p.status IS DISTINCT FROM c.status
GROUP BY ALL
"""
NEW_DOCKETS_SINCE_SNAPSHOT_SQL = """
SELECT county, CAST(year(filing_date) AS INTEGER) AS year, count(*) AS n
FROM court_cases c
WHERE NOT EXISTS (SELECT 1 FROM previous_cases p WHERE p.docket_number = c.docket_number)
GROUP BY ALL
"""
PENDING_DOCKETS_SQL = f"""
SELECT docket_number, county FROM court_cases c
WHERE {closed_sql('c.status')}
  AND NOT EXISTS (SELECT 1 FROM stored_fact_keys s WHERE s.fact_kind = 'sealing' AND s.docket_number = c.docket_number)
"""
HALF_WRITTEN_DOCKETS_SQL = """
WITH tot AS (SELECT county, docket_number, count(*) AS total FROM court_charges GROUP BY ALL),
st AS (
    SELECT s.fact_kind, ch.county, ch.docket_number, count(DISTINCT s.charge_id) AS stored
    FROM (SELECT DISTINCT fact_kind, charge_id FROM stored_fact_keys) s
    JOIN court_charges ch ON ch.charge_id = s.charge_id
    GROUP BY ALL
)
SELECT st.fact_kind, st.county, st.docket_number, st.stored, tot.total
FROM st JOIN tot ON tot.county = st.county AND tot.docket_number = st.docket_number
WHERE st.stored > 0 AND st.stored < tot.total
"""
STALE_STORED_KEYS_SQL = """
SELECT fact_kind, count(DISTINCT charge_id) AS keys, count(*) AS rows
FROM stored_fact_keys s
WHERE NOT EXISTS (SELECT 1 FROM court_charges ch WHERE ch.charge_id = s.charge_id)
GROUP BY fact_kind
"""
PERSON_RECORDS_SQL = f"""
WITH per AS (
    SELECT county, docket_number, count(*) AS charges,
           count(*) FILTER (WHERE {category_sql()} = 'Conviction') AS convictions
    FROM court_charges GROUP BY ALL
)
SELECT c.county, lower({PERSON_ID_SQL}) AS person_key, count(*) AS dockets,
       CAST(coalesce(sum(per.charges), 0) AS BIGINT) AS charges,
       CAST(coalesce(sum(per.convictions), 0) AS BIGINT) AS convictions,
       min(c.filing_date) AS first_filing, max(c.filing_date) AS last_filing
FROM court_cases c LEFT JOIN per ON per.county = c.county AND per.docket_number = c.docket_number
GROUP BY ALL
"""

APPROX_TOP_STATUTES_SQL = """
SELECT statute, count(*) AS charges FROM court_charges WHERE statute IS NOT NULL
GROUP BY statute ORDER BY charges DESC, statute LIMIT 20
"""

# Connected components of the docket links, by transitive closure over person keys.
CROSS_COUNTY_PERSON_CLUSTERS_SQL = f"""
WITH RECURSIVE d AS (
    SELECT docket_number, lower({PERSON_ID_SQL}) AS pkey,
           CASE WHEN trim(first_name) IS NOT NULL AND trim(last_name) IS NOT NULL AND dob IS NOT NULL
                THEN lower(trim(first_name)) || chr(1) || lower(trim(last_name)) || chr(1) || CAST(dob AS VARCHAR)
           END AS nkey
    FROM court_cases
),
links AS (
    SELECT DISTINCT a.pkey AS x, b.pkey AS y FROM d a JOIN d b ON a.nkey = b.nkey
),
reach(x, y) AS (
    SELECT DISTINCT pkey, pkey FROM d
    UNION
    SELECT reach.x, links.y FROM reach JOIN links ON links.x = reach.y
),
first_docket AS (SELECT pkey, min(docket_number) AS first FROM d GROUP BY pkey),
label AS (
    SELECT reach.x AS pkey, min(first_docket.first) AS cluster_id
    FROM reach JOIN first_docket ON first_docket.pkey = reach.y GROUP BY reach.x
),
clustered AS (SELECT d.docket_number, label.cluster_id FROM d JOIN label USING (pkey))
SELECT docket_number, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clustered
"""

TOP_NON_GUILTY_DISPOSITIONS_SQL = f"""
SELECT disposition, n FROM ({NON_GUILTY_DISPOSITIONS_SQL}) ORDER BY n DESC, disposition ASC NULLS LAST LIMIT 15
"""
TOP_FAVORABLE_DISPOSITIONS_SQL = f"""
SELECT disposition, n FROM ({FAVORABLE_DISPOSITIONS_SQL}) ORDER BY n DESC, disposition ASC NULLS LAST LIMIT 10
"""
