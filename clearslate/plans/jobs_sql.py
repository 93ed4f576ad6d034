"""Reference SQL (DuckDB dialect) for what the load jobs return."""

from __future__ import annotations

from clearslate.plans.facts_sql import EXPUNGEMENT_FACTS_SQL, SEALING_FACTS_SQL, closed_sql
from clearslate.plans.reports_sql import SEAL_LEVELS_SQL

COURT_TABLE_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, county, count(*) AS rows FROM {name} GROUP BY county"
    for name in ("court_cases", "court_charges", "previous_cases", "not_found")
)
EXPUNGEMENT_FACT_LOAD_SQL = EXPUNGEMENT_FACTS_SQL
SEALING_FACT_LOAD_SQL = SEALING_FACTS_SQL
# Rebuilding every county in turn yields the whole fact table.
EXPUNGEMENT_FACT_LOAD_BY_COUNTY_SQL = EXPUNGEMENT_FACTS_SQL
SEALING_FACT_LOAD_BY_COUNTY_SQL = SEALING_FACTS_SQL
EXPUNGEMENT_FACT_APPEND_SQL = f"""
SELECT * FROM ({EXPUNGEMENT_FACTS_SQL}) f
WHERE NOT EXISTS (
    SELECT 1 FROM stored_fact_keys s WHERE s.fact_kind = 'expungement' AND s.charge_id = f.charge_id
)
"""
SEALING_FACT_RESUME_SQL = f"""
SELECT * FROM ({SEALING_FACTS_SQL}) f
WHERE f.docket_number IN (
    SELECT docket_number FROM court_cases c
    WHERE {closed_sql('c.status')}
      AND NOT EXISTS (SELECT 1 FROM stored_fact_keys s WHERE s.fact_kind = 'sealing'
                      AND s.docket_number = c.docket_number)
)
"""

CHARGE_INTAKE_BY_DAY_STREAM_SQL = """
SELECT county, CAST(updated_at AS DATE) AS day, count(*) AS charges FROM court_charges GROUP BY ALL
"""
SEALING_FACTS_STREAM_SQL = SEALING_FACTS_SQL
EXPUNGEMENT_FACTS_STREAM_SQL = EXPUNGEMENT_FACTS_SQL
SEAL_LEVELS_STREAM_SQL = SEAL_LEVELS_SQL
