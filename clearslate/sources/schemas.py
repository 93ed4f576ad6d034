"""Declared schemas of the court tables.

The scraper's tables are always read with these schemas, never inferred, so a
column that changes type fails the read instead of silently changing results.
``REQUIRED`` lists the columns that may never be null; ``court.read_table``
fails the job on a row that breaks that.
"""

from __future__ import annotations

from pyspark.sql import types as T

_STR = T.StringType()
_DATE = T.DateType()
_MONEY = T.DecimalType(12, 2)
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CASE_FIELDS = (
    ("docket_number", _STR),
    ("county", _STR),
    ("status", _STR),
    ("filing_date", _DATE),
    ("first_name", _STR),
    ("last_name", _STR),
    ("gender", _STR),
    ("dob", _DATE),
    ("fines_and_fees", _MONEY),
    ("restitution", _MONEY),
    ("updated_at", _TS),
)

COURT_CASES = _schema(*CASE_FIELDS)
PREVIOUS_CASES = _schema(*CASE_FIELDS)

COURT_CHARGES = _schema(
    ("charge_id", T.LongType()),
    ("docket_number", _STR),
    ("county", _STR),
    ("sequence_number", T.IntegerType()),
    ("statute", _STR),
    ("grade", _STR),
    ("disposition", _STR),
    ("disposition_date", _DATE),
    ("sentence", _STR),
    ("updated_at", _TS),
)

NOT_FOUND = _schema(
    ("docket_number", _STR),
    ("county", _STR),
    ("checked_at", _TS),
)

STORED_FACT_KEYS = _schema(
    ("charge_id", T.LongType()),
    ("fact_kind", _STR),
    ("docket_number", _STR),
    ("county", _STR),
    ("stored_at", _TS),
)

DIVERSION_LOG = _schema(
    ("docket_number", _STR),
    ("county", _STR),
    ("event", _STR),
    ("event_date", _DATE),
    ("logged_at", _TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "court_cases": COURT_CASES,
    "court_charges": COURT_CHARGES,
    "previous_cases": PREVIOUS_CASES,
    "not_found": NOT_FOUND,
    "stored_fact_keys": STORED_FACT_KEYS,
    "diversion_log": DIVERSION_LOG,
}

REQUIRED: dict[str, tuple[str, ...]] = {
    "court_cases": ("county", "docket_number", "updated_at"),
    "court_charges": ("charge_id", "county", "docket_number", "sequence_number", "updated_at"),
    "previous_cases": ("county", "docket_number", "updated_at"),
    "not_found": ("checked_at", "county", "docket_number"),
    "stored_fact_keys": ("charge_id", "county", "docket_number", "fact_kind", "stored_at"),
    "diversion_log": ("county", "docket_number", "event", "logged_at"),
}

# Fact table schemas, in column order.
EXPUNGEMENT_FACT_COLUMNS = (
    "docket_number", "person_id", "county", "total_charges", "charge_no", "charge_id",
    "filing_date", "disposition_category", "charge_grade", "five_year_status",
    "five_year_date", "ard_status", "age", "ten_year_status", "ten_year_date",
    "fines_and_fees", "restitution",
)

PROFILE_COLUMNS = (
    "fs", "m1s", "ms", "abuse_of_a_corpse_5510", "paramilitary_training_5515",
    "inmate_weapon_5122", "sex_with_animal_3129", "indecent_exposure_3127",
    "fail_register_sex_offender_4915", "specific_lifetime_conviction",
)

SEALING_FACT_COLUMNS = (
    "docket_number", "person_id", "county", "total_charges", "charge_no", "charge_id",
    "filing_date", "disposition_date", "disposition_category", "disposition", "charge_grade",
    "ten_year_status", "ten_year_date", "same_case_bar", "lifetime_bar",
    *PROFILE_COLUMNS,
    "prohibited_offense", "fines_and_fees", "restitution",
)
