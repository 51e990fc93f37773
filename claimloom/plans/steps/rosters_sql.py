"""DuckDB reference queries for the roster cleanup steps."""

from claimloom.plans.rosters_sql import (
    COMBINED_ADDRESS,
    EMAIL_BY_NAME_PARTS,
    IS_EXCLUDED,
    PROVIDER_NAME_PARTS,
    RECORDED_CODES,
    IS_SECONDARY_REJECTED,
    blank,
    capitalize_sql,
    first_row_per_mrn_sql,
)

_PASSES_PRIMARY_PAYER = (
    "(primary_insurance IS NULL OR primary_insurance ILIKE 'medicare%')"
)
_PREFERRED_PHONE = f"if({blank('cell_phone')}, home_phone, cell_phone)"

FIRST_ROSTER_ROWS_SQL = f"SELECT * FROM {first_row_per_mrn_sql('patient_roster')}"

UNEXCLUDED_PATIENTS_SQL = f"{FIRST_ROSTER_ROWS_SQL} WHERE NOT {IS_EXCLUDED}"

PRIMARY_PLAN_PASSES_SQL = f"SELECT row_id, primary_insurance FROM patient_roster WHERE {_PASSES_PRIMARY_PAYER}"

SECONDARY_PLAN_PASSES_SQL = f"""
SELECT row_id, secondary_insurance FROM patient_roster WHERE NOT {IS_SECONDARY_REJECTED}
"""

PAYER_PASSES_SQL = f"SELECT * FROM patient_roster WHERE {_PASSES_PRIMARY_PAYER} AND NOT {IS_SECONDARY_REJECTED}"

PATIENTS_WITH_DIAGNOSES_SQL = f"""
SELECT row_id, mrn, diagnosis_codes, len(string_split(diagnosis_codes, ',')) AS code_count
FROM ({FIRST_ROSTER_ROWS_SQL}) LEFT JOIN {RECORDED_CODES} USING (mrn)
"""

PATIENTS_WITH_ENOUGH_DIAGNOSES_SQL = (
    f"{PATIENTS_WITH_DIAGNOSES_SQL} WHERE code_count IS DISTINCT FROM 1"
)

CODES_PER_RECORDING_SQL = (
    "SELECT *, len(string_split(code, ','))::INT AS code_count FROM diagnoses"
)

CAPITALIZED_NAMES_SQL = f"""
SELECT row_id, first_name, last_name,
       {capitalize_sql("first_name")} AS tidy_first_name, {capitalize_sql("last_name")} AS tidy_last_name
FROM patient_roster
"""

STRIPPED_PHONES_SQL = """
SELECT row_id, home_phone, regexp_replace(home_phone, '[-() ]', '', 'g') AS stripped FROM patient_roster
"""

PREFERRED_PHONES_SQL = f"""
SELECT row_id, cell_phone, home_phone, {_PREFERRED_PHONE} AS preferred FROM patient_roster
"""

COMPLETED_MAIN_PHONES_SQL = f"""
SELECT row_id, if({blank("main_phone")}, {_PREFERRED_PHONE}, main_phone) AS main_phone FROM patient_roster
"""

COMBINED_ADDRESSES_SQL = f"""
SELECT row_id, address_line1, address_line2, {COMBINED_ADDRESS} AS combined_address FROM patient_roster
"""

FILLED_EMAILS_SQL = f"""
SELECT row_id, mrn, email, if({blank("email")}, concat('mockdata+', mrn, '@example.org'), email) AS filled
FROM patient_roster
"""

FILLED_INSURANCE_IDS_SQL = f"""
SELECT row_id, insurance_id, secondary_insurance_id,
       if({blank("insurance_id")}, 'N/A', insurance_id) AS filled_insurance_id,
       if({blank("secondary_insurance_id")}, 'N/A', secondary_insurance_id) AS filled_secondary_insurance_id
FROM patient_roster
"""

PROVIDER_NAME_PARTS_SQL = (
    f"SELECT row_id, provider_name, {PROVIDER_NAME_PARTS} FROM patient_roster"
)

PROVIDER_EMAILS_SQL = f"""
SELECT * FROM ({PROVIDER_NAME_PARTS_SQL})
LEFT JOIN {EMAIL_BY_NAME_PARTS} USING (provider_first_name, provider_last_name)
"""

RAW_DUPLICATE_EMAILS_SQL = """
SELECT email, count(*) AS duplicate_count FROM patient_roster WHERE email <> '' GROUP BY email HAVING count(*) > 1
"""

RAW_ADDRESSES_SQL = """
SELECT first_name, last_name, address_line1, address_line2, city, state, zip FROM patient_roster
"""
