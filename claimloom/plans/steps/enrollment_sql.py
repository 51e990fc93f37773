"""DuckDB reference queries for the enrollment steps."""

from claimloom.plans.enrollment_sql import (
    CARE_ENROLLMENT_SQL,
    CODES_AS_WRITTEN,
    CONTACT_BY_FULL_NAME,
    ENROLLMENT_LETTER_LIST_SQL,
    JOINED_CODES,
    COMPACTED_CODES,
    device,
    program_qualification_sql,
)
from claimloom.plans.rosters_sql import RENAMED_EXPORT, blank, first_row_per_mrn_sql
from claimloom.rosters.enrollment import PROGRAM_COLUMNS

_PATIENTS = f"""(
    SELECT * FROM {first_row_per_mrn_sql(RENAMED_EXPORT)} LEFT JOIN {program_qualification_sql(CODES_AS_WRITTEN)} USING (row_id)
    WHERE NOT {blank("mrn")})"""

RENAMED_EXPORT_SQL = f"SELECT * FROM {RENAMED_EXPORT}"

STANDARDIZED_EXPORT_SQL = f"""
SELECT *, {", ".join(f"NULL::VARCHAR AS {name}" for name in PROGRAM_COLUMNS)} FROM {RENAMED_EXPORT}
"""

IDENTIFIED_EXPORT_ROWS_SQL = f"SELECT * FROM {RENAMED_EXPORT} WHERE NOT {blank('mrn')}"

FIRST_EXPORT_ROWS_SQL = f"SELECT * FROM {first_row_per_mrn_sql(RENAMED_EXPORT)}"

PROVIDER_FULL_NAMES_SQL = f"""
SELECT row_id, provider_first_name, provider_last_name,
       provider_first_name || ' ' || provider_last_name AS provider_full_name
FROM {RENAMED_EXPORT}
"""

PROVIDER_CONTACTS_SQL = f"""
SELECT * EXCLUDE (provider_name)
FROM ({PROVIDER_FULL_NAMES_SQL}) LEFT JOIN {CONTACT_BY_FULL_NAME} ON provider_name = provider_full_name
"""

DATED_EXPORT_SQL = f"SELECT *, '2024-07-01' AS enrollment_date FROM {RENAMED_EXPORT}"

JOINED_DIAGNOSES_SQL = f"SELECT row_id, {JOINED_CODES} AS joined FROM enrollment_import"

SQUEEZED_DIAGNOSES_SQL = f"""
SELECT row_id, {JOINED_CODES} AS joined, {COMPACTED_CODES} AS squeezed FROM enrollment_import
"""

CANONICAL_DIAGNOSES_SQL = f"""
SELECT row_id, joined, combined_diagnoses AS canonical
FROM ({JOINED_DIAGNOSES_SQL}) LEFT JOIN {program_qualification_sql(CODES_AS_WRITTEN)} USING (row_id)
"""

PROGRAM_CODE_MATCHES_SQL = f"""
SELECT mrn, combined_diagnoses, ccm_filtered_diagnoses, rpm_filtered_diagnoses FROM {_PATIENTS}
"""

CCM_FLAGS_SQL = f"SELECT mrn, ccm_filtered_diagnoses, ccm_qualified FROM {_PATIENTS}"

RPM_FLAGS_SQL = f"SELECT mrn, rpm_filtered_diagnoses, rpm_qualified FROM {_PATIENTS}"

MONITORING_REASONS_SQL = f"""
SELECT mrn, rpm_qualified, if(rpm_qualified = 'RPM', 'Monitoring Physiological Data', NULL) AS rpm_monitoring_reason
FROM {_PATIENTS}
"""

MONITORED_DATA_POINTS_SQL = (
    f"SELECT mrn, rpm_filtered_diagnoses, rpm_data_point FROM {_PATIENTS}"
)

ASSIGNED_DEVICES_SQL = f"SELECT mrn, rpm_data_point, {device('rpm_data_point')} AS rpm_device FROM {_PATIENTS}"

CLINICALLY_QUALIFIED_SQL = f"""
SELECT mrn, ccm_qualified, rpm_qualified FROM {_PATIENTS} WHERE ccm_qualified = 'CCM' OR rpm_qualified = 'RPM'
"""

ENROLLMENT_PREVIEW_SQL = CARE_ENROLLMENT_SQL

LETTER_PREVIEW_SQL = ENROLLMENT_LETTER_LIST_SQL
