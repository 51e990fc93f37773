"""DuckDB reference queries for the claims audit steps."""

from claimloom.plans.claims_sql import (
    MOST_FREQUENT_PROCEDURE_SUBQUERY,
    CPT,
    DATED_CLAIMS_SUBQUERY,
    TOP_DIAGNOSES_SUBQUERY,
    TOP_PROCEDURES_SUBQUERY,
)

PRINCIPAL_DIAGNOSES_SQL = f"SELECT claim_id, diagnosis_codes, principal_diagnosis_code FROM {DATED_CLAIMS_SUBQUERY}"

PARSED_DATES_SQL = f"""
SELECT claim_id, date_service, own_date AS service_date, date_received, received_date FROM {DATED_CLAIMS_SUBQUERY}
"""

REPAIRED_DATES_SQL = (
    f"SELECT claim_id, date_service, column7, service_date FROM {DATED_CLAIMS_SUBQUERY}"
)

CODED_CLAIMS_SQL = "SELECT * FROM claims WHERE procedure_code IS NOT NULL"

VALID_PROCEDURE_CLAIMS_SQL = (
    "SELECT claims.* FROM claims JOIN valid_cpt_codes ON procedure_code = code"
)

PROCEDURE_COUNTS_SQL = f"""
SELECT procedure_code, count(*) AS count_procedure_code FROM ({CODED_CLAIMS_SQL}) GROUP BY procedure_code
"""

INVALID_PROCEDURE_COUNTS_SQL = (
    f"SELECT * FROM ({PROCEDURE_COUNTS_SQL}) WHERE procedure_code NOT IN {CPT}"
)

TOP_PROCEDURES_SQL = f"SELECT place, code AS procedure_code, n AS count_procedure_code FROM {TOP_PROCEDURES_SUBQUERY}"

TOP_DIAGNOSES_SQL = f"""
SELECT place, code AS principal_diagnosis_code, n AS count_principal_diagnosis_code FROM {TOP_DIAGNOSES_SUBQUERY}
"""

COMMONEST_PROCEDURE_SQL = f"""
SELECT place, code AS procedure_code, n AS count_procedure_code FROM {MOST_FREQUENT_PROCEDURE_SUBQUERY}
"""

TOP_PROCEDURE_CLAIMS_SQL = f"SELECT * FROM claims WHERE procedure_code IN (SELECT code FROM {TOP_PROCEDURES_SUBQUERY})"

CLAIM_PATIENTS_SQL = "SELECT count(DISTINCT patient_id) AS patient_count FROM claims"

TOP_PROCEDURE_PATIENTS_SQL = f"""
SELECT count(DISTINCT patient_id) AS patient_count FROM ({TOP_PROCEDURE_CLAIMS_SQL})
"""

MISSING_PROCEDURE_SHARE_SQL = (
    "SELECT avg(if(procedure_code IS NULL, 100, 0)) AS null_percentage FROM claims"
)

QUALITY_SUMMARY_SQL = f"""
SELECT count(*) - count(own_date) AS unreadable_service_date,
       count(*) FILTER (received_date < own_date) AS received_before_service,
       ({MISSING_PROCEDURE_SHARE_SQL}) AS missing_procedure_percent,
       (SELECT code FROM {MOST_FREQUENT_PROCEDURE_SUBQUERY}) AS most_frequent_procedure
FROM {DATED_CLAIMS_SUBQUERY}
"""
