"""DuckDB SQL for the expected output of each streaming job after it has processed its entire input table."""

from claimloom.plans.claims_sql import (
    CPT,
    CURRENT_CLAIMS_SUBQUERY,
    DATED_CLAIMS_SUBQUERY,
)
from claimloom.plans.enrollment_sql import (
    CODES_AS_WRITTEN,
    SCREENED_PATIENTS,
    program_qualification_sql,
)
from claimloom.plans.reporting_sql import TOTAL_AMOUNT
from claimloom.plans.stays_sql import IS_INPATIENT, VALID_STAYS, transfers

STREAM_CLAIMS_QUALITY_SQL = f"""
SELECT loaded_at::DATE AS load_date, count(*) AS claim_rows, count(*) - count(procedure_code) AS missing_procedure,
       count(procedure_code) FILTER (procedure_code NOT IN {CPT}) AS invalid_procedure,
       count(*) - count(own_date) AS unreadable_service_date,
       count(*) FILTER (received_date < own_date) AS received_before_service
FROM {DATED_CLAIMS_SUBQUERY} GROUP BY load_date
"""

STREAM_TOP_PROCEDURES_SQL = f"""
SELECT service_month,
       row_number() OVER (PARTITION BY service_month ORDER BY claim_count DESC, procedure_code)::INT AS place,
       procedure_code, claim_count
FROM (SELECT date_trunc('month', own_date)::DATE AS service_month, procedure_code, count(*) AS claim_count
      FROM {CURRENT_CLAIMS_SUBQUERY} WHERE own_date IS NOT NULL AND procedure_code IN {CPT} GROUP BY ALL)
QUALIFY place <= 5
"""

STREAM_CLAIMS_DEDUPE_SQL = """
SELECT DISTINCT claim_id, loaded_at, * EXCLUDE (claim_id, loaded_at),
       split_part(diagnosis_codes, '^', 1) AS principal_diagnosis_code
FROM claims
"""

STREAM_CLAIMS_OVER_TIME_SQL = f"""
SELECT claim_dt AS claim_date, count(*) AS total_claims, {TOTAL_AMOUNT},
       count(*) FILTER (loaded_at::DATE - claim_dt > 30) AS late_claims
FROM billed_claims GROUP BY claim_dt
"""

STREAM_SNF_TRANSFERS_SQL = (
    f"SELECT stay_id, mbi, pcp_npi, from_dt FROM {transfers(VALID_STAYS)}"
)

STREAM_MEMBER_READMISSIONS_SQL = f"""
SELECT mbi, admissions, last_discharge, count(stay_id) AS transfers,
       count(*) FILTER (readmitted) AS readmitted_transfers
FROM (SELECT mbi, count(*) AS admissions, max(thru_dt) AS last_discharge
      FROM {VALID_STAYS} WHERE {IS_INPATIENT} GROUP BY mbi)
LEFT JOIN {transfers(VALID_STAYS)} USING (mbi) GROUP BY ALL
"""

STREAM_ENROLLMENT_INTAKE_SQL = f"""
SELECT mrn, row_id, ccm_qualified, rpm_qualified
FROM {SCREENED_PATIENTS} JOIN {program_qualification_sql(CODES_AS_WRITTEN)} USING (row_id)
WHERE ccm_qualified = 'CCM' OR rpm_qualified = 'RPM'
"""
