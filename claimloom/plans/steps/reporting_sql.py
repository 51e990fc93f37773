"""DuckDB reference queries for the dashboard steps."""

from claimloom.plans.reporting_sql import DASHBOARD_REFRESH_SQL, MEAN_AMOUNT

CLAIMS_VIEW_SQL = """
SELECT claim_id, patient_id, provider_id, diagnosis_code, procedure_code,
       amount AS claim_amount, claim_dt AS claim_date
FROM billed_claims
"""

BOUND_VIEW_KEYS_SQL = """
SELECT 'patients' AS view_name, count(*) AS view_rows, count(*) - count(DISTINCT patient_id) AS bad_keys
FROM patients GROUP BY 1
UNION ALL SELECT 'claims', count(*), count(*) - count(DISTINCT claim_id) FROM billed_claims GROUP BY 1
UNION ALL SELECT 'providers', count(*), count(*) - count(DISTINCT provider_id) FROM providers GROUP BY 1
"""

AMOUNT_TILE_SQL = f"SELECT diagnosis_code, {MEAN_AMOUNT} AS avg_claim_amount FROM billed_claims GROUP BY ALL"

AGE_TILE_SQL = "SELECT age, count(*) AS patient_count FROM patients GROUP BY ALL"

TIME_TILE_SQL = "SELECT claim_dt AS claim_date, count(*) AS total_claims FROM billed_claims GROUP BY ALL"

PROVIDER_TILE_SQL = f"""
SELECT label AS provider_name, value::BIGINT AS claims_count
FROM ({DASHBOARD_REFRESH_SQL}) WHERE tile = 'claims_count'
"""

DASHBOARD_PREVIEW_SQL = DASHBOARD_REFRESH_SQL
