"""DuckDB reference queries that compute the final state of the incremental jobs from the full input tables."""

from claimloom.plans.reporting_sql import MEAN_AMOUNT, TOTAL_AMOUNT
from claimloom.plans.rosters_sql import IS_EXCLUDED, blank

CLAIMS_UPSERT_SQL = """
SELECT *, min(loaded_at) OVER (PARTITION BY claim_id) AS first_loaded_at
FROM claims QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at DESC) = 1
"""

ROSTER_INCREMENTAL_MERGE_SQL = f"""
SELECT mrn, row_id, max(row_id) OVER patient AS last_row_id,
       first_name, last_name, primary_insurance, secondary_insurance, email
FROM patient_roster WHERE NOT ({blank("mrn")} OR {IS_EXCLUDED})
WINDOW patient AS (PARTITION BY mrn) QUALIFY row_id = min(row_id) OVER patient
"""

DASHBOARD_INCREMENTAL_REFRESH_SQL = f"""
SELECT date_trunc('month', claim_dt)::DATE AS claim_month, diagnosis_code, count(*) AS total_claims,
       {TOTAL_AMOUNT}, {MEAN_AMOUNT} AS avg_claim_amount
FROM billed_claims GROUP BY ALL
"""
