"""DuckDB reference query for the expected run log of ``nightly_restart_drill``."""

NIGHTLY_RESTART_DRILL_SQL = """
SELECT job, place, if(place <= 2, 1, 2) AS finished_in_run, 1 AS times_completed, input_rows
FROM (SELECT 'claims_audit' AS job, 1 AS place, count(*) AS input_rows FROM claims
      UNION ALL SELECT 'roster_cleanup', 2, count(*) FROM patient_roster
      UNION ALL SELECT 'care_enrollment', 3, count(*) FROM enrollment_import
      UNION ALL SELECT 'snf_stay_analysis', 4, count(*) FROM stays
      UNION ALL SELECT 'dashboard_refresh', 5, count(*) FROM billed_claims)
"""
