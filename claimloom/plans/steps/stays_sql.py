"""DuckDB reference queries for the stay analysis steps."""

from claimloom.plans.stays_sql import (
    COHORT_STAYS,
    HAS_MULTIPLE_STAYS,
    IS_COVERED,
    IS_INPATIENT,
    IS_SNF,
    READMISSION_RATE,
    VALID_STAYS,
    member_counts_sql,
    pairs,
    top_providers_sql,
    transfers,
)

_PAIRS = pairs("stays")
_TRANSFERS = transfers(VALID_STAYS)

NURSING_STAYS_SQL = f"SELECT * FROM stays WHERE {IS_SNF}"

STAYS_IN_YEAR_SQL = "SELECT * FROM stays WHERE year(from_dt) = 2023"

STAY_LENGTHS_SQL = (
    "SELECT stay_id, from_dt, thru_dt, (thru_dt - from_dt)::INT AS stay_days FROM stays"
)

REPEAT_MEMBER_STAYS_SQL = f"SELECT * FROM stays WHERE {HAS_MULTIPLE_STAYS}"

LISTED_MEMBER_STAYS_SQL = (
    "SELECT * FROM stays WHERE mbi IN (SELECT mbi FROM eligibility)"
)

COVERED_STAYS_SQL = f"SELECT * FROM stays s WHERE {IS_COVERED}"

COHORT_STAYS_SQL = f"SELECT * FROM {COHORT_STAYS}"

MEMBER_GAPS_SQL = f"""
SELECT mbi, gap::INT AS gap_days, count(*) AS pairs FROM {_PAIRS} WHERE gap IS NOT NULL GROUP BY ALL
"""

PROVIDER_GAPS_SQL = f"""
SELECT mbi, pcp_npi, gap::INT AS gap_days, count(*) AS pairs
FROM {_PAIRS} WHERE gap IS NOT NULL AND same_provider GROUP BY ALL
"""

DISCHARGE_GAPS_SQL = f"SELECT * FROM ({MEMBER_GAPS_SQL}) WHERE gap_days <= 3"

READMITTED_PER_PROVIDER_SQL = f"""
SELECT pcp_npi, {member_counts_sql("gap <= 3", "gap = 30")}
FROM {_PAIRS} WHERE same_provider GROUP BY pcp_npi HAVING discharged_patients > 0
"""

DISCHARGED_PER_PROVIDER_SQL = (
    f"SELECT pcp_npi, discharged_patients FROM ({READMITTED_PER_PROVIDER_SQL})"
)

BUSIEST_PROVIDERS_SQL = top_providers_sql(DISCHARGED_PER_PROVIDER_SQL)

LAST_DAY_READMISSIONS_SQL = f"""
SELECT s.stay_id, s.mbi, s.thru_dt, min(h.stay_id) AS readmission_stay_id, 30 AS days_to_readmission
FROM {_TRANSFERS} s JOIN {VALID_STAYS} h ON h.mbi = s.mbi AND h.from_dt = s.thru_dt + 30
WHERE h.{IS_INPATIENT} GROUP BY ALL
"""

OVERALL_RATE_SQL = f"SELECT {member_counts_sql('gap <= 3', 'gap = -30')}, {READMISSION_RATE} FROM {_PAIRS}"

OVERALL_RATE_INTENDED_SQL = f"SELECT {member_counts_sql('true', 'readmitted')}, {READMISSION_RATE} FROM {_TRANSFERS}"

DISCHARGED_MEMBERS_SQL = f"SELECT discharged_patients FROM ({OVERALL_RATE_SQL})"

READMITTED_MEMBERS_SQL = f"SELECT readmitted_patients FROM ({OVERALL_RATE_SQL})"

MEAN_STAY_SQL = f"SELECT avg(thru_dt - from_dt) AS average_length_of_stay FROM {_PAIRS} WHERE gap <= 3"

MEAN_STAY_INTENDED_SQL = (
    f"SELECT avg(thru_dt - from_dt) AS average_length_of_stay FROM {_TRANSFERS}"
)

PROVIDER_RANKING_SQL = top_providers_sql(READMITTED_PER_PROVIDER_SQL)

PROVIDER_RANKING_INTENDED_SQL = top_providers_sql(
    f"SELECT pcp_npi, {member_counts_sql('true', 'readmitted')} FROM {_TRANSFERS} GROUP BY pcp_npi"
)

ADMISSIONS_BY_PERIOD_SQL = f"""
SELECT pcp_npi, date_trunc('month', from_dt)::DATE AS period, count(*) AS admissions
FROM {VALID_STAYS} WHERE {IS_INPATIENT} AND pcp_npi IS NOT NULL GROUP BY ALL
"""
