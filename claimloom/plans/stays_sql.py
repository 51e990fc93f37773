"""DuckDB reference queries for the stay jobs, using explicit self-joins to enumerate claim pairs."""

IS_SNF = "claim_type = 'Medicare Non-Swing Bed Skilled Nursing Facility (SNF) Claim'"
IS_INPATIENT = "claim_type = 'Medicare Inpatient Claim'"

IS_COVERED = """EXISTS (
    SELECT 1 FROM eligibility e
    WHERE e.mbi = s.mbi AND s.from_dt >= elig_start AND s.thru_dt >= elig_start
      AND (elig_end IS NULL OR s.from_dt <= elig_end AND s.thru_dt <= elig_end))"""
HAS_MULTIPLE_STAYS = "mbi IN (SELECT mbi FROM stays WHERE mbi IS NOT NULL GROUP BY mbi HAVING count(*) > 1)"

VALID_STAYS = (
    "(SELECT DISTINCT * FROM stays WHERE mbi IS NOT NULL AND from_dt <= thru_dt)"
)
COVERED_STAYS = f"(SELECT * FROM {VALID_STAYS} s WHERE {IS_COVERED})"
COHORT_STAYS = f"(SELECT * FROM stays s WHERE {HAS_MULTIPLE_STAYS} AND {IS_COVERED})"
MONTHS_OF_2023 = "(SELECT make_date(2023, month::INT, 1) AS month_start FROM range(1, 13) months(month))"


def pairs(stays: str) -> str:
    """Build a subquery that joins each SNF claim to every inpatient claim of the same member."""
    return f"""(
    SELECT s.*, s.from_dt - h.thru_dt AS gap, s.pcp_npi = h.pcp_npi AS same_provider
    FROM {stays} s JOIN {stays} h ON s.mbi = h.mbi WHERE s.{IS_SNF} AND h.{IS_INPATIENT})"""


def transfers(stays: str) -> str:
    """Build a subquery of the SNF transfers in ``stays``, each with its latest discharge and first readmission."""
    return f"""(
    WITH moved AS (
        SELECT s.*, h.stay_id AS inpatient_stay_id, (s.from_dt - h.thru_dt)::INT AS gap_days
        FROM {stays} s JOIN {stays} h ON s.mbi = h.mbi AND s.from_dt - h.thru_dt BETWEEN 0 AND 3
        WHERE s.{IS_SNF} AND h.{IS_INPATIENT}
        QUALIFY row_number() OVER (PARTITION BY s.stay_id ORDER BY h.thru_dt DESC, h.stay_id) = 1)
    SELECT s.*, h.stay_id AS readmission_stay_id, (h.from_dt - s.thru_dt)::INT AS days_to_readmission,
           h.stay_id IS NOT NULL AS readmitted
    FROM moved s LEFT JOIN (SELECT * FROM {stays} WHERE {IS_INPATIENT}) h
      ON s.mbi = h.mbi AND h.from_dt > s.from_dt AND h.from_dt BETWEEN s.thru_dt AND s.thru_dt + 30
    QUALIFY row_number() OVER (PARTITION BY s.stay_id ORDER BY h.from_dt, h.stay_id) = 1)"""


def member_counts_sql(discharged_condition: str, readmitted_condition: str) -> str:
    return f"""count(DISTINCT mbi) FILTER ({discharged_condition}) AS discharged_patients,
       count(DISTINCT mbi) FILTER ({readmitted_condition}) AS readmitted_patients"""


def top_providers_sql(counts_query: str) -> str:
    return f"""
SELECT pcp_npi, row_number() OVER (ORDER BY discharged_patients DESC, pcp_npi)::INT AS place,
       * EXCLUDE (pcp_npi)
FROM ({counts_query}) WHERE pcp_npi IS NOT NULL AND discharged_patients > 0 QUALIFY place <= 20
"""


READMISSION_RATE = "round_even(10000 * readmitted_patients / nullif(discharged_patients, 0), 0) / 100 AS readmission_rate"

STAYS_PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY loaded_at, stay_id)::INT AS place,
       stay_id, mbi, claim_type, from_dt, thru_dt, pcp_npi
FROM stays QUALIFY place <= 5
"""

STAY_COHORT_SQL = f"""
SELECT stay_id, mbi, copies,
       CASE WHEN mbi IS NULL THEN 'no_member' WHEN NOT {HAS_MULTIPLE_STAYS} THEN 'single_claim'
            WHEN NOT EXISTS (SELECT 1 FROM eligibility e WHERE e.mbi = s.mbi) THEN 'not_listed'
            WHEN NOT {IS_COVERED} THEN 'outside_period' ELSE 'kept' END AS outcome
FROM (SELECT *, count(*) AS copies FROM stays GROUP BY ALL) s
"""

SNF_STAY_ANALYSIS_SQL = f"""
SELECT {member_counts_sql("gap <= 3", "gap = -30")}, {READMISSION_RATE},
       avg(thru_dt - from_dt) FILTER (gap <= 3) AS average_length_of_stay
FROM {pairs(COHORT_STAYS)}
"""

SNF_TOP_PROVIDERS_SQL = top_providers_sql(
    f"""SELECT pcp_npi, {member_counts_sql("gap <= 3", "gap = 30")}
    FROM {pairs(COHORT_STAYS)} WHERE same_provider GROUP BY pcp_npi"""
)

SNF_TRANSFERS_SQL = f"""
SELECT stay_id, mbi, pcp_npi, from_dt, thru_dt, inpatient_stay_id, gap_days FROM {transfers(VALID_STAYS)}
"""

SNF_READMISSIONS_SQL = f"""
SELECT stay_id, mbi, thru_dt, readmission_stay_id, days_to_readmission FROM {transfers(VALID_STAYS)} WHERE readmitted
"""

SNF_READMISSION_RATE_SQL = f"""
SELECT {member_counts_sql("true", "readmitted")}, {READMISSION_RATE} FROM {transfers(COVERED_STAYS)} WHERE year(from_dt) = 2023
"""

SNF_LENGTH_OF_STAY_SQL = f"""
SELECT coalesce(month, '2023') AS period, count(*) AS transfers, avg(days) AS average_days,
       median(days)::DOUBLE AS median_days, max(days)::INT AS longest_days
FROM (SELECT strftime(thru_dt, '%Y-%m') AS month, thru_dt - from_dt AS days
      FROM {transfers(COVERED_STAYS)} WHERE year(thru_dt) = 2023)
GROUP BY ROLLUP (month) HAVING count(*) > 0
"""

PROVIDER_READMISSIONS_IN_YEAR_SQL = top_providers_sql(
    f"""SELECT pcp_npi, {member_counts_sql("true", "readmitted")}
    FROM {transfers(COVERED_STAYS)} WHERE year(from_dt) = 2023 GROUP BY pcp_npi"""
)

MONTHLY_ADMISSIONS_SQL = f"""
SELECT pcp_npi, month_start AS admission_month, count(*) FILTER (month(from_dt) = month(month_start)) AS admissions,
       CASE WHEN month(month_start) > 1
            THEN admissions - count(*) FILTER (month(from_dt) = month(month_start) - 1) END AS monthly_change,
       count(*) FILTER (month(from_dt) <= month(month_start)) AS year_to_date
FROM {COVERED_STAYS} JOIN {MONTHS_OF_2023} ON year(from_dt) = year(month_start)
WHERE {IS_INPATIENT} AND pcp_npi IS NOT NULL GROUP BY pcp_npi, month_start
"""

ADMISSIONS_PER_THOUSAND_SQL = f"""
SELECT month_start, count(DISTINCT e.mbi) AS covered_members, count(DISTINCT stay_id) AS admissions,
       1000 * admissions / nullif(covered_members, 0) AS per_thousand
FROM {MONTHS_OF_2023}
LEFT JOIN eligibility e ON month_start BETWEEN elig_start AND coalesce(elig_end, DATE '9999-12-31')
LEFT JOIN {VALID_STAYS} s ON s.mbi = e.mbi AND date_trunc('month', from_dt) = month_start AND {IS_INPATIENT}
GROUP BY month_start
"""

SNF_DAILY_CENSUS_SQL = f"""
SELECT census_date, count(DISTINCT mbi) AS residents, count(*) FILTER (from_dt = census_date) AS claims_started,
       count(*) FILTER (thru_dt = census_date) AS claims_ended
FROM (SELECT DATE '2023-01-01' + day::INT AS census_date FROM range(365) days(day))
LEFT JOIN (SELECT * FROM {VALID_STAYS} WHERE {IS_SNF}) ON census_date BETWEEN from_dt AND thru_dt
GROUP BY census_date
"""

STAY_GAP_DISTRIBUTION_SQL = f"""
SELECT gap::INT AS gap_days, count(*) AS pairs, count(*) FILTER (same_provider) AS same_provider_pairs,
       count(DISTINCT mbi) AS members
FROM {pairs("stays")} WHERE gap IS NOT NULL GROUP BY gap
"""

ELIGIBILITY_SPANS_SQL = """
WITH periods AS (
    SELECT DISTINCT mbi, elig_start, coalesce(elig_end, DATE '99999-01-01') AS elig_end
    FROM eligibility WHERE mbi IS NOT NULL AND elig_start <= coalesce(elig_end, elig_start)),
openers AS (
    SELECT DISTINCT mbi, elig_start AS span_start FROM periods p
    WHERE NOT EXISTS (SELECT 1 FROM periods o
                      WHERE o.mbi = p.mbi AND p.elig_start - 1 BETWEEN o.elig_start AND o.elig_end))
SELECT p.mbi, span_start, nullif(max(elig_end), DATE '99999-01-01') AS span_end, count(*) AS periods,
       (span_start - lag(max(elig_end)) OVER (PARTITION BY p.mbi ORDER BY span_start) - 1)::INT
           AS gap_days_before
FROM periods p ASOF JOIN openers o ON p.mbi = o.mbi AND elig_start >= span_start GROUP BY p.mbi, span_start
"""

CARE_EPISODES_SQL = f"""
WITH facility AS (SELECT * FROM {VALID_STAYS} WHERE {IS_SNF} OR {IS_INPATIENT}),
openers AS (
    SELECT DISTINCT mbi, from_dt AS episode_start FROM facility c
    WHERE NOT EXISTS (SELECT 1 FROM facility o
                      WHERE o.mbi = c.mbi AND o.from_dt < c.from_dt AND c.from_dt <= o.thru_dt + 3))
SELECT c.mbi, episode_start, max(thru_dt) AS episode_end,
       count(*) FILTER ({IS_INPATIENT}) AS inpatient_claims, count(*) FILTER ({IS_SNF}) AS snf_claims,
       (episode_start - lag(max(thru_dt)) OVER (PARTITION BY c.mbi ORDER BY episode_start))::INT
           AS days_since_previous
FROM facility c ASOF JOIN openers o ON c.mbi = o.mbi AND from_dt >= episode_start GROUP BY c.mbi, episode_start
"""

READMISSION_CHAINS_SQL = f"""
WITH RECURSIVE hospital AS (SELECT * FROM {VALID_STAYS} WHERE {IS_INPATIENT}),
links AS MATERIALIZED (
    SELECT c.stay_id, c.mbi, p.stay_id AS previous_stay_id
    FROM hospital c LEFT JOIN hospital p
      ON p.mbi = c.mbi AND p.from_dt < c.from_dt AND c.from_dt BETWEEN p.thru_dt AND p.thru_dt + 30
    QUALIFY row_number() OVER (PARTITION BY c.stay_id ORDER BY p.thru_dt DESC, p.stay_id) = 1),
chains AS (
    SELECT *, stay_id AS index_stay_id, 0 AS depth FROM links WHERE previous_stay_id IS NULL
    UNION ALL
    SELECT l.*, c.index_stay_id, c.depth + 1 FROM links l JOIN chains c ON l.previous_stay_id = c.stay_id)
SELECT * FROM chains
"""

MEMBER_PROVIDER_HISTORY_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY mbi ORDER BY from_dt, stay_id) AS position,
           position - row_number() OVER (PARTITION BY mbi, pcp_npi ORDER BY from_dt, stay_id) AS others_before
    FROM (SELECT DISTINCT * FROM stays WHERE mbi IS NOT NULL AND from_dt IS NOT NULL AND pcp_npi IS NOT NULL))
SELECT mbi, row_number() OVER runs::INT AS run_no, pcp_npi, min(from_dt) AS valid_from,
       lead(min(from_dt)) OVER runs AS valid_until, count(*) AS claim_count
FROM numbered GROUP BY mbi, pcp_npi, others_before WINDOW runs AS (PARTITION BY mbi ORDER BY min(position))
"""

READMISSION_FREE_CURVE_SQL = f"""
WITH followed AS (
    SELECT coalesce(thru_dt + days_to_readmission <= DATE '2024-06-30', false) AS returned,
           if(returned, days_to_readmission, DATE '2024-06-30' - thru_dt) AS days
    FROM {transfers(VALID_STAYS)} WHERE thru_dt <= DATE '2024-06-30'),
per_day AS (
    SELECT day_no::INT AS day_no, count(days) AS at_risk, count(*) FILTER (returned AND days = day_no) AS readmitted
    FROM range(31) calendar(day_no) LEFT JOIN followed ON days >= day_no GROUP BY day_no)
SELECT *, product(if(at_risk = 0, 1, 1 - readmitted / at_risk)) OVER (ORDER BY day_no) AS free_share FROM per_day
"""

PROVIDER_RISK_ADJUSTED_READMISSIONS_SQL = f"""
SELECT pcp_npi, count(*) AS transfers, count(*) FILTER (readmitted) AS observed, sum(rate) AS expected,
       observed / nullif(expected, 0) AS ratio
FROM (SELECT *, avg(readmitted::INT) OVER (PARTITION BY substring(diagnosis_code, 1, 3)) AS rate
      FROM {transfers(VALID_STAYS)})
WHERE pcp_npi IS NOT NULL GROUP BY pcp_npi
"""
