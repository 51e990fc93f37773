"""DuckDB reference queries for the expected output of the reporting jobs."""

CLAIM_DETAIL_COLUMNS = "claim_id, diagnosis_code, procedure_code, amount AS claim_amount, claim_dt AS claim_date"
TOTAL_AMOUNT = "sum(amount)::DECIMAL(28, 2) AS total_amount"
MEAN_AMOUNT = "sum(amount)::DOUBLE / count(amount)"

REPORTING_VIEWS_PUBLISH_SQL = """
SELECT claim_id, patient_id, provider_id, diagnosis_code, procedure_code,
       amount AS claim_amount, claim_dt AS claim_date,
       CASE WHEN patient_id IS NULL THEN 'missing' WHEN patient_id IN (SELECT patient_id FROM patients)
            THEN 'ok' ELSE 'unknown' END AS patient_link,
       CASE WHEN provider_id IS NULL THEN 'missing' WHEN provider_id IN (SELECT provider_id FROM providers)
            THEN 'ok' ELSE 'unknown' END AS provider_link
FROM billed_claims
"""

DASHBOARD_REFRESH_SQL = f"""
SELECT 'avg_claim_amount' AS tile, diagnosis_code AS label, {MEAN_AMOUNT} AS value
FROM billed_claims GROUP BY diagnosis_code
UNION ALL SELECT 'patient_count', age::VARCHAR, count(*) FROM patients GROUP BY age
UNION ALL SELECT 'total_claims', claim_dt::VARCHAR, count(*) FROM billed_claims GROUP BY claim_dt
UNION ALL SELECT 'claims_count', provider_name, count(*)
          FROM billed_claims LEFT JOIN providers USING (provider_id) GROUP BY provider_name
"""

EXPLORE_PATIENTS_SQL = f"SELECT p.*, {CLAIM_DETAIL_COLUMNS} FROM patients p LEFT JOIN billed_claims USING (patient_id)"

EXPLORE_CLAIMS_SQL = f"""
SELECT {CLAIM_DETAIL_COLUMNS}, patient_id, patient_name, age, gender
FROM billed_claims LEFT JOIN patients USING (patient_id)
"""

EXPLORE_PROVIDERS_SQL = f"""
SELECT provider_id, provider_name, {CLAIM_DETAIL_COLUMNS} FROM providers LEFT JOIN billed_claims USING (provider_id)
"""

CLAIMS_ROLLING_TREND_SQL = """
WITH days AS (
    SELECT claim_date, count(claim_id) AS total_claims
    FROM (SELECT unnest(generate_series(min(claim_dt), max(claim_dt), INTERVAL 1 DAY))::DATE AS claim_date
          FROM billed_claims)
    LEFT JOIN billed_claims ON claim_dt = claim_date GROUP BY claim_date)
SELECT d.*,
       (SELECT avg(total_claims) FROM days w WHERE w.claim_date BETWEEN d.claim_date - 6 AND d.claim_date
        HAVING count(*) = 7) AS average_7_days,
       sum(d.total_claims) OVER (ORDER BY d.claim_date)::BIGINT AS cumulative_claims,
       earlier.total_claims AS claims_year_before
FROM days d LEFT JOIN days earlier ON earlier.claim_date = d.claim_date - 364
"""

SPEND_BY_DEMOGRAPHICS_SQL = f"""
WITH labelled AS (
    SELECT patient_id, amount, coalesce(year(claim_dt)::VARCHAR, 'unknown') AS year,
           CASE WHEN age IS NULL OR age NOT BETWEEN 0 AND 119 THEN 'unknown' WHEN age < 18 THEN '0-17'
                WHEN age < 65 THEN '18-64' WHEN age < 75 THEN '65-74' WHEN age < 85 THEN '75-84'
                ELSE '85-119' END AS band,
           if(upper(gender) IN ('F', 'M', 'X'), upper(gender), 'unknown') AS letter
    FROM billed_claims LEFT JOIN patients USING (patient_id))
SELECT coalesce(year, 'all') AS claim_year, coalesce(band, 'all') AS age_band, coalesce(letter, 'all') AS gender,
       count(*) AS total_claims, count(DISTINCT patient_id) AS patients, {TOTAL_AMOUNT}
FROM labelled GROUP BY CUBE (year, band, letter) HAVING count(*) > 0
"""

HIGH_COST_PATIENTS_SQL = f"""
SELECT *, rank() OVER (year ORDER BY total_amount DESC) AS place,
       total_amount::DOUBLE / nullif(sum(total_amount) OVER year, 0)::DOUBLE AS spend_share
FROM (SELECT year(claim_dt)::INT AS claim_year, patient_id, age, count(*) AS total_claims, {TOTAL_AMOUNT}
      FROM billed_claims JOIN patients USING (patient_id)
      WHERE claim_dt IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
WINDOW year AS (PARTITION BY claim_year) QUALIFY place <= ceil(count(*) OVER year / 100)
"""

CLAIM_AMOUNT_OUTLIERS_SQL = """
SELECT claim_id, provider_id, procedure_code, amount AS claim_amount, median_amount,
       amount::DOUBLE / median_amount::DOUBLE AS times_median
FROM billed_claims
JOIN (SELECT procedure_code, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
      FROM billed_claims WHERE amount > 0 GROUP BY procedure_code HAVING count(*) >= 5) USING (procedure_code)
WHERE amount > 5 * median_amount::DECIMAL(28, 2)
"""

PROVIDER_SCORECARD_SQL = f"""
SELECT provider_id, provider_name, coalesce(total_claims, 0) AS total_claims, coalesce(seen, 0) AS patients,
       total_amount, average_patient_age, top_diagnosis_code
FROM providers
LEFT JOIN (SELECT provider_id, count(*) AS total_claims, {TOTAL_AMOUNT}
           FROM billed_claims GROUP BY ALL) USING (provider_id)
LEFT JOIN (SELECT provider_id, count(*) AS seen, avg(age) FILTER (age BETWEEN 0 AND 119) AS average_patient_age
           FROM (SELECT DISTINCT provider_id, patient_id FROM billed_claims) JOIN patients USING (patient_id)
           GROUP BY ALL) USING (provider_id)
LEFT JOIN (SELECT provider_id, diagnosis_code AS top_diagnosis_code
           FROM billed_claims WHERE diagnosis_code <> '' GROUP BY provider_id, diagnosis_code
           QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY count(*) DESC, diagnosis_code) = 1
          ) USING (provider_id)
"""

_PAGERANK_ITERATION = """
scores_{next} AS MATERIALIZED (
    SELECT provider_id, moves_in, moves_out,
           0.15 / count(*) OVER () + 0.85 * (
               coalesce(received, 0) + sum(if(moves_out = 0, score, 0)) OVER () / count(*) OVER ()) AS score
    FROM scores_{last} LEFT JOIN (
        SELECT target, sum(score / moves_out) AS received
        FROM moves JOIN scores_{last} ON provider_id = source GROUP BY target) ON target = provider_id)"""

PROVIDER_FLOW_RANK_SQL = f"""
WITH moves AS MATERIALIZED (
    SELECT lag(provider_id) OVER (PARTITION BY patient_id ORDER BY claim_dt, claim_id) AS source,
           provider_id AS target
    FROM billed_claims SEMI JOIN providers USING (provider_id)
    WHERE patient_id IS NOT NULL AND claim_dt IS NOT NULL QUALIFY source <> target),
scores_0 AS MATERIALIZED (
    SELECT provider_id, (SELECT count(*) FROM moves WHERE target = provider_id) AS moves_in,
           (SELECT count(*) FROM moves WHERE source = provider_id) AS moves_out, 1 / count(*) OVER () AS score
    FROM providers),
{",".join(_PAGERANK_ITERATION.format(last=step, next=step + 1) for step in range(20))}
SELECT * FROM scores_20
"""
