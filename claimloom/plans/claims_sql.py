"""DuckDB reference queries for the claims jobs."""


def payer_date(column: str) -> str:
    """Return SQL that parses ``column`` as a year/day/month date, or yields null if it is invalid."""
    year, day, month = (
        f"try_cast(split_part({column}, '/', {part}) AS INT)" for part in (1, 2, 3)
    )
    matches_format = f"regexp_full_match({column}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') AND {year} > 0"
    return f"CASE WHEN {matches_format} THEN try_cast(printf('%04d-%02d-%02d', {year}, {month}, {day}) AS DATE) END"


def normalized(code: str) -> str:
    return f"upper(regexp_replace({code}, '[^A-Za-z0-9]', '', 'g'))"


def code_list(name: str) -> str:
    return (
        f"(SELECT code FROM code_lists WHERE list_name = '{name}' AND code IS NOT NULL)"
    )


CPT = "(SELECT code FROM valid_cpt_codes)"
ICD = code_list("ICD")

DATED_CLAIMS_SUBQUERY = f"""(
    SELECT *, split_part(diagnosis_codes, '^', 1) AS principal_diagnosis_code,
           {payer_date("date_service")} AS own_date,
           coalesce(own_date, {payer_date("column7")}) AS service_date,
           {payer_date("date_received")} AS received_date
    FROM claims)"""

CURRENT_CLAIMS_SUBQUERY = f"""(
    SELECT * FROM {DATED_CLAIMS_SUBQUERY}
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at DESC) = 1)"""

TOP_PROCEDURES_SUBQUERY = """(
    SELECT row_number() OVER (ORDER BY count(*) DESC, code)::INT AS place, code, count(*) AS n
    FROM claims JOIN valid_cpt_codes ON procedure_code = code GROUP BY code QUALIFY place <= 5)"""

TOP_DIAGNOSES_SUBQUERY = f"""(
    SELECT row_number() OVER (ORDER BY count(*) DESC, code)::INT AS place, code, count(*) AS n
    FROM claims JOIN {ICD} ON split_part(diagnosis_codes, '^', 1) = code GROUP BY code QUALIFY place <= 5)"""

MOST_FREQUENT_PROCEDURE_SUBQUERY = """(
    SELECT 1 AS place, procedure_code AS code, count(*) AS n
    FROM claims WHERE procedure_code IS NOT NULL GROUP BY procedure_code ORDER BY n DESC, code LIMIT 1)"""

CLAIMS_AUDIT_SQL = f"""
SELECT 'top_procedure' AS finding, place, code::VARCHAR AS code, n::DOUBLE AS value FROM {TOP_PROCEDURES_SUBQUERY}
UNION ALL SELECT 'top_diagnosis', * FROM {TOP_DIAGNOSES_SUBQUERY}
UNION ALL SELECT 'most_frequent_procedure', place, code::VARCHAR, n FROM {MOST_FREQUENT_PROCEDURE_SUBQUERY}
UNION ALL SELECT 'patients_with_top_procedure', 1, NULL, count(DISTINCT patient_id)
          FROM claims WHERE procedure_code IN (SELECT code FROM {TOP_PROCEDURES_SUBQUERY})
UNION ALL SELECT 'missing_procedure_percent', 1, NULL,
                 100 * (count(*) - count(procedure_code)) / nullif(count(*), 0) FROM claims
UNION ALL SELECT 'unreadable_service_date', 1, NULL, count(*) FROM {DATED_CLAIMS_SUBQUERY} WHERE own_date IS NULL
UNION ALL SELECT 'received_before_service', 1, NULL, count(*) FROM {DATED_CLAIMS_SUBQUERY}
          WHERE received_date < own_date
"""

CLAIMS_TYPED_LOAD_SQL = f"""
SELECT claim_id, patient_id, principal_diagnosis_code, procedure_code, service_date, received_date,
       own_date IS NULL AND service_date IS NOT NULL AS repaired,
       CASE WHEN patient_id IS NULL OR trim(patient_id, ' ') = '' THEN 'no_patient'
            WHEN service_date IS NULL THEN 'no_service_date'
            WHEN received_date IS NULL THEN 'no_received_date'
            WHEN received_date < service_date THEN 'received_before_service'
            ELSE 'accepted' END AS status
FROM {DATED_CLAIMS_SUBQUERY}
"""

CLAIMS_RECEIVED_BEFORE_SERVICE_SQL = f"""
SELECT claim_id, own_date AS service_date, received_date, (own_date - received_date)::INT AS days_early
FROM {DATED_CLAIMS_SUBQUERY} WHERE received_date < own_date
"""

CLAIMS_DICTIONARY_VIOLATIONS_SQL = f"""
WITH c AS {DATED_CLAIMS_SUBQUERY}, found(column_name, rule, violations) AS (
    SELECT 'patient_id', 'not_null', count(*) FROM c WHERE patient_id IS NULL
    UNION ALL SELECT 'claim_id', 'not_null', count(*) FROM c WHERE claim_id IS NULL
    UNION ALL SELECT 'procedure_code', 'not_null', count(*) FROM c WHERE procedure_code IS NULL
    UNION ALL SELECT 'date_service', 'not_null', count(*) FROM c WHERE date_service IS NULL
    UNION ALL SELECT 'date_received', 'not_null', count(*) FROM c WHERE date_received IS NULL
    UNION ALL SELECT 'date_service', 'type', count(date_service) FROM c WHERE own_date IS NULL
    UNION ALL SELECT 'date_received', 'type', count(date_received) FROM c WHERE received_date IS NULL
    UNION ALL SELECT 'claim_id', 'unique', count(*) - count(DISTINCT claim_id) FROM c
    UNION ALL SELECT 'column7', 'undeclared', count(column7) FROM c)
SELECT *, 100 * violations / (SELECT nullif(count(*), 0) FROM claims) AS violation_percent FROM found
"""

INVALID_PROCEDURE_CODES_SQL = f"""
SELECT procedure_code, count(*) AS claim_rows, count(DISTINCT patient_id) AS patients,
       100 * count(*) / (SELECT count(procedure_code) FROM claims) AS percent_of_coded
FROM claims WHERE procedure_code IS NOT NULL AND procedure_code NOT IN {CPT} GROUP BY procedure_code
"""

INVALID_DIAGNOSIS_CODES_SQL = f"""
WITH pieces AS (
    SELECT unnest(string_split(diagnosis_codes, '^')) AS piece,
           generate_subscripts(string_split(diagnosis_codes, '^'), 1) AS position
    FROM claims),
invalid AS (
    SELECT piece, {normalized("piece")} AS plain, count(*) AS occurrences,
           count(*) FILTER (position = 1) AS as_principal
    FROM pieces WHERE piece <> '' AND piece NOT IN {ICD} GROUP BY piece)
SELECT piece AS code, occurrences, as_principal, arg_max(icd.code, length(icd.code)) AS suggested_code
FROM invalid LEFT JOIN {ICD} icd ON length(icd.code) >= 3 AND starts_with(plain, icd.code)
GROUP BY piece, occurrences, as_principal
"""

TOP_DIAGNOSES_NORMALIZED_SQL = f"""
SELECT plain AS principal_diagnosis_code, row_number() OVER (ORDER BY count(*) DESC, plain)::INT AS place,
       count(*) AS claim_count, count(DISTINCT patient_id) AS patients,
       count(*) FILTER (plain <> written) AS recovered_claims
FROM (SELECT patient_id, principal_diagnosis_code AS written, {normalized("written")} AS plain
      FROM {CURRENT_CLAIMS_SUBQUERY})
WHERE plain <> '' AND plain IN {ICD} GROUP BY plain QUALIFY place <= 5
"""

TOP_PROCEDURES_PER_DIAGNOSIS_SQL = f"""
SELECT principal_diagnosis_code,
       row_number() OVER (diagnosis ORDER BY count(*) DESC, procedure_code)::INT AS place,
       procedure_code, count(*) AS claim_count, count(*) / sum(count(*)) OVER diagnosis AS share
FROM {CURRENT_CLAIMS_SUBQUERY} WHERE procedure_code IN {CPT} AND principal_diagnosis_code IN {ICD}
GROUP BY principal_diagnosis_code, procedure_code
WINDOW diagnosis AS (PARTITION BY principal_diagnosis_code) QUALIFY place <= 5
"""

CLAIM_LAG_TRIANGLE_SQL = f"""
SELECT *, sum(claim_count) OVER (PARTITION BY service_month ORDER BY lag_months)::BIGINT AS cumulative_claims,
       cumulative_claims / sum(claim_count) OVER (PARTITION BY service_month) AS completion
FROM (SELECT date_trunc('month', service_date)::DATE AS service_month,
             date_diff('month', service_date, received_date)::INT AS lag_months, count(*) AS claim_count
      FROM {CURRENT_CLAIMS_SUBQUERY} WHERE received_date >= service_date GROUP BY ALL)
"""

DOUBLE_BILLED_SERVICES_SQL = f"""
SELECT patient_id, procedure_code, service_date, count(*) AS claim_count,
       min(claim_id) AS first_claim_id, max(claim_id) AS last_claim_id
FROM {CURRENT_CLAIMS_SUBQUERY} WHERE service_date IS NOT NULL AND procedure_code IN {CPT} AND patient_id <> ''
GROUP BY ALL HAVING count(*) > 1
"""

_CHANGED_FIELD_EXPRS = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER versions, '{name}', NULL)"
    for name in (
        "patient_id",
        "diagnosis_codes",
        "procedure_code",
        "date_service",
        "date_received",
        "column7",
    )
)

CLAIM_CORRECTIONS_SQL = f"""
SELECT claim_id, row_number() OVER versions AS version_no, loaded_at,
       (loaded_at::DATE - lag(loaded_at::DATE) OVER versions)::INT AS days_later,
       concat_ws(',', {_CHANGED_FIELD_EXPRS}) AS changed_fields
FROM (SELECT DISTINCT * FROM claims)
WINDOW versions AS (PARTITION BY claim_id ORDER BY loaded_at) QUALIFY version_no > 1
"""

DIAGNOSIS_ITEMSETS_SQL = f"""
WITH RECURSIVE items AS MATERIALIZED (
    SELECT DISTINCT * FROM (SELECT claim_id, unnest(string_split(diagnosis_codes, '^')) AS code
                            FROM {CURRENT_CLAIMS_SUBQUERY})
    WHERE code IN {ICD}),
baskets AS MATERIALIZED (SELECT count(DISTINCT claim_id) AS n FROM items),
frequent AS (
    SELECT claim_id, code AS codes, code AS last_code, 1 AS set_size FROM items
    QUALIFY count(*) OVER (PARTITION BY code) >= (SELECT greatest(10, n / 2000) FROM baskets)
    UNION ALL
    SELECT claim_id, codes || '^' || code, code, set_size + 1
    FROM frequent JOIN items USING (claim_id) WHERE code > last_code
    QUALIFY count(*) OVER (PARTITION BY codes, code) >= (SELECT greatest(10, n / 2000) FROM baskets))
SELECT codes, set_size, count(*) AS claim_count, count(*) / (SELECT n FROM baskets) AS support
FROM frequent GROUP BY codes, set_size
"""

COMORBIDITY_PAIRS_SQL = f"""
WITH has AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS n
    FROM (SELECT DISTINCT mrn, code FROM diagnoses WHERE mrn IS NOT NULL AND code IN {code_list("CCM")}))
SELECT a.code AS code_a, b.code AS code_b, count(*) AS patients, a.n AS patients_a, b.n AS patients_b,
       count(*) * (SELECT count(DISTINCT mrn) FROM has) / (a.n * b.n) AS lift
FROM has a JOIN has b ON a.mrn = b.mrn AND a.code < b.code
GROUP BY a.code, b.code, a.n, b.n HAVING count(*) >= 3
"""
