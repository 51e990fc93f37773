"""DuckDB reference queries for the expected output of the roster jobs."""


def blank(column: str) -> str:
    return f"(coalesce(trim({column}, ' '), '') = '')"


def capitalize_sql(column: str) -> str:
    return f"upper(substring({column}, 1, 1)) || lower(substring({column}, 2))"


def digits_only_sql(column: str) -> str:
    return f"nullif(regexp_replace({column}, '[^0-9]', '', 'g'), '')"


def first_row_per_mrn_sql(table: str) -> str:
    return (
        f"(SELECT * FROM {table} QUALIFY row_id = min(row_id) OVER (PARTITION BY mrn))"
    )


IS_EXCLUDED = "coalesce(mrn IN (SELECT mrn FROM exclusions), false)"
IS_SECONDARY_REJECTED = "regexp_matches(lower(secondary_insurance), 'tricare|champva|medicaid|bcbs of south carolina')"
COMBINED_ADDRESS = "concat(address_line1, chr(13), chr(10), address_line2)"
EMAIL_PRIORITY_ORDER = "coalesce(email, '') = '', email NULLS FIRST"

RENAMED_EXPORT = """(
    SELECT row_id, patient_chart_nbr AS mrn, pat_first_name AS first_name, pat_last_name AS last_name,
           pat_cv1_plan_name AS primary_insurance, pat_cv2_plan_name AS secondary_insurance,
           pat_home_phone AS home_phone, pat_home_phone_num AS cell_phone, pat_email AS email,
           pat_home_addr_line1 AS address_line1, pat_home_addr_line2 AS address_line2,
           pat_home_addr_city AS city, pat_home_addr_st AS state, pat_home_addr_zip AS zip,
           pat_assigned_prov_first_name AS provider_first_name,
           pat_assigned_prov_last_name AS provider_last_name, pat_dob, pat_def_diag_1_code,
           pat_def_diag_2_code, pat_def_diag_3_code, pat_def_diag_4_code, pat_last_vst_diagnosis_codes
    FROM enrollment_import)"""

RECORDED_CODES = """(
    SELECT mrn, string_agg(code, ', ' ORDER BY code) AS diagnosis_codes
    FROM diagnoses WHERE mrn IS NOT NULL AND code IS NOT NULL GROUP BY mrn)"""

PROVIDER_NAME_PARTS = """
    split_part(provider_name, ' ', 1) AS provider_first_name,
    CASE WHEN contains(provider_name, ' ') THEN substring(provider_name, strpos(provider_name, ' ') + 1) END
        AS provider_last_name"""

EMAIL_BY_NAME_PARTS = f"""(
    SELECT first_name AS provider_first_name, last_name AS provider_last_name, email AS provider_email
    FROM providers QUALIFY row_number() OVER (PARTITION BY first_name, last_name ORDER BY {EMAIL_PRIORITY_ORDER}) = 1)"""

ROSTER_ROW_OUTCOMES_SQL = f"""
SELECT row_id, mrn, first_row_id,
       CASE WHEN {IS_EXCLUDED} THEN 'excluded'
            WHEN row_id <> first_row_id THEN 'duplicate'
            WHEN primary_insurance NOT ILIKE 'medicare%' THEN 'primary_plan'
            WHEN secondary_insurance IS NULL OR {IS_SECONDARY_REJECTED} THEN 'secondary_plan'
            WHEN NOT contains(diagnosis_codes, ',') THEN 'one_diagnosis'
            ELSE 'kept' END AS outcome
FROM (SELECT *, min(row_id) OVER (PARTITION BY mrn) AS first_row_id FROM patient_roster)
LEFT JOIN {RECORDED_CODES} USING (mrn)
"""

ROSTER_CLEANUP_SQL = f"""
WITH kept AS (
    SELECT * REPLACE (regexp_replace(home_phone, '[-() ]', '', 'g') AS home_phone), {PROVIDER_NAME_PARTS},
           {COMBINED_ADDRESS} AS combined_address
    FROM patient_roster LEFT JOIN {RECORDED_CODES} USING (mrn)
    WHERE row_id IN (SELECT row_id FROM ({ROSTER_ROW_OUTCOMES_SQL}) WHERE outcome = 'kept'))
SELECT * REPLACE (
    {capitalize_sql("first_name")} AS first_name, {capitalize_sql("last_name")} AS last_name,
    if({blank("cell_phone")}, home_phone, cell_phone) AS main_phone,
    if({blank("email")}, concat('mockdata+', mrn, '@example.org'), email) AS email,
    if({blank("insurance_id")}, 'N/A', insurance_id) AS insurance_id,
    if({blank("secondary_insurance_id")}, 'N/A', secondary_insurance_id) AS secondary_insurance_id)
FROM kept LEFT JOIN {EMAIL_BY_NAME_PARTS} USING (provider_first_name, provider_last_name)
"""

ROSTER_MAIL_LIST_SQL = f"""
SELECT first_name, last_name, address_line1, address_line2, city, state, zip FROM ({ROSTER_CLEANUP_SQL})
"""

ROSTER_DUPLICATE_EMAILS_SQL = f"""
SELECT email, count(*) AS duplicate_count FROM ({ROSTER_CLEANUP_SQL}) GROUP BY email HAVING count(*) > 1
"""

PATIENT_DIAGNOSIS_LISTS_SQL = f"""
WITH pieces AS (
    SELECT DISTINCT mrn, nullif(unnest(string_split(replace(code, ' ', ''), ',')), '') AS piece FROM diagnoses),
canonical AS (
    SELECT mrn, coalesce(string_agg(piece, ', ' ORDER BY piece), '') AS canonical_codes,
           count(piece)::INT AS distinct_codes
    FROM pieces GROUP BY mrn)
SELECT mrn, diagnosis_codes, len(string_split(diagnosis_codes, ','))::INT AS code_count,
       canonical_codes, distinct_codes
FROM {RECORDED_CODES} JOIN canonical USING (mrn)
"""

ROSTER_CLEANUP_INTENDED_SQL = f"""
SELECT mrn, row_id, canonical_codes AS diagnosis_codes,
       {digits_only_sql("home_phone")} AS home_phone, {digits_only_sql("cell_phone")} AS cell_phone,
       coalesce({digits_only_sql("main_phone")}, {digits_only_sql("cell_phone")}, {digits_only_sql("home_phone")}) AS main_phone
FROM {first_row_per_mrn_sql("patient_roster")} JOIN ({PATIENT_DIAGNOSIS_LISTS_SQL}) USING (mrn)
WHERE NOT {IS_EXCLUDED} AND primary_insurance ILIKE 'medicare%' AND distinct_codes >= 2
  AND NOT {blank("secondary_insurance")} AND NOT {IS_SECONDARY_REJECTED}
"""

ROSTER_EXTRACT_EXPORT_SQL = f"""
SELECT unnest(['csv', 'parquet']) AS file_format, row_id, mrn, first_name, last_name, address_line2,
       city, state, zip, {COMBINED_ADDRESS} AS combined_address
FROM patient_roster
"""

PROVIDER_DIRECTORY_GAPS_SQL = f"""
WITH matches AS (
    SELECT 'patient_roster' AS source, r.provider_name, r.roster_rows, p.provider_id, p.email
    FROM (SELECT provider_name, count(*) AS roster_rows, {PROVIDER_NAME_PARTS}
          FROM patient_roster GROUP BY provider_name) r
    LEFT JOIN providers p ON p.first_name = provider_first_name AND p.last_name = provider_last_name
    UNION ALL
    SELECT 'enrollment_import', provider_name, roster_rows, provider_id, email
    FROM (SELECT provider_first_name || ' ' || provider_last_name AS provider_name, count(*) AS roster_rows
          FROM {RENAMED_EXPORT} GROUP BY ALL)
    LEFT JOIN providers USING (provider_name))
SELECT source, provider_name, roster_rows, count(provider_id) AS directory_rows,
       count(DISTINCT email) FILTER (email <> '') AS emails,
       CASE WHEN directory_rows = 0 THEN 'not_listed' WHEN emails = 0 THEN 'no_email'
            ELSE 'ambiguous' END AS problem
FROM matches WHERE provider_name IS NOT NULL GROUP BY source, provider_name, roster_rows HAVING emails <> 1
"""

_FIELD_DIFF_EXPRS = ", ".join(
    f"if(lower(trim(coalesce(r.{name}, ''), ' ')) <> lower(trim(coalesce(e.{name}, ''), ' ')), '{name}', NULL)"
    for name in (
        "first_name",
        "last_name",
        "primary_insurance",
        "secondary_insurance",
        "email",
        "zip",
    )
)

ROSTER_RECONCILIATION_SQL = f"""
WITH compared AS (
    SELECT mrn, r.row_id AS roster_row_id, e.row_id AS import_row_id,
           CASE WHEN r.mrn = e.mrn THEN nullif(concat_ws(',', {_FIELD_DIFF_EXPRS}), '') END AS differing_fields
    FROM {first_row_per_mrn_sql("patient_roster")} r FULL JOIN {first_row_per_mrn_sql(RENAMED_EXPORT)} e USING (mrn))
SELECT mrn, roster_row_id, import_row_id,
       CASE WHEN import_row_id IS NULL THEN 'roster_only' WHEN roster_row_id IS NULL THEN 'import_only'
            WHEN differing_fields IS NULL THEN 'same' ELSE 'different' END AS status,
       differing_fields
FROM compared WHERE NOT {blank("mrn")}
"""

ROSTER_CONTACT_CLUSTERS_SQL = f"""
WITH RECURSIVE roster AS (SELECT * FROM patient_roster WHERE NOT {blank("mrn")}),
contacts AS MATERIALIZED (
    SELECT * FROM (
        SELECT mrn, lower(trim(email, ' ')) AS contact FROM roster WHERE contains(email, '@')
        UNION SELECT mrn, {digits_only_sql("home_phone")} AS phone FROM roster WHERE length(phone) = 10
        UNION SELECT mrn, {digits_only_sql("cell_phone")} AS phone FROM roster WHERE length(phone) = 10)
    QUALIFY count(*) OVER (PARTITION BY contact) <= 10),
reaches(mrn, other) AS (
    SELECT mrn, mrn FROM roster
    UNION
    SELECT r.mrn, b.mrn FROM reaches r JOIN contacts a ON a.mrn = r.other JOIN contacts b USING (contact))
SELECT mrn, min(other) AS cluster_mrn, count(*) AS cluster_size FROM reaches GROUP BY mrn
"""
