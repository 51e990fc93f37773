"""DuckDB reference queries for the enrollment jobs."""

from claimloom.plans.claims_sql import CURRENT_CLAIMS_SUBQUERY, code_list, normalized
from claimloom.plans.rosters_sql import (
    EMAIL_PRIORITY_ORDER,
    IS_EXCLUDED,
    RENAMED_EXPORT,
    blank,
    capitalize_sql,
    digits_only_sql,
    first_row_per_mrn_sql,
)

CCM, RPM = code_list("CCM"), code_list("RPM")
DEVICE_CODE_MAPPINGS = "(SELECT code, data_point FROM code_lists WHERE list_name = 'DEVICE' AND data_point IS NOT NULL)"

FAILS_PRIMARY_PAYER = "coalesce(primary_insurance NOT LIKE 'MEDICARE%', false)"
FAILS_SECONDARY_PAYER = """(
    coalesce(secondary_insurance, '') = ''
    OR regexp_matches(secondary_insurance, 'TRICARE|ChampVA|MEDICAID|BLUE CROSS BLUE SHIELD SC'))"""
JOINED_CODES = """(
    pat_def_diag_1_code || ',' || pat_def_diag_2_code || ',' || pat_def_diag_3_code || ','
    || pat_def_diag_4_code || ',' || pat_last_vst_diagnosis_codes)"""
COMPACTED_CODES = f"replace(regexp_replace({JOINED_CODES}, ',+', ',', 'g'), ' ', '')"

CONTACT_BY_FULL_NAME = f"""(
    SELECT provider_name, email AS provider_email, signature AS provider_signature FROM providers
    QUALIFY row_number() OVER (PARTITION BY provider_name ORDER BY {EMAIL_PRIORITY_ORDER}, signature NULLS FIRST) = 1)"""

SCREENED_PATIENTS = f"""(
    SELECT * REPLACE (coalesce(nullif(email, ''), 'enroll+' || mrn || '@example.org') AS email)
    FROM {first_row_per_mrn_sql(RENAMED_EXPORT)}
    WHERE NOT ({blank("mrn")} OR {IS_EXCLUDED} OR {FAILS_PRIMARY_PAYER} OR {FAILS_SECONDARY_PAYER}))"""

CODES_AS_WRITTEN = f"(SELECT DISTINCT row_id, unnest(string_split({COMPACTED_CODES}, ',')) AS code FROM {RENAMED_EXPORT})"


def device(data_point: str) -> str:
    return f"""CASE {data_point} WHEN 'Blood Pressure' THEN 'Blood Pressure Monitor'
        WHEN 'Blood Glucose' THEN 'Glucose Meter' WHEN 'Oxygen Satuation' THEN 'Pulse Oximeter' END"""


def program_qualification_sql(codes_table: str) -> str:
    """Return SQL that derives the program columns for each ``row_id`` from a table of its distinct codes."""
    return f"""(
    SELECT * FROM (
        SELECT row_id, string_agg(code, ', ' ORDER BY code) AS combined_diagnoses,
               string_agg(code, ', ' ORDER BY code) FILTER (is_ccm) AS ccm_filtered_diagnoses,
               CASE WHEN count(*) FILTER (is_ccm) >= 2 THEN 'CCM' END AS ccm_qualified,
               string_agg(code, ', ' ORDER BY code) FILTER (is_rpm) AS rpm_filtered_diagnoses,
               CASE WHEN bool_or(is_rpm) THEN 'RPM' END AS rpm_qualified
        FROM (SELECT *, code IN {CCM} AS is_ccm, code IN {RPM} AS is_rpm FROM {codes_table}) GROUP BY row_id)
    LEFT JOIN (
        SELECT row_id, first(data_point ORDER BY code, data_point) AS rpm_data_point
        FROM {codes_table} JOIN {DEVICE_CODE_MAPPINGS} USING (code) WHERE code IN {RPM} GROUP BY row_id) USING (row_id))"""


CARE_ENROLLMENT_SQL = f"""
SELECT {capitalize_sql("first_name")} AS first_name, {capitalize_sql("last_name")} AS last_name, mrn,
       provider_first_name, provider_last_name, pat_dob, email, address_line1, address_line2, city, state, zip,
       coalesce(nullif(cell_phone, ''), regexp_replace(home_phone, '[-() ]', '', 'g')) AS home_phone,
       cell_phone, primary_insurance, secondary_insurance, provider_email, provider_signature,
       '2024-07-01' AS enrollment_date, combined_diagnoses, ccm_filtered_diagnoses, ccm_qualified,
       rpm_filtered_diagnoses, rpm_qualified,
       if(rpm_qualified = 'RPM', 'Monitoring Physiological Data', NULL) AS rpm_monitoring_reason,
       {device("rpm_data_point")} AS rpm_device, rpm_data_point
FROM {SCREENED_PATIENTS} JOIN {program_qualification_sql(CODES_AS_WRITTEN)} USING (row_id)
LEFT JOIN {CONTACT_BY_FULL_NAME} ON provider_name = provider_first_name || ' ' || provider_last_name
WHERE coalesce(ccm_qualified, rpm_qualified) IS NOT NULL
"""

ENROLLMENT_LETTER_LIST_SQL = f"""
SELECT first_name, last_name, address_line1, address_line2, city, state, zip,
       provider_first_name, provider_last_name, provider_email, provider_signature
FROM ({CARE_ENROLLMENT_SQL})
"""

ENROLLMENT_DUPLICATE_EMAILS_SQL = f"""
SELECT email, count(*) AS duplicate_count FROM {SCREENED_PATIENTS} GROUP BY email HAVING count(*) > 1
"""

_CODES_AS_INTENDED = f"""(
    SELECT DISTINCT * FROM (
        SELECT row_id, unnest(string_split(replace(listed, ' ', ''), ',')) AS code
        FROM (SELECT row_id, unnest([pat_def_diag_1_code, pat_def_diag_2_code, pat_def_diag_3_code,
                                     pat_def_diag_4_code, pat_last_vst_diagnosis_codes]) AS listed
              FROM enrollment_import))
    WHERE code <> '')"""

CARE_ENROLLMENT_INTENDED_SQL = f"""
SELECT mrn, coalesce({digits_only_sql("home_phone")}, {digits_only_sql("cell_phone")}) AS home_phone, combined_diagnoses,
       ccm_filtered_diagnoses, ccm_qualified, rpm_filtered_diagnoses, rpm_qualified, rpm_data_point,
       if(rpm_data_point = 'Oxygen Saturation', 'Pulse Oximeter', {device("rpm_data_point")}) AS rpm_device
FROM {first_row_per_mrn_sql(RENAMED_EXPORT)} JOIN {program_qualification_sql(_CODES_AS_INTENDED)} USING (row_id)
WHERE NOT ({blank("mrn")} OR {IS_EXCLUDED} OR {blank("secondary_insurance")})
  AND primary_insurance ILIKE 'medicare%' AND coalesce(ccm_qualified, rpm_qualified) IS NOT NULL
  AND NOT regexp_matches(lower(secondary_insurance), 'tricare|champva|medicaid|blue cross blue shield sc')
"""

ENROLLMENT_RULE_CHANGES_SQL = f"""
SELECT mrn, nullif(concat_ws('+', w.ccm_qualified, w.rpm_qualified), '') AS programs_before,
       w.rpm_device AS device_before,
       nullif(concat_ws('+', i.ccm_qualified, i.rpm_qualified), '') AS programs_after,
       i.rpm_device AS device_after,
       CASE WHEN w.mrn IS NULL THEN 'gained' WHEN i.mrn IS NULL THEN 'lost'
            WHEN programs_before <> programs_after THEN 'other_programs' ELSE 'other_device' END AS change
FROM ({CARE_ENROLLMENT_SQL}) w FULL JOIN ({CARE_ENROLLMENT_INTENDED_SQL}) i USING (mrn)
WHERE programs_before IS DISTINCT FROM programs_after OR device_before IS DISTINCT FROM device_after
"""

ENROLLMENT_FUNNEL_SQL = f"""
WITH judged AS (
    SELECT CASE WHEN {IS_EXCLUDED} THEN 1 WHEN row_id > min(row_id) OVER (PARTITION BY mrn) THEN 2
                WHEN {blank("mrn")} THEN 3 WHEN {FAILS_PRIMARY_PAYER} THEN 4 WHEN {FAILS_SECONDARY_PAYER} THEN 5
                WHEN {JOINED_CODES} IS NULL THEN 6 WHEN coalesce(ccm_qualified, rpm_qualified) IS NULL THEN 7
                ELSE 8 END AS lost_at
    FROM {RENAMED_EXPORT} LEFT JOIN {program_qualification_sql(CODES_AS_WRITTEN)} USING (row_id)),
stages(stage_no, stage) AS (
    VALUES (1, 'excluded'), (2, 'duplicate'), (3, 'blank_mrn'), (4, 'primary_plan'), (5, 'secondary_plan'),
           (6, 'null_diagnosis'), (7, 'unqualified'))
SELECT stage_no, stage, count(lost_at) AS rows_in, count(*) FILTER (lost_at = stage_no) AS rows_removed,
       count(*) FILTER (lost_at > stage_no) AS rows_out
FROM stages LEFT JOIN judged ON lost_at >= stage_no GROUP BY ALL
"""

RPM_DEVICE_DEMAND_SQL = f"""
WITH needs AS (
    SELECT *, count(*) OVER (PARTITION BY row_id) AS patient_needs
    FROM (SELECT DISTINCT row_id, state, data_point
          FROM {SCREENED_PATIENTS} JOIN {CODES_AS_WRITTEN} USING (row_id) JOIN {DEVICE_CODE_MAPPINGS} USING (code)
          WHERE code IN {RPM}))
SELECT state, data_point, {device("data_point")} AS device, count(*) AS patients,
       count(*) FILTER (patient_needs = 1) AS sole_need_patients
FROM needs GROUP BY state, data_point
"""

PROGRAM_CANDIDATES_FROM_CLAIMS_SQL = f"""
WITH codes AS (
    SELECT DISTINCT patient_id, {normalized("unnest(string_split(diagnosis_codes, '^'))")} AS code
    FROM {CURRENT_CLAIMS_SUBQUERY} ANTI JOIN enrollment_import ON patient_id = patient_chart_nbr
    ANTI JOIN exclusions ON patient_id = mrn WHERE NOT {blank("patient_id")})
SELECT patient_id, count(*) FILTER (code IN {CCM}) AS ccm_codes, count(*) FILTER (code IN {RPM}) AS rpm_codes,
       ccm_codes >= 2 AS ccm_qualified, rpm_codes >= 1 AS rpm_qualified
FROM codes WHERE code <> '' GROUP BY patient_id HAVING ccm_qualified OR rpm_qualified
"""

DUPLICATE_PATIENT_CANDIDATES_SQL = f"""
WITH people AS (
    SELECT mrn, pat_dob, substring(zip, 1, 5) AS zip,
           string_split(lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')), '') AS name
    FROM {first_row_per_mrn_sql(RENAMED_EXPORT)}
    WHERE NOT ({" OR ".join(map(blank, ["mrn", "first_name", "last_name", "pat_dob", "zip"]))})),
-- levenshtein counts bytes, so each pair's characters are first replaced by one-byte stand-ins.
pairs AS (
    SELECT a.mrn AS mrn_a, b.mrn AS mrn_b, a.name AS name_a, b.name AS name_b,
           list_sort(list_distinct(a.name || b.name)) AS letters
    FROM people a JOIN people b ON a.pat_dob = b.pat_dob AND a.zip = b.zip AND a.mrn < b.mrn)
SELECT mrn_a, mrn_b,
       levenshtein(array_to_string([chr(list_position(letters, c)) FOR c IN name_a], ''),
                   array_to_string([chr(list_position(letters, c)) FOR c IN name_b], ''))::INT AS name_distance
FROM pairs WHERE name_distance <= 2
"""
