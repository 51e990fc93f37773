"""Build the care programme enrollment list from a clinic system's export."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.codes import code_set, concat_codes, format_code_list
from claimloom.functions.contact import phone_digits, preferred_phone, strip_phone
from claimloom.functions.dates import enrollment_date
from claimloom.functions.programs import (
    assign_device,
    ccm_flag,
    monitoring_reason,
    rpm_flag,
)
from claimloom.functions.text import is_blank, is_empty
from claimloom.operators.frames import (
    add_missing_columns,
    delete_where,
    first_matching_reason,
    keep_present,
    rename_if_present,
)
from claimloom.operators.ranking import collapse_by_key
from claimloom.rosters.contacts import MAIL_COLUMNS, normalize_names_and_email
from claimloom.rosters.directory import add_provider_contact
from claimloom.rosters.programs import (
    ProgramLists,
    lookup_data_point,
    match_program_codes,
)
from claimloom.rosters.rules import ENROLLMENT_RULES, RosterRules
from claimloom.rosters.screening import (
    fails_primary_payer_rule,
    fails_secondary_payer_rule,
    deduplicate_and_screen_roster,
    with_excluded_flag,
)
from claimloom.sources.schemas import (
    DIAGNOSIS_COLUMNS,
    STANDARD_COLUMN_NAMES,
    TERTIARY_PLAN_COLUMN,
)
from claimloom.sources.tables import InputError, plain_header

# Columns populated during enrollment, followed by the output columns of the enrollment and letter lists.
PROGRAM_COLUMNS = (
    "provider_full_name",
    "provider_email",
    "provider_signature",
    "enrollment_date",
    "combined_diagnoses",
    "ccm_filtered_diagnoses",
    "ccm_qualified",
    "rpm_filtered_diagnoses",
    "rpm_qualified",
    "rpm_monitoring_reason",
    "rpm_device",
    "rpm_data_point",
)
ENROLLMENT_COLUMNS = (
    "first_name",
    "last_name",
    "mrn",
    "provider_first_name",
    "provider_last_name",
    "pat_dob",
    "email",
    "address_line1",
    "address_line2",
    "city",
    "state",
    "zip",
    "home_phone",
    "cell_phone",
    "primary_insurance",
    "secondary_insurance",
    *(name for name in PROGRAM_COLUMNS if name != "provider_full_name"),
)
LETTER_COLUMNS = (
    *MAIL_COLUMNS,
    "provider_first_name",
    "provider_last_name",
    "provider_email",
    "provider_signature",
)


def standardize_export(
    export: DataFrame, header_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename raw headers to standard column names and add the programme columns. Idempotent.

    Known raw headers are matched regardless of case and spacing. ``header_mapping`` maps others to standard names.
    """
    mapped_df = rename_if_present(export, header_mapping or {})
    renamed_df = rename_if_present(
        mapped_df.toDF(*map(plain_header, mapped_df.columns)), STANDARD_COLUMN_NAMES
    )
    raw_names = {standard: raw for raw, standard in STANDARD_COLUMN_NAMES.items()}
    missing = [
        f"{name} (or {raw_names[name]})" if name in raw_names else name
        for name in (*raw_names, "pat_dob", *DIAGNOSIS_COLUMNS)
        if name not in renamed_df.columns
    ]
    if missing:
        raise InputError(f"the export lacks {', '.join(missing)}")
    return add_missing_columns(renamed_df, dict.fromkeys(PROGRAM_COLUMNS, "string"))


def select_decision_columns(export: DataFrame) -> DataFrame:
    """Select ``row_id`` and the columns needed to decide whether an export row is enrolled."""
    df = standardize_export(export)
    plan_cols = [
        "primary_insurance",
        "secondary_insurance",
        *{TERTIARY_PLAN_COLUMN}.intersection(df.columns),
    ]
    return df.select("row_id", "mrn", *plan_cols, *DIAGNOSIS_COLUMNS, *PROGRAM_COLUMNS)


def screen_export(
    export: DataFrame, exclusions: DataFrame, rules: RosterRules = ENROLLMENT_RULES
) -> DataFrame:
    """Deduplicate the export, apply exclusions and payer rules, and normalize contact details."""
    if rules.intended:
        phone = F.coalesce(phone_digits("home_phone"), phone_digits("cell_phone"))
    else:
        phone = preferred_phone(
            "cell_phone", strip_phone("home_phone"), rules.missing_contact
        )
    patients = deduplicate_and_screen_roster(
        standardize_export(export), exclusions, rules
    )
    return normalize_names_and_email(patients, rules).withColumn("home_phone", phone)


def add_program_qualifications(
    patients: DataFrame,
    program_lists: ProgramLists,
    rules: RosterRules = ENROLLMENT_RULES,
) -> DataFrame:
    """Populate the diagnosis, programme flag and monitoring columns. Expects one row per mrn.

    In ``AS_WRITTEN`` mode, a null in any of the five diagnosis columns leaves the patient with no codes.
    """
    combined_codes = concat_codes(*DIAGNOSIS_COLUMNS, skip_nulls=rules.intended)
    with_codes_df = patients.withColumn(
        "codes", code_set(combined_codes, keep_empty=not rules.intended)
    )
    flagged_df = match_program_codes(with_codes_df, "codes", program_lists).withColumns(
        {
            "combined_diagnoses": format_code_list("codes"),
            "ccm_filtered_diagnoses": format_code_list("ccm_codes"),
            "ccm_qualified": ccm_flag("ccm_codes", "ccm_qualified"),
            "rpm_filtered_diagnoses": format_code_list("rpm_codes"),
            "rpm_qualified": rpm_flag("rpm_codes", "rpm_qualified"),
            "rpm_data_point": lookup_data_point(),
        }
    )
    return flagged_df.withColumns(
        {
            "rpm_monitoring_reason": monitoring_reason(
                "rpm_qualified", "rpm_monitoring_reason"
            ),
            "rpm_device": assign_device("rpm_data_point", "rpm_device", rules.devices),
        }
    )


def _is_unqualified() -> Column:
    return is_empty("ccm_qualified") & is_empty("rpm_qualified")


def filter_qualified(patients: DataFrame) -> DataFrame:
    """Remove patients who qualify for neither programme."""
    return delete_where(patients, _is_unqualified())


def enrollment_list(patients: DataFrame) -> DataFrame:
    return patients.select(*ENROLLMENT_COLUMNS)


def letter_list(patients: DataFrame) -> DataFrame:
    return patients.select(*LETTER_COLUMNS)


def enroll_patients(
    screened_patients: DataFrame,
    providers: DataFrame,
    program_lists: ProgramLists,
    rules: RosterRules = ENROLLMENT_RULES,
    as_of: date | None = None,
) -> DataFrame:
    """Build the enrollment list from already screened patients, dated ``as_of`` (default: today)."""
    return (
        filter_qualified(
            add_program_qualifications(screened_patients, program_lists, rules)
        )
        .transform(add_provider_contact, providers)
        .withColumn("enrollment_date", enrollment_date(as_of))
        .transform(enrollment_list)
    )


def enroll_roster(
    export: DataFrame,
    exclusions: DataFrame,
    providers: DataFrame,
    program_lists: ProgramLists,
    rules: RosterRules = ENROLLMENT_RULES,
    as_of: date | None = None,
) -> DataFrame:
    """Run the full enrollment pipeline: screening, then qualification."""
    return enroll_patients(
        screen_export(export, exclusions, rules), providers, program_lists, rules, as_of
    )


def compute_enrollment_funnel(
    export: DataFrame,
    exclusions: DataFrame,
    program_lists: ProgramLists,
    rules: RosterRules = ENROLLMENT_RULES,
) -> DataFrame:
    """Count the input, removed and output rows of each enrollment rule in a single aggregation."""
    df = select_decision_columns(export)
    patients = collapse_by_key(df, "mrn", "row_id", "first", loaded_rows=F.count("*"))
    drop_conditions = {
        "excluded": F.col("excluded"),
        "blank_mrn": is_blank("mrn"),
        "primary_plan": fails_primary_payer_rule(rules),
        "secondary_plan": fails_secondary_payer_rule(rules, df.columns),
        "null_diagnosis": F.isnull("combined_diagnoses"),
        "unqualified": _is_unqualified(),
    }
    labeled_df = add_program_qualifications(
        with_excluded_flag(patients, exclusions), program_lists, rules
    ).withColumn("loss", first_matching_reason(drop_conditions))

    def sum_or_zero(row_count: Column) -> Column:
        return F.coalesce(F.sum(row_count), F.lit(0))

    # Exclusion removes all of a patient's rows; stages after deduplication count one row per patient.
    removed_counts = {
        "excluded": sum_or_zero(F.when(F.col("excluded"), F.col("loaded_rows"))),
        "duplicate": sum_or_zero(F.when(~F.col("excluded"), F.col("loaded_rows") - 1)),
    }
    removed_counts |= {
        stage: F.count_if(F.col("loss") == stage)
        for stage in drop_conditions
        if stage not in removed_counts
    }
    stages = []
    rows_in = sum_or_zero(F.col("loaded_rows"))
    for stage_no, (stage, rows_removed) in enumerate(removed_counts.items(), start=1):
        stages.append(
            F.struct(
                F.lit(stage_no),
                F.lit(stage),
                rows_in,
                rows_removed,
                rows_in - rows_removed,
            )
        )
        rows_in = rows_in - rows_removed
    funnel_df = labeled_df.agg(F.array(*stages).alias("stages")).select(
        F.inline("stages")
    )
    return funnel_df.toDF("stage_no", "stage", "rows_in", "rows_removed", "rows_out")


def compute_device_demand(
    screened_patients: DataFrame,
    program_lists: ProgramLists,
    rules: RosterRules = ENROLLMENT_RULES,
) -> DataFrame:
    """Count, per state and data point, the RPM patients who could need it and those who need no other."""
    return (
        add_program_qualifications(screened_patients, program_lists, rules)
        .select(
            "state", F.array_distinct(F.flatten("needs.data_points")).alias("needed")
        )
        .withColumn("data_point", F.explode("needed"))
        .groupBy(
            "state",
            "data_point",
            assign_device("data_point", devices=rules.devices).alias("device"),
        )
        .agg(
            F.count("*").alias("patients"),
            F.count_if(F.array_size("needed") == 1).alias("sole_need_patients"),
        )
    )


def compare_enrollment_decisions(
    export: DataFrame,
    exclusions: DataFrame,
    program_lists: ProgramLists,
    before: RosterRules,
    after: RosterRules,
) -> DataFrame:
    """Return the patients whose programmes or device differ between two rule sets, with the type of change."""

    def compute_decisions(rules: RosterRules, suffix: str) -> DataFrame:
        return filter_qualified(
            add_program_qualifications(
                screen_export(export, exclusions, rules), program_lists, rules
            )
        ).select(
            "mrn",
            F.concat_ws("+", "ccm_qualified", "rpm_qualified").alias(
                f"programs_{suffix}"
            ),
            F.col("rpm_device").alias(f"device_{suffix}"),
        )

    change_type = first_matching_reason(
        {
            "gained": F.isnull("programs_before"),
            "lost": F.isnull("programs_after"),
            "other_programs": F.col("programs_before") != F.col("programs_after"),
            "other_device": ~F.col("device_before").eqNullSafe(F.col("device_after")),
        }
    )
    joined_df = compute_decisions(before, "before").join(
        compute_decisions(after, "after"), "mrn", "full"
    )
    return keep_present(joined_df.withColumn("change", change_type), "change")
