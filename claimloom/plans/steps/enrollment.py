"""Individual steps of the enrollment job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions import codes, dates, text
from claimloom.operators import frames, ranking
from claimloom.plans.enrollment import PROGRAM_START
from claimloom.rosters import directory, enrollment
from claimloom.rosters.programs import ProgramLists
from claimloom.sources.schemas import DIAGNOSIS_COLUMNS, STANDARD_COLUMN_NAMES
from claimloom.sources.tables import Tables


def renamed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export with standard column names."""
    return frames.rename_if_present(
        Tables(spark, data_dir)["enrollment_import"], STANDARD_COLUMN_NAMES
    )


def standardized_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the renamed export with the program columns added."""
    return enrollment.standardize_export(Tables(spark, data_dir)["enrollment_import"])


def identified_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export rows with a non-blank MRN."""
    return frames.drop_blank_keys(renamed_export(spark, data_dir), "mrn")


def first_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the export by MRN, keeping the first row loaded."""
    return ranking.keep_first_loaded(renamed_export(spark, data_dir))


def provider_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each row's provider full name, the join key for the provider directory."""
    name_cols = ("provider_first_name", "provider_last_name")
    return renamed_export(spark, data_dir).select(
        "row_id", *name_cols, text.full_name(*name_cols).alias("provider_full_name")
    )


def provider_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each row's provider email and signature in the provider directory."""
    return directory.add_provider_contact(
        provider_full_names(spark, data_dir), Tables(spark, data_dir)["providers"]
    )


def dated_export(
    spark: SparkSession, data_dir: str, as_of: date = PROGRAM_START
) -> DataFrame:
    """Add the enrollment date to the export."""
    return renamed_export(spark, data_dir).withColumn(
        "enrollment_date", dates.enrollment_date(as_of)
    )


def joined_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each row's five diagnosis columns into one string."""
    return renamed_export(spark, data_dir).select(
        "row_id", codes.concat_codes(*DIAGNOSIS_COLUMNS).alias("joined")
    )


def squeezed_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spaces and collapse repeated commas in the concatenated diagnosis codes."""
    return joined_diagnoses(spark, data_dir).withColumn(
        "squeezed", codes.squeeze_codes("joined")
    )


def canonical_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and sort the concatenated diagnosis codes."""
    return joined_diagnoses(spark, data_dir).withColumn(
        "canonical", codes.canonical_codes("joined", keep_empty=True)
    )


def _compute_qualifications(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Compute each patient's program qualifications without applying exclusions or payer rules."""
    patients = ranking.keep_first_loaded(
        frames.drop_blank_keys(standardized_export(spark, data_dir), "mrn")
    )
    return enrollment.add_program_qualifications(
        patients, ProgramLists.read(Tables(spark, data_dir))
    ).select("mrn", *columns)


def program_code_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's diagnoses that match the program code lists."""
    return _compute_qualifications(
        spark,
        data_dir,
        "combined_diagnoses",
        "ccm_filtered_diagnoses",
        "rpm_filtered_diagnoses",
    )


def ccm_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag patients whose diagnoses qualify for chronic care management (CCM)."""
    return _compute_qualifications(
        spark, data_dir, "ccm_filtered_diagnoses", "ccm_qualified"
    )


def rpm_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag patients whose diagnoses qualify for remote patient monitoring (RPM)."""
    return _compute_qualifications(
        spark, data_dir, "rpm_filtered_diagnoses", "rpm_qualified"
    )


def monitoring_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RPM monitoring reason that would be assigned to each patient."""
    return _compute_qualifications(
        spark, data_dir, "rpm_qualified", "rpm_monitoring_reason"
    )


def monitored_data_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RPM data point that would be monitored for each patient."""
    return _compute_qualifications(
        spark, data_dir, "rpm_filtered_diagnoses", "rpm_data_point"
    )


def assigned_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RPM device that would be assigned to each patient."""
    return _compute_qualifications(spark, data_dir, "rpm_data_point", "rpm_device")


def clinically_qualified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients whose diagnoses qualify for a program, regardless of insurance."""
    return enrollment.filter_qualified(
        _compute_qualifications(spark, data_dir, "ccm_qualified", "rpm_qualified")
    )


def enrollment_preview(
    spark: SparkSession, data_dir: str, as_of: date = PROGRAM_START
) -> DataFrame:
    """Build the enrollment list without writing any output."""
    tables = Tables(spark, data_dir)
    inputs = (
        tables["enrollment_import"],
        tables["exclusions"],
        tables["providers"],
        ProgramLists.read(tables),
    )
    return enrollment.enroll_roster(*inputs, as_of=as_of)


def letter_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enrollment letter list without writing any output."""
    return enrollment.letter_list(enrollment_preview(spark, data_dir))
