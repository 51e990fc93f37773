"""Jobs that ingest source CSV files into tables and then process those tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.modes import Mode
from claimloom.operators.frames import add_missing_columns, union_by_name
from claimloom.operators.profiles import profile_columns
from claimloom.plans.enrollment import write_enrollment_outputs
from claimloom.plans.stays import REPORTING_YEAR, validate_and_store_stays
from claimloom.rosters import cleanup, contacts
from claimloom.rosters.programs import ProgramLists
from claimloom.rosters.rules import CLEANUP_RULES, ENROLLMENT_RULES, RosterRules
from claimloom.sources import schemas
from claimloom.sources.deliveries import find_deliveries, read_delivery
from claimloom.sources.stored import OutputFolder
from claimloom.sources.tables import InputError, Tables
from claimloom.stays import measures, utilization

RAW_EXTRACTS = ("claims", "stays", "patient_roster", "enrollment_import")

# Schemas of the enrollment source files, followed by the mapping from clinic-specific headers to column names.
ENROLLMENT_DELIVERIES = {
    "enrollment_import": schemas.ENROLLMENT_IMPORT_SCHEMA,
    "exclusions": schemas.EXCLUSIONS_SCHEMA,
    "provider_contacts": [
        schemas.PROVIDERS_SCHEMA[name]
        for name in ("provider_name", "email", "signature")
    ],
    "ccm_codes": schemas.CODE_FILE_SCHEMAS["CCM"],
    "rpm_codes": schemas.CODE_FILE_SCHEMAS["RPM"],
    "device_codes": schemas.CODE_FILE_SCHEMAS["DEVICE"],
}
CLINIC_HEADERS = {"Name": "provider_name", "Diagnoses": "code"}


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw extracts, to expose missing values and placeholders before any job runs."""
    tables = Tables(spark, data_dir)
    profiles = {
        name: profile_columns(tables[name].drop("loaded_at")) for name in RAW_EXTRACTS
    }
    return union_by_name(
        profile.select(F.lit(name).alias("table_name"), "*")
        for name, profile in profiles.items()
    )


def load_table_files(
    spark: SparkSession,
    csv_path: str,
    table: str,
    output_dir: str | None = None,
    headers: dict[str, str] | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Load CSV files into one of the input tables, so that downstream jobs can read it from ``output_dir``.

    Each file is parsed using its own header row; ``headers`` maps nonstandard headers to the table's columns. If no
    values contain line breaks, set ``line_breaks=False`` so that large files can be split across tasks.
    """
    if table not in schemas.TABLE_SCHEMAS:
        raise InputError(f"the table must be one of {', '.join(schemas.TABLE_SCHEMAS)}")
    schema_args = schemas.TABLE_SCHEMAS[table], schemas.OPTIONAL_FIELDS.get(table, [])
    df = read_delivery(spark, csv_path, *schema_args, headers, line_breaks)
    return OutputFolder(spark, output_dir).publish(table, df)


def enroll_from_files(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    as_of: date | None = None,
    headers: dict[str, str] | None = None,
    rules: RosterRules = ENROLLMENT_RULES,
) -> DataFrame:
    """Run enrollment end to end, from the clinic's six CSV inputs to the enrollment and letter lists.

    ``csv_path`` must contain enrollment_import, exclusions, provider_contacts, ccm_codes, rpm_codes and device_codes,
    each as a ``<name>.csv`` file or a directory of files. ``headers`` maps nonstandard headers to column names.
    """
    output, headers = OutputFolder(spark, output_dir), CLINIC_HEADERS | (headers or {})
    source_dfs = {
        name: read_delivery(
            spark, path, ENROLLMENT_DELIVERIES[name], [schemas.TERTIARY_FIELD], headers
        )
        for name, path in find_deliveries(
            spark, csv_path, list(ENROLLMENT_DELIVERIES)
        ).items()
    }
    export, exclusions, providers, *code_lists = output.publish_all(source_dfs).values()
    return write_enrollment_outputs(
        output, export, exclusions, providers, ProgramLists(*code_lists), as_of, rules
    )


def clean_roster_files(
    spark: SparkSession,
    data_dir: str,
    csv_path: str,
    output_dir: str | None = None,
    headers: dict[str, str] | None = None,
) -> DataFrame:
    """Load a roster from CSV files with varying schemas, and clean it using the intended rules.

    Patients with an ineligible tertiary plan are dropped if their source file has that column. Exclusions and
    diagnoses are read from ``data_dir``. Writes the cleaned roster and its mailing list (CSV).
    """
    tables = Tables(spark, data_dir).require("exclusions", "diagnoses")
    output = OutputFolder(spark, output_dir)
    loaded = load_table_files(spark, csv_path, "patient_roster", output.path, headers)
    roster = add_missing_columns(loaded, {schemas.TERTIARY_PLAN_COLUMN: "string"})
    patients = cleanup.clean_patients(
        roster, tables["exclusions"], tables["diagnoses"], CLEANUP_RULES.as_intended()
    )
    cleaned = output.publish("cleaned_roster_intended", patients)
    output.hand_off("mail_list", contacts.mail_list(cleaned))
    phone_cols = ("home_phone", "cell_phone", "main_phone")
    return cleaned.select(
        "mrn", "row_id", "diagnosis_codes", *phone_cols, schemas.TERTIARY_PLAN_COLUMN
    )


def report_from_stay_files(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    year: int = REPORTING_YEAR,
    line_breaks: bool = True,
) -> DataFrame:
    """Load facility claim files, and report a year's readmission rate, length of stay and provider trends.

    ``csv_path`` must contain stays and eligibility, each as a ``<name>.csv`` file or a directory of files. The report
    has one row per metric (``figure``), broken down by provider and month where applicable. Stays with invalid date
    ranges are quarantined.
    """
    output = OutputFolder(spark, output_dir)
    source_dfs = {
        name: read_delivery(
            spark, path, schemas.TABLE_SCHEMAS[name], line_breaks=line_breaks
        )
        for name, path in find_deliveries(
            spark, csv_path, ["stays", "eligibility"]
        ).items()
    }
    stays, quarantined = validate_and_store_stays(output, source_dfs["stays"])
    eligibility = output.publish("eligibility", source_dfs["eligibility"])
    annual_avg_days = F.when(F.col("period") == str(year), F.col("average_days"))
    metric_dfs = [
        union_by_name([stays, quarantined]).agg(
            F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read")
        ),
        stays.agg(F.count("*").alias("accepted_stays")),
        quarantined.agg(F.count("*").alias("quarantined_stays")),
        measures.readmission_rate(stays, Mode.INTENDED, year, eligibility),
        measures.summarize_length_of_stay_by_month(stays, year, eligibility).agg(
            F.max(annual_avg_days).alias("average_days")
        ),
        measures.count_provider_readmissions(
            stays, Mode.INTENDED, year, eligibility
        ).drop("place"),
        utilization.compute_monthly_admissions(stays, eligibility, year).select(
            "pcp_npi", "admission_month", "admissions"
        ),
    ]
    keys = ["pcp_npi", "admission_month"]
    unpivoted_dfs = (
        df.unpivot([key for key in keys if key in df.columns], None, "figure", "value")
        for df in metric_dfs
    )
    return output.publish(
        "stay_report", union_by_name(unpivoted_dfs).select("figure", *keys, "value")
    )
