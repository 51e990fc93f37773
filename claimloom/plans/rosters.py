"""Jobs for the practice's patient roster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.contact import combine_address
from claimloom.operators.frames import union_by_name
from claimloom.rosters import cleanup, contacts, diagnoses, directory, identity
from claimloom.rosters.enrollment import standardize_export
from claimloom.rosters.rules import CLEANUP_RULES, RosterRules
from claimloom.sources.scratch import materialize
from claimloom.sources.stored import OutputFolder, check_row_count
from claimloom.sources.tables import Tables

CLEANUP_INPUTS = ("patient_roster", "exclusions", "diagnoses", "providers")


def _clean_patients(tables: Tables, rules: RosterRules) -> DataFrame:
    return cleanup.clean_patients(
        tables["patient_roster"], tables["exclusions"], tables["diagnoses"], rules
    )


def roster_cleanup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: RosterRules = CLEANUP_RULES,
) -> DataFrame:
    """Clean the roster and write it along with a duplicate-email report and a CSV mailing list."""
    tables = Tables(spark, data_dir).require(*CLEANUP_INPUTS)
    output = OutputFolder(spark, output_dir)
    roster = output.publish(
        "cleaned_roster",
        cleanup.clean_roster(*(tables[name] for name in CLEANUP_INPUTS), rules),
    )
    output.publish_all(
        {
            "roster_duplicate_emails": contacts.find_duplicate_emails(roster),
            "mail_list": contacts.mail_list(roster),
        },
        hand_offs={"mail_list": "csv"},
    )
    return roster


def roster_cleanup_intended(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and write the roster using the ``Mode.INTENDED`` rules, and return the columns they affect."""
    patients = _clean_patients(Tables(spark, data_dir), CLEANUP_RULES.as_intended())
    roster = OutputFolder(spark, output_dir).publish(
        "cleaned_roster_intended", patients
    )
    return roster.select(
        "mrn", "row_id", "diagnosis_codes", "home_phone", "cell_phone", "main_phone"
    )


def roster_mail_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: RosterRules = CLEANUP_RULES,
) -> DataFrame:
    """Write the postal addresses of the cleaned roster as CSV."""
    addresses = contacts.mail_list(_clean_patients(Tables(spark, data_dir), rules))
    return OutputFolder(spark, output_dir).hand_off("mail_list", addresses)


def roster_duplicate_emails(
    spark: SparkSession, data_dir: str, rules: RosterRules = CLEANUP_RULES
) -> DataFrame:
    """Report email addresses shared by multiple patients in the cleaned roster."""
    return contacts.find_duplicate_emails(
        _clean_patients(Tables(spark, data_dir), rules)
    )


def roster_row_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: RosterRules = CLEANUP_RULES,
) -> DataFrame:
    """Label each roster row with its cleanup outcome and write the rejected rows with their rejection reason."""
    tables = Tables(spark, data_dir)
    df = materialize(
        cleanup.classify_row_outcomes(
            tables["patient_roster"], tables["exclusions"], tables["diagnoses"], rules
        )
    )
    OutputFolder(spark, output_dir).publish(
        "removed_roster_rows", df.where(F.col("outcome") != cleanup.OUTCOME_KEPT)
    )
    return df.select("row_id", "mrn", "first_row_id", "outcome")


def roster_extract_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the roster with two-line addresses as CSV and Parquet, and return the rows read back from both."""
    roster = Tables(spark, data_dir)["patient_roster"]
    extract = roster.select(
        "row_id",
        "mrn",
        "first_name",
        "last_name",
        "address_line2",
        "city",
        "state",
        "zip",
        combine_address("address_line1", "address_line2").alias("combined_address"),
    )
    formats = {"roster_extract_csv": "csv", "roster_extract_parquet": "parquet"}
    exports = OutputFolder(spark, output_dir).publish_all(
        dict.fromkeys(formats, extract), hand_offs=formats
    )
    expected_count = roster.count()
    for name, df in exports.items():
        check_row_count(name, df, expected_count)
    return union_by_name(
        exports[name].select(F.lit(fmt).alias("file_format"), "*")
        for name, fmt in formats.items()
    )


def patient_diagnosis_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the diagnosis history into one raw and one canonical code list per patient."""
    return diagnoses.build_diagnosis_lists(Tables(spark, data_dir)["diagnoses"])


def provider_directory_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider names in either roster that do not resolve to exactly one email in the directory."""
    tables = Tables(spark, data_dir)
    export = standardize_export(tables["enrollment_import"])
    return directory.find_directory_gaps(
        tables["patient_roster"], export, tables["providers"]
    )


def roster_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the practice roster with the clinic export by medical record number (MRN)."""
    tables = Tables(spark, data_dir)
    return identity.reconcile_rosters(
        tables["patient_roster"], standardize_export(tables["enrollment_import"])
    )


def roster_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster MRNs into households by shared email addresses and phone numbers."""
    return identity.cluster_by_shared_contacts(
        Tables(spark, data_dir)["patient_roster"]
    )
