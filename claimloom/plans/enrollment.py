"""Care program enrollment jobs that process the clinic system's export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.dates import enrollment_date
from claimloom.rosters import contacts, enrollment, identity, programs
from claimloom.rosters.programs import ProgramLists
from claimloom.rosters.rules import ENROLLMENT_RULES, RosterRules
from claimloom.sources.extracts import read_roster_csv
from claimloom.sources.scratch import materialize
from claimloom.sources.stored import OutputFolder
from claimloom.sources.tables import Tables

ENROLLMENT_INPUTS = ("enrollment_import", "exclusions", "providers", "code_lists")
PROGRAM_START = date(2024, 7, 1)


def _screen_enrollment_export(tables: Tables, rules: RosterRules) -> DataFrame:
    return enrollment.screen_export(
        tables["enrollment_import"], tables["exclusions"], rules
    )


def import_export_files(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    headers: dict[str, str] | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Load a clinic's CSV export as strings, with standard column names, program columns and a ``load_position``.

    ``headers`` maps nonstandard headers to standard column names. If no values contain line breaks, set
    ``line_breaks=False`` so that large files can be split across tasks.
    """
    export = read_roster_csv(spark, csv_path, "load_position", multiLine=line_breaks)
    return OutputFolder(spark, output_dir).publish(
        "imported_export", enrollment.standardize_export(export, headers)
    )


def run_enrollment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
    rules: RosterRules = ENROLLMENT_RULES,
) -> DataFrame:
    """Enroll qualified patients as of the given date, which defaults to today.

    Writes the enrollment list, the letter list (CSV), and the duplicate email report, which is computed before
    filtering on program qualification.
    """
    tables = Tables(spark, data_dir).require(*ENROLLMENT_INPUTS)
    output = OutputFolder(spark, output_dir)
    inputs = (
        tables["enrollment_import"],
        tables["exclusions"],
        tables["providers"],
        ProgramLists.read(tables),
    )
    return write_enrollment_outputs(output, *inputs, as_of, rules)


def write_enrollment_outputs(
    output: OutputFolder,
    export: DataFrame,
    exclusions: DataFrame,
    providers: DataFrame,
    program_lists: ProgramLists,
    as_of: date | None,
    rules: RosterRules,
) -> DataFrame:
    """Write the three enrollment outputs and return the persisted enrollment list."""
    screened = materialize(enrollment.screen_export(export, exclusions, rules))
    enrolled = enrollment.enroll_patients(
        screened, providers, program_lists, rules, as_of
    )
    published = output.publish_all(
        {
            "enrollment_duplicate_emails": contacts.find_duplicate_emails(screened),
            "enrollment_list": enrolled,
        }
    )
    output.hand_off("letter_list", enrollment.letter_list(published["enrollment_list"]))
    return published["enrollment_list"]


def care_enrollment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run enrollment as of the program start date, 2024-07-01."""
    return run_enrollment(spark, data_dir, output_dir, PROGRAM_START)


def care_enrollment_intended(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write the enrollment list using the intended rules, and return the columns that those rules affect.

    Provider contact details are omitted; ``run_enrollment`` adds them under either rule set.
    """
    tables = Tables(spark, data_dir)
    rules = ENROLLMENT_RULES.as_intended()
    program_lists = ProgramLists.read(tables)
    qualified = enrollment.filter_qualified(
        enrollment.add_program_qualifications(
            _screen_enrollment_export(tables, rules), program_lists, rules
        )
    )
    enrolled = enrollment.enrollment_list(
        qualified.withColumn("enrollment_date", enrollment_date(as_of))
    )
    return (
        OutputFolder(spark, output_dir)
        .publish(
            "enrollment_list_intended",
            enrolled.drop("provider_email", "provider_signature"),
        )
        .select(
            "mrn",
            "home_phone",
            "combined_diagnoses",
            "ccm_filtered_diagnoses",
            "ccm_qualified",
            "rpm_filtered_diagnoses",
            "rpm_qualified",
            "rpm_data_point",
            "rpm_device",
        )
    )


def enrollment_rule_changes(
    spark: SparkSession, data_dir: str, rules: RosterRules = ENROLLMENT_RULES
) -> DataFrame:
    """List patients who would be added, dropped or assigned different programs or devices under the intended rules."""
    tables = Tables(spark, data_dir)
    inputs = (
        tables["enrollment_import"],
        tables["exclusions"],
        ProgramLists.read(tables),
    )
    return enrollment.compare_enrollment_decisions(
        *inputs, before=rules, after=rules.as_intended()
    )


def enrollment_letter_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: RosterRules = ENROLLMENT_RULES,
) -> DataFrame:
    """Write the address and signing provider of every qualified patient as CSV."""
    tables = Tables(spark, data_dir)
    program_lists = ProgramLists.read(tables)
    enrolled = enrollment.enroll_patients(
        _screen_enrollment_export(tables, rules),
        tables["providers"],
        program_lists,
        rules,
    )
    return OutputFolder(spark, output_dir).hand_off(
        "letter_list", enrollment.letter_list(enrolled)
    )


def enrollment_duplicate_emails(
    spark: SparkSession, data_dir: str, rules: RosterRules = ENROLLMENT_RULES
) -> DataFrame:
    """Report duplicate email addresses among the patients who pass the payer rules."""
    return contacts.find_duplicate_emails(
        _screen_enrollment_export(Tables(spark, data_dir), rules)
    )


def enrollment_funnel(
    spark: SparkSession, data_dir: str, rules: RosterRules = ENROLLMENT_RULES
) -> DataFrame:
    """Count how many rows each enrollment rule removes."""
    tables = Tables(spark, data_dir)
    return enrollment.compute_enrollment_funnel(
        tables["enrollment_import"],
        tables["exclusions"],
        ProgramLists.read(tables),
        rules,
    )


def rpm_device_demand(
    spark: SparkSession, data_dir: str, rules: RosterRules = ENROLLMENT_RULES
) -> DataFrame:
    """Count, per state, the remote monitoring (RPM) patients who may need each data point and device."""
    tables = Tables(spark, data_dir)
    return enrollment.compute_device_demand(
        _screen_enrollment_export(tables, rules), ProgramLists.read(tables), rules
    )


def program_candidates_from_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients whose claims qualify them for a program but who are in neither the export nor the exclusions."""
    tables = Tables(spark, data_dir)
    known_mrns = (
        enrollment.standardize_export(tables["enrollment_import"])
        .select("mrn")
        .union(tables["exclusions"])
    )
    return programs.find_candidates_from_claims(
        tables["claims"], ProgramLists.read(tables), known_mrns
    )


def duplicate_patient_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate patients registered under two different MRNs."""
    return identity.find_duplicate_candidates(
        enrollment.standardize_export(Tables(spark, data_dir)["enrollment_import"])
    )
