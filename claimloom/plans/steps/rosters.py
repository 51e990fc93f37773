"""Individual steps of the roster cleanup."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions import codes, contact, text
from claimloom.operators import frames, ranking
from claimloom.rosters import contacts, diagnoses, directory, screening
from claimloom.rosters.rules import CLEANUP_RULES
from claimloom.sources.tables import Tables


def _read_roster(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    roster = Tables(spark, data_dir)["patient_roster"]
    return roster.select("row_id", *columns) if columns else roster


def first_roster_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the roster by MRN."""
    return ranking.dedupe_by_key(_read_roster(spark, data_dir), ["mrn"], "row_id")


def unexcluded_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roster patients who are not on the exclusion list."""
    return screening.drop_excluded(
        first_roster_rows(spark, data_dir), Tables(spark, data_dir)["exclusions"]
    )


def primary_plan_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that pass the primary payer rule."""
    return screening.keep_primary_payer(
        _read_roster(spark, data_dir, "primary_insurance"), CLEANUP_RULES
    )


def secondary_plan_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that pass the secondary payer rule."""
    return screening.drop_secondary_payers(
        _read_roster(spark, data_dir, "secondary_insurance"), CLEANUP_RULES
    )


def payer_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that pass both payer rules, applied before deduplication instead of after."""
    fails_payer_rule = screening.fails_primary_payer_rule(
        CLEANUP_RULES
    ) | screening.fails_secondary_payer_rule(CLEANUP_RULES)
    return frames.delete_where(_read_roster(spark, data_dir), fails_payer_rule)


def patients_with_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster patient with their recorded diagnoses."""
    patients = first_roster_rows(spark, data_dir).select("row_id", "mrn")
    return diagnoses.collect_diagnoses(patients, Tables(spark, data_dir)["diagnoses"])


def patients_with_enough_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roster patients who pass the two-diagnosis minimum filter."""
    return diagnoses.require_min_codes(patients_with_diagnoses(spark, data_dir))


def codes_per_recording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the number of comma-separated codes to each diagnosis history row."""
    return Tables(spark, data_dir)["diagnoses"].withColumn(
        "code_count", codes.code_count("code")
    )


def capitalized_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient names before and after capitalization."""
    name_cols = ("first_name", "last_name")
    return _read_roster(spark, data_dir, *name_cols).withColumns(
        {f"tidy_{name}": text.capitalize_first(name) for name in name_cols}
    )


def stripped_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home phone numbers before and after stripping punctuation."""
    return _read_roster(spark, data_dir, "home_phone").withColumn(
        "stripped", contact.strip_phone("home_phone")
    )


def preferred_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell, home and preferred phone numbers."""
    roster = _read_roster(spark, data_dir, "cell_phone", "home_phone")
    return roster.withColumn(
        "preferred", contact.preferred_phone("cell_phone", "home_phone")
    )


def completed_main_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill only blank main phone numbers with the preferred number, instead of overwriting all of them."""
    updates = {"main_phone": contact.preferred_phone("cell_phone", "home_phone")}
    roster = frames.update_where(
        _read_roster(spark, data_dir), text.is_blank("main_phone"), updates
    )
    return roster.select("row_id", "main_phone")


def combined_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both address lines and the combined address."""
    address_cols = ("address_line1", "address_line2")
    return _read_roster(spark, data_dir, *address_cols).withColumn(
        "combined_address", contact.combine_address(*address_cols)
    )


def filled_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emails before and after filling blanks with a placeholder address."""
    filled_email = contact.fill_email(
        "email", "mrn", CLEANUP_RULES.email_prefix, CLEANUP_RULES.email_domain
    )
    return _read_roster(spark, data_dir, "mrn", "email").withColumn(
        "filled", filled_email
    )


def filled_insurance_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return insurance IDs before and after filling blanks with ``N/A``."""
    id_cols = ("insurance_id", "secondary_insurance_id")
    return _read_roster(spark, data_dir, *id_cols).withColumns(
        {f"filled_{name}": text.fill_blank(name) for name in id_cols}
    )


def provider_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provider names before and after splitting into first and last name."""
    return directory.with_provider_name_parts(
        _read_roster(spark, data_dir, "provider_name")
    )


def provider_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each row's provider email in the provider directory."""
    return directory.add_provider_email(
        provider_name_parts(spark, data_dir), Tables(spark, data_dir)["providers"]
    )


def raw_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate emails in the raw roster."""
    return contacts.find_duplicate_emails(_read_roster(spark, data_dir))


def raw_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mailing list from the raw roster."""
    return contacts.mail_list(_read_roster(spark, data_dir))
