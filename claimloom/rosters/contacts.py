"""Patient contact normalization shared by both rosters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.contact import fill_email
from claimloom.functions.text import capitalize_first
from claimloom.operators.frames import keep_present
from claimloom.rosters.rules import RosterRules

MAIL_COLUMNS = (
    "first_name",
    "last_name",
    "address_line1",
    "address_line2",
    "city",
    "state",
    "zip",
)


def normalize_names_and_email(patients: DataFrame, rules: RosterRules) -> DataFrame:
    """Capitalize first and last names, and fill missing emails with a per-patient placeholder address."""
    return patients.withColumns(
        {
            "first_name": capitalize_first("first_name"),
            "last_name": capitalize_first("last_name"),
            "email": fill_email(
                "email",
                "mrn",
                rules.email_prefix,
                rules.email_domain,
                rules.missing_contact,
            ),
        }
    )


def find_duplicate_emails(patients: DataFrame, column: str = "email") -> DataFrame:
    """Report email addresses that appear on more than one row, by exact match. No patients are removed."""
    grouped = keep_present(patients, column, drop_empty=True).groupBy(column)
    return grouped.agg(F.count("*").alias("duplicate_count")).where(
        F.col("duplicate_count") > 1
    )


def mail_list(patients: DataFrame) -> DataFrame:
    return patients.select(*MAIL_COLUMNS)
