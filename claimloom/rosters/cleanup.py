"""End-to-end cleanup of a practice's patient roster."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.contact import (
    combine_address,
    phone_digits,
    preferred_phone,
    strip_phone,
)
from claimloom.functions.text import fill_blank
from claimloom.operators.frames import first_matching_reason
from claimloom.operators.ranking import keep_first_loaded
from claimloom.operators.skew import join_lookup
from claimloom.rosters.contacts import normalize_names_and_email
from claimloom.rosters.diagnoses import collect_diagnoses, require_min_codes
from claimloom.rosters.directory import add_provider_email, with_provider_name_parts
from claimloom.rosters.rules import CLEANUP_RULES, RosterRules
from claimloom.rosters.screening import (
    fails_primary_payer_rule,
    fails_secondary_payer_rule,
    deduplicate_and_screen_roster,
    with_excluded_flag,
)

OUTCOME_KEPT = "kept"


def _clean_phone_columns(rules: RosterRules) -> dict[str, Column]:
    if rules.intended:
        main, cell, home = (
            phone_digits(name) for name in ("main_phone", "cell_phone", "home_phone")
        )
        return {
            "home_phone": home,
            "cell_phone": cell,
            "main_phone": F.coalesce(main, cell, home),
        }
    home = strip_phone("home_phone")
    return {
        "home_phone": home,
        "main_phone": preferred_phone("cell_phone", home, rules.missing_contact),
    }


def clean_patients(
    roster: DataFrame,
    exclusions: DataFrame,
    diagnoses: DataFrame,
    rules: RosterRules = CLEANUP_RULES,
) -> DataFrame:
    """Return the deduplicated patients who pass the roster rules, with diagnoses and normalized contact details."""
    eligible_patients = (
        deduplicate_and_screen_roster(roster, exclusions, rules)
        .transform(collect_diagnoses, diagnoses, rules.mode)
        .transform(require_min_codes, n=rules.min_diagnoses)
        .drop("code_count")
    )
    return with_provider_name_parts(
        normalize_names_and_email(eligible_patients, rules)
    ).withColumns(
        {
            **_clean_phone_columns(rules),
            "combined_address": combine_address("address_line1", "address_line2"),
            "insurance_id": fill_blank("insurance_id"),
            "secondary_insurance_id": fill_blank("secondary_insurance_id"),
        }
    )


def clean_roster(
    roster: DataFrame,
    exclusions: DataFrame,
    diagnoses: DataFrame,
    providers: DataFrame,
    rules: RosterRules = CLEANUP_RULES,
) -> DataFrame:
    """Run the full cleanup: apply ``clean_patients``, then add each patient's provider email."""
    return add_provider_email(
        clean_patients(roster, exclusions, diagnoses, rules), providers
    )


def classify_row_outcomes(
    roster: DataFrame,
    exclusions: DataFrame,
    diagnoses: DataFrame,
    rules: RosterRules = CLEANUP_RULES,
) -> DataFrame:
    """Label every roster row with its MRN's ``first_row_id`` and an ``outcome``: ``kept`` or the rule that drops it."""
    first_rows = collect_diagnoses(
        with_excluded_flag(keep_first_loaded(roster), exclusions), diagnoses, rules.mode
    )
    outcome = first_matching_reason(
        {
            "excluded": F.col("excluded"),
            "primary_plan": fails_primary_payer_rule(rules),
            "secondary_plan": fails_secondary_payer_rule(rules, roster.columns),
            "one_diagnosis": F.col("code_count") < rules.min_diagnoses,
        },
        OUTCOME_KEPT,
    )
    # Wrap the MRN in a struct to make the join null-safe.
    join_key = F.struct("mrn").alias("patient")
    patient_outcomes = first_rows.select(
        join_key, F.col("row_id").alias("first_row_id"), outcome.alias("outcome")
    )
    is_duplicate = (F.col("row_id") != F.col("first_row_id")) & (
        F.col("outcome") != "excluded"
    )
    return (
        join_lookup(roster.select("*", join_key), patient_outcomes, ["patient"])
        .withColumn(
            "outcome", F.when(is_duplicate, "duplicate").otherwise(F.col("outcome"))
        )
        .drop("patient")
    )
