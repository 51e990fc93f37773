"""Roster screening: exclusions, deduplication and payer rules."""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.operators.frames import delete_where, drop_blank_keys, drop_keys
from claimloom.operators.ranking import keep_first_loaded
from claimloom.rosters.rules import RosterRules
from claimloom.sources.schemas import TERTIARY_PLAN_COLUMN


def drop_excluded(
    rows: DataFrame, exclusions: DataFrame, key: str = "mrn"
) -> DataFrame:
    """Remove excluded patients from a table with one row per key. A null key is never excluded."""
    return drop_keys(rows, exclusions.select(key))


def with_excluded_flag(patients: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Add a boolean ``excluded`` column to a table with one row per mrn."""
    excluded_mrns = exclusions.select("mrn", F.lit(True).alias("excluded")).distinct()
    return patients.join(excluded_mrns, "mrn", "left").fillna({"excluded": False})


def _normalize_plan_case(plan: Column, rules: RosterRules) -> Column:
    return F.lower(plan) if rules.ignore_plan_case else plan


def fails_primary_payer_rule(rules: RosterRules) -> Column:
    """Check whether the primary plan disqualifies a patient. In ``AS_WRITTEN`` mode, a null plan passes."""
    plan = _normalize_plan_case(F.col("primary_insurance"), rules)
    return F.coalesce(
        ~plan.startswith(_normalize_plan_case(F.lit(rules.primary_prefix), rules)),
        F.lit(rules.intended),
    )


def _is_rejected_plan(plan_col: str, rules: RosterRules) -> Column:
    plan = _normalize_plan_case(F.col(plan_col), rules)
    matches = (
        plan.contains(_normalize_plan_case(F.lit(name), rules))
        for name in rules.refused_plans
    )
    return reduce(or_, matches, F.lit(False))


def fails_secondary_payer_rule(
    rules: RosterRules, columns: Collection[str] = ()
) -> Column:
    """Check for a missing or rejected secondary plan. ``INTENDED`` mode also checks for a rejected tertiary plan if in ``columns``."""
    fails_secondary = rules.missing_plan("secondary_insurance") | _is_rejected_plan(
        "secondary_insurance", rules
    )
    return (
        fails_secondary | _is_rejected_plan(TERTIARY_PLAN_COLUMN, rules)
        if rules.intended and TERTIARY_PLAN_COLUMN in columns
        else fails_secondary
    )


def keep_primary_payer(rows: DataFrame, rules: RosterRules) -> DataFrame:
    return delete_where(rows, fails_primary_payer_rule(rules))


def drop_secondary_payers(rows: DataFrame, rules: RosterRules) -> DataFrame:
    return delete_where(rows, fails_secondary_payer_rule(rules, rows.columns))


def screen_patients(
    patients: DataFrame, exclusions: DataFrame, rules: RosterRules
) -> DataFrame:
    """Keep the patients who are not excluded and pass the payer rules."""
    return (
        drop_excluded(patients, exclusions)
        .transform(keep_primary_payer, rules)
        .transform(drop_secondary_payers, rules)
    )


def deduplicate_and_screen_roster(
    roster: DataFrame, exclusions: DataFrame, rules: RosterRules
) -> DataFrame:
    """Deduplicate a roster to one row per patient, then apply exclusions and payer rules.

    Only the first loaded row is screened: if it fails, the patient is dropped even when a later duplicate would pass.
    """
    if rules.drop_blank_mrns:
        roster = drop_blank_keys(roster, "mrn")
    return screen_patients(keep_first_loaded(roster), exclusions, rules)
