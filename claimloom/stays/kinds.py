"""Facility claim types and filters for selecting valid claims."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Claim type labels, exactly as they appear in the payer's data.
SNF = "Medicare Non-Swing Bed Skilled Nursing Facility (SNF) Claim"
INPATIENT_CLAIM_TYPE = "Medicare Inpatient Claim"

TRANSFER_WINDOW_DAYS = 3
READMISSION_WINDOW_DAYS = 30


def is_snf() -> Column:
    return F.col("claim_type") == SNF


def pairing_day() -> Column:
    """Return the epoch day used to measure gaps: an SNF claim's start date or a hospital claim's end date."""
    return F.unix_date(F.when(is_snf(), F.col("from_dt")).otherwise(F.col("thru_dt")))


def filter_by_claim_type(stays: DataFrame, *claim_types: str) -> DataFrame:
    return stays.where(F.col("claim_type").isin(*claim_types))


def filter_valid_stays(stays: DataFrame, *claim_types: str) -> DataFrame:
    """Keep claims of the given types that have a member ID and non-null dates with ``from_dt <= thru_dt``."""
    return filter_by_claim_type(stays, *claim_types).where(
        F.col("mbi").isNotNull() & (F.col("from_dt") <= F.col("thru_dt"))
    )


def deduplicate_stays(stays: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``stay_id`` and ``columns``, one row per claim. Assumes rows with the same ID are exact duplicates."""
    return stays.select("stay_id", *columns).distinct()
