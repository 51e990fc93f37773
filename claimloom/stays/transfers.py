"""Hospital-to-SNF transfers and the readmissions that follow them.

Both depend only on a claim's member and dates. Claims are therefore deduplicated to distinct date ranges, and
two window passes over a member's ranges find the nearest hospital stay before and after each SNF stay.
This avoids a pairwise self-join of the claims.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.dates import days_between
from claimloom.operators.skew import join_lookup
from claimloom.stays.cohort import filter_within_eligibility
from claimloom.stays.kinds import (
    INPATIENT_CLAIM_TYPE,
    READMISSION_WINDOW_DAYS,
    SNF,
    TRANSFER_WINDOW_DAYS,
    is_snf,
    deduplicate_stays,
    filter_valid_stays,
)

DATE_RANGE_KEY = ("mbi", "from_dt", "thru_dt")
READMISSION_WINDOW = (0, READMISSION_WINDOW_DAYS)


def _get_distinct_stay_ranges(
    stays: DataFrame, eligibility: DataFrame | None
) -> DataFrame:
    """Return one row per member, date range and ``is_snf`` flag, with the lowest stay ID as ``first_id``."""
    claims = filter_valid_stays(stays, SNF, INPATIENT_CLAIM_TYPE).withColumn(
        "is_snf", is_snf()
    )
    if eligibility is not None:
        claims = filter_within_eligibility(claims, eligibility)
    return claims.groupBy(*DATE_RANGE_KEY, "is_snf").agg(
        F.min("stay_id").alias("first_id")
    )


def _last_hospital_stay(sort_key: Column) -> Column:
    """Return the last inpatient range at or before an SNF row in ``sort_key`` order, breaking ties by lowest ID."""
    member_window = Window.partitionBy("mbi").orderBy(
        sort_key, "is_snf", F.desc("first_id")
    )
    hospital_stay = F.when(~F.col("is_snf"), F.struct("first_id", "from_dt", "thru_dt"))
    return F.last(hospital_stay, ignorenulls=True).over(
        member_window.rowsBetween(Window.unboundedPreceding, 0)
    )


def find_transfer_ranges(
    stays: DataFrame,
    eligibility: DataFrame | None = None,
    max_gap: int = TRANSFER_WINDOW_DAYS,
    window: tuple[int, int] = READMISSION_WINDOW,
) -> DataFrame:
    """Return one row per member and SNF date range that is a transfer. See ``find_snf_transfers`` for the columns."""
    is_snf_row = F.col("is_snf")
    earliest_readmission = F.greatest(
        F.date_add("thru_dt", window[0]), F.date_add("from_dt", 1)
    )
    linked_ranges = _get_distinct_stay_ranges(stays, eligibility).withColumns(
        {
            "before": _last_hospital_stay(
                F.when(is_snf_row, F.col("from_dt")).otherwise(F.col("thru_dt"))
            ),
            "after": _last_hospital_stay(
                F.when(is_snf_row, earliest_readmission)
                .otherwise(F.col("from_dt"))
                .desc()
            ),
        }
    )
    gap_days = days_between("from_dt", "before.thru_dt")
    days_to_readmission = days_between("after.from_dt", "thru_dt")
    is_readmitted = F.coalesce(days_to_readmission <= window[1], F.lit(False))
    return linked_ranges.where(is_snf_row & (gap_days <= max_gap)).select(
        *DATE_RANGE_KEY,
        F.col("before.first_id").alias("inpatient_stay_id"),
        gap_days.alias("gap_days"),
        is_readmitted.alias("readmitted"),
        F.when(is_readmitted, F.col("after.first_id")).alias("readmission_stay_id"),
        F.when(is_readmitted, days_to_readmission).alias("days_to_readmission"),
    )


def snf_claims(stays: DataFrame, *columns: str) -> DataFrame:
    """Return valid, deduplicated SNF claims with their ID, member, dates and ``columns``."""
    return deduplicate_stays(filter_valid_stays(stays, SNF), *DATE_RANGE_KEY, *columns)


def find_snf_transfers(
    stays: DataFrame,
    *columns: str,
    eligibility: DataFrame | None = None,
    max_gap: int = TRANSFER_WINDOW_DAYS,
    window: tuple[int, int] = READMISSION_WINDOW,
) -> DataFrame:
    """Return deduplicated SNF claims that start 0 to ``max_gap`` days after a hospital discharge of the member.

    In addition to the stay ID, member, dates and ``columns``, the result has:

    * ``inpatient_stay_id`` and ``gap_days`` for the latest such discharge;
    * ``readmitted``, true if a hospital stay starts after the SNF stay starts and within ``window`` days of its end;
    * ``readmission_stay_id`` and ``days_to_readmission`` for the first such readmission.

    If ``eligibility`` is given, only claims within a coverage period are considered.
    """
    transfers = find_transfer_ranges(stays, eligibility, max_gap, window)
    claims = filter_valid_stays(stays, SNF).select("stay_id", *DATE_RANGE_KEY, *columns)
    return join_lookup(claims, transfers, DATE_RANGE_KEY, "inner").distinct()


def find_readmissions(
    stays: DataFrame, window: tuple[int, int] = READMISSION_WINDOW
) -> DataFrame:
    """Return the transfers followed by a hospital readmission within ``window`` days of SNF discharge."""
    return (
        find_snf_transfers(stays, window=window)
        .where("readmitted")
        .select(
            "stay_id", "mbi", "thru_dt", "readmission_stay_id", "days_to_readmission"
        )
    )
