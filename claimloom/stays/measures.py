"""Discharged and readmitted member counts, readmission rate, length of stay and provider ranking.

With ``Mode.INTENDED``, the measures are derived from ``transfers``. With ``Mode.AS_WRITTEN``, they are derived
from the gap between any SNF claim's start and any hospital claim's end, including duplicate rows:

* a member counts as discharged with a gap of at most 3, even if the SNF stay came long before the hospital stay;
* a member counts as readmitted with a gap of exactly -30, or of exactly +30 in the provider ranking;
* a stay counts toward the average length once per hospital claim that it is "discharged" from.

**The as-written rate is therefore not a 30-day readmission rate.** It exists to reproduce earlier reports.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.dates import days_between, is_in_year
from claimloom.functions.numbers import percent, ratio
from claimloom.modes import Mode
from claimloom.operators.frames import filter_by_year, keep_present
from claimloom.operators.ranking import top_rows
from claimloom.stays.cohort import filter_within_eligibility
from claimloom.stays.gaps import count_stays_by_pairing_day
from claimloom.stays.kinds import READMISSION_WINDOW_DAYS, TRANSFER_WINDOW_DAYS, is_snf
from claimloom.stays.transfers import find_snf_transfers, find_transfer_ranges

TOP_PROVIDERS_LIMIT = 20

# Multiplying row counts for a heavily skewed member can overflow a bigint.
_COUNT_DECIMAL_TYPE = "decimal(38,0)"


def _filter_snf_by_year(
    stays: DataFrame, date_column: str, year: int | None
) -> DataFrame:
    """Apply the year filter to SNF claims only, since related hospital stays may fall outside that year."""
    return (
        stays
        if year is None
        else stays.where(~is_snf() | is_in_year(date_column, year))
    )


def _compute_outcomes_as_written(
    stays: DataFrame, keys: Sequence[str], readmission_gap: int
) -> DataFrame:
    """Per key, flag ``discharged`` and ``readmitted``, and sum ``pairs`` and ``snf_days`` for the average stay."""
    # Order by day descending so that a range frame offset equals the gap to the hospital ends at that offset.
    gap_window = Window.partitionBy(*keys).orderBy(F.desc("day"))
    daily_counts = count_stays_by_pairing_day(stays, keys).withColumns(
        {
            "discharges": F.sum("ends").over(
                gap_window.rangeBetween(Window.unboundedPreceding, TRANSFER_WINDOW_DAYS)
            ),
            "returns": F.sum("ends").over(
                gap_window.rangeBetween(readmission_gap, readmission_gap)
            ),
        }
    )
    weight = F.col("discharges").cast(_COUNT_DECIMAL_TYPE)
    return (
        daily_counts.where(F.col("starts") > 0)
        .groupBy(*keys)
        .agg(
            (F.count_if(F.col("discharges") > 0) > 0).alias("discharged"),
            (F.count_if(F.col("returns") > 0) > 0).alias("readmitted"),
            F.sum(weight * F.col("measured")).alias("pairs"),
            F.sum(weight * F.col("snf_days")).alias("snf_days"),
        )
    )


def flag_provider_members_as_written(stays: DataFrame) -> DataFrame:
    """Return the as-written ``discharged`` and ``readmitted`` flags per member and provider."""
    return _compute_outcomes_as_written(
        stays, ["mbi", "pcp_npi"], READMISSION_WINDOW_DAYS
    ).drop("pairs", "snf_days")


def _compute_outcomes_as_intended(
    transfers: DataFrame, keys: Sequence[str]
) -> DataFrame:
    grouped = keep_present(transfers, *keys).groupBy(*keys)
    return grouped.agg(
        F.lit(True).alias("discharged"), F.bool_or("readmitted").alias("readmitted")
    )


def _apply_eligibility_filter(
    stays: DataFrame, eligibility: DataFrame | None
) -> DataFrame:
    return (
        stays if eligibility is None else filter_within_eligibility(stays, eligibility)
    )


def _patient_count_exprs() -> list[Column]:
    return [
        F.count_if("discharged").alias("discharged_patients"),
        F.count_if("readmitted").alias("readmitted_patients"),
    ]


def _readmission_rate_expr() -> Column:
    return percent(F.count_if("readmitted"), F.count_if("discharged"), digits=2).alias(
        "readmission_rate"
    )


def _avg_length_of_stay_expr() -> Column:
    return ratio(F.sum("snf_days"), F.sum("pairs")).alias("average_length_of_stay")


def readmission_rate(
    stays: DataFrame,
    mode: Mode = Mode.AS_WRITTEN,
    year: int | None = None,
    eligibility: DataFrame | None = None,
) -> DataFrame:
    """Return one row with the discharged and readmitted member counts and the readmission rate as a percentage.

    ``year`` limits SNF stays to those starting in that year. ``eligibility`` limits claims to those within a
    coverage period.
    """
    stays = _filter_snf_by_year(stays, "from_dt", year)
    if Mode(mode) is Mode.INTENDED:
        members = _compute_outcomes_as_intended(
            find_transfer_ranges(stays, eligibility), ["mbi"]
        )
    else:
        members = _compute_outcomes_as_written(
            _apply_eligibility_filter(stays, eligibility),
            ["mbi"],
            -READMISSION_WINDOW_DAYS,
        )
    return members.agg(*_patient_count_exprs(), _readmission_rate_expr())


def discharged_patients(stays: DataFrame, mode: Mode = Mode.AS_WRITTEN) -> DataFrame:
    return readmission_rate(stays, mode).select("discharged_patients")


def readmitted_patients(stays: DataFrame, mode: Mode = Mode.AS_WRITTEN) -> DataFrame:
    return readmission_rate(stays, mode).select("readmitted_patients")


def average_length_of_stay(
    stays: DataFrame, mode: Mode = Mode.AS_WRITTEN, year: int | None = None
) -> DataFrame:
    """Return one row with the average length in days of SNF stays that follow a hospital discharge.

    ``year`` limits SNF stays to those ending in that year.
    """
    stays = _filter_snf_by_year(stays, "thru_dt", year)
    if Mode(mode) is Mode.INTENDED:
        return find_snf_transfers(stays).agg(
            F.avg(days_between("thru_dt", "from_dt")).alias("average_length_of_stay")
        )
    return _compute_outcomes_as_written(stays, ["mbi"], -READMISSION_WINDOW_DAYS).agg(
        _avg_length_of_stay_expr()
    )


def summarize_as_written(stays: DataFrame) -> DataFrame:
    """Compute the as-written ``readmission_rate`` and ``average_length_of_stay`` in a single pass."""
    members = _compute_outcomes_as_written(stays, ["mbi"], -READMISSION_WINDOW_DAYS)
    return members.agg(
        *_patient_count_exprs(), _readmission_rate_expr(), _avg_length_of_stay_expr()
    )


def get_top_providers(
    counts: DataFrame,
    rank_by: str = "discharged_patients",
    k: int = TOP_PROVIDERS_LIMIT,
) -> DataFrame:
    """Return the ``k`` providers with the highest positive ``rank_by`` count, breaking ties by lowest NPI."""
    ranked = top_rows(counts.where(F.col(rank_by) > 0), [F.desc(rank_by), "pcp_npi"], k)
    return ranked.select("pcp_npi", "place", *counts.drop("pcp_npi").columns)


def count_provider_readmissions(
    stays: DataFrame,
    mode: Mode = Mode.AS_WRITTEN,
    year: int | None = None,
    eligibility: DataFrame | None = None,
    k: int = TOP_PROVIDERS_LIMIT,
) -> DataFrame:
    """Count discharged and readmitted members for the ``k`` providers with the most discharged members."""
    stays = _filter_snf_by_year(stays, "from_dt", year)
    keys = ["mbi", "pcp_npi"]
    if Mode(mode) is Mode.INTENDED:
        members = _compute_outcomes_as_intended(
            find_snf_transfers(stays, "pcp_npi", eligibility=eligibility), keys
        )
    else:
        members = flag_provider_members_as_written(
            _apply_eligibility_filter(stays, eligibility)
        )
    return get_top_providers(
        members.groupBy("pcp_npi").agg(*_patient_count_exprs()), k=k
    )


def summarize_length_of_stay_by_month(
    stays: DataFrame, year: int, eligibility: DataFrame | None = None
) -> DataFrame:
    """Summarize length of stay for SNF transfers ending in ``year``, per month and for the whole year."""
    periods = F.array(
        F.substring(F.col("thru_dt").cast("string"), 1, 7), F.lit(str(year))
    )
    return (
        filter_by_year(
            find_snf_transfers(stays, eligibility=eligibility), "thru_dt", year
        )
        .select(
            F.explode(periods).alias("period"),
            days_between("thru_dt", "from_dt").alias("days"),
        )
        .groupBy("period")
        .agg(
            F.count("*").alias("transfers"),
            F.avg("days").alias("average_days"),
            # The exact median stores one counter per distinct length instead of buffering every row.
            F.median("days").alias("median_days"),
            F.max("days").alias("longest_days"),
        )
    )
