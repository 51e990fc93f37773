"""Individual steps of the stay analysis, run on all facility claims rather than on the cohort."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.dates import days_between
from claimloom.modes import Mode
from claimloom.operators import frames
from claimloom.plans.stays import REPORTING_YEAR
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import Tables
from claimloom.stays import cohort, gaps, kinds, measures, transfers, utilization


def _read_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["stays"]


def nursing_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skilled nursing facility (SNF) claims."""
    return kinds.filter_by_claim_type(_read_stays(spark, data_dir), kinds.SNF)


def stays_in_year(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return claims that start in the given year."""
    return frames.filter_by_year(_read_stays(spark, data_dir), "from_dt", year)


def stay_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each claim's length of stay in days, which is negative if its dates are reversed."""
    stay_days = days_between("thru_dt", "from_dt").alias("stay_days")
    return _read_stays(spark, data_dir).select(
        "stay_id", "from_dt", "thru_dt", stay_days
    )


def repeat_member_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims for members with more than one claim."""
    return cohort.drop_single_claim_members(_read_stays(spark, data_dir))


def listed_member_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims for members in the eligibility table."""
    return cohort.filter_eligible_members(
        _read_stays(spark, data_dir), Tables(spark, data_dir)["eligibility"]
    )


def covered_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims that fall within an eligibility period."""
    return cohort.filter_within_eligibility(
        _read_stays(spark, data_dir), Tables(spark, data_dir)["eligibility"]
    )


def cohort_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims that pass all three cohort filters."""
    return cohort.prepare_cohort(
        _read_stays(spark, data_dir), Tables(spark, data_dir)["eligibility"]
    )


def member_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SNF/inpatient claim pairs by member and gap in days."""
    return gaps.count_stay_pairs(_read_stays(spark, data_dir))


def provider_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count same-provider SNF/inpatient claim pairs by member, provider and gap in days."""
    return gaps.count_stay_pairs_by_provider(_read_stays(spark, data_dir))


def discharge_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps that count as a discharge in ``AS_WRITTEN`` mode."""
    return gaps.filter_gap(
        member_gaps(spark, data_dir), highest=kinds.TRANSFER_WINDOW_DAYS
    )


def _count_outcome_per_provider(members: DataFrame, outcome_col: str) -> DataFrame:
    return gaps.count_patients_per_provider(
        members.where(outcome_col), f"{outcome_col}_patients"
    )


def discharged_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count discharged members per provider in ``AS_WRITTEN`` mode."""
    return _count_outcome_per_provider(
        measures.flag_provider_members_as_written(_read_stays(spark, data_dir)),
        "discharged",
    )


def busiest_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 providers by discharged member count in ``AS_WRITTEN`` mode."""
    return measures.get_top_providers(discharged_per_provider(spark, data_dir))


def readmitted_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readmitted members for each provider with a discharge, in ``AS_WRITTEN`` mode."""
    members = materialize(
        measures.flag_provider_members_as_written(_read_stays(spark, data_dir))
    )
    return frames.join_counts(
        _count_outcome_per_provider(members, "discharged"),
        _count_outcome_per_provider(members, "readmitted"),
        ["pcp_npi"],
    )


def last_day_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers with an inpatient readmission exactly 30 days after SNF discharge."""
    return transfers.find_readmissions(
        _read_stays(spark, data_dir),
        (kinds.READMISSION_WINDOW_DAYS, kinds.READMISSION_WINDOW_DAYS),
    )


def discharged_members(
    spark: SparkSession, data_dir: str, mode: Mode = Mode.AS_WRITTEN
) -> DataFrame:
    """Count members discharged to an SNF."""
    return measures.discharged_patients(_read_stays(spark, data_dir), mode)


def readmitted_members(
    spark: SparkSession, data_dir: str, mode: Mode = Mode.AS_WRITTEN
) -> DataFrame:
    """Count readmitted members."""
    return measures.readmitted_patients(_read_stays(spark, data_dir), mode)


def overall_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate in ``AS_WRITTEN`` mode."""
    return measures.readmission_rate(_read_stays(spark, data_dir))


def overall_rate_intended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true 30-day readmission rate (``INTENDED`` mode)."""
    return measures.readmission_rate(_read_stays(spark, data_dir), Mode.INTENDED)


def mean_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average SNF length of stay in ``AS_WRITTEN`` mode, weighted by matching inpatient claims."""
    return measures.average_length_of_stay(_read_stays(spark, data_dir))


def mean_stay_intended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average SNF length of stay in ``INTENDED`` mode, counting each transfer once."""
    return measures.average_length_of_stay(_read_stays(spark, data_dir), Mode.INTENDED)


def provider_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count discharged and readmitted members for the top providers in ``AS_WRITTEN`` mode."""
    return measures.count_provider_readmissions(_read_stays(spark, data_dir))


def provider_ranking_intended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transferred and readmitted members for the top providers in ``INTENDED`` mode."""
    return measures.count_provider_readmissions(
        _read_stays(spark, data_dir), Mode.INTENDED
    )


def admissions_by_period(
    spark: SparkSession, data_dir: str, grain: str = "month"
) -> DataFrame:
    """Count inpatient admissions by provider and period (week, month, quarter or year)."""
    return utilization.compute_admissions_trend(_read_stays(spark, data_dir), grain)
