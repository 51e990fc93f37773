"""Jobs for inpatient and skilled nursing facility (SNF) claims."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.modes import Mode
from claimloom.operators.frames import union_by_name
from claimloom.operators.ranking import preview
from claimloom.sources.extracts import read_claims
from claimloom.sources.schemas import STAYS_SCHEMA
from claimloom.sources.scratch import materialize
from claimloom.sources.stored import OutputFolder
from claimloom.sources.tables import Tables
from claimloom.stays import (
    cohort,
    gaps,
    histories,
    measures,
    outcomes,
    transfers,
    utilization,
)

ANALYSIS_INPUTS = ("stays", "eligibility")
REPORTING_YEAR = 2023
OBSERVED_UNTIL = date(2024, 6, 30)

_CLAIM_COLUMNS = ("stay_id", "mbi", "claim_type", "from_dt", "thru_dt", "pcp_npi")


def load_stay_files(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Load facility claim CSV files into a deduplicated table and quarantine rows with invalid date ranges.

    If no values contain line breaks, set ``line_breaks=False`` so Spark can split large files across tasks.
    """
    stays = read_claims(spark, csv_path, STAYS_SCHEMA, multiLine=line_breaks)
    published = validate_and_store_stays(OutputFolder(spark, output_dir), stays)
    return union_by_name(published).select(
        *_CLAIM_COLUMNS, "copies", "status", "stay_days"
    )


def validate_and_store_stays(output: OutputFolder, stays: DataFrame) -> list[DataFrame]:
    """Deduplicate, validate and write the claims, then return the published accepted and quarantined tables."""
    validated = materialize(cohort.validate_stays(stays))
    is_accepted = F.col("status") == cohort.STATUS_ACCEPTED
    tables = {
        "loaded_stays": validated.where(is_accepted),
        "quarantined_stays": validated.where(~is_accepted),
    }
    return list(output.publish_all(tables).values())


def stays_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first ``rows`` facility claims in load order."""
    return preview(
        Tables(spark, data_dir)["stays"], ["loaded_at", "stay_id"], rows
    ).select("place", *_CLAIM_COLUMNS)


def stay_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the analysis cohort and the excluded rows, and return each claim's filter outcome."""
    tables = Tables(spark, data_dir)
    labelled = materialize(
        cohort.with_cohort_outcome(tables["stays"], tables["eligibility"])
    )
    in_cohort = F.col("outcome") == cohort.OUTCOME_KEPT
    OutputFolder(spark, output_dir).publish_all(
        {
            "stay_cohort": labelled.where(in_cohort).drop("outcome"),
            "removed_stays": labelled.where(~in_cohort),
        }
    )
    claim_counts = labelled.groupBy("stay_id", "mbi", "outcome").count()
    return claim_counts.select(
        "stay_id", "mbi", F.col("count").alias("copies"), "outcome"
    )


def snf_stay_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the SNF analysis in as-written mode and publish its cohort, top providers and summary.

    The reported rate is not a true 30-day readmission rate; use ``snf_readmission_rate`` for that.
    """
    tables = Tables(spark, data_dir).require(*ANALYSIS_INPUTS)
    output = OutputFolder(spark, output_dir)
    stays = output.publish(
        "stay_cohort", cohort.prepare_cohort(tables["stays"], tables["eligibility"])
    )
    results = {
        "snf_top_providers": measures.count_provider_readmissions(stays),
        "snf_summary": measures.summarize_as_written(stays),
    }
    return output.publish_all(results)["snf_summary"]


def snf_top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count discharged and readmitted members for the top-20 provider chart, in as-written mode."""
    tables = Tables(spark, data_dir)
    return measures.count_provider_readmissions(
        cohort.prepare_cohort(tables["stays"], tables["eligibility"])
    )


def snf_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List SNF stays that begin within three days of a hospital discharge."""
    transfer_stays = transfers.find_snf_transfers(
        Tables(spark, data_dir)["stays"], "pcp_npi"
    )
    return transfer_stays.select(
        "stay_id",
        "mbi",
        "pcp_npi",
        "from_dt",
        "thru_dt",
        "inpatient_stay_id",
        "gap_days",
    )


def snf_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List SNF transfers followed by a hospital readmission within 30 days."""
    return transfers.find_readmissions(Tables(spark, data_dir)["stays"])


def snf_readmission_rate(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Compute the true 30-day readmission rate for eligible members transferred in ``year``."""
    tables = Tables(spark, data_dir)
    return measures.readmission_rate(
        tables["stays"], Mode.INTENDED, year, tables["eligibility"]
    )


def snf_length_of_stay(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Summarize length of stay, by month and overall, for eligible members' SNF transfers ending in ``year``."""
    tables = Tables(spark, data_dir)
    return measures.summarize_length_of_stay_by_month(
        tables["stays"], year, tables["eligibility"]
    )


def provider_readmissions_in_year(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Rank the top 20 providers by eligible members transferred in ``year``, with true 30-day readmission counts."""
    tables = Tables(spark, data_dir)
    return measures.count_provider_readmissions(
        tables["stays"], Mode.INTENDED, year, tables["eligibility"]
    )


def monthly_admissions(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Count eligible members' inpatient admissions in ``year`` by provider and month."""
    tables = Tables(spark, data_dir)
    return utilization.compute_monthly_admissions(
        tables["stays"], tables["eligibility"], year
    )


def admissions_per_thousand(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Compute hospital admissions per 1,000 covered members for each month of ``year``."""
    tables = Tables(spark, data_dir)
    return utilization.compute_admission_rates(
        tables["stays"], tables["eligibility"], year
    )


def snf_daily_census(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Count the members in a SNF on each day of ``year``."""
    return utilization.compute_daily_census(Tables(spark, data_dir)["stays"], year)


def stay_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of day gaps between SNF and inpatient claims, for validating the day thresholds."""
    return gaps.compute_gap_distribution(Tables(spark, data_dir)["stays"])


def eligibility_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each member's eligibility periods into continuous coverage spans and report the gaps between them."""
    return cohort.merge_coverage_spans(Tables(spark, data_dir)["eligibility"])


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each member's inpatient and SNF claims into episodes of care."""
    return histories.build_episodes(Tables(spark, data_dir)["stays"])


def readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each inpatient stay to the index admission of its chain of 30-day readmissions."""
    return histories.build_readmission_chains(Tables(spark, data_dir)["stays"])


def member_provider_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the periods during which each member was attributed to each primary care provider."""
    return histories.build_provider_runs(Tables(spark, data_dir)["stays"])


def readmission_free_curve(
    spark: SparkSession, data_dir: str, observed_until: date = OBSERVED_UNTIL
) -> DataFrame:
    """Estimate the daily readmission-free survival curve of transfers for the 30 days after SNF discharge."""
    return outcomes.compute_readmission_survival_curve(
        Tables(spark, data_dir)["stays"], observed_until
    )


def provider_risk_adjusted_readmissions(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compare each provider's observed readmissions with the number expected from their patients' diagnoses."""
    return outcomes.compute_risk_adjusted_readmissions(Tables(spark, data_dir)["stays"])
