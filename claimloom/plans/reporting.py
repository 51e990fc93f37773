"""Jobs for the reporting warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from claimloom.reporting import dashboard, estimates, providers, spend, views
from claimloom.reporting.views import DEFAULT_TABLES, PRIMARY_KEYS, Views
from claimloom.sources.database import Database, bind_tables
from claimloom.sources.stored import OutputFolder
from claimloom.sources.tables import Tables

DASHBOARD_INPUTS = ("billed_claims", "patients", "providers")


def _read_views(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [views.read_view(Tables(spark, data_dir), name) for name in names]


def import_database(
    spark: SparkSession,
    database: Database,
    names: Mapping[str, str] = DEFAULT_TABLES,
    output_dir: str | None = None,
) -> Views:
    """Extract the three views in parallel so that reports put no further load on the source database."""
    source_views = Views.over(bind_tables(spark, names, database, PRIMARY_KEYS))
    return Views(**OutputFolder(spark, output_dir).publish_all(source_views._asdict()))


def reporting_views_publish(
    spark: SparkSession, data_dir: str, names: Mapping[str, str] = DEFAULT_TABLES
) -> DataFrame:
    """Register the patient, claim and provider views for SQL queries, and check each claim's foreign keys."""
    return views.check_foreign_keys(
        Views.read(Tables(spark, data_dir), names).publish()
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four dashboard tables and return their union as (tile, label, value) rows."""
    tiles = dashboard.build_dashboard_tables(
        Views.read(Tables(spark, data_dir).require(*DASHBOARD_INPUTS))
    )
    return dashboard.union_tiles(
        OutputFolder(spark, output_dir).publish_all(tiles).values()
    )


def explore_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join patients to claims, keeping patients with no claims."""
    return views.join_patients_to_claims(
        *_read_views(spark, data_dir, "patients", "claims")
    )


def explore_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join claims to patients, keeping claims with no matching patient."""
    return views.join_claims_to_patients(
        *_read_views(spark, data_dir, "claims", "patients")
    )


def explore_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join providers to claims, keeping providers with no claims."""
    return views.join_providers_to_claims(
        *_read_views(spark, data_dir, "providers", "claims")
    )


def claims_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series of claim counts with a 7-day rolling average and the prior-year count."""
    return dashboard.compute_rolling_trend(*_read_views(spark, data_dir, "claims"))


def spend_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims, patients and spend in a cube over year, age band and gender."""
    return spend.build_spend_cube(*_read_views(spark, data_dir, "claims", "patients"))


def high_cost_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's top 1% of patients by spend and their share of the total."""
    return spend.find_high_cost_patients(
        *_read_views(spark, data_dir, "claims", "patients")
    )


def claim_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag claims billed at more than five times the median amount for their procedure."""
    return spend.find_amount_outliers(*_read_views(spark, data_dir, "claims"))


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-provider metrics from all three views, counting each patient once per provider."""
    return providers.build_scorecard(Views.read(Tables(spark, data_dir)))


def provider_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the graph of patient transitions between providers."""
    return providers.compute_provider_pagerank(
        *_read_views(spark, data_dir, "claims", "providers")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of claim amounts per diagnosis."""
    return estimates.estimate_amount_quantiles(*_read_views(spark, data_dir, "claims"))


def approx_rolling_active_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly distinct-patient sketches and use them to estimate monthly and rolling 12-month active patients."""
    sketches = estimates.monthly_patient_sketches(
        *_read_views(spark, data_dir, "claims")
    )
    return estimates.estimate_active_patients(
        OutputFolder(spark, output_dir).publish("monthly_patient_sketches", sketches)
    )
