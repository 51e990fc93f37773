"""Individual dashboard views and tiles, computed without writing any output."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.reporting import dashboard
from claimloom.reporting.views import DEFAULT_TABLES, Views, read_view
from claimloom.sources.database import bind_tables
from claimloom.sources.tables import Tables


def claims_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billed claims with the view's column names."""
    return read_view(Tables(spark, data_dir), "claims")


def bound_view_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and null or duplicate keys per view, resolving tables by SQL identifier."""
    tables = Tables(spark, data_dir)
    table_identifiers = {
        view: f"parquet.`{tables.path(table)}`"
        for view, table in DEFAULT_TABLES.items()
    }
    return Views.over(bind_tables(spark, table_identifiers)).key_report()


def amount_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average claim amount per diagnosis."""
    return dashboard.average_amount_by_diagnosis(claims_view(spark, data_dir))


def age_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by age."""
    return dashboard.age_distribution(read_view(Tables(spark, data_dir), "patients"))


def time_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims by date."""
    return dashboard.claims_over_time(claims_view(spark, data_dir))


def provider_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims by provider name."""
    return dashboard.claims_by_provider(
        claims_view(spark, data_dir), read_view(Tables(spark, data_dir), "providers")
    )


def dashboard_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all four tiles into (tile, label, value) rows."""
    return dashboard.union_tiles(
        dashboard.build_dashboard_tables(Views.read(Tables(spark, data_dir))).values()
    )
