"""Aggregate tables for the dashboard tiles."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.numbers import mean_amount
from claimloom.operators.frames import keep_present, union_by_name
from claimloom.reporting.views import Views

_DAYS_PER_WEEK = 7
_YOY_LAG_DAYS = 364


def average_amount_by_diagnosis(claims: DataFrame) -> DataFrame:
    return claims.groupBy("diagnosis_code").agg(
        mean_amount("claim_amount").alias("avg_claim_amount")
    )


def age_distribution(patients: DataFrame) -> DataFrame:
    return patients.groupBy("age").agg(F.count("patient_id").alias("patient_count"))


def claims_over_time(claims: DataFrame) -> DataFrame:
    """Count claims per date. Dates without claims are omitted."""
    return claims.groupBy("claim_date").agg(F.count("claim_id").alias("total_claims"))


def claims_by_provider(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Count claims per provider name.

    Providers with the same name are combined. Claims without a provider name are grouped under null.
    """
    claim_counts = claims.groupBy("provider_id").agg(
        F.count("claim_id").alias("claims")
    )
    counts_with_names = claim_counts.join(providers, "provider_id", "left")
    return counts_with_names.groupBy("provider_name").agg(
        F.sum("claims").alias("claims_count")
    )


def build_dashboard_tables(views: Views) -> dict[str, DataFrame]:
    """Return the four tile tables keyed by name, each with one dimension and one measure."""
    return {
        "average_amount_by_diagnosis": average_amount_by_diagnosis(views.claims),
        "age_distribution": age_distribution(views.patients),
        "claims_over_time": claims_over_time(views.claims),
        "claims_by_provider": claims_by_provider(views.claims, views.providers),
    }


def union_tiles(tiles: Iterable[DataFrame]) -> DataFrame:
    """Union tile tables in long format, with columns ``tile`` (the measure name), ``label`` and ``value``."""

    def to_long_format(tile: DataFrame) -> DataFrame:
        dimension, measure = tile.columns
        return tile.select(
            F.lit(measure).alias("tile"),
            F.col(dimension).cast("string").alias("label"),
            F.col(measure).cast("double").alias("value"),
        )

    return union_by_name(map(to_long_format, tiles))


def build_daily_series(claims: DataFrame) -> DataFrame:
    """Return ``claims_over_time`` with gaps between the first and last date filled with 0."""
    # The aggregated data has at most one row per calendar day, so an unpartitioned window is safe.
    day_before_next = F.date_sub(
        F.lead("claim_date").over(Window.orderBy("claim_date")), 1
    )
    return (
        claims_over_time(keep_present(claims, "claim_date"))
        .withColumn("until", F.coalesce(day_before_next, "claim_date"))
        .select(
            "total_claims",
            F.posexplode(F.sequence("claim_date", "until")).alias(
                "offset", "claim_date"
            ),
        )
        .select(
            "claim_date",
            F.when(F.col("offset") == 0, F.col("total_claims"))
            .otherwise(0)
            .alias("total_claims"),
        )
    )


def compute_rolling_trend(claims: DataFrame) -> DataFrame:
    """Return daily counts with a 7-day moving average, a running total and the count on the same weekday a year earlier."""
    date_window = Window.orderBy("claim_date")
    week_window = date_window.rowsBetween(1 - _DAYS_PER_WEEK, 0)
    return build_daily_series(claims).withColumns(
        {
            "average_7_days": F.when(
                F.count("*").over(week_window) == _DAYS_PER_WEEK,
                F.avg("total_claims").over(week_window),
            ),
            "cumulative_claims": F.sum("total_claims").over(date_window),
            "claims_year_before": F.lag("total_claims", _YOY_LAG_DAYS).over(
                date_window
            ),
        }
    )
