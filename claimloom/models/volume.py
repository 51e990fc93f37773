"""Forecast daily claim volume as the recent level multiplied by day-of-week seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.numbers import ratio
from claimloom.operators.frames import join_counts, union_by_name
from claimloom.operators.periods import calendar_days

LEVEL_WINDOW_DAYS = 28


def forecast_volume(
    daily_counts: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start_date``, training only on earlier ``claims_over_time`` rows.

    Returns each day's actual ``total_claims``, the ``forecast_claims``, and the recent mean as a baseline.
    Seasonality is estimated from every earlier week with at least one claim. Seasonality and level are medians,
    so they are robust to outliers such as an outage, its catch-up day or a mistyped year.
    """
    history = daily_counts.where(F.col("claim_date") < start_date)
    week_start = F.date_sub("claim_date", F.weekday("claim_date"))
    active_week_dates = history.select(
        F.explode(F.array(*(F.date_add(week_start, n) for n in range(7)))).alias(
            "claim_date"
        )
    )
    date_range = start_date - timedelta(LEVEL_WINDOW_DAYS), start_date + timedelta(
        horizon_days - 1
    )
    dates = union_by_name(
        [
            active_week_dates.withColumn("busy", F.lit(True)),
            calendar_days(daily_counts.sparkSession, *date_range, "claim_date"),
        ]
    )
    calendar = dates.groupBy("claim_date").agg(F.max("busy").alias("busy"))
    past_claims = F.when(F.col("claim_date") < start_date, F.col("total_claims"))
    recent_claims = F.when(
        F.col("claim_date") >= start_date - timedelta(LEVEL_WINDOW_DAYS), past_claims
    )
    # There is one row per day, so these windows stay small regardless of claim volume.
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(F.weekday("claim_date"))
    return (
        join_counts(calendar, daily_counts, ["claim_date"])
        .withColumn(
            "usual",
            F.coalesce(
                F.median(F.when(F.col("busy"), past_claims)).over(weekday_window),
                F.lit(0.0),
            ),
        )
        .withColumn(
            "level",
            F.coalesce(
                F.median(ratio(recent_claims, "usual")).over(global_window), F.lit(0.0)
            ),
        )
        .withColumn("recent_mean", F.avg(recent_claims).over(global_window))
        .where(F.col("claim_date") >= start_date)
        .select(
            "claim_date",
            "total_claims",
            (F.col("level") * F.col("usual")).alias("forecast_claims"),
            "recent_mean",
        )
    )
