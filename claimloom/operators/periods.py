"""Calendar and date interval helpers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Sentinel day number for open-ended intervals; later than any date.
OPEN_END_DAY_NUMBER = 1_000_000_000


def end_day_number(end_col: str) -> Column:
    """Convert an interval's end date to a day number, so that an open (null) end sorts last."""
    return F.coalesce(F.unix_date(end_col), F.lit(OPEN_END_DAY_NUMBER))


def calendar_days(
    spark: SparkSession, start_date: date, end_date: date, output_col: str
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(output_col)
    )


def months_of(year: int) -> Column:
    """Return an array of the first day of each month in ``year``."""
    return F.array(*(F.lit(date(year, month, 1)) for month in range(1, 13)))


def merge_intervals(
    df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    max_gap: int,
    **aggregations: Column,
) -> DataFrame:
    """Merge each key's intervals into spans, splitting where one starts over ``max_gap`` days after all earlier ones end.

    Returns ``key``, ``span_start``, ``span_end`` (null if open), ``days_since_previous`` and the ``aggregations``,
    which must be additive across start days. Intervals are pre-aggregated to one row per start day,
    so window size is bounded by the number of distinct dates even for a hot key.
    """
    per_day = df.groupBy(key, F.unix_date(start_col).alias("first_day")).agg(
        F.max(end_day_number(end_col)).alias("last_day"),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )
    window = Window.partitionBy(key).orderBy("first_day")
    max_previous_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        per_day.withColumn("gap", F.col("first_day") - max_previous_end)
        .withColumn("span_no", F.count_if(F.col("gap") > max_gap).over(window))
        .groupBy(key, "span_no")
        .agg(
            F.date_from_unix_date(F.min("first_day")).alias("span_start"),
            F.date_from_unix_date(
                F.nullif(F.max("last_day"), F.lit(OPEN_END_DAY_NUMBER))
            ).alias("span_end"),
            F.min_by("gap", "first_day").alias("days_since_previous"),
            *(F.sum(name).alias(name) for name in aggregations),
        )
    )
    return spans.drop("span_no")
