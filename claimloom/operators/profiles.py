"""Exact column profiling in a single table scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import percent
from claimloom.functions.text import is_blank
from claimloom.operators.frames import union_by_name


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null, blank and distinct counts and most frequent non-blank value (the smallest on ties).

    Values are compared as strings and aggregated map-side, so a dominant placeholder shuffles only one row per task.
    """
    column_names = F.lit(df.columns)
    value = F.col("value")
    unpivoted = df.select(
        F.posexplode(F.array(*(F.col(name).cast("string") for name in df.columns)))
    )
    # Add a zero-count row per column so that every column is profiled even if the table is empty.
    zero_counts = df.sparkSession.range(len(df.columns)).selectExpr(
        "int(id) AS pos", "0 AS count"
    )
    value_counts = union_by_name(
        [unpivoted.groupBy("pos", F.col("col").alias("value")).count(), zero_counts]
    )

    def count_where(condition: Column) -> Column:
        return F.when(condition, F.col("count")).otherwise(0)

    null_count = F.sum(count_where(value.isNull()))
    return value_counts.groupBy(column_names[F.col("pos")].alias("column_name")).agg(
        F.sum("count").alias("total_rows"),
        null_count.alias("null_rows"),
        percent(null_count, F.sum("count")).alias("null_percent"),
        F.sum(count_where(value.isNotNull() & is_blank(value))).alias("blank_rows"),
        F.count(value).alias("distinct_values"),
        F.min(F.when(~is_blank(value), F.struct(-F.col("count"), value)))[
            "value"
        ].alias("top_value"),
        F.max(count_where(~is_blank(value))).alias("top_rows"),
    )
