"""Evaluation metrics for predictions on held-out data, returned as single-row DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import ratio
from claimloom.operators.sequences import with_ordered_window_columns
from claimloom.sources.scratch import materialize


def error_report(
    df: DataFrame, actual: Column, predicted: Column, baseline: Column
) -> DataFrame:
    """Compute the mean absolute error of a model and a naive baseline. ``error_ratio`` below 1 beats the baseline."""
    return df.agg(
        F.count("*").alias("held_out_rows"),
        F.avg(F.abs(actual - predicted)).alias("mean_absolute_error"),
        F.avg(F.abs(actual - baseline)).alias("baseline_error"),
    ).withColumn("error_ratio", ratio("mean_absolute_error", "baseline_error"))


def accuracy_report(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    n_correct = F.count_if(F.col(label_col) == F.col(prediction_col))
    return df.agg(
        F.count("*").alias("held_out_rows"),
        ratio(n_correct, F.count("*")).alias("accuracy"),
    )


def risk_report(df: DataFrame, label_col: str, risk_col: str) -> DataFrame:
    """Compute the exact ROC AUC, along with the observed and predicted event rates."""
    counts_by_risk = df.groupBy(F.col(risk_col).alias("risk")).agg(
        F.count_if(label_col).alias("events"),
        F.count_if(~F.col(label_col)).alias("others"),
    )
    ranked = with_ordered_window_columns(
        materialize(counts_by_risk),
        [],
        ["risk"],
        totals={"others_through": F.col("others")},
    )
    n_rows = F.col("events") + F.col("others")
    return ranked.withColumn(
        "outranked", F.col("others_through") - F.col("others") / 2
    ).agg(
        F.coalesce(F.sum(n_rows), F.lit(0)).alias("held_out_rows"),
        ratio(
            ratio(F.sum(F.col("events") * F.col("outranked")), F.sum("events")),
            F.sum("others"),
        ).alias("roc_area"),
        ratio(F.sum("events"), F.sum(n_rows)).alias("observed_rate"),
        ratio(F.sum(n_rows * F.col("risk")), F.sum(n_rows)).alias("predicted_rate"),
    )
