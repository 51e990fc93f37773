"""Billing analysis: claim lag, duplicate billing and claim corrections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.claims.basics import current_claims, keep_listed, with_dates
from claimloom.functions.dates import days_between, month_index, month_start
from claimloom.functions.numbers import ratio
from claimloom.operators.frames import keep_present
from claimloom.operators.sequences import with_ordered_window_columns
from claimloom.operators.skew import join_lookup
from claimloom.sources.scratch import materialize


def build_lag_triangle(claims: DataFrame) -> DataFrame:
    """Count current claims by service month and lag in months, with cumulative counts and completion factors."""
    # Pre-aggregate on the raw date strings so that each distinct combination is parsed only once.
    raw_date_counts = (
        current_claims(claims)
        .groupBy("date_service", "column7", "date_received")
        .count()
    )
    lag_counts = (
        with_dates(raw_date_counts, repair=True)
        .where(F.col("received_date") >= F.col("service_date"))
        .groupBy(
            month_start("service_date").alias("service_month"),
            (month_index("received_date") - month_index("service_date")).alias(
                "lag_months"
            ),
        )
        .agg(F.sum("count").alias("claim_count"))
    )
    window = Window.partitionBy("service_month")
    return lag_counts.withColumn(
        "cumulative_claims", F.sum("claim_count").over(window.orderBy("lag_months"))
    ).withColumn(
        "completion", ratio("cumulative_claims", F.sum("claim_count").over(window))
    )


def find_double_billed_services(claims: DataFrame, cpt: DataFrame) -> DataFrame:
    """Find services (patient, valid procedure, service date) billed on more than one current claim."""
    return (
        keep_present(current_claims(claims), "patient_id", drop_empty=True)
        .transform(keep_listed, cpt, "procedure_code")
        .transform(with_dates, repair=True)
        .transform(keep_present, "service_date")
        .groupBy("patient_id", "procedure_code", "service_date")
        .agg(
            F.count("*").alias("claim_count"),
            F.min("claim_id").alias("first_claim_id"),
            F.max("claim_id").alias("last_claim_id"),
        )
        .where(F.col("claim_count") > 1)
    )


def find_claim_corrections(claims: DataFrame) -> DataFrame:
    """Return each claim correction with its version number, days since the previous version and changed fields."""
    fields = claims.drop("claim_id", "loaded_at").columns
    correction_flags = claims.groupBy("claim_id").agg(
        (F.min("loaded_at") < F.max("loaded_at")).alias("corrected")
    )
    corrected_ids = materialize(correction_flags.where("corrected").select("claim_id"))
    versions = materialize(
        join_lookup(claims, corrected_ids, ["claim_id"], "left_semi").distinct()
    )
    numbered_versions = with_ordered_window_columns(
        versions,
        ["claim_id"],
        ["loaded_at"],
        totals={"version_no": F.lit(1)},
        previous={"before": F.struct("loaded_at", *fields)},
    )
    changed_fields = (
        F.when(~F.col(name).eqNullSafe(F.col("before")[name]), name) for name in fields
    )
    return numbered_versions.where(F.col("version_no") > 1).select(
        "claim_id",
        "version_no",
        "loaded_at",
        days_between(
            F.col("loaded_at").cast("date"), F.col("before.loaded_at").cast("date")
        ).alias("days_later"),
        F.concat_ws(",", *changed_fields).alias("changed_fields"),
    )
