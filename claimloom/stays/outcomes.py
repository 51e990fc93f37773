"""Readmission survival curve and case-mix-adjusted readmissions per provider."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.codes import code_category
from claimloom.functions.dates import days_between
from claimloom.functions.numbers import ratio
from claimloom.operators.frames import join_counts, keep_present
from claimloom.operators.skew import join_lookup
from claimloom.sources.scratch import materialize
from claimloom.stays.kinds import READMISSION_WINDOW_DAYS
from claimloom.stays.transfers import find_snf_transfers


def compute_readmission_survival_curve(
    stays: DataFrame, observed_until: date
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of transfers not yet readmitted, by day since SNF discharge."""
    transfers = find_snf_transfers(stays.where(F.col("from_dt") <= observed_until))
    follow_up_days = F.coalesce(
        "days_to_readmission", days_between(F.lit(observed_until), "thru_dt")
    )
    daily_exits = (
        transfers.where(F.col("thru_dt") <= observed_until)
        .groupBy(
            F.least(follow_up_days, F.lit(READMISSION_WINDOW_DAYS)).alias("day_no")
        )
        .agg(F.count("*").alias("exits"), F.count_if("readmitted").alias("readmitted"))
    )
    days = stays.sparkSession.range(READMISSION_WINDOW_DAYS + 1, numPartitions=1)
    conditional_survival = 1 - F.coalesce(ratio("readmitted", "at_risk"), F.lit(0.0))
    return (
        join_counts(
            days.select(F.col("id").cast("int").alias("day_no")),
            daily_exits,
            ["day_no"],
        )
        .withColumn("at_risk", F.sum("exits").over(Window.orderBy(F.desc("day_no"))))
        .withColumn(
            "free_share", F.product(conditional_survival).over(Window.orderBy("day_no"))
        )
        .select("day_no", "at_risk", "readmitted", "free_share")
    )


def compute_risk_adjusted_readmissions(stays: DataFrame) -> DataFrame:
    """Compare each provider's observed readmissions with those expected from its transfers' diagnosis categories."""
    # Wrap the category in a struct to make the join key null-safe.
    category = F.struct(code_category("diagnosis_code").alias("code")).alias("category")
    provider_category_counts = materialize(
        find_snf_transfers(stays, "pcp_npi", "diagnosis_code")
        .groupBy("pcp_npi", category)
        .agg(
            F.count("*").alias("transfers"), F.count_if("readmitted").alias("observed")
        )
    )
    rates = provider_category_counts.groupBy("category").agg(
        ratio(F.sum("observed"), F.sum("transfers")).alias("rate")
    )
    return (
        join_lookup(
            keep_present(provider_category_counts, "pcp_npi"), rates, ["category"]
        )
        .groupBy("pcp_npi")
        .agg(
            F.sum("transfers").alias("transfers"),
            F.sum("observed").alias("observed"),
            F.sum(F.col("transfers") * F.col("rate")).alias("expected"),
        )
        .withColumn("ratio", ratio("observed", "expected"))
    )
