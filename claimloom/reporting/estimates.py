"""Approximate aggregates computed from mergeable sketches of bounded size."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.dates import month_start
from claimloom.functions.sketches import distinct_sketch
from claimloom.operators.frames import keep_present

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a rank error well below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096


def monthly_patient_sketches(claims: DataFrame) -> DataFrame:
    """Return the claim count and an HLL ``sketch`` of patient IDs for each month."""
    return (
        keep_present(claims, "claim_date")
        .groupBy(month_start("claim_date").alias("claim_month"))
        .agg(
            F.count("*").alias("total_claims"),
            distinct_sketch("patient_id").alias("sketch"),
        )
    )


def estimate_active_patients(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct patients per month and over the trailing ``months``, using only the monthly sketches."""
    is_current_month = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
        .groupBy(F.add_months("claim_month", "age").alias("claim_month"))
        .agg(
            F.max(F.when(is_current_month, F.col("total_claims"))).alias(
                "total_claims"
            ),
            F.max(F.when(is_current_month, F.hll_sketch_estimate("sketch"))).alias(
                "approx_patients"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"approx_patients_{months}_months"
            ),
        )
        .transform(keep_present, "total_claims")
    )


def estimate_amount_quantiles(claims: DataFrame) -> DataFrame:
    """Return the count and approximate ``QUANTILES`` of non-null claim amounts per diagnosis.

    Each estimate is an observed amount, not an interpolated one. The sketch stores integer cents because a
    double lacks the precision for 18-digit amounts.
    """
    sketch = F.kll_sketch_agg_bigint(
        (F.col("claim_amount") * 100).cast("long"), _QUANTILE_SKETCH_SIZE
    )
    quantile_cents = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit(list(QUANTILES.values()))
    )
    quantile_amounts = (
        F.col("cents")[i] * F.lit(Decimal("0.01")) for i in range(len(QUANTILES))
    )
    return (
        keep_present(claims, "claim_amount")
        .groupBy("diagnosis_code")
        .agg(F.count("*").alias("amounts"), sketch.alias("sketch"))
        .withColumn("cents", quantile_cents)
        .withColumns(
            {
                name: amount.cast("decimal(18,2)")
                for name, amount in zip(QUANTILES, quantile_amounts)
            }
        )
        .drop("sketch", "cents")
    )
