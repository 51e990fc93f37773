"""Spend reports: demographic breakdowns, high-cost patients and claim amount outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import ratio, total_amount
from claimloom.operators.frames import first_matching_reason, keep_present
from claimloom.operators.sequences import with_ordered_window_columns
from claimloom.operators.skew import join_lookup
from claimloom.sources.scratch import materialize

AGE_BANDS = ((0, 17), (18, 64), (65, 74), (75, 84), (85, 119))
GENDERS = ("F", "M", "X")

_ALL, _UNKNOWN = "all", "unknown"

# The rank error of percentile_approx is at most 1/accuracy, well within the safety margin.
_SKETCH_ACCURACY = 1000
_SKETCH_MARGIN = 0.01


def valid_age_or_null(age_column: str = "age") -> Column:
    """Return the age if it falls within ``AGE_BANDS``, otherwise null."""
    return F.when(
        F.col(age_column).between(AGE_BANDS[0][0], AGE_BANDS[-1][1]), F.col(age_column)
    )


def build_spend_cube(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Aggregate claims, distinct patients and spend by year, age band and gender, with all subtotals.

    Each patient has one age band and one gender, so patient counts are additive across those dimensions. Only
    the all-years subtotal must be computed per patient; the cube then runs on a few dozen pre-aggregated rows.
    """
    year = F.coalesce(F.year("claim_date").cast("string"), F.lit(_UNKNOWN))
    patient_years = (
        claims.withColumn("claim_year", F.explode(F.array(year, F.lit(_ALL))))
        .groupBy("patient_id", "claim_year")
        .agg(
            F.count("*").alias("total_claims"),
            total_amount("claim_amount").alias("total_amount"),
        )
        .withColumn("patients", F.col("patient_id").isNotNull().cast("long"))
    )
    age_band = first_matching_reason(
        {f"{low}-{high}": F.col("age").between(low, high) for low, high in AGE_BANDS},
        _UNKNOWN,
    )
    gender = F.when(F.upper("gender").isin(*GENDERS), F.upper("gender")).otherwise(
        _UNKNOWN
    )
    aggregations = [
        F.sum("total_claims").alias("total_claims"),
        F.sum("patients").alias("patients"),
        total_amount("total_amount").alias("total_amount"),
    ]
    group_totals = (
        patient_years.join(patients, "patient_id", "left")
        .groupBy("claim_year", age_band.alias("age_band"), gender.alias("gender"))
        .agg(*aggregations)
    )
    cube = keep_present(
        group_totals.cube("claim_year", "age_band", "gender").agg(*aggregations),
        "claim_year",
    )
    return cube.fillna(_ALL, ["age_band", "gender"])


def find_high_cost_patients(
    claims: DataFrame, patients: DataFrame, num_quantiles: int = 100
) -> DataFrame:
    """Return each year's top ``1 / num_quantiles`` of patients by spend, with their rank and share of spend.

    The number of patients is rounded up, and ties share a rank. An approximate percentile gives a safe lower
    bound for the cutoff, so only patients at or above it are ranked, and each distinct total is ranked once.
    """
    patient_totals = materialize(
        keep_present(claims, "claim_date", "claim_amount")
        .groupBy(F.year("claim_date").alias("claim_year"), "patient_id")
        .agg(
            F.count("*").alias("total_claims"),
            total_amount("claim_amount").alias("total_amount"),
        )
        .join(patients.select("patient_id", "age"), "patient_id")
    )
    spend = F.col("total_amount").cast("double")
    lower_bound = F.percentile_approx(
        spend, max(1 - 1 / num_quantiles - _SKETCH_MARGIN, 0.0), _SKETCH_ACCURACY
    )
    yearly_stats = materialize(
        patient_totals.groupBy("claim_year").agg(
            F.ceil(F.count("*") / num_quantiles).alias("last_place"),
            F.sum("total_amount").alias("year_amount"),
            lower_bound.alias("floor"),
        )
    )
    candidates = join_lookup(patient_totals, yearly_stats, ["claim_year"]).where(
        spend >= F.col("floor")
    )
    amount_counts = (
        candidates.groupBy("claim_year", "total_amount")
        .count()
        .withColumn("order", -F.col("total_amount"))
    )
    ranks = with_ordered_window_columns(
        amount_counts, ["claim_year"], ["order"], totals={"through": F.col("count")}
    ).select(
        "claim_year",
        "total_amount",
        (F.col("through") - F.col("count") + 1).alias("place"),
    )
    return (
        join_lookup(candidates, ranks, ["claim_year", "total_amount"], "inner")
        .where(F.col("place") <= F.col("last_place"))
        .withColumn("spend_share", ratio("total_amount", "year_amount"))
        .select(
            "claim_year",
            "patient_id",
            "age",
            "total_claims",
            "total_amount",
            "place",
            "spend_share",
        )
    )


def compute_median_amounts(claims: DataFrame, key: str) -> DataFrame:
    """Return the number of ``claims`` and the exact ``median_amount`` per key, using the lower median for even counts."""
    amount_counts = materialize(claims.groupBy(key, "claim_amount").count())
    group_sizes = amount_counts.groupBy(key).agg(F.sum("count").alias("claims"))
    cumulative_counts = with_ordered_window_columns(
        join_lookup(amount_counts, group_sizes, [key]),
        [key],
        ["claim_amount"],
        totals={"through": F.col("count")},
    )
    preceding_count = F.col("through") - F.col("count")
    is_median = (2 * preceding_count < F.col("claims")) & (
        2 * F.col("through") >= F.col("claims")
    )
    return cumulative_counts.where(is_median).select(
        key, "claims", F.col("claim_amount").alias("median_amount")
    )


def find_amount_outliers(
    claims: DataFrame, factor: int = 5, min_claims: int = 5
) -> DataFrame:
    """Return claims whose amount exceeds ``factor`` times the median for their procedure.

    Only positive amounts are considered. Procedures with fewer than ``min_claims`` such claims are skipped.
    """
    positive_claims = keep_present(claims, "procedure_code").where(
        F.col("claim_amount") > 0
    )
    medians = materialize(
        compute_median_amounts(positive_claims, "procedure_code").where(
            F.col("claims") >= min_claims
        )
    )
    return (
        join_lookup(positive_claims, medians, ["procedure_code"], "inner")
        .where(F.col("claim_amount") > factor * F.col("median_amount"))
        .withColumn("times_median", ratio("claim_amount", "median_amount"))
        .select(
            "claim_id",
            "provider_id",
            "procedure_code",
            "claim_amount",
            "median_amount",
            "times_median",
        )
    )
