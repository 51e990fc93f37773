"""Suggest a claim's procedure code from its diagnoses.

The model is a lookup table of the most frequent procedure per diagnosis, per diagnosis category, and
overall. Each diagnosis on a claim votes for a procedure, using the most specific level that has enough
evidence. In both training and prediction, a diagnosis's weight decreases with its position in the list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.codes import claim_codes, code_category, normalize_code
from claimloom.operators.skew import join_lookup
from claimloom.sources.scratch import materialize

# Below this many claims, a diagnosis code is a less reliable predictor than its category.
MIN_CLAIMS_PER_CODE = 50
# The n-th diagnosis has weight n ** _WEIGHT_POWER.
_WEIGHT_POWER = -3


def _explode_weighted_diagnoses(claims: DataFrame) -> DataFrame:
    """Return one row per diagnosis with its ``code`` and ``weight``. Claims with no diagnoses get one null-code row."""
    exploded = claims.select(
        "*", F.posexplode_outer(claim_codes("diagnosis_codes")).alias("place", "code")
    )
    weight = F.pow(F.coalesce("place", F.lit(0)) + 1, _WEIGHT_POWER)
    # Decimal sums are exact, which keeps tie-breaking deterministic.
    return exploded.withColumns(
        {"code": normalize_code("code"), "weight": weight.cast("decimal(18,12)")}
    )


def fit_procedure_suggestions(claims: DataFrame) -> DataFrame:
    """Learn the ``suggested_code`` per ``level`` and ``diagnosis`` from claims with a trusted ``procedure_code``.

    ``evidence`` is the total weight of the group's claims; ``support`` is the weight of those with the suggested code.
    """
    levels = F.create_map(
        F.lit("code"),
        "code",
        F.lit("category"),
        code_category("code"),
        F.lit("overall"),
        F.lit(""),
    )
    top_procedure = F.min_by(
        "procedure_code", F.struct(-F.col("weight"), "procedure_code")
    )
    return (
        _explode_weighted_diagnoses(claims)
        .groupBy("code", "procedure_code")
        .agg(F.sum("weight").alias("weight"))
        .select(
            F.explode(levels).alias("level", "diagnosis"), "procedure_code", "weight"
        )
        .groupBy("level", "diagnosis", "procedure_code")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("level", "diagnosis")
        .agg(
            top_procedure.alias("suggested_code"),
            F.max("weight").alias("support"),
            F.sum("weight").alias("evidence"),
        )
        .where((F.col("level") != "code") | (F.col("evidence") >= MIN_CLAIMS_PER_CODE))
    )


def with_suggested_code(claims: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``suggested_code``, predicted from ``diagnosis_codes`` alone. It is null only if the model is empty."""
    diagnoses = _explode_weighted_diagnoses(
        claims.select("diagnosis_codes").distinct()
    ).withColumn("category", code_category("code"))
    prediction = F.struct(
        "suggested_code",
        (F.col("support") / (F.col("evidence") + 1)).alias("confidence"),
    )
    for level in ("code", "category"):
        level_lookup = model.where(F.col("level") == level).select(
            "diagnosis", prediction
        )
        diagnoses = join_lookup(
            diagnoses, level_lookup.toDF(level, f"by_{level}"), [level]
        )
    top_voted = materialize(
        diagnoses.withColumn("vote", F.coalesce("by_code", "by_category"))
        .dropna(subset="vote")
        .groupBy("diagnosis_codes", "vote.suggested_code")
        .agg(F.sum(F.col("weight") * F.col("vote.confidence")).alias("votes"))
        .groupBy("diagnosis_codes")
        .agg(
            F.min_by(
                "suggested_code", F.struct(-F.col("votes"), "suggested_code")
            ).alias("elected")
        )
    )
    fallback_code = (
        model.where(F.col("level") == "overall").select("suggested_code").scalar()
    )
    suggested_code = F.coalesce("elected", fallback_code).alias("suggested_code")
    return join_lookup(claims, top_voted, ["diagnosis_codes"]).select(
        *claims.columns, suggested_code
    )
