"""Predict the expected amount of a claim.

The log amount is modelled as an intercept plus one effect per factor. Each effect is the mean residual after the
earlier factors, shrunk towards zero for levels with few claims. The model is stored as a DataFrame, so neither
fitting nor scoring is limited by the cardinality of codes and providers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.codes import code_category, normalize_code
from claimloom.functions.text import null_to_empty
from claimloom.operators.frames import union_by_name
from claimloom.operators.skew import join_lookup
from claimloom.sources.scratch import materialize

# For each factor, the claim count at which an effect is shrunk by half.
SHRINKAGE = {"service": 0.2, "provider": 3.0, "category": 50.0}

_INTERCEPT_FACTOR = "base"


def _factor_levels() -> dict[str, Column]:
    """Return each factor's level expression. Without a procedure, the service falls back to the diagnosis category."""
    category = null_to_empty(code_category(normalize_code("diagnosis_code")))
    procedure = F.nullif(
        normalize_code(F.substring_index("procedure_code", "-", 1)), F.lit("")
    )
    return {
        "service": F.coalesce(procedure, F.concat(F.lit("for "), category)),
        "provider": null_to_empty(F.col("provider_id").cast("string")),
        "category": category,
    }


def _add_effect(df: DataFrame, model: DataFrame, factor: str) -> DataFrame:
    effects = model.where(F.col("factor") == factor).select(
        F.col("level").alias(factor), "effect"
    )
    joined = join_lookup(df, effects, [factor])
    return joined.withColumn(
        "fitted", F.col("fitted") + F.coalesce("effect", F.lit(0.0))
    ).drop("effect")


def _intercept(model: DataFrame) -> Column:
    return F.coalesce(
        model.where(F.col("factor") == _INTERCEPT_FACTOR).select("effect").scalar(),
        F.lit(0.0),
    )


def fit_amount_model(claims: DataFrame) -> DataFrame:
    """Fit the ``effect`` of each ``factor`` and ``level``. Expects claims with a positive ``claim_amount``."""
    group_stats = materialize(
        claims.groupBy(
            *(level.alias(factor) for factor, level in _factor_levels().items())
        ).agg(
            F.count("*").alias("claims"),
            F.sum(F.log("claim_amount")).alias("log_total"),
        )
    )
    log_mean = F.try_divide(F.sum("log_total"), F.sum("claims"))
    effects = [
        materialize(
            group_stats.agg(
                F.lit(_INTERCEPT_FACTOR).alias("factor"),
                F.lit("").alias("level"),
                log_mean.alias("effect"),
            )
        )
    ]
    group_stats = group_stats.withColumn("fitted", _intercept(effects[0]))
    residual_sum = F.sum(F.col("log_total") - F.col("claims") * F.col("fitted"))
    for factor, shrinkage in SHRINKAGE.items():
        by_level = group_stats.groupBy(
            F.lit(factor).alias("factor"), F.col(factor).alias("level")
        )
        effects.append(
            materialize(
                by_level.agg(
                    (residual_sum / (F.sum("claims") + shrinkage)).alias("effect")
                )
            )
        )
        group_stats = _add_effect(group_stats, effects[-1], factor)
    return union_by_name(effects)


def with_expected_amount(claims: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``expected_amount``. Levels not seen during training have an effect of zero."""
    scored_df = claims.withColumns({**_factor_levels(), "fitted": _intercept(model)})
    for factor in SHRINKAGE:
        scored_df = _add_effect(scored_df, model, factor)
    return scored_df.select(*claims.columns, F.exp("fitted").alias("expected_amount"))
