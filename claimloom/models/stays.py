"""Readmission risk and length-of-stay models for skilled nursing facility (SNF) stays.

Both are regularized linear models over hashed features. Feature hashing needs no vocabulary, so null and unseen
diagnoses are scored like any other, and regularization shrinks rare diagnoses towards the mean.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.codes import code_category, normalize_code
from claimloom.functions.dates import days_between
from claimloom.operators.frames import union_by_name
from claimloom.operators.skew import join_lookup
from claimloom.sources.scratch import materialize
from claimloom.stays.kinds import INPATIENT_CLAIM_TYPE, SNF, is_snf, filter_valid_stays

RECENT_DAYS = 180

_ADMISSION_FEATURES = (
    "category",
    "recent_admissions",
    "hospital_days",
    "from_hospital",
)
_DISCHARGE_FEATURES = (*_ADMISSION_FEATURES, "snf_days")
_NUM_HASHED_FEATURES = 1 << 13
_HOSPITAL_LINK_DAYS = 30
_MAX_ITERATIONS = 25


def with_stay_features(snf_stays: DataFrame, stays: DataFrame) -> DataFrame:
    """Add model features to SNF claims that have a ``diagnosis_code``. Counts and durations are log-scaled.

    History features use hospital stays that began before the SNF stay, truncated at the SNF admission date.
    ``snf_days`` is the only feature not available at admission.
    """
    hospital_discharge = F.max(F.when(~is_snf(), F.col("thru_dt")))
    admissions = (
        filter_valid_stays(stays, SNF, INPATIENT_CLAIM_TYPE)
        .groupBy("mbi", "from_dt")
        .agg(hospital_discharge.alias("thru_dt"))
    )
    patient_window = Window.partitionBy("mbi").orderBy(F.unix_date("from_dt"))
    hospital_stay = F.when(F.col("thru_dt").isNotNull(), F.struct("from_dt", "thru_dt"))
    history = admissions.select(
        "mbi",
        "from_dt",
        F.count(hospital_stay)
        .over(patient_window.rangeBetween(-RECENT_DAYS, -1))
        .alias("recent"),
        F.max(hospital_stay)
        .over(patient_window.rangeBetween(Window.unboundedPreceding, -1))
        .alias("last"),
    )
    is_from_hospital = F.coalesce(
        days_between("from_dt", "last.thru_dt") <= _HOSPITAL_LINK_DAYS, F.lit(False)
    )
    hospital_days = days_between(F.least("last.thru_dt", "from_dt"), "last.from_dt")
    return join_lookup(snf_stays, history, ["mbi", "from_dt"]).select(
        *snf_stays.columns,
        code_category(normalize_code("diagnosis_code")).alias("category"),
        F.log1p("recent").alias("recent_admissions"),
        F.when(is_from_hospital, F.log1p(hospital_days))
        .otherwise(0.0)
        .alias("hospital_days"),
        is_from_hospital.cast("double").alias("from_hospital"),
        F.log1p(days_between("thru_dt", "from_dt")).alias("snf_days"),
    )


def _fit_pipeline(
    examples: DataFrame,
    feature_cols: Sequence[str],
    estimator: LogisticRegression | LinearRegression,
    prior_labels: list[float],
    penalty: float,
) -> PipelineModel:
    """Fit ``estimator`` to ``label``. Null-feature rows for ``prior_labels`` keep the fit defined on degenerate data.

    All inputs have low cardinality, so identical examples are aggregated and the fit uses their counts as weights.
    """
    prior_rows = examples.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(prior_labels)).alias("label")
    )
    training_df = materialize(
        union_by_name([examples, prior_rows]).groupBy("label", *feature_cols).count()
    )
    reg_param = penalty / training_df.agg(F.sum("count")).first()[0]
    estimator.setParams(
        weightCol="count",
        regParam=reg_param,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-5,
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return Pipeline(stages=[hasher, estimator]).fit(training_df)


def fit_readmission_risk(transfers: DataFrame) -> PipelineModel:
    """Fit a classifier for ``readmitted`` on transfers prepared by ``with_stay_features``."""
    examples = transfers.withColumn("label", F.col("readmitted").cast("double"))
    return _fit_pipeline(
        examples,
        _DISCHARGE_FEATURES,
        LogisticRegression(family="binomial"),
        [0.0, 1.0],
        penalty=4.0,
    )


def with_readmission_risk(transfers: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``risk``, the predicted probability of hospital readmission."""
    return model.transform(transfers).select(
        *transfers.columns, vector_to_array("probability")[1].alias("risk")
    )


def fit_length_of_stay(snf_stays: DataFrame) -> PipelineModel:
    """Fit a regression on log length of stay, whose mean approximates the median stay and is robust to outliers."""
    examples = snf_stays.withColumn("label", F.col("snf_days"))
    return _fit_pipeline(
        examples,
        _ADMISSION_FEATURES,
        LinearRegression(solver="l-bfgs"),
        [2.0, 4.0],
        penalty=2.0,
    )


def with_predicted_days(snf_stays: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_days``, the predicted length of stay."""
    predicted_days = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return model.transform(snf_stays).select(
        *snf_stays.columns, predicted_days.alias("predicted_days")
    )
