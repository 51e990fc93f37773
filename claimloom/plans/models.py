"""Jobs that train a model, save it under ``output_dir``, and write its evaluation metrics on holdout data."""

from datetime import date, timedelta
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.claims.basics import current_claims, with_code_status
from claimloom.claims.patterns import explode_valid_diagnoses
from claimloom.functions.dates import days_between
from claimloom.models import amounts, evaluation, linkage, procedures, segments, volume
from claimloom.models import stays as stay_models
from claimloom.operators.frames import union_by_name
from claimloom.reporting.dashboard import claims_over_time
from claimloom.reporting.views import apply_view_schema
from claimloom.rosters.enrollment import standardize_export
from claimloom.sources.scratch import materialize
from claimloom.sources.stored import OutputFolder
from claimloom.sources.tables import Tables
from claimloom.stays.kinds import READMISSION_WINDOW_DAYS
from claimloom.stays.transfers import snf_claims, find_snf_transfers

HELD_OUT_FROM = date(2024, 1, 1)
FORECAST_FROM = date(2024, 6, 3)
AGES_AS_OF = date(2024, 7, 1)


def _save_model(
    output: OutputFolder, name: str, model: PipelineModel, metrics: DataFrame
) -> None:
    """Save the model to a unique directory and publish its metrics with that directory as ``model_path``."""
    path = f"{output.path}/{name}_models/{uuid4().hex}"
    model.save(path)
    output.publish(f"{name}_quality", metrics.withColumn("model_path", F.lit(path)))


def readmission_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = HELD_OUT_FROM,
) -> DataFrame:
    """Predict 30-day hospital readmission risk for members discharged from a skilled nursing facility (SNF).

    Training data ends a month before ``held_out_from``, so every label is known by then and none leaks.
    """
    stays = Tables(spark, data_dir)["stays"]
    transfers = materialize(find_snf_transfers(stays, "diagnosis_code"))
    features = materialize(stay_models.with_stay_features(transfers, stays))
    is_label_known = F.col("thru_dt") < held_out_from - timedelta(
        READMISSION_WINDOW_DAYS + 1
    )
    model = stay_models.fit_readmission_risk(features.where(is_label_known))
    scored = stay_models.with_readmission_risk(
        features.where(F.col("thru_dt") >= held_out_from), model
    )
    metrics = evaluation.risk_report(scored, "readmitted", "risk")
    _save_model(OutputFolder(spark, output_dir), "readmission_risk", model, metrics)
    return scored.select("stay_id", "readmitted", "risk")


def snf_length_of_stay_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = HELD_OUT_FROM,
) -> DataFrame:
    """Predict SNF length of stay at admission."""
    stays = Tables(spark, data_dir)["stays"]
    claims = snf_claims(stays, "diagnosis_code").withColumn(
        "actual_days", days_between("thru_dt", "from_dt")
    )
    features = materialize(stay_models.with_stay_features(claims, stays))
    training = features.where(F.col("thru_dt") < held_out_from)
    model = stay_models.fit_length_of_stay(training)
    scored = stay_models.with_predicted_days(
        features.where(F.col("from_dt") >= held_out_from), model
    )
    baseline = scored.withColumn(
        "median_days", training.agg(F.median("actual_days")).scalar()
    )
    metrics = evaluation.error_report(
        baseline, F.col("actual_days"), F.col("predicted_days"), F.col("median_days")
    )
    _save_model(OutputFolder(spark, output_dir), "length_of_stay", model, metrics)
    return scored.select("stay_id", "actual_days", "predicted_days")


def missing_procedure_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = HELD_OUT_FROM,
) -> DataFrame:
    """Predict a procedure code from diagnoses for holdout claims and claims with a missing or invalid code."""
    tables = Tables(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    current = current_claims(tables["claims"]).select(
        "claim_id", "procedure_code", "diagnosis_codes", "loaded_at"
    )
    claims = materialize(with_code_status(current, tables["valid_cpt_codes"]))
    is_train = (F.col("code_status") == "valid") & (
        F.col("loaded_at").cast("date") < held_out_from
    )
    model = output.publish(
        "procedure_model", procedures.fit_procedure_suggestions(claims.where(is_train))
    )
    scored = procedures.with_suggested_code(claims.where(~is_train), model).replace(
        "valid", "held_out", "code_status"
    )
    held_out = scored.where(F.col("code_status") == "held_out")
    output.publish(
        "procedure_quality",
        evaluation.accuracy_report(held_out, "procedure_code", "suggested_code"),
    )
    return scored.select("claim_id", "procedure_code", "code_status", "suggested_code")


def expected_amount_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = HELD_OUT_FROM,
) -> DataFrame:
    """Predict a claim's amount from its procedure, diagnosis and provider. Errors are on a log scale."""
    output = OutputFolder(spark, output_dir)
    claims = apply_view_schema(
        Tables(spark, data_dir)["billed_claims"], "claims"
    ).where(F.col("claim_amount") > 0)
    training = claims.where(F.col("claim_date") < held_out_from)
    model = output.publish("amount_model", amounts.fit_amount_model(training))
    scored = amounts.with_expected_amount(
        claims.where(F.col("claim_date") >= held_out_from), model
    )
    baseline = scored.withColumn(
        "median", training.agg(F.percentile_approx("claim_amount", 0.5)).scalar()
    )
    metrics = evaluation.error_report(
        baseline, F.log("claim_amount"), F.log("expected_amount"), F.log("median")
    )
    output.publish("amount_quality", metrics)
    return scored.select("claim_id", "claim_amount", "expected_amount")


def claims_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = FORECAST_FROM,
    days: int = 28,
) -> DataFrame:
    """Forecast daily claim counts starting at ``first_day`` and evaluate the forecast against actuals."""
    output = OutputFolder(spark, output_dir)
    daily_counts = claims_over_time(
        apply_view_schema(Tables(spark, data_dir)["billed_claims"], "claims")
    )
    forecast = output.publish(
        "volume_forecast", volume.forecast_volume(daily_counts, first_day, days)
    )
    metrics = evaluation.error_report(
        forecast, F.col("total_claims"), F.col("forecast_claims"), F.col("recent_mean")
    )
    output.publish("volume_quality", metrics)
    return forecast.drop("recent_mean")


def patient_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Cluster patients into segments by diagnosis category mix and write each segment's profile."""
    tables = Tables(spark, data_dir)
    icd = tables.code_list("ICD")
    profiles = materialize(
        segments.build_patient_profiles(
            explode_valid_diagnoses(current_claims(tables["claims"]), icd), icd
        )
    )
    segmented = segments.with_segment(profiles, count, seed)
    OutputFolder(spark, output_dir).publish(
        "segment_profiles", segments.summarize_segments(segmented)
    )
    return segmented.select("patient_id", "mentions", "segment")


def patient_record_linkage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ages_as_of: date = AGES_AS_OF,
    min_chance: float = linkage.MIN_CHANCE,
) -> DataFrame:
    """Assign a person ID to every record in both rosters and the warehouse, and write the learned field weights."""
    tables = Tables(spark, data_dir)
    rosters = {
        "patient_roster": tables["patient_roster"],
        "enrollment_import": standardize_export(tables["enrollment_import"]),
    }
    records = materialize(
        union_by_name(
            linkage.standardize_records(df, name) for name, df in rosters.items()
        )
    )
    persons, weights = linkage.link_records(
        materialize(linkage.nullify_placeholders(records)), min_chance
    )
    persons = materialize(
        persons.select("record", "person_id", "first_name", "last_name", "born")
    )
    linked = union_by_name(
        [persons, linkage.link_warehouse(tables["patients"], persons, ages_as_of)]
    )
    outputs = {"person_index": linkage.person_index(linked), "linkage_weights": weights}
    return OutputFolder(spark, output_dir).publish_all(outputs)["person_index"]
