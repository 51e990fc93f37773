"""Individual steps of the claims audit."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.claims import audit, basics, quality
from claimloom.modes import Mode
from claimloom.operators import frames
from claimloom.sources.tables import Tables


def _read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["claims"]


def _read_claims_and_cpt(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_claims(spark, data_dir), Tables(spark, data_dir)["valid_cpt_codes"]


def principal_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's diagnosis codes and its principal diagnosis."""
    claims = basics.with_principal_diagnosis(_read_claims(spark, data_dir))
    return claims.select("claim_id", "diagnosis_codes", "principal_diagnosis_code")


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's service and received dates, both as raw strings and parsed."""
    claims = basics.with_dates(_read_claims(spark, data_dir))
    return claims.select(
        "claim_id", "date_service", "service_date", "date_received", "received_date"
    )


def repaired_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's service date, using the unnamed column (``column7``) as a fallback."""
    claims = basics.with_dates(_read_claims(spark, data_dir), repair=True)
    return claims.select("claim_id", "date_service", "column7", "service_date")


def coded_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims with a non-null procedure code."""
    return frames.keep_present(_read_claims(spark, data_dir), "procedure_code")


def valid_procedure_claims(
    spark: SparkSession, data_dir: str, mode: Mode = Mode.AS_WRITTEN
) -> DataFrame:
    """Return claims with a valid procedure code; ``AS_WRITTEN`` mode repeats a claim per matching CPT row."""
    return basics.join_valid_codes(
        *_read_claims_and_cpt(spark, data_dir), "procedure_code", mode
    )


def procedure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per procedure code."""
    return audit.count_by_code(_read_claims(spark, data_dir), "procedure_code")


def invalid_procedure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per invalid procedure code."""
    return audit.count_invalid_codes(
        *_read_claims_and_cpt(spark, data_dir), "procedure_code"
    )


def top_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent valid procedure codes."""
    return audit.top_valid_procedures(*_read_claims_and_cpt(spark, data_dir))


def top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent valid principal diagnosis codes."""
    tables = Tables(spark, data_dir)
    return audit.top_valid_diagnoses(tables["claims"], tables.code_list("ICD"))


def commonest_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent procedure code, regardless of validity."""
    return audit.most_frequent_code(_read_claims(spark, data_dir))


def top_procedure_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims for the five most frequent valid procedures."""
    claims, cpt_codes = _read_claims_and_cpt(spark, data_dir)
    return audit.filter_claims_by_codes(
        claims, audit.top_valid_procedures(claims, cpt_codes)
    )


def claim_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct patients in the claims extract."""
    return audit.count_distinct_patients(_read_claims(spark, data_dir))


def top_procedure_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct patients who had any of the five most frequent valid procedures."""
    return audit.count_patients_with_top_procedures(
        *_read_claims_and_cpt(spark, data_dir)
    )


def missing_procedure_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of claims with a null procedure code."""
    return quality.null_percentage(_read_claims(spark, data_dir), "procedure_code")


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit's data quality metrics as a single row."""
    return quality.claims_quality_report(_read_claims(spark, data_dir))
