"""Data quality checks for a claims extract, and parsing of raw claims into typed, validated rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.claims import audit
from claimloom.claims.basics import (
    with_code_status,
    with_dates,
    with_principal_diagnosis,
)
from claimloom.functions.dates import days_between, parse_date
from claimloom.functions.numbers import percent
from claimloom.functions.text import is_blank
from claimloom.operators.frames import (
    first_matching_reason,
    keep_present,
    union_by_name,
)
from claimloom.sources.scratch import materialize

ACCEPTED = "accepted"


class ColumnRules(NamedTuple):
    """Data dictionary constraints for one column. ``parses_as`` is ``date`` or another Spark type name."""

    column: str
    not_null: bool = False
    unique: bool = False
    parses_as: str | None = None
    undeclared: bool = False


CLAIMS_DICTIONARY = (
    ColumnRules("patient_id", not_null=True),
    ColumnRules("claim_id", not_null=True, unique=True),
    ColumnRules("procedure_code", not_null=True),
    ColumnRules("date_service", not_null=True, parses_as="date"),
    ColumnRules("date_received", not_null=True, parses_as="date"),
    ColumnRules("column7", undeclared=True),
)


def _is_received_before_service() -> Column:
    return F.col("received_date") < F.col("service_date")


def received_before_service(claims: DataFrame) -> DataFrame:
    """Return claims received before their service date, comparing parsed dates rather than strings."""
    days_early = days_between("service_date", "received_date").alias("days_early")
    return (
        with_dates(claims)
        .where(_is_received_before_service())
        .select("claim_id", "service_date", "received_date", days_early)
    )


def _violation_counts(rules: ColumnRules) -> dict[str, Column]:
    value, counts = F.col(rules.column), {}
    if rules.not_null:
        counts["not_null"] = F.count_if(value.isNull())
    if rules.unique:
        counts["unique"] = F.count(value) - F.count_distinct(value)
    if rules.parses_as:
        parsed = (
            parse_date(value)
            if rules.parses_as == "date"
            else value.try_cast(rules.parses_as)
        )
        counts["type"] = F.count(value) - F.count(parsed)
    if rules.undeclared:
        counts["undeclared"] = F.count(value)
    return counts


def count_schema_violations(
    df: DataFrame, data_dictionary: Sequence[ColumnRules] = CLAIMS_DICTIONARY
) -> DataFrame:
    """Count the violations of each data dictionary rule in a single pass."""
    rule_results = [
        F.struct(
            F.lit(rules.column).alias("column_name"),
            F.lit(rule).alias("rule"),
            count.alias("violations"),
        )
        for rules in data_dictionary
        for rule, count in _violation_counts(rules).items()
    ]
    report = df.agg(
        F.count("*").alias("rows"), F.array(*rule_results).alias("findings")
    )
    return (
        report.select("rows", F.inline("findings"))
        .withColumn("violation_percent", percent("violations", "rows"))
        .drop("rows")
    )


def _null_percent(column: str) -> Column:
    return percent(F.count_if(F.isnull(column)), F.count("*"))


def null_percentage(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the percentage of nulls in ``column``. The value is null for empty input."""
    return df.agg(_null_percent(column).alias("null_percentage"))


def _date_checks() -> list[Column]:
    return [
        F.count_if(F.isnull("service_date")).alias("unreadable_service_date"),
        F.count_if(_is_received_before_service()).alias("received_before_service"),
    ]


def claims_quality_report(claims: DataFrame) -> DataFrame:
    """Return a single row with date check failures, the procedure code null rate and the most frequent code."""
    top_procedure = audit.most_frequent_code(claims).select("procedure_code").scalar()
    missing_percent = _null_percent("procedure_code").alias("missing_procedure_percent")
    return (
        with_dates(claims)
        .agg(*_date_checks(), missing_percent)
        .withColumn("most_frequent_procedure", top_procedure)
    )


def daily_quality(claims: DataFrame, cpt: DataFrame) -> DataFrame:
    """Aggregate data quality metrics by load date. Supports both batch and streaming input."""
    return (
        with_code_status(with_dates(claims), cpt)
        .groupBy(F.col("loaded_at").cast("date").alias("load_date"))
        .agg(
            F.count("*").alias("claim_rows"),
            F.count_if(F.col("code_status") == "missing").alias("missing_procedure"),
            F.count_if(F.col("code_status") == "invalid").alias("invalid_procedure"),
            *_date_checks(),
        )
    )


def early_claim_ids(parsed_claims: DataFrame) -> DataFrame:
    """Return the IDs of claims received before their service date. Expects the columns added by ``with_dates``."""
    return parsed_claims.where(_is_received_before_service()).select("claim_id")


def audit_findings(
    parsed_claims: DataFrame, cpt: DataFrame, icd: DataFrame
) -> DataFrame:
    """Return all audit findings in long format, with columns ``finding``, ``place``, ``code`` and ``value``.

    The input must already have parsed dates and a principal diagnosis. All findings except the patient count
    are derived from a single aggregation by procedure and diagnosis.
    """
    keys = ["procedure_code", "principal_diagnosis_code"]
    summary = materialize(
        parsed_claims.groupBy(keys).agg(F.count("*").alias("claims"), *_date_checks())
    )
    procedures, diagnoses = (
        keep_present(summary, c).groupBy(c).agg(F.sum("claims").alias("claims"))
        for c in keys
    )
    rankings = {
        "top_procedure": audit.top_codes(procedures, codes=cpt),
        "top_diagnosis": audit.top_codes(diagnoses, codes=icd),
        "most_frequent_procedure": audit.top_codes(procedures, k=1),
    }
    ranking_findings = [
        ranking.toDF("place", "code", "value").select(
            F.lit(finding).alias("finding"),
            "place",
            F.col("code").cast("string"),
            "value",
        )
        for finding, ranking in rankings.items()
    ]
    patients = audit.count_distinct_patients(
        audit.filter_claims_by_codes(parsed_claims, rankings["top_procedure"])
    )
    missing_procedure_count = F.sum(
        F.col("claims") * F.isnull("procedure_code").cast("int")
    )
    quality_metrics = summary.agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in summary.drop("claims", *keys).columns
        ),
        percent(missing_procedure_count, F.sum("claims")).alias(
            "missing_procedure_percent"
        ),
    )
    metric_findings = [
        df.unpivot([], None, "finding", "value").withColumn("place", F.lit(1))
        for df in (patients.toDF("patients_with_top_procedure"), quality_metrics)
    ]
    return union_by_name(ranking_findings + metric_findings)


def parse_raw_claims(claims: DataFrame) -> DataFrame:
    """Add typed columns to raw claims, and a ``status`` that is either ``accepted`` or the rejection reason."""
    is_repaired = (
        parse_date("date_service").isNull() & F.col("service_date").isNotNull()
    )
    status = first_matching_reason(
        {
            "no_patient": is_blank("patient_id"),
            "no_service_date": F.isnull("service_date"),
            "no_received_date": F.isnull("received_date"),
            "received_before_service": _is_received_before_service(),
        },
        ACCEPTED,
    )
    parsed_claims = with_principal_diagnosis(with_dates(claims, repair=True))
    return parsed_claims.withColumns(
        {"repaired": F.col("column7").isNotNull() & is_repaired, "status": status}
    )
