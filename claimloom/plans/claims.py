"""Jobs that process the payer's claims extract."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.claims import billing, coding, estimates, patterns, quality
from claimloom.claims.basics import with_dates, with_principal_diagnosis
from claimloom.operators.frames import add_missing_columns, union_by_name
from claimloom.sources.extracts import read_code_list
from claimloom.sources.stored import OutputFolder, check_row_count
from claimloom.sources.tables import Tables

AUDIT_INPUTS = ("claims", "valid_cpt_codes", "code_lists")

_TYPED_COLUMNS = (
    "claim_id",
    "patient_id",
    "principal_diagnosis_code",
    "procedure_code",
    "service_date",
    "received_date",
    "repaired",
    "status",
)


def claims_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the claims extract: most frequent valid codes, affected patients and data quality findings.

    Writes the claims with their principal diagnosis and parsed dates, the IDs of claims received before their
    service date, and the findings. The extract is scanned once; later steps read a few columns of the written table.
    """
    tables = Tables(spark, data_dir).require(*AUDIT_INPUTS)
    output = OutputFolder(spark, output_dir)
    return write_audit_outputs(
        output, tables["claims"], tables["valid_cpt_codes"], tables.code_list("ICD")
    )


def write_audit_outputs(
    output: OutputFolder, claims: DataFrame, cpt_codes: DataFrame, icd_codes: DataFrame
) -> DataFrame:
    """Write the three audit outputs and return the persisted findings."""
    audited = output.publish(
        "audited_claims", with_dates(with_principal_diagnosis(claims))
    )
    outputs = {
        "early_claim_ids": quality.early_claim_ids(audited),
        "audit_findings": quality.audit_findings(audited, cpt_codes, icd_codes),
    }
    return output.publish_all(outputs)["audit_findings"]


def claims_typed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw claims into a typed table, and quarantine invalid rows with their raw values and rejection reason."""
    raw = Tables(spark, data_dir)["claims"]
    typed = quality.parse_raw_claims(raw)
    is_accepted = F.col("status") == quality.ACCEPTED
    published = OutputFolder(spark, output_dir).publish_all(
        {
            "typed_claims": typed.where(is_accepted).drop(
                "date_service", "date_received", "column7"
            ),
            "quarantined_claims": typed.where(~is_accepted),
        }
    )
    loaded = union_by_name(published.values()).select(*_TYPED_COLUMNS)
    check_row_count("accepted and quarantined claims", loaded, expected=raw.count())
    return loaded


def load_code_lists(
    spark: SparkSession, paths: Mapping[str, str], output_dir: str | None = None
) -> DataFrame:
    """Load code lists into lookup tables, and check for duplicate and invalid codes.

    ``paths`` maps each list name to its CSV file or directory, and must include ``ICD``. The tables are written as
    ``code_lists`` and ``valid_cpt_codes``, the names that downstream jobs expect.
    """
    code_lists = {
        name: read_code_list(spark, path, name) for name, path in paths.items()
    }
    non_cpt_codes = union_by_name(
        df.withColumn("list_name", F.lit(name))
        for name, df in code_lists.items()
        if name != "CPT"
    )
    tables = {
        "code_lists": add_missing_columns(non_cpt_codes, {"data_point": "string"})
    }
    if "CPT" in code_lists:
        tables["valid_cpt_codes"] = code_lists["CPT"]
    output = OutputFolder(spark, output_dir)
    output.publish_all(tables)
    published = Tables(spark, output.path)
    return coding.check_code_lists(
        {
            n: published["valid_cpt_codes"] if n == "CPT" else published.code_list(n)
            for n in paths
        }
    )


def claims_received_before_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """List claims that the payer received before their date of service."""
    return quality.received_before_service(Tables(spark, data_dir)["claims"])


def claims_dictionary_violations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dictionary: Sequence[quality.ColumnRules] = quality.CLAIMS_DICTIONARY,
) -> DataFrame:
    """Write the violation count for each rule in the extract's data dictionary."""
    report = quality.count_schema_violations(
        Tables(spark, data_dir)["claims"], dictionary
    )
    return OutputFolder(spark, output_dir).publish("dictionary_violations", report)


def invalid_procedure_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find billed procedure codes that are missing from the valid CPT list."""
    tables = Tables(spark, data_dir)
    return coding.find_invalid_procedures(tables["claims"], tables["valid_cpt_codes"])


def invalid_diagnosis_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid diagnosis codes, and suggest the closest valid code or category."""
    tables = Tables(spark, data_dir)
    return coding.find_invalid_diagnoses(tables["claims"], tables.code_list("ICD"))


def top_diagnoses_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank principal diagnoses after normalizing punctuation and case and deduplicating claims."""
    tables = Tables(spark, data_dir)
    return coding.top_normalized_diagnoses(tables["claims"], tables.code_list("ICD"))


def top_procedures_per_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent valid procedures for each valid principal diagnosis."""
    tables = Tables(spark, data_dir)
    return coding.top_procedures_by_diagnosis(
        tables["claims"], tables["valid_cpt_codes"], tables.code_list("ICD")
    )


def claim_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the claim lag triangle: claim counts and completion factors by service month and lag in months."""
    return billing.build_lag_triangle(Tables(spark, data_dir)["claims"])


def double_billed_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services billed under multiple claim IDs with the same patient, valid procedure and service date."""
    tables = Tables(spark, data_dir)
    return billing.find_double_billed_services(
        tables["claims"], tables["valid_cpt_codes"]
    )


def claim_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List claim corrections with their changed fields, to help locate data entry errors."""
    return billing.find_claim_corrections(Tables(spark, data_dir)["claims"])


def claims_review_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of claims for manual review, stratified by month and procedure code status."""
    tables = Tables(spark, data_dir)
    return coding.sample_claims_for_review(
        tables["claims"], tables["valid_cpt_codes"], per_stratum, seed
    )


def diagnosis_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of valid diagnoses billed on the same claim."""
    tables = Tables(spark, data_dir)
    return patterns.find_frequent_code_sets(tables["claims"], tables.code_list("ICD"))


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of chronic care diagnoses that co-occur in patients, and compute their lift."""
    tables = Tables(spark, data_dir)
    return patterns.find_cooccurring_code_pairs(
        tables["diagnoses"], tables.code_list("CCM")
    )


def approx_patients_per_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct patient count for each valid procedure."""
    tables = Tables(spark, data_dir)
    return estimates.patients_per_procedure(tables["claims"], tables["valid_cpt_codes"])


def approx_frequent_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the diagnosis codes, valid or not, that account for at least 0.5% of all occurrences."""
    return estimates.frequent_diagnoses(Tables(spark, data_dir)["claims"])
