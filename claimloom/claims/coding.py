"""Claim coding analysis: invalid codes, suggested corrections and procedures billed per diagnosis."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.claims.audit import TOP_CODES
from claimloom.claims.basics import (
    current_claims,
    exclude_listed_codes,
    keep_listed,
    distinct_codes,
    times_listed,
    with_code_status,
    with_principal_diagnosis,
)
from claimloom.functions.codes import (
    CATEGORY_LENGTH,
    CLAIM_SEPARATOR,
    claim_codes,
    normalize_code,
)
from claimloom.functions.dates import month_start
from claimloom.functions.numbers import percent, ratio
from claimloom.operators.frames import keep_present, union_by_name
from claimloom.operators.ranking import top_per_group, top_rows
from claimloom.operators.skew import join_lookup

_PRINCIPAL_DIAGNOSIS_COLUMN = "principal_diagnosis_code"


def find_invalid_procedures(claims: DataFrame, cpt: DataFrame) -> DataFrame:
    """Return each invalid procedure code with its row count, patient count and percentage of coded rows."""
    coded_claims = keep_present(claims, "procedure_code")
    return (
        exclude_listed_codes(coded_claims, cpt, "procedure_code")
        .groupBy("procedure_code")
        .agg(
            F.count("*").alias("claim_rows"),
            F.count_distinct("patient_id").alias("patients"),
        )
        .withColumn(
            "percent_of_coded",
            percent("claim_rows", coded_claims.agg(F.count("*")).scalar()),
        )
    )


def find_invalid_diagnoses(claims: DataFrame, icd: DataFrame) -> DataFrame:
    """Find invalid diagnosis codes in any position and suggest the longest valid prefix of each normalized code."""
    has_principal = ~F.col("diagnosis_codes").startswith(CLAIM_SEPARATOR)
    exploded_codes = claims.select(
        has_principal.alias("has_principal"),
        F.posexplode(claim_codes("diagnosis_codes")).alias("position", "code"),
    )
    counts = exploded_codes.groupBy("code").agg(
        F.count("*").alias("occurrences"),
        F.count_if(F.col("has_principal") & (F.col("position") == 0)).alias(
            "as_principal"
        ),
    )
    max_code_length = icd.agg(F.max(F.length("code"))).scalar()
    max_prefix_length = F.greatest(
        F.least(F.length("normalized"), max_code_length), F.lit(CATEGORY_LENGTH)
    )
    prefixes = (
        exclude_listed_codes(counts, icd, "code")
        .withColumn("normalized", normalize_code("code"))
        .withColumn("longest_stem", max_prefix_length)
        .withColumn(
            "length", F.explode(F.sequence(F.lit(CATEGORY_LENGTH), "longest_stem"))
        )
        .withColumn("stem", F.left("normalized", "length"))
    )
    valid_codes = distinct_codes(icd, "stem").where(F.length("stem") >= CATEGORY_LENGTH)
    return (
        join_lookup(
            prefixes, valid_codes.withColumn("valid_stem", F.col("stem")), ["stem"]
        )
        .groupBy(*counts.columns)
        .agg(F.max("valid_stem").alias("suggested_code"))
    )


def top_normalized_diagnoses(
    claims: DataFrame, icd: DataFrame, k: int = TOP_CODES
) -> DataFrame:
    """Return the top ``k`` valid principal diagnoses of current claims after normalizing punctuation and case."""
    diagnoses = current_claims(with_principal_diagnosis(claims)).withColumnRenamed(
        _PRINCIPAL_DIAGNOSIS_COLUMN, "written"
    )
    counts = (
        diagnoses.withColumn(_PRINCIPAL_DIAGNOSIS_COLUMN, normalize_code("written"))
        .transform(
            keep_listed,
            keep_present(icd, "code", drop_empty=True),
            _PRINCIPAL_DIAGNOSIS_COLUMN,
        )
        .groupBy(_PRINCIPAL_DIAGNOSIS_COLUMN)
        .agg(
            F.count("*").alias("claim_count"),
            F.count_distinct("patient_id").alias("patients"),
            F.count_if(F.col("written") != F.col(_PRINCIPAL_DIAGNOSIS_COLUMN)).alias(
                "recovered_claims"
            ),
        )
    )
    ranked = top_rows(counts, [F.desc("claim_count"), _PRINCIPAL_DIAGNOSIS_COLUMN], k)
    return ranked.select(
        _PRINCIPAL_DIAGNOSIS_COLUMN,
        "place",
        "claim_count",
        "patients",
        "recovered_claims",
    )


def top_procedures_by_diagnosis(
    claims: DataFrame, cpt: DataFrame, icd: DataFrame, k: int = TOP_CODES
) -> DataFrame:
    """Return the top ``k`` valid procedures per valid principal diagnosis, with their share of its claims."""
    counts = (
        current_claims(with_principal_diagnosis(claims))
        .groupBy(_PRINCIPAL_DIAGNOSIS_COLUMN, "procedure_code")
        .agg(F.count("*").alias("claim_count"))
        .transform(keep_listed, cpt, "procedure_code")
        .transform(keep_listed, icd, _PRINCIPAL_DIAGNOSIS_COLUMN)
    )
    # Window partitions are bounded: each diagnosis has at most one row per valid procedure.
    share = ratio(
        "claim_count",
        F.sum("claim_count").over(Window.partitionBy(_PRINCIPAL_DIAGNOSIS_COLUMN)),
    )
    ranked = top_per_group(
        counts.withColumn("share", share),
        [_PRINCIPAL_DIAGNOSIS_COLUMN],
        [F.desc("claim_count"), "procedure_code"],
        k,
    )
    return ranked.select(
        _PRINCIPAL_DIAGNOSIS_COLUMN, "place", "procedure_code", "claim_count", "share"
    )


def sample_claims_for_review(
    claims: DataFrame, cpt: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Return a random sample of current claims, stratified by load month and procedure code status.

    Selects the claims with the lowest seeded hash of ``claim_id``, so the sample does not depend on row order.
    """
    stratum_keys = ["load_month", "code_status"]
    stratified = with_code_status(current_claims(claims), cpt).select(
        month_start("loaded_at").alias("load_month"), "code_status", "claim_id"
    )
    sample_hash = F.xxhash64(F.lit(seed), "claim_id")
    sampled = top_per_group(
        stratified,
        stratum_keys,
        [sample_hash, "claim_id"],
        per_stratum,
        place="draw_no",
    )
    stratum_sizes = stratified.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_claims")
    )
    return sampled.join(stratum_sizes, stratum_keys).select(
        *stratum_keys, "draw_no", "stratum_claims", "claim_id"
    )


def check_code_lists(code_lists: Mapping[str, DataFrame]) -> DataFrame:
    """Count the occurrences of each code per list and flag whether program codes are valid diagnoses."""
    counts = union_by_name(
        times_listed(
            keep_present(
                codes.select(F.col("code").cast("string")), "code", drop_empty=True
            ),
            "code",
        ).withColumn("list_name", F.lit(name))
        for name, codes in code_lists.items()
    )
    diagnoses = distinct_codes(code_lists["ICD"], "code").withColumn(
        "is_diagnosis", F.lit(True)
    )
    is_valid = (F.col("list_name") == "CPT") | F.col("is_diagnosis").isNotNull()
    return counts.join(diagnoses, "code", "left").select(
        "list_name", "code", "times_listed", is_valid.alias("valid")
    )
