"""Diagnosis co-occurrence analysis at the patient and claim level."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.claims.basics import current_claims, keep_listed
from claimloom.functions.codes import CLAIM_SEPARATOR, claim_codes
from claimloom.functions.numbers import ratio
from claimloom.operators.frames import keep_present
from claimloom.operators.itemsets import frequent_itemsets, explode_with_suffixes
from claimloom.operators.skew import join_lookup
from claimloom.sources.scratch import materialize


def explode_valid_diagnoses(df: DataFrame, icd: DataFrame) -> DataFrame:
    """Explode ``diagnosis_codes`` into one row per distinct valid ``code``."""
    codes = F.explode(F.array_distinct(claim_codes("diagnosis_codes", keep_empty=True)))
    return keep_listed(df.withColumn("code", codes), icd, "code")


def find_frequent_code_sets(
    claims: DataFrame, icd: DataFrame, min_claims: int = 10, one_in: int = 2000
) -> DataFrame:
    """Find frequent itemsets of valid diagnoses billed on the same claim.

    An itemset must appear on at least ``min_claims`` current claims and have a support of at least ``1 / one_in``.
    """
    code_list_counts = (
        current_claims(claims)
        .groupBy("diagnosis_codes")
        .agg(F.count("*").alias("weight"))
    )
    baskets = materialize(
        explode_valid_diagnoses(code_list_counts, icd)
        .groupBy("diagnosis_codes", "weight")
        .agg(F.sort_array(F.collect_list("code")).alias("items"))
        .drop("diagnosis_codes")
    )
    total_claims = baskets.agg(F.sum("weight")).first()[0] or 0
    return frequent_itemsets(
        baskets, max(min_claims, ceil(total_claims / one_in)), CLAIM_SEPARATOR
    ).select(
        F.col("itemset").alias("codes"),
        F.col("size").alias("set_size"),
        F.col("weight").alias("claim_count"),
        ratio("weight", F.lit(total_claims)).alias("support"),
    )


def find_cooccurring_code_pairs(
    diagnoses: DataFrame, codes: DataFrame, min_patients: int = 3
) -> DataFrame:
    """Find pairs of listed codes that co-occur in at least ``min_patients`` patients, with their lift.

    A placeholder record can contain the entire code list, and generating its pairs would dominate the runtime.
    Every qualifying pair occurs in at least one patient outside the ``min_patients - 1`` records with the most
    codes, so those records are excluded from pair generation. They are added back to the counts of the
    candidate pairs generated from the other records, which keeps the counts exact.
    """
    listed_diagnoses = keep_listed(keep_present(diagnoses, "mrn"), codes, "code")
    patients = materialize(
        listed_diagnoses.groupBy("mrn").agg(
            F.sort_array(F.collect_set("code")).alias("codes")
        )
    )
    largest_records = (
        patients.orderBy(F.desc(F.array_size("codes")), "mrn")
        .select("mrn")
        .take(min_patients - 1)
    )
    is_largest = F.col("mrn").isin([row.mrn for row in largest_records])

    code_stats = (
        patients.select("mrn", F.explode("codes").alias("code"))
        .groupBy("code")
        .agg(
            F.count("*").alias("patients"),
            F.collect_list(F.when(is_largest, F.col("mrn"))).alias("widest"),
        )
    )
    pairs = _count_pairs(patients.where(~is_largest))
    for side in "ab":
        pairs = join_lookup(
            pairs,
            code_stats.toDF(f"code_{side}", f"patients_{side}", f"widest_{side}"),
            [f"code_{side}"],
        )
    cooccurrence_count = F.col("patients") + F.array_size(
        F.array_intersect("widest_a", "widest_b")
    )
    total_patients = patients.agg(F.count("*")).scalar()
    lift = ratio("patients", "patients_a") * ratio(total_patients, "patients_b")
    return (
        pairs.withColumn("patients", cooccurrence_count)
        .where(F.col("patients") >= min_patients)
        .select(
            "code_a",
            "code_b",
            "patients",
            "patients_a",
            "patients_b",
            lift.alias("lift"),
        )
    )


def _count_pairs(patients: DataFrame) -> DataFrame:
    """Count patients per code pair by pairing each code with the codes that follow it.

    Grouping by code and suffix first merges identical suffixes and distributes a long record across tasks.
    """
    return (
        explode_with_suffixes(patients.select(F.col("codes").alias("items")))
        .groupBy("item", "items")
        .count()
        .select(
            F.col("item").alias("code_a"), F.explode("items").alias("code_b"), "count"
        )
        .groupBy("code_a", "code_b")
        .agg(F.sum("count").alias("patients"))
    )
