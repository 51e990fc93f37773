"""Rank the most frequent codes in a claims extract and count the associated patients.

Rows are not deduplicated. Codes are aggregated before they are validated against the code list,
so a hot key is reduced to one row and cannot skew the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.claims.basics import (
    exclude_listed_codes,
    times_listed,
    with_principal_diagnosis,
)
from claimloom.operators.frames import keep_present
from claimloom.operators.ranking import top_rows

TOP_CODES = 5


def count_by_code(df: DataFrame, column: str) -> DataFrame:
    """Count rows per non-null code, returning ``column`` and ``count_<column>``."""
    return (
        keep_present(df, column)
        .groupBy(column)
        .agg(F.count("*").alias(f"count_{column}"))
    )


def count_distinct_patients(df: DataFrame, id_column: str = "patient_id") -> DataFrame:
    """Return a single row with the exact count of distinct non-null patient IDs."""
    return df.agg(F.count_distinct(id_column).alias("patient_count"))


def top_codes(
    counts: DataFrame, k: int = TOP_CODES, codes: DataFrame | None = None
) -> DataFrame:
    """Return the top ``k`` codes from ``count_by_code`` output, breaking ties by ascending code.

    If a list of valid ``codes`` is given, counts follow inner join semantics: unlisted codes are dropped
    and a code listed twice counts double.
    """
    code_column, count_column = counts.columns
    if codes is not None:
        joined = counts.join(times_listed(codes, code_column), code_column)
        counts = joined.select(
            code_column,
            (F.col(count_column) * F.col("times_listed")).alias(count_column),
        )
    return top_rows(counts, [F.desc(count_column), code_column], k)


def top_valid_procedures(
    claims: DataFrame, cpt: DataFrame, k: int = TOP_CODES
) -> DataFrame:
    """Return the ``k`` most frequent valid procedure codes."""
    return top_codes(count_by_code(claims, "procedure_code"), k, cpt)


def top_valid_diagnoses(
    claims: DataFrame, icd: DataFrame, k: int = TOP_CODES
) -> DataFrame:
    """Return the ``k`` most frequent valid principal diagnoses, without normalizing the codes."""
    return top_codes(
        count_by_code(with_principal_diagnosis(claims), "principal_diagnosis_code"),
        k,
        icd,
    )


def most_frequent_code(claims: DataFrame, column: str = "procedure_code") -> DataFrame:
    """Return the most frequent code, valid or not. Useful for detecting default placeholder values."""
    return top_codes(count_by_code(claims, column), 1)


def count_invalid_codes(claims: DataFrame, codes: DataFrame, column: str) -> DataFrame:
    """Count rows per non-null code that is not in the list of valid codes."""
    return exclude_listed_codes(count_by_code(claims, column), codes, column)


def filter_claims_by_codes(
    claims: DataFrame, ranking: DataFrame, column: str = "procedure_code"
) -> DataFrame:
    """Keep claims whose code is in ``ranking``. Spark estimates its size from its limit and broadcasts it."""
    return claims.join(ranking.select(column), column, "left_semi").select(
        *claims.columns
    )


def count_patients_with_top_procedures(
    claims: DataFrame, cpt: DataFrame, k: int = TOP_CODES
) -> DataFrame:
    """Return a single row with the count of patients who had any of the top ``k`` valid procedures."""
    return count_distinct_patients(
        filter_claims_by_codes(claims, top_valid_procedures(claims, cpt, k))
    )
