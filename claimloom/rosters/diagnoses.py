"""Aggregate each patient's diagnosis history into code lists.

Records are pre-aggregated by patient and code, so the data per patient in a task is bounded by the number of
distinct codes. The full string, including duplicates, is built only for rows that reach the output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.codes import (
    LIST_SEPARATOR,
    code_count,
    code_set,
    format_code_list,
)
from claimloom.modes import Mode
from claimloom.operators.frames import delete_where, keep_present


def _aggregate_diagnosis_history(diagnoses: DataFrame) -> DataFrame:
    """Return, per MRN, the ``entries`` array of (``code``, ``times``) sorted by code and the total ``code_count``."""
    return (
        keep_present(diagnoses, "mrn", "code")
        .groupBy("mrn", "code")
        .agg(F.count("*").alias("times"))
        .groupBy("mrn")
        .agg(
            F.sort_array(F.collect_list(F.struct("code", "times"))).alias("entries"),
            F.sum(F.col("times") * code_count("code")).alias("code_count"),
        )
    )


def _format_recorded_codes() -> Column:
    def repeat_code(entry: Column) -> Column:
        repeats = F.repeat(
            F.concat(entry["code"], F.lit(LIST_SEPARATOR)),
            (entry["times"] - 1).cast("int"),
        )
        return F.concat(repeats, entry["code"])

    return format_code_list(F.transform("entries", repeat_code))


def _distinct_codes() -> Column:
    return code_set(F.array_join("entries.code", ","))


def build_diagnosis_lists(diagnoses: DataFrame) -> DataFrame:
    """Return each patient's codes as recorded, plus a deduplicated list without spaces or empty entries."""
    return (
        _aggregate_diagnosis_history(diagnoses)
        .withColumn("distinct", _distinct_codes())
        .select(
            "mrn",
            _format_recorded_codes().alias("diagnosis_codes"),
            F.col("code_count").cast("int"),
            format_code_list("distinct").alias("canonical_codes"),
            F.array_size("distinct").alias("distinct_codes"),
        )
    )


def collect_diagnoses(
    patients: DataFrame, diagnoses: DataFrame, mode: Mode = Mode.AS_WRITTEN
) -> DataFrame:
    """Add ``diagnosis_codes`` and ``code_count`` to a DataFrame with one row per MRN.

    In ``AS_WRITTEN`` mode, duplicate codes are kept and both columns are null for patients without diagnoses.
    In ``INTENDED`` mode, codes are deduplicated and those patients get a count of 0.
    """
    if Mode(mode) is Mode.INTENDED:
        distinct_count = F.coalesce(F.array_size(_distinct_codes()), F.lit(0))
        code_columns = {
            "diagnosis_codes": format_code_list(_distinct_codes()),
            "code_count": distinct_count,
        }
    else:
        code_columns = {"diagnosis_codes": _format_recorded_codes()}
    joined = patients.join(
        _aggregate_diagnosis_history(diagnoses), "mrn", "left"
    ).withColumns(code_columns)
    return joined.select(*patients.columns, "diagnosis_codes", "code_count")


def require_min_codes(
    patients: DataFrame, count_column: str = "code_count", n: int = 2
) -> DataFrame:
    """Remove patients with fewer than ``n`` codes. Patients with a null count are kept."""
    return delete_where(patients, F.col(count_column) < n)
