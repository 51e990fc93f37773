"""Match patient diagnoses against the care programmes' code lists."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.claims.basics import current_claims
from claimloom.functions.codes import CLAIM_SEPARATOR, claim_codes, normalize_code
from claimloom.functions.programs import CCM_MIN_CODES, RPM_MIN_CODES
from claimloom.operators.frames import drop_blank_keys, drop_keys, union_by_name
from claimloom.operators.skew import join_lookup
from claimloom.sources.tables import Tables


class ProgramLists(NamedTuple):
    """The qualifying CCM and RPM code lists, and the lookup from ``code`` to monitored ``data_point``."""

    ccm: DataFrame
    rpm: DataFrame
    devices: DataFrame

    @classmethod
    def read(cls, tables: Tables) -> "ProgramLists":
        return cls(
            tables.code_list("CCM"), tables.code_list("RPM"), tables.code_list("DEVICE")
        )

    def by_code(self) -> DataFrame:
        """Return one row per qualifying code with ``is_ccm``, ``is_rpm`` and, for RPM codes, sorted ``data_points``."""
        combined_df = union_by_name(
            [
                self.ccm.select("code", F.lit(True).alias("ccm")),
                self.rpm.select("code", F.lit(True).alias("rpm")),
                self.devices.select("code", "data_point"),
            ]
        )
        is_rpm = F.count("rpm") > 0
        codes_df = combined_df.groupBy("code").agg(
            (F.count("ccm") > 0).alias("is_ccm"),
            is_rpm.alias("is_rpm"),
            F.when(is_rpm, F.sort_array(F.collect_set("data_point"))).alias(
                "data_points"
            ),
        )
        return codes_df.where(F.col("is_ccm") | F.col("is_rpm"))


def match_program_codes(
    patients: DataFrame, codes_col: str, program_lists: ProgramLists, key: str = "mrn"
) -> DataFrame:
    """Match each patient's array of distinct codes against the programme lists. ``key`` must be unique.

    Adds three sorted arrays, each null instead of empty: ``ccm_codes``, ``rpm_codes`` and ``needs``,
    which pairs each RPM code that requires monitoring with its ``data_points``.
    """

    def collect_sorted_if(condition: Column, value: Column) -> Column:
        values = F.sort_array(F.collect_list(F.when(condition, value)))
        return F.when(F.array_size(values) > 0, values)

    # Keep the full patient record on the first exploded row to avoid a second scan and a join back.
    exploded_df = patients.select(
        key,
        F.struct("*").alias("patient"),
        F.posexplode_outer(codes_col).alias("place", "code"),
    )
    exploded_df = exploded_df.withColumn(
        "patient", F.when(F.coalesce("place", F.lit(0)) == 0, F.col("patient"))
    )
    return (
        join_lookup(exploded_df, program_lists.by_code(), ["code"])
        .where(F.col("patient").isNotNull() | F.col("is_ccm").isNotNull())
        .groupBy(key)
        .agg(
            F.first("patient", ignorenulls=True).alias("patient"),
            collect_sorted_if(F.col("is_ccm"), F.col("code")).alias("ccm_codes"),
            collect_sorted_if(F.col("is_rpm"), F.col("code")).alias("rpm_codes"),
            collect_sorted_if(
                F.array_size("data_points") > 0, F.struct("code", "data_points")
            ).alias("needs"),
        )
        .select("patient.*", "ccm_codes", "rpm_codes", "needs")
    )


def lookup_data_point(needs_col: str = "needs") -> Column:
    """Return the data point to monitor: the lowest one of the lowest code, so the choice is deterministic."""
    return F.col(needs_col)[0]["data_points"][0]


def find_candidates_from_claims(
    claims: DataFrame, program_lists: ProgramLists, known_mrns: DataFrame
) -> DataFrame:
    """Find patients not in ``known_mrns`` whose current claims would qualify them for a programme."""
    codes = claim_codes(normalize_code("diagnosis_codes", keep=CLAIM_SEPARATOR))
    exploded_df = drop_blank_keys(current_claims(claims), "patient_id").withColumn(
        "code", F.explode(codes)
    )
    return (
        join_lookup(exploded_df, program_lists.by_code(), ["code"], "inner")
        .select("patient_id", "code", "is_ccm", "is_rpm")
        .distinct()
        .groupBy("patient_id")
        .agg(
            F.count_if("is_ccm").alias("ccm_codes"),
            F.count_if("is_rpm").alias("rpm_codes"),
        )
        .withColumn("ccm_qualified", F.col("ccm_codes") >= CCM_MIN_CODES)
        .withColumn("rpm_qualified", F.col("rpm_codes") >= RPM_MIN_CODES)
        .where(F.col("ccm_qualified") | F.col("rpm_qualified"))
        .transform(drop_keys, known_mrns.toDF("patient_id"))
    )
