"""Day gaps over all pairs of a member's SNF and hospital claims, counted without listing the pairs.

The gap is the SNF claim's first day minus the hospital claim's last day. The number of pairs with each
gap is the cross-correlation of two histograms: SNF starts per day and hospital ends per day.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.dates import days_between
from claimloom.operators.frames import join_counts, keep_present
from claimloom.stays.kinds import (
    INPATIENT_CLAIM_TYPE,
    SNF,
    is_snf,
    pairing_day,
    filter_by_claim_type,
)

# Histograms whose sizes multiply to no more than this are correlated in place; larger ones with numpy.
_SPARSE_CELLS = 1024


def count_stays_by_pairing_day(stays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and ``day``: the SNF rows that start then, and the hospital rows that end then.

    Beside the counts ``starts`` and ``ends``: ``measured``, the SNF rows that have a length, and
    ``snf_days``, the sum of those lengths. Repeated rows count.
    """
    length = F.when(is_snf(), days_between("thru_dt", "from_dt"))
    return (
        keep_present(
            filter_by_claim_type(stays, SNF, INPATIENT_CLAIM_TYPE).withColumn(
                "day", pairing_day()
            ),
            *keys,
            "day"
        )
        .groupBy(*keys, "day")
        .agg(
            F.count_if(is_snf()).alias("starts"),
            F.count_if(~is_snf()).alias("ends"),
            F.count(length).alias("measured"),
            F.sum(length).alias("snf_days"),
        )
    )


def _cross_correlate(days: Column, starts: Column, ends: Column) -> Column:
    """Struct of the ``gap_days`` that occur and their ``pairs``, given two histograms over the same days."""

    def one_member(
        days: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        reach = days.max() - days.min()
        totals = np.zeros(2 * reach + 1, np.int64)
        for end_day, count in zip(days[ends > 0], ends[ends > 0]):
            totals[days - end_day + reach] += starts * count
        occurring = np.flatnonzero(totals)
        return (occurring - reach).astype(np.int32), totals[occurring]

    @F.pandas_udf("gap_days array<int>, pairs array<bigint>")
    def correlate(days: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(one_member, days, starts, ends), columns=["gap_days", "pairs"]
        )

    return correlate(days, starts, ends)


def count_stay_pairs(stays: DataFrame, keys: Sequence[str] = ("mbi",)) -> DataFrame:
    """The number of (SNF row, hospital row) ``pairs`` per key and ``gap_days``. Null keys pair with nothing."""
    cells = F.count_if(F.col("starts") > 0) * F.count_if(F.col("ends") > 0)
    histograms = (
        count_stays_by_pairing_day(stays, keys)
        .groupBy(*keys)
        .agg(
            F.collect_list(F.struct("day", "starts", "ends")).alias("days"),
            cells.alias("cells"),
        )
    )
    sparse = (
        histograms.where(F.col("cells").between(1, _SPARSE_CELLS))
        .withColumn("start", F.explode(F.filter("days", lambda day: day["starts"] > 0)))
        .withColumn("end", F.explode(F.filter("days", lambda day: day["ends"] > 0)))
        .groupBy(*keys, (F.col("start.day") - F.col("end.day")).alias("gap_days"))
        .agg(F.sum(F.col("start.starts") * F.col("end.ends")).alias("pairs"))
    )
    dense = (
        histograms.where(F.col("cells") > _SPARSE_CELLS)
        .withColumn(
            "gaps",
            _cross_correlate(
                F.col("days.day"), F.col("days.starts"), F.col("days.ends")
            ),
        )
        .select(*keys, F.inline(F.arrays_zip("gaps.gap_days", "gaps.pairs")))
    )
    return sparse.unionByName(dense)


def count_stay_pairs_by_provider(stays: DataFrame) -> DataFrame:
    """``pair_stays`` for claims that also name the same provider."""
    return count_stay_pairs(stays, ("mbi", "pcp_npi"))


def filter_gap(
    pairs: DataFrame, lowest: int | None = None, highest: int | None = None
) -> DataFrame:
    """Keep the gaps within the given bounds, both included."""
    if lowest is not None:
        pairs = pairs.where(F.col("gap_days") >= lowest)
    if highest is not None:
        pairs = pairs.where(F.col("gap_days") <= highest)
    return pairs


def count_patients_per_provider(rows: DataFrame, name: str = "patients") -> DataFrame:
    """Distinct members per non-null provider."""
    return (
        keep_present(rows, "pcp_npi")
        .groupBy("pcp_npi")
        .agg(F.count_distinct("mbi").alias(name))
    )


def compute_gap_distribution(stays: DataFrame) -> DataFrame:
    """Per gap: its pairs, those of them with the same provider, and its members."""
    overall = (
        count_stay_pairs(stays)
        .groupBy("gap_days")
        .agg(F.sum("pairs").alias("pairs"), F.count("*").alias("members"))
    )
    same_provider = (
        count_stay_pairs_by_provider(stays)
        .groupBy("gap_days")
        .agg(F.sum("pairs").alias("same_provider_pairs"))
    )
    return join_counts(overall, same_provider, ["gap_days"]).select(
        "gap_days", "pairs", "same_provider_pairs", "members"
    )
