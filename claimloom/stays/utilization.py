"""Annual utilization metrics for hospitals and skilled nursing facilities (SNFs)."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.dates import month_start
from claimloom.functions.numbers import ratio
from claimloom.operators.frames import (
    join_counts,
    filter_by_year,
    keep_present,
    union_by_name,
)
from claimloom.operators.periods import (
    calendar_days,
    end_day_number,
    merge_intervals,
    months_of,
)
from claimloom.stays.cohort import filter_within_eligibility
from claimloom.stays.kinds import (
    INPATIENT_CLAIM_TYPE,
    SNF,
    deduplicate_stays,
    filter_valid_stays,
)


def compute_admissions_trend(stays: DataFrame, grain: str = "month") -> DataFrame:
    """Count inpatient ``admissions`` per provider and ``period`` (the first day of a week, month, quarter or year)."""
    admissions = deduplicate_stays(
        keep_present(filter_valid_stays(stays, INPATIENT_CLAIM_TYPE), "pcp_npi"),
        "pcp_npi",
        "from_dt",
    )
    return admissions.groupBy("pcp_npi", F.trunc("from_dt", grain).alias("period")).agg(
        F.count("*").alias("admissions")
    )


def compute_monthly_admissions(
    stays: DataFrame, eligibility: DataFrame, year: int
) -> DataFrame:
    """Return twelve rows per provider with covered admissions, month-over-month change and year-to-date total."""
    covered_stays = filter_within_eligibility(
        filter_by_year(
            filter_valid_stays(stays, INPATIENT_CLAIM_TYPE), "from_dt", year
        ),
        eligibility,
    )
    admissions_by_month = F.map_from_entries(
        F.collect_list(F.struct("period", "admissions"))
    )
    provider_window = Window.partitionBy("pcp_npi").orderBy("admission_month")
    return (
        compute_admissions_trend(covered_stays)
        .groupBy("pcp_npi")
        .agg(admissions_by_month.alias("by_month"))
        .withColumn("admission_month", F.explode(months_of(year)))
        .withColumn(
            "admissions",
            F.coalesce(F.try_element_at("by_month", "admission_month"), F.lit(0)),
        )
        .withColumn(
            "monthly_change",
            F.col("admissions") - F.lag("admissions").over(provider_window),
        )
        .withColumn("year_to_date", F.sum("admissions").over(provider_window))
        .drop("by_month")
    )


def compute_admission_rates(
    stays: DataFrame, eligibility: DataFrame, year: int
) -> DataFrame:
    """Return the members covered on the first day of each month, their admissions and admissions per 1,000 members.

    Each member's coverage is encoded as a bitmask with one bit per month, so at most 4,096 masks are exploded.
    """
    start_day = F.unix_date("elig_start")
    end_day = end_day_number("elig_end")
    month_starts = months_of(year)
    month_bits = (
        F.when(
            F.unix_date(month_starts[i]).between(start_day, end_day), 1 << i
        ).otherwise(0)
        for i in range(12)
    )
    coverage_masks = (
        keep_present(eligibility, "mbi")
        .groupBy("mbi")
        .agg(F.bit_or(sum(month_bits)).alias("cover"))
    )
    is_covered = F.getbit("cover", F.month("month_start") - 1) == 1
    member_counts = (
        coverage_masks.groupBy("cover")
        .agg(F.count("*").alias("covered_members"))
        .withColumn("month_start", F.explode(month_starts))
    )
    admission_counts = (
        deduplicate_stays(
            filter_by_year(
                filter_valid_stays(stays, INPATIENT_CLAIM_TYPE), "from_dt", year
            ),
            "mbi",
            "from_dt",
        )
        .groupBy("mbi", month_start("from_dt").alias("month_start"))
        .agg(F.count("*").alias("admissions"))
        .join(coverage_masks, "mbi")
    )
    months = stays.sparkSession.range(1, numPartitions=1).select(
        F.explode(month_starts).alias("month_start")
    )
    return (
        union_by_name(
            [
                months,
                member_counts.where(is_covered),
                admission_counts.where(is_covered),
            ]
        )
        .groupBy("month_start")
        .agg(
            F.sum("covered_members").alias("covered_members"),
            F.sum("admissions").alias("admissions"),
        )
        .fillna(0)
        .withColumn(
            "per_thousand", ratio(1000 * F.col("admissions"), "covered_members")
        )
    )


def compute_daily_census(stays: DataFrame, year: int) -> DataFrame:
    """Count SNF residents, and SNF claims starting and ending, for each day of the year.

    Overlapping claims are merged per member. The census is then the running sum of admissions and
    discharges, which avoids exploding each stay into one row per day.
    """
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    snf_stays = filter_valid_stays(stays, SNF).where(
        (F.col("from_dt") <= year_end) & (F.col("thru_dt") >= year_start)
    )
    deltas = F.array(
        F.struct(
            F.greatest("span_start", F.lit(year_start)).alias("census_date"),
            F.lit(1).alias("change"),
        ),
        F.struct(
            F.date_add("span_end", 1).alias("census_date"), F.lit(-1).alias("change")
        ),
    )
    census_events = merge_intervals(
        snf_stays, "mbi", "from_dt", "thru_dt", max_gap=0
    ).select(F.inline(deltas))
    claim_events = deduplicate_stays(snf_stays, "from_dt", "thru_dt").unpivot(
        [], ["from_dt", "thru_dt"], "end", "census_date"
    )
    daily_counts = (
        union_by_name([census_events, claim_events])
        .groupBy("census_date")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("end") == "from_dt").alias("claims_started"),
            F.count_if(F.col("end") == "thru_dt").alias("claims_ended"),
        )
    )
    all_days = join_counts(
        calendar_days(stays.sparkSession, year_start, year_end, "census_date"),
        daily_counts,
        ["census_date"],
    )
    residents = F.sum("change").over(Window.orderBy("census_date"))
    return all_days.select(
        "census_date", residents.alias("residents"), "claims_started", "claims_ended"
    )
