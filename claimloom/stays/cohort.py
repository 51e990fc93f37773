"""Select the facility claims for analysis: load validation, eligibility and cohort filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.dates import days_between
from claimloom.operators.frames import first_matching_reason, keep_present
from claimloom.operators.periods import end_day_number, merge_intervals
from claimloom.operators.skew import join_lookup

STATUS_ACCEPTED = "accepted"
OUTCOME_KEPT = "kept"


def validate_stays(stays: DataFrame) -> DataFrame:
    """Deduplicate claims and add a ``copies`` count, a validation ``status`` and, if accepted, ``stay_days``."""
    status = first_matching_reason(
        {
            "no_member": F.isnull("mbi"),
            "no_date": F.isnull("from_dt") | F.isnull("thru_dt"),
            "reversed": F.col("thru_dt") < F.col("from_dt"),
        },
        STATUS_ACCEPTED,
    )
    return (
        stays.groupBy(*stays.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("status", status)
        .withColumn(
            "stay_days",
            F.when(
                F.col("status") == STATUS_ACCEPTED, days_between("thru_dt", "from_dt")
            ),
        )
    )


def _get_eligibility_periods(eligibility: DataFrame) -> DataFrame:
    """Return periods as ``first_day`` and ``last_day``, keeping only the longest per member and start date."""
    grouped_by_start = eligibility.groupBy(
        "mbi", F.unix_date("elig_start").alias("first_day")
    )
    return grouped_by_start.agg(F.max(end_day_number("elig_end")).alias("last_day"))


def _is_stay_between(first_day: Column, last_day: Column) -> Column:
    return F.unix_date("from_dt").between(first_day, last_day) & F.unix_date(
        "thru_dt"
    ).between(first_day, last_day)


def _is_within_period() -> Column:
    return _is_stay_between(F.col("first_day"), F.col("last_day"))


def _get_multi_claim_members(stays: DataFrame) -> DataFrame:
    return (
        stays.groupBy("mbi")
        .agg(F.count("*").alias("member_rows"))
        .where(F.col("member_rows") > 1)
    )


def drop_single_claim_members(stays: DataFrame) -> DataFrame:
    """Keep members with two or more rows; a single claim can be neither a transfer nor a readmission."""
    return join_lookup(stays, _get_multi_claim_members(stays), ["mbi"], "left_semi")


def filter_eligible_members(stays: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Keep the claims of members on the eligibility list, regardless of dates."""
    members = eligibility.select("mbi").distinct()
    return join_lookup(stays, members, ["mbi"], "left_semi")


def filter_within_eligibility(stays: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Keep claims with both dates inside one of the member's eligibility periods.

    Bounds are inclusive, and a null end date means the period is open-ended.
    """
    return join_lookup(
        stays,
        _get_eligibility_periods(eligibility),
        ["mbi"],
        "left_semi",
        _is_within_period(),
    )


def prepare_cohort(stays: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Return the analysis cohort: covered claims of members with multiple claims. Duplicate rows are kept."""
    periods = _get_eligibility_periods(eligibility).join(
        _get_multi_claim_members(stays), "mbi"
    )
    return join_lookup(stays, periods, ["mbi"], "left_semi", _is_within_period())


def with_cohort_outcome(stays: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: ``kept`` if ``prepare_cohort`` keeps the row, else the first exclusion reason."""
    period_list = F.collect_list(F.struct("first_day", "last_day"))
    periods = (
        _get_eligibility_periods(eligibility)
        .groupBy("mbi")
        .agg(period_list.alias("periods"))
    )
    is_covered = F.exists(
        "periods",
        lambda period: _is_stay_between(period["first_day"], period["last_day"]),
    )
    reasons = {
        "no_member": F.isnull("mbi"),
        "single_claim": F.isnull("member_rows"),
        "not_listed": F.isnull("periods"),
    }
    joined = join_lookup(
        stays, _get_multi_claim_members(stays).join(periods, "mbi", "left"), ["mbi"]
    )
    return joined.select(
        *stays.columns,
        first_matching_reason(
            {**reasons, OUTCOME_KEPT: is_covered}, "outside_period"
        ).alias("outcome")
    )


def merge_coverage_spans(eligibility: DataFrame) -> DataFrame:
    """Merge each member's periods into continuous coverage spans, with a period count and the preceding gap."""
    periods = keep_present(eligibility, "mbi").where(
        F.unix_date("elig_start") <= end_day_number("elig_end")
    )
    distinct_periods = F.count_distinct(end_day_number("elig_end"))
    spans = merge_intervals(
        periods, "mbi", "elig_start", "elig_end", max_gap=1, periods=distinct_periods
    )
    gap_days_before = (F.col("days_since_previous") - 1).alias("gap_days_before")
    return spans.select("mbi", "span_start", "span_end", "periods", gap_days_before)
