"""Member claim histories: episodes of care, readmission chains and provider changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.dates import days_between
from claimloom.operators.frames import keep_present
from claimloom.operators.periods import merge_intervals
from claimloom.operators.sequences import with_ordered_window_columns
from claimloom.operators.skew import join_lookup
from claimloom.sources.scratch import materialize
from claimloom.stays.kinds import (
    INPATIENT_CLAIM_TYPE,
    READMISSION_WINDOW_DAYS,
    SNF,
    TRANSFER_WINDOW_DAYS,
    is_snf,
    deduplicate_stays,
    filter_valid_stays,
)


def build_episodes(stays: DataFrame, max_gap: int = TRANSFER_WINDOW_DAYS) -> DataFrame:
    """Merge hospital and SNF claims into episodes, starting a new one after a gap of more than ``max_gap`` days."""
    claims = deduplicate_stays(
        filter_valid_stays(stays, SNF, INPATIENT_CLAIM_TYPE),
        "mbi",
        "from_dt",
        "thru_dt",
        is_snf().alias("is_snf"),
    )
    spans = merge_intervals(
        claims,
        "mbi",
        "from_dt",
        "thru_dt",
        max_gap,
        inpatient_claims=F.count_if(~F.col("is_snf")),
        snf_claims=F.count_if("is_snf"),
    )
    return spans.select(
        "mbi",
        F.col("span_start").alias("episode_start"),
        F.col("span_end").alias("episode_end"),
        "inpatient_claims",
        "snf_claims",
        "days_since_previous",
    )


def _find_predecessors(admissions: DataFrame, max_days: int) -> DataFrame:
    """Return each member's admission days, numbered from 1 as ``day_no``, with the ``previous`` claim if any.

    Events on the same day are ordered as follows: discharges from earlier admissions, then that day's
    admissions, then discharges from same-day stays, which cannot precede an admission on their own day.
    """
    ranges = admissions.groupBy("mbi", "from_dt", "thru_dt").agg(
        F.min("stay_id").alias("stay_id")
    )
    ranges = ranges.withColumn(
        "day_no", F.dense_rank().over(Window.partitionBy("mbi").orderBy("from_dt"))
    )
    events = ranges.withColumn(
        "is_discharge", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    is_discharge = F.col("is_discharge")
    event_order = (
        F.when(~is_discharge, 1)
        .when(F.col("from_dt") < F.col("thru_dt"), 0)
        .otherwise(2)
    )
    day = F.when(is_discharge, F.col("thru_dt")).otherwise(F.col("from_dt"))
    running_window = (
        Window.partitionBy("mbi")
        .orderBy(day, event_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    discharge_sort_key = F.when(
        is_discharge, F.struct("thru_dt", F.bitwise_not("stay_id"))
    )
    latest_discharge = F.max_by(
        F.struct("stay_id", "day_no", "thru_dt"), discharge_sort_key
    )
    previous = F.when(
        days_between("from_dt", "latest.thru_dt") <= max_days, F.col("latest")
    )
    admission_events = events.withColumn(
        "latest", latest_discharge.over(running_window)
    ).where(~is_discharge)
    return admission_events.select(
        "mbi", "day_no", "from_dt", previous.alias("previous")
    )


def _init_chain_pointer(day: Column) -> Column:
    """Initialize a day's chain pointer: ``reached`` is its predecessor's ``day_no``, or null at the chain's root."""
    previous = day["previous"]
    return F.struct(
        day["from_dt"].alias("from_dt"),
        previous["stay_id"].alias("previous_stay_id"),
        previous["day_no"].alias("reached"),
        previous["stay_id"].alias("index_stay_id"),
        previous.isNotNull().cast("int").alias("depth"),
    )


def _jump_chain_pointers(chains: Column, _: Column) -> Column:
    """Run one pointer-doubling pass, extending each of a member's chains with that of the day it points to."""

    def extend_chain(chain: Column) -> Column:
        ancestor = F.try_element_at(chains, chain["reached"])
        return F.struct(
            chain["from_dt"].alias("from_dt"),
            chain["previous_stay_id"].alias("previous_stay_id"),
            ancestor["reached"].alias("reached"),
            F.coalesce(ancestor["index_stay_id"], chain["index_stay_id"]).alias(
                "index_stay_id"
            ),
            (chain["depth"] + F.coalesce(ancestor["depth"], F.lit(0))).alias("depth"),
        )

    return F.transform(chains, extend_chain)


def build_readmission_chains(
    stays: DataFrame, max_days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Return each hospital claim with its predecessor, its chain's index stay and its depth in the chain.

    A claim's predecessor is the most recently discharged claim that started on an earlier day and ended
    within ``max_days`` before it. All claims with the same member and admission day share a predecessor, so
    chains are resolved per day. Pointer doubling takes log n passes over a member's n admission days.
    """
    admissions = filter_valid_stays(stays, INPATIENT_CLAIM_TYPE)
    admission_days = F.sort_array(
        F.collect_set(F.struct("day_no", "from_dt", "previous"))
    )
    passes = F.array_repeat(F.lit(0), F.ceil(F.log2(F.size("days"))).cast("int"))
    chains = (
        _find_predecessors(admissions, max_days)
        .groupBy("mbi")
        .agg(admission_days.alias("days"))
        .select(
            "mbi",
            F.explode(
                F.aggregate(
                    passes,
                    F.transform("days", _init_chain_pointer),
                    _jump_chain_pointers,
                )
            ).alias("chain"),
        )
        .where(F.col("chain.depth") > 0)
        .select("mbi", "chain.from_dt", "chain")
    )
    return deduplicate_stays(
        join_lookup(admissions, chains, ["mbi", "from_dt"]),
        "mbi",
        "chain.previous_stay_id",
        F.coalesce("chain.index_stay_id", "stay_id").alias("index_stay_id"),
        F.coalesce("chain.depth", F.lit(0)).alias("depth"),
    )


def build_provider_runs(stays: DataFrame) -> DataFrame:
    """Group each member's consecutive claims with the same primary care provider into runs."""
    required_columns = ("mbi", "from_dt", "pcp_npi")
    claims = materialize(
        deduplicate_stays(keep_present(stays, *required_columns), *required_columns)
    )
    numbered_claims = with_ordered_window_columns(
        claims,
        ["mbi"],
        ["from_dt", "stay_id"],
        totals={"claim_no": F.lit(1)},
        previous={"previous_npi": F.col("pcp_npi")},
        following={"next_npi": F.col("pcp_npi"), "next_from": F.col("from_dt")},
    )
    is_run_start, is_run_end = (
        ~F.col("pcp_npi").eqNullSafe(F.col(column))
        for column in ("previous_npi", "next_npi")
    )
    # A run is fully described by its first and last claims.
    run_boundaries = materialize(
        numbered_claims.where(is_run_start | is_run_end).select(
            "mbi",
            "pcp_npi",
            "claim_no",
            "from_dt",
            "next_from",
            is_run_start.cast("int").alias("opens"),
        )
    )
    return (
        with_ordered_window_columns(
            run_boundaries, ["mbi"], ["claim_no"], totals={"run_no": F.col("opens")}
        )
        .groupBy("mbi", F.col("run_no").cast("int").alias("run_no"), "pcp_npi")
        .agg(
            F.min("from_dt").alias("valid_from"),
            F.max_by("next_from", "claim_no").alias("valid_until"),
            (F.max("claim_no") - F.min("claim_no") + 1).alias("claim_count"),
        )
    )
