"""Streaming jobs over facility claims, which can arrive out of order.

The jobs use keyed state, so a micro-batch only accesses the state of its own claims and members.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimloom.functions.dates import days_between
from claimloom.sources.files import Location
from claimloom.sources.stored import OutputFolder
from claimloom.stays.kinds import (
    INPATIENT_CLAIM_TYPE,
    READMISSION_WINDOW_DAYS,
    SNF,
    TRANSFER_WINDOW_DAYS,
    is_snf,
    deduplicate_stays,
    filter_valid_stays,
)
from claimloom.stays.transfers import DATE_RANGE_KEY, snf_claims
from claimloom.streaming.feeds import append_to_table, for_each_batch

TRANSFER_ALERTS_TABLE = "transfer_alerts"
MEMBER_READMISSIONS_TABLE = "member_readmissions"
MEMBER_EVENTS_TABLE = "member_events"

# Wide enough that an SNF claim's lookback window usually fits in one bucket, narrow enough to spread a skewed member.
_TIME_BUCKET_DAYS = 16


def _time_bucket(date_col: Column) -> Column:
    return F.floor(F.unix_date(date_col) / _TIME_BUCKET_DAYS)


def _detect_transfers(stream: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated SNF claims that start within the transfer window after an inpatient discharge.

    Uses a stream-stream join keyed by member and time bucket. Discharge dates are deduplicated per member,
    so a claim matches at most one row for each day in its buckets.
    """
    start = F.col("from_dt")
    buckets = F.sequence(
        _time_bucket(F.date_sub(start, TRANSFER_WINDOW_DAYS)), _time_bucket(start)
    )
    claims = snf_claims(stream, *columns).withColumn("period", F.explode(buckets))
    discharges = (
        filter_valid_stays(stream, INPATIENT_CLAIM_TYPE)
        .select("mbi", F.col("thru_dt").alias("discharged"))
        .distinct()
    )
    joined = claims.join(
        discharges.withColumn("period", _time_bucket(F.col("discharged"))),
        ["mbi", "period"],
    )
    return deduplicate_stays(
        joined.where(
            days_between(start, "discharged").between(0, TRANSFER_WINDOW_DAYS)
        ),
        *DATE_RANGE_KEY,
        *columns,
    )


def _aggregate_member_totals(date_ranges: DataFrame) -> DataFrame:
    """Compute totals from all of each member's date ranges, weighted by their ``claims`` count, without a self-join."""
    snf_flag = F.col("is_snf")
    start = F.col("from_dt")
    end = F.col("thru_dt")
    admission_date = F.when(~snf_flag, start)
    discharge_date = F.when(~snf_flag, end)
    member_window = Window.partitionBy("mbi")
    lookback_window = member_window.orderBy(F.coalesce(discharge_date, start))
    lookahead_window = member_window.orderBy(
        F.coalesce(admission_date, F.greatest(end, F.date_add(start, 1))).desc()
    )
    is_transfer = snf_flag & (
        days_between(start, F.max(discharge_date).over(lookback_window))
        <= TRANSFER_WINDOW_DAYS
    )
    is_readmitted = (
        days_between(F.min(admission_date).over(lookahead_window), end)
        <= READMISSION_WINDOW_DAYS
    )

    def count_claims_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("claims")).otherwise(0))

    flagged = date_ranges.withColumns(
        {"transfer": is_transfer, "returned": is_readmitted}
    )
    totals = flagged.groupBy("mbi").agg(
        count_claims_if(~snf_flag).alias("admissions"),
        F.max(discharge_date).alias("last_discharge"),
        count_claims_if(F.col("transfer")).alias("transfers"),
        count_claims_if(F.col("transfer") & F.col("returned")).alias(
            "readmitted_transfers"
        ),
    )
    return totals.where(F.col("admissions") > 0)


def emit_transfer_alerts(stream: DataFrame, output: OutputFolder) -> DataStreamWriter:
    """Append one row per transfer to ``TRANSFER_ALERTS_TABLE`` as soon as both of its claims have arrived."""
    alerts = _detect_transfers(stream, "pcp_npi").select(
        "stay_id", "mbi", "pcp_npi", "from_dt"
    )
    return append_to_table(alerts, output, TRANSFER_ALERTS_TABLE)


def track_member_readmissions(
    stream: DataFrame, output: OutputFolder
) -> tuple[DataStreamWriter, DataStreamWriter]:
    """Maintain each member's admissions, last discharge, transfers and readmitted transfers.

    Returns two writers, which must be started in order. The first deduplicates claims and appends each batch's
    claim count per member and date range to ``MEMBER_EVENTS_TABLE``, so the rows a batch adds per member are
    bounded by the number of distinct date ranges. The second keeps each member's ranges in state and upserts the
    totals of changed members into ``MEMBER_READMISSIONS_TABLE``.
    """
    events_path = f"{output.path}/{MEMBER_EVENTS_TABLE}"
    claims = deduplicate_stays(
        filter_valid_stays(stream, SNF, INPATIENT_CLAIM_TYPE),
        *DATE_RANGE_KEY,
        is_snf().alias("is_snf"),
    )

    def aggregate_events(batch_df: DataFrame, batch_id: str) -> DataFrame:
        return batch_df.groupBy(*DATE_RANGE_KEY, "is_snf").agg(
            F.count("*").alias("claims"), F.xxhash64(F.lit(batch_id)).alias("batch")
        )

    def append_events(batch_df: DataFrame, batch_id: str) -> None:
        aggregate_events(batch_df, batch_id).write.parquet(events_path, mode="append")

    Location(output.spark, events_path).make_folder()
    event_stream = (
        output.spark.readStream.schema(aggregate_events(claims, "").schema)
        .option("maxFileAge", "36500d")
        .parquet(events_path)
    )
    # A batch replayed after a failure appends the same events again; collect_set deduplicates them.
    event = F.struct(*event_stream.drop("mbi").columns)
    # Events are already aggregated, so partial aggregation before the shuffle would only add serialization overhead.
    # The key must be renamed for its partitioning to propagate to the sink, where the window functions reuse it.
    repartitioned = event_stream.withColumnRenamed("mbi", "member").repartition(
        "member"
    )
    member_events = repartitioned.groupBy("member").agg(
        F.collect_set(event).alias("events")
    )
    table = output.table(MEMBER_READMISSIONS_TABLE, key=["mbi"]).declare(
        _aggregate_member_totals(event_stream).schema
    )

    def upsert_totals(batch_df: DataFrame, _: str) -> None:
        table.add(
            _aggregate_member_totals(
                batch_df.select(F.col("member").alias("mbi"), F.inline("events"))
            )
        )

    return (
        for_each_batch(claims, output, MEMBER_EVENTS_TABLE, append_events),
        for_each_batch(
            member_events, output, MEMBER_READMISSIONS_TABLE, upsert_totals, "update"
        ),
    )
