"""Streaming jobs over claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from claimloom.claims.audit import TOP_CODES
from claimloom.claims.basics import (
    current_claims,
    keep_listed,
    with_principal_diagnosis,
)
from claimloom.claims.quality import daily_quality
from claimloom.functions.dates import days_between, month_start, parse_date
from claimloom.functions.numbers import total_amount
from claimloom.operators.frames import keep_present
from claimloom.operators.ranking import top_per_group
from claimloom.sources.stored import OutputFolder, StoredTable
from claimloom.streaming.feeds import append_to_table, for_each_batch
from claimloom.streaming.merges import add_to_totals

DAILY_QUALITY_TABLE = "daily_quality"
DAILY_TOTALS_TABLE = "daily_totals"
CLAIM_VERSIONS_TABLE = "claim_versions"
TOP_PROCEDURES_TABLE = "top_procedures"

LATE_ARRIVAL_THRESHOLD_DAYS = 30


def _upsert_daily_aggregates(
    aggregates: DataFrame, output: OutputFolder, table_name: str
) -> DataStreamWriter:
    """Upsert aggregates by day. Each batch holds the full totals of the days it changed, so replays are idempotent."""
    table = output.table(table_name, key=aggregates.columns[:1]).declare(
        aggregates.schema
    )
    # One row per day fits in a single file, regardless of the number of state partitions.
    return for_each_batch(
        aggregates,
        output,
        table_name,
        lambda batch_df, _: table.add(batch_df.repartition(1)),
        "update",
    )


def monitor_quality(
    stream: DataFrame, cpt: DataFrame, output: OutputFolder
) -> DataStreamWriter:
    """Maintain the audit's data quality checks per load date in ``DAILY_QUALITY_TABLE``."""
    return _upsert_daily_aggregates(
        daily_quality(stream, cpt), output, DAILY_QUALITY_TABLE
    )


def track_daily_totals(stream: DataFrame, output: OutputFolder) -> DataStreamWriter:
    """Maintain the daily count, total amount and late-arrival count of billed claims in ``DAILY_TOTALS_TABLE``."""
    is_late = (
        days_between(F.col("loaded_at").cast("date"), "claim_dt")
        > LATE_ARRIVAL_THRESHOLD_DAYS
    )
    daily_totals = stream.groupBy(F.col("claim_dt").alias("claim_date")).agg(
        F.count("*").alias("total_claims"),
        total_amount("amount").alias("total_amount"),
        F.count_if(is_late).alias("late_claims"),
    )
    return _upsert_daily_aggregates(daily_totals, output, DAILY_TOTALS_TABLE)


def append_claim_versions(stream: DataFrame, output: OutputFolder) -> DataStreamWriter:
    """Append each version (``claim_id``, ``loaded_at``) of a claim to ``CLAIM_VERSIONS_TABLE`` exactly once."""
    key = ["claim_id", "loaded_at"]
    versions = with_principal_diagnosis(
        stream.dropDuplicates(key).select(*key, *stream.drop(*key).columns)
    )
    return append_to_table(versions, output, CLAIM_VERSIONS_TABLE)


def _find_newer_versions(counted_claims: StoredTable, claims: DataFrame) -> DataFrame:
    """Return new or updated claims with their current (``now``) and previous (``before``) grouping keys."""
    group_key = F.struct(
        month_start(parse_date("date_service")).alias("service_month"), "procedure_code"
    )
    latest = current_claims(claims).select(
        "claim_id", "loaded_at", group_key.alias("now")
    )
    existing = (
        counted_claims.read(claims.select("claim_id"))
        if counted_claims.exists
        else latest.limit(0)
    )
    previous = existing.select(
        "claim_id",
        F.col("loaded_at").alias("known_since"),
        F.col("now").alias("before"),
    )
    return (
        latest.join(previous, "claim_id", "left")
        .where(F.isnull("known_since") | (F.col("loaded_at") > F.col("known_since")))
        .drop("known_since")
    )


def rank_procedures(
    stream: DataFrame, cpt: DataFrame, output: OutputFolder, k: int = TOP_CODES
) -> DataStreamWriter:
    """Maintain the ``k`` most frequent valid procedures per service month in ``TOP_PROCEDURES_TABLE``.

    A correction decrements the count of the version it replaces. Changes are persisted before they are
    aggregated, so a batch replayed after a failure applies the same changes exactly once.
    """
    group_cols = ["service_month", "procedure_code"]
    counted_claims = output.table("counted_claims", key=["claim_id"])
    counts_table = output.table("procedure_counts", key=group_cols)
    schema = StructType.fromDDL(
        "service_month date, place int, procedure_code long, claim_count long"
    )
    ranking_table = output.table(TOP_PROCEDURES_TABLE).declare(schema)

    def process_batch(claims: DataFrame, batch_id: str) -> None:
        changes = counted_claims.add(
            _find_newer_versions(counted_claims, claims), batch_id
        )
        deltas = changes.select("now.*", F.lit(1).alias("step")).union(
            changes.select("before.*", F.lit(-1))
        )
        add_to_totals(
            counts_table,
            keep_present(deltas, *group_cols)
            .groupBy(*group_cols)
            .agg(F.sum("step").alias("claim_count")),
            batch_id,
        )
        valid_counts = keep_listed(
            counts_table.read().where(F.col("claim_count") > 0), cpt, "procedure_code"
        )
        ranking = top_per_group(
            valid_counts,
            ["service_month"],
            [F.desc("claim_count"), "procedure_code"],
            k,
        )
        ranking_table.replace(ranking.select(schema.names))

    projected = stream.select("claim_id", "loaded_at", "date_service", "procedure_code")
    return for_each_batch(projected, output, TOP_PROCEDURES_TABLE, process_batch)
