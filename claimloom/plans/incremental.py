"""Jobs that update a table incrementally. Reruns resume from the last batch and process only new files."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.numbers import ratio
from claimloom.rosters.screening import drop_excluded
from claimloom.sources.stored import OutputFolder
from claimloom.sources.tables import Tables
from claimloom.streaming import merges
from claimloom.streaming.deliveries import iter_pending_batches

BATCHES = 3


def claims_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert new, corrected and duplicate claims into the current claims table."""
    table = OutputFolder(spark, output_dir).table("current_claims", key=["claim_id"])
    for batch, claims in iter_pending_batches(
        table, Tables(spark, data_dir), "claims", "loaded_at", batches
    ):
        merges.merge_claims(table, claims, batch)
    return table.read()


def roster_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Merge roster batches into the master roster, keeping the first row per MRN, then delete excluded patients.

    Excluded patients are purged from every directory written by this run. Directories from earlier runs are not
    deleted: they remain in the master table's ``superseded_folders`` until a retention job expires them.
    """
    tables = Tables(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    master = output.table("master_roster", key=["mrn"])
    rejected = output.table("rejected_rows", key=["row_id"])
    attribute_cols = [
        "first_name",
        "last_name",
        "primary_insurance",
        "secondary_insurance",
        "email",
    ]
    exclusions = tables["exclusions"]
    for batch, roster in iter_pending_batches(
        master, tables, "patient_roster", "row_id", batches
    ):
        merges.merge_roster(
            master, rejected, roster.select("mrn", "row_id", *attribute_cols), batch
        )
    if not master.read().select("mrn").join(exclusions, "mrn", "left_semi").isEmpty():
        master.replace(drop_excluded(master.read(), exclusions))
        master.remove_own_superseded()
    return master.read().select("mrn", "row_id", "last_row_id", *attribute_cols)


def dashboard_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Merge new and late-arriving claims into the monthly summary by diagnosis.

    Redelivered claims cannot be detected from aggregates, so processed claims are kept in a separate table for
    deduplication.
    """
    output = OutputFolder(spark, output_dir)
    summary = output.table("monthly_summary", key=["claim_month", "diagnosis_code"])
    processed_claims = output.table("monthly_summary_claims")
    dedup_key = ["claim_id", "loaded_at"]
    # Recover from a failure between the two writes, which leaves the last batch stored but not aggregated.
    for batch in set(processed_claims.batches[-1:]).difference(summary.batches):
        merges.merge_monthly_summary(summary, processed_claims.read_batch(batch), batch)
    for batch, claims in iter_pending_batches(
        summary, Tables(spark, data_dir), "billed_claims", "loaded_at", batches
    ):
        projected = claims.selectExpr(
            *dedup_key,
            "diagnosis_code",
            "claim_dt AS claim_date",
            "amount AS claim_amount"
        )
        merges.merge_monthly_summary(
            summary,
            processed_claims.add(
                merges.filter_new_rows(processed_claims, projected, dedup_key), batch
            ),
            batch,
        )
    return (
        summary.read()
        .withColumn("avg_claim_amount", ratio("total_amount", "amounts"))
        .drop("amounts")
    )
