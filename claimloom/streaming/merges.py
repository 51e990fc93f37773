"""Idempotent merges of a single batch into a stored table.

A merge reads and writes only the keys in its batch. The table records the batch ID in
the same commit as the rows, so replaying a batch has no effect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.dates import month_start
from claimloom.functions.numbers import total_amount
from claimloom.functions.text import is_blank
from claimloom.operators.frames import drop_blank_keys, drop_keys, filter_by_key_ranges
from claimloom.operators.ranking import collapse_by_key
from claimloom.sources.scratch import materialized
from claimloom.sources.stored import StoredTable


def union_with_existing_rows(table: StoredTable, df: DataFrame) -> DataFrame:
    """Union ``df`` with the stored rows that have matching keys."""
    return df.unionByName(table.read(df.select(*table.key))) if table.exists else df


def filter_new_rows(table: StoredTable, df: DataFrame, key: list[str]) -> DataFrame:
    """Return rows whose ``key`` is not in the table. The first key column should be an increasing number or date."""
    return (
        drop_keys(df, filter_by_key_ranges(table.read(), df, key[0]).select(*key))
        if table.exists
        else df
    )


def add_to_totals(table: StoredTable, deltas: DataFrame, batch_id: str) -> None:
    """Add ``deltas`` to a keyed table whose non-key columns are all sums."""
    measures = [field for field in deltas.schema if field.name not in table.key]
    sums = (
        F.sum(field.name).cast(field.dataType).alias(field.name) for field in measures
    )
    with materialized(deltas) as materialized_deltas:
        table.add(
            union_with_existing_rows(table, materialized_deltas)
            .groupBy(*table.key)
            .agg(*sums),
            batch_id,
        )


def merge_claims(table: StoredTable, claims: DataFrame, batch_id: str) -> None:
    """Upsert each claim's latest version and earliest load time, regardless of batch order."""
    versions = union_with_existing_rows(
        table, claims.withColumn("first_loaded_at", F.col("loaded_at"))
    )
    latest = collapse_by_key(
        versions,
        "claim_id",
        "loaded_at",
        "last",
        first_loaded_at=F.min("first_loaded_at"),
    )
    table.add(latest, batch_id)


def merge_roster(
    master: StoredTable, rejected: StoredTable, roster: DataFrame, batch_id: str
) -> None:
    """Upsert each MRN's first loaded row and its ``last_row_id``. Rows with a blank MRN go to ``rejected``."""
    rejected.add(
        roster.where(is_blank("mrn")).withColumn("reason", F.lit("blank_mrn")), batch_id
    )
    combined = union_with_existing_rows(
        master,
        drop_blank_keys(roster, "mrn").withColumn("last_row_id", F.col("row_id")),
    )
    master.add(
        collapse_by_key(
            combined, "mrn", "row_id", "first", last_row_id=F.max("last_row_id")
        ),
        batch_id,
    )


def merge_monthly_summary(table: StoredTable, claims: DataFrame, batch_id: str) -> None:
    """Add reporting-view claims to the totals per month and diagnosis. Unaffected months are not rewritten."""
    deltas = claims.groupBy(
        month_start("claim_date").alias("claim_month"), "diagnosis_code"
    ).agg(
        F.count("*").alias("total_claims"),
        total_amount("claim_amount").alias("total_amount"),
        F.count("claim_amount").alias("amounts"),
    )
    add_to_totals(table, deltas, batch_id)
