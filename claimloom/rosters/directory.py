"""Look up provider details by name.

Provider names are not unique, so the directory is deduplicated by name before joining to avoid row fan-out.
The row with the lowest non-empty email in sort order is kept, which makes the result deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.text import full_name, is_empty, split_name
from claimloom.operators.frames import (
    add_missing_columns,
    join_counts,
    first_matching_reason,
    keep_present,
    update_where,
)
from claimloom.operators.skew import join_lookup

_NAME_PART_COLUMNS = ["provider_first_name", "provider_last_name"]


def _rename_provider_name_columns(providers: DataFrame) -> DataFrame:
    return providers.withColumnsRenamed(
        dict(zip(["first_name", "last_name"], _NAME_PART_COLUMNS))
    )


def with_provider_name_parts(roster: DataFrame) -> DataFrame:
    return roster.withColumns(
        dict(zip(_NAME_PART_COLUMNS, split_name("provider_name")))
    )


def _lookup_provider_fields(
    rows: DataFrame,
    directory: DataFrame,
    join_keys: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Overwrite each ``provider_<field>`` from one matching directory row, even with null. Unmatched rows keep their values."""
    preferred_entry = F.min(F.struct(is_empty("email").alias("unusable"), *fields))
    rows = add_missing_columns(rows, {f"provider_{name}": "string" for name in fields})
    joined = join_lookup(
        rows,
        directory.groupBy(*join_keys).agg(preferred_entry.alias("_entry")),
        join_keys,
    )
    updates = {f"provider_{name}": F.col("_entry")[name] for name in fields}
    return update_where(joined, F.col("_entry").isNotNull(), updates).select(
        *rows.columns
    )


def add_provider_email(rows: DataFrame, providers: DataFrame) -> DataFrame:
    """Look up ``provider_email`` by the provider's first and last name."""
    return _lookup_provider_fields(
        rows, _rename_provider_name_columns(providers), _NAME_PART_COLUMNS, ["email"]
    )


def add_provider_contact(rows: DataFrame, providers: DataFrame) -> DataFrame:
    """Add ``provider_full_name`` and use it to look up ``provider_email`` and ``provider_signature``."""
    rows_with_full_name = rows.withColumn(
        "provider_full_name", full_name(*_NAME_PART_COLUMNS)
    )
    directory = providers.withColumnRenamed("provider_name", "provider_full_name")
    return _lookup_provider_fields(
        rows_with_full_name, directory, ["provider_full_name"], ["email", "signature"]
    )


def find_directory_gaps(
    roster: DataFrame, export: DataFrame, providers: DataFrame
) -> DataFrame:
    """Return provider names that are missing from the directory, have no email, or match multiple distinct emails."""

    def count_provider_names(rows: DataFrame, source: str) -> DataFrame:
        grouped = keep_present(rows, "provider_name").groupBy(
            F.lit(source).alias("source"), "provider_name"
        )
        return grouped.agg(F.count("*").alias("roster_rows"))

    def with_directory_counts(
        name_counts: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        directory_counts = (
            _rename_provider_name_columns(providers)
            .groupBy(*join_keys)
            .agg(
                F.count("*").alias("directory_rows"),
                F.count_distinct(F.nullif("email", F.lit(""))).alias("emails"),
            )
        )
        joined = join_counts(name_counts, directory_counts, join_keys)
        return joined.select(
            "source", "provider_name", "roster_rows", "directory_rows", "emails"
        )

    roster_names = with_provider_name_parts(
        count_provider_names(roster, "patient_roster")
    )
    export_names = count_provider_names(
        export.withColumn("provider_name", full_name(*_NAME_PART_COLUMNS)),
        "enrollment_import",
    )
    gap_reason = first_matching_reason(
        {"not_listed": F.col("directory_rows") == 0, "no_email": F.col("emails") == 0},
        "ambiguous",
    )
    return (
        with_directory_counts(roster_names, _NAME_PART_COLUMNS)
        .unionByName(with_directory_counts(export_names, ["provider_name"]))
        .where(F.col("emails") != 1)
        .withColumn("problem", gap_reason)
    )
