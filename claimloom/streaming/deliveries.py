"""Incremental file tracking: find the source rows not yet merged into a stored table.

Progress is tracked by file rather than by a column value, because late rows carry old timestamps and invalid
rows can carry any timestamp. The new files discovered by a run form a *delivery*. It is logged before any of
it is merged, so a restarted run finishes the same files before it discovers new ones.
"""

from collections.abc import Iterator
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.operators.frames import literal_for
from claimloom.sources.files import Location, escape_glob
from claimloom.sources.stored import StoredTable
from claimloom.sources.tables import InputError, Tables

Batches = Iterator[tuple[str, DataFrame]]


def iter_pending_batches(
    target: StoredTable, tables: Tables, name: str, offset_col: str, num_batches: int
) -> Batches:
    """Yield the unprocessed rows of table ``name`` as ``(batch_id, rows)`` pairs. ``target`` must commit each ID.

    A delivery is split into up to ``num_batches`` batches by ascending ``offset_col``. Files from earlier
    deliveries are skipped, unless they have since been rewritten.
    """
    schema = tables[name].schema
    file_log = StoredTable(target.spark, f"{target.path}_deliveries")
    if not tables.has_files(name):
        raise InputError(
            f"an incremental job follows the files of {name}.parquet, which {tables.source} does not have"
        )
    if file_log.exists:
        yield from _split(target, file_log, schema, offset_col, num_batches)
    listing = tables.spark.read.format("binaryFile").load(tables.path(name))
    files = listing.select(
        "path", "length", "modificationTime", F.lit(tables.path(name)).alias("table")
    )
    if (
        file_log.exists
        and (
            files := files.join(file_log.read(), files.columns[:3], "left_anti")
        ).isEmpty()
    ):
        return
    file_log.add(files, batch=uuid4().hex)
    yield from _split(target, file_log, schema, offset_col, num_batches)


def _read_files(files: DataFrame, schema: StructType) -> DataFrame:
    """Read the listed Parquet files. Only the file listing is collected to the driver, as for any Spark read.

    Missing files (e.g. after compaction) are skipped; their replacements are part of the next delivery.
    """
    spark = files.sparkSession
    entries = [
        entry for entry in files.collect() if Location(spark, entry.path).exists()
    ]
    reader = spark.read.schema(schema)
    if entries and Location(spark, entries[0].table).is_folder():
        # Partition column values come from the directory names under the table root.
        reader = reader.option("basePath", entries[0].table)
    return reader.parquet(*(escape_glob(entry.path) for entry in entries))


def _split(
    target: StoredTable,
    file_log: StoredTable,
    schema: StructType,
    offset_col: str,
    num_batches: int,
) -> Batches:
    """Yield the remaining batches of the latest delivery. Its files are fixed, so an offset can track progress."""
    delivery_id = file_log.batches[-1]
    batch_prefix = f"{delivery_id} through "
    final_batch_id = f"{delivery_id} rest"
    if final_batch_id in target.batches:
        return
    df = _read_files(file_log.read_batch(delivery_id), schema)
    to_literal = partial(literal_for, df, offset_col)

    def filter_after(offset: str) -> DataFrame:
        return df.where(F.isnull(offset_col) | (F.col(offset_col) > to_literal(offset)))

    committed_offsets = [
        batch_id.removeprefix(batch_prefix)
        for batch_id in target.batches
        if batch_id.startswith(batch_prefix)
    ]
    remaining = filter_after(committed_offsets[-1]) if committed_offsets else df
    low, high = remaining.agg(F.min(offset_col), F.max(offset_col)).first()
    if low != high:
        for offset in dict.fromkeys(
            str(low + (high - low) * i // num_batches) for i in range(1, num_batches)
        ):
            yield batch_prefix + offset, remaining.where(
                F.col(offset_col) <= to_literal(offset)
            )
            remaining = filter_after(offset)
    yield final_batch_id, remaining
