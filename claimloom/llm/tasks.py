"""Helpers for running vectorized code over documents in Spark tasks, in chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise
from pathlib import Path
from threading import Lock
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import claimloom
from claimloom.llm.arrays import Ragged, lengths_to_offsets, run_start_mask
from claimloom.sources.files import Location
from claimloom.sources.scratch import materialize, create_scratch_dir

CHUNK_BYTES = 2 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_app_ids: set[str] = set()
_ship_lock = Lock()

BatchFunction = Callable[[pa.RecordBatch], Sequence[np.ndarray | pa.Array | list]]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    package_dir = Path(claimloom.__file__).parent
    with _ship_lock:
        # A package imported from an archive was submitted with --py-files, so the executors already have it.
        if (
            spark.sparkContext.applicationId in _shipped_app_ids
            or not package_dir.is_dir()
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        archive_path = Location(
            spark, f"{create_scratch_dir(spark)}/claimloom-{uuid4().hex}.zip"
        )
        archive_path.create(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path.uri)
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def store(
    rows: DataFrame, write: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Materialize ``rows`` in the shared scratch directory and clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    # When calls overlap, only the one that enabled the setting disables it.
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        return write(rows)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def with_valid_utf8(docs: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 sequences in ``text`` with the Unicode replacement character."""
    return docs.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


def get_texts(chunk: pa.RecordBatch) -> Ragged:
    return Ragged.from_strings(chunk["text"])


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``chunk_bytes`` bytes (or list items) in ``column``."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(
            length_func(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(offsets // chunk_bytes)), len(batch)]
        ):
            yield batch[start:stop]


def arrow_schema(columns: StructType | str) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(columns) if isinstance(columns, str) else columns
    )


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )
        for values, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema)


def map_chunks(
    rows: DataFrame,
    columns: StructType | str,
    compute: BatchFunction,
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> DataFrame:
    """Apply ``compute`` to each chunk of ``rows``. Its output has schema ``columns`` and any number of rows."""
    ship_package(rows.sparkSession)
    schema = arrow_schema(columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes, column):
            yield to_record_batch(compute(chunk), schema)

    return (with_valid_utf8(rows) if column == "text" else rows).mapInArrow(
        process_partition, columns
    )


def unused_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    return "w" * (1 + max(map(len, rows.columns)))


def with_computed_columns(
    docs: DataFrame,
    columns: str,
    compute: BatchFunction,
    reads: Sequence[str] = ("text",),
) -> DataFrame:
    """Add ``columns`` (a DDL string such as ``"n long, ok boolean"``), with one value per row from ``compute``.

    ``compute`` may access the columns in ``reads``, the first of which determines chunk boundaries. An existing
    column with the same name as a new one is replaced; all others pass through, regardless of their names.
    """
    added_schema = StructType.fromDDL(columns)
    passthrough_indices = [
        i
        for i, name in enumerate(docs.columns)
        if name.lower() not in added_schema.names
    ]
    passthrough_names = [docs.columns[i] for i in passthrough_indices]
    renamed_df = docs.toDF(
        *(
            name.lower() if name.lower() in reads else f"_{i}"
            for i, name in enumerate(docs.columns)
        )
    )
    typed_df = with_valid_utf8(renamed_df) if "text" in reads else renamed_df
    schema = StructType(
        [*(typed_df.schema[i] for i in passthrough_indices), *added_schema]
    ).toNullable()
    result_df = map_chunks(
        renamed_df,
        schema,
        lambda chunk: [*chunk.select(passthrough_indices).columns, *compute(chunk)],
        column=reads[0],
    )
    return result_df.toDF(*passthrough_names, *added_schema.names)


class BoundedCache:
    """Size-bounded cache that memoizes ``compute`` for short byte strings."""

    LONGEST_KEY = 64

    def __init__(
        self, compute: Callable[[list[bytes]], Iterable[bytes]], capacity: int = 500_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._known = {}

    def __call__(self, distinct_keys: pa.Array) -> list[bytes]:
        if len(self._known) > self._capacity:
            # Frequent keys tend to appear early, so keep the oldest entries and evict the newer ones.
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        keys = distinct_keys.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, keys))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            miss_indices, self._compute([keys[i] for i in miss_indices]), strict=True
        ):
            results[i] = result
            if len(keys[i]) <= self.LONGEST_KEY:
                self._known[keys[i]] = result
        return results
