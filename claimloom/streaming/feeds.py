"""File stream sources and the sink shared by the streaming jobs.

The jobs return a ``DataStreamWriter``. Start it with any trigger, or pass it to ``run_available_now`` from a
scheduled run. No job sets a watermark, because claims and corrections arrive months late. Per-claim state
is therefore never evicted and belongs in the RocksDB state store, which ``build_session`` selects.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from claimloom.session import ROCKSDB_PROVIDER_CLASS, STATE_STORE_PROVIDER_CONF
from claimloom.sources.files import escape_glob
from claimloom.sources.schemas import OPTIONAL_FIELDS, TABLE_SCHEMAS
from claimloom.sources.stored import OutputFolder
from claimloom.sources.tables import resolve_read_schema

_ROCKSDB_DEFAULTS = {
    # The state row count is only used in progress reports and costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With this format, a join opens and commits one RocksDB instance per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Otherwise each instance preallocates megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def read_input_stream(
    spark: SparkSession, inbox: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream an input table's Parquet files recursively from ``inbox``, regardless of file age.

    If files already exist, one of them is validated against the table's schema.
    """
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
    }
    schema = StructType(
        [*TABLE_SCHEMAS[table_name], *OPTIONAL_FIELDS.get(table_name, [])]
    )
    if (
        existing_files := spark.read.schema(schema)
        .options(**options)
        .parquet(inbox)
        .inputFiles()
    ):
        resolved_schema = resolve_read_schema(
            table_name,
            spark.read.parquet(escape_glob(unquote(max(existing_files)))).schema,
        )
        schema = StructType(
            [
                *resolved_schema,
                *(
                    field
                    for field in OPTIONAL_FIELDS.get(table_name, [])
                    if field not in resolved_schema
                ),
            ]
        )
    return spark.readStream.schema(schema).options(**options).parquet(inbox)


def for_each_batch(
    stream: DataFrame,
    output: OutputFolder,
    job_name: str,
    batch_fn: Callable[[DataFrame, str], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Call ``batch_fn`` with each micro-batch and a batch ID that is stable across replays after a failure.

    The ID includes the query ID, so batches renumbered by a new checkpoint are not mistaken for committed ones.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_fn(batch_df, f"{query_id} {epoch_id}")

    writer = stream.writeStream.option(
        "checkpointLocation", f"{output.path}/_checkpoints/{job_name}"
    )
    return writer.outputMode(mode).foreachBatch(process_batch)


def append_to_table(
    stream: DataFrame, output: OutputFolder, table_name: str
) -> DataStreamWriter:
    """Append each micro-batch of a stream to a stored table exactly once."""
    table = output.table(table_name).declare(stream.schema)

    def append_batch(batch_df: DataFrame, batch_id: str) -> None:
        if batch_id in table.batches:
            # The batch is already committed, but it must be recomputed for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.add(batch_df, batch_id)

    return for_each_batch(stream, output, table_name, append_batch)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams first started in this context, unless another provider is configured.

    RocksDB is tuned for insert-heavy state. Existing session settings are not overridden.
    """
    use_rocksdb = (
        spark.conf.get(STATE_STORE_PROVIDER_CONF, ROCKSDB_PROVIDER_CLASS)
        == ROCKSDB_PROVIDER_CLASS
    )
    defaults = (
        {STATE_STORE_PROVIDER_CONF: ROCKSDB_PROVIDER_CLASS, **_ROCKSDB_DEFAULTS}
        if use_rocksdb
        else {}
    )
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in missing_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available files, then stop. The next call resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()
