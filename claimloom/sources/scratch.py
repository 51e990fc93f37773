"""Materialize intermediate DataFrames to shared storage so they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimloom.sources.files import TempDirectory


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a temporary directory under the checkpoint directory. It is deleted on application exit."""
    return TempDirectory(spark, get_checkpoint_dir(spark)).path


def _write_and_reload(rows: DataFrame, directory: str) -> DataFrame:
    rows.write.parquet(f"{directory}/rows", compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{directory}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write the result to shared storage and read it back.

    This truncates lineage like a checkpoint, and gives downstream plans column pruning and accurate size statistics.
    """
    return _write_and_reload(rows, create_scratch_dir(rows.sparkSession))


class RollingCheckpoint:
    """Materialize the state of an iterative algorithm, keeping at most two versions in storage."""

    def __init__(self):
        self._folder: TempDirectory | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, which may depend on the previous version, then delete that version."""
        temp_dir = TempDirectory(
            rows.sparkSession, get_checkpoint_dir(rows.sparkSession)
        )
        materialized_df = _write_and_reload(rows, temp_dir.path)
        if self._folder:
            self._folder.remove()
        self._folder = temp_dir
        return materialized_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, so long-running streams do not leak files."""
    temp_dir = TempDirectory(rows.sparkSession, get_checkpoint_dir(rows.sparkSession))
    try:
        yield _write_and_reload(rows, temp_dir.path)
    finally:
        temp_dir.remove()
