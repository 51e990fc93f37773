"""Serialize a trained classifier as one file of named arrays, so it can be fitted once and reused across corpora.

The format does not use pickle, so loading a file cannot execute code.
"""

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from claimloom.sources.files import Location


def save_arrays(spark: SparkSession, path: str, kind: str, **arrays: ArrayLike) -> None:
    """Atomically write ``arrays`` to ``path`` on any file system Spark supports. Fails if the file already exists."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, kind=kind, **arrays)
    Location(spark, path).create(buffer.getvalue())


def load_arrays(spark: SparkSession, path: str, kind: str) -> dict[str, np.ndarray]:
    """Load the arrays from a model file, raising ``ValueError`` if it was not saved with the given ``kind``."""
    with np.load(
        io.BytesIO(Location(spark, path).read()), allow_pickle=False
    ) as archive:
        arrays = dict(archive)
    if str(arrays.pop("kind", None)) != kind:
        raise ValueError(f"{path} is not a {kind} model")
    return arrays
