"""Read a job's input tables and validate them against their declared schemas."""

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.sources.files import Location
from claimloom.sources.schemas import (
    CODE_FILE_SCHEMAS,
    OPTIONAL_FIELDS,
    STANDARD_COLUMN_NAMES,
    TABLE_SCHEMAS,
)
from claimloom.sources.stored import StoredTable

CATALOG_PREFIX = "catalog:"

# Maps input table names to the names that the load and merge jobs write them under.
LOADED_TABLE_NAMES = {
    "enrollment_import": "imported_export",
    "stays": "loaded_stays",
    "claims": "current_claims",
}


class InputError(ValueError):
    """An input is missing a table or column, or fails a check that a job depends on."""


def plain_header(header: str) -> str:
    """Normalize a raw header to a column name: ``Pat First Name`` becomes ``pat_first_name``."""
    return re.sub(r"\W+", "_", header.strip().lower())


def resolve_declared_schema(name: str, columns: Sequence[str]) -> StructType:
    """Return the table's declared schema plus any optional fields present in ``columns``.

    Raises ``InputError`` if a required column is missing. Spark would otherwise read it as nulls, which a
    job could mistake for real data.
    """
    present = {column.lower() for column in columns}
    required = TABLE_SCHEMAS[name]
    if missing := [
        column
        for column in required.names
        if not present & {column, STANDARD_COLUMN_NAMES.get(column)}
    ]:
        raise InputError(f"table {name} lacks {', '.join(missing)}")
    return StructType(
        [
            *required,
            *(
                field
                for field in OPTIONAL_FIELDS.get(name, [])
                if field.name in present
            ),
        ]
    )


def resolve_read_schema(name: str, actual_schema: StructType) -> StructType:
    """Return the declared schema if there is one, otherwise ``actual_schema``.

    The enrollment export always keeps its own schema, as its column names may be raw or standardized.
    """
    declared_schema = (
        resolve_declared_schema(name, actual_schema.names)
        if name in TABLE_SCHEMAS
        else actual_schema
    )
    return actual_schema if name == "enrollment_import" else declared_schema


@lru_cache(maxsize=256)
def _infer_file_schema(
    spark: SparkSession, path: str, version: tuple[int, int]
) -> StructType:
    """Infer the Parquet schema. Inference runs a Spark job, so the result is cached per ``version`` of the files."""
    return spark.read.parquet(path).schema


@dataclass(frozen=True)
class Tables:
    """Reads tables by name, as in ``Tables(spark, source)["claims"]``.

    ``source`` is either ``catalog:<database>`` for a database in the Spark catalog, or a folder. In a folder,
    a table is read from ``<name>.parquet``, falling back to the ``StoredTable`` written there by a load job.
    """

    spark: SparkSession
    source: str

    def path(self, name: str) -> str:
        return f"{self.source}/{name}.parquet"

    def has_files(self, name: str) -> bool:
        return (
            not self.source.startswith(CATALOG_PREFIX)
            and Location(self.spark, self.path(name)).exists()
        )

    def __getitem__(self, name: str) -> DataFrame:
        if not self.has_files(name):
            df = self._named_table(name)
            return df.to(resolve_read_schema(name, df.schema))
        location = Location(self.spark, self.path(name))
        actual_schema = _infer_file_schema(
            self.spark, location.path, version=(location.modified, location.size)
        )
        return self.spark.read.schema(resolve_read_schema(name, actual_schema)).parquet(
            location.path
        )

    def _named_table(self, name: str) -> DataFrame:
        if self.source.startswith(CATALOG_PREFIX):
            if self.spark.catalog.tableExists(
                qualified_name := f"{self.source.removeprefix(CATALOG_PREFIX)}.{name}"
            ):
                return self.spark.table(qualified_name)
        else:
            for stored_name in (name, LOADED_TABLE_NAMES.get(name, name)):
                if (
                    table := StoredTable(self.spark, f"{self.source}/{stored_name}")
                ).exists:
                    return table.read().withColumnRenamed("load_position", "row_id")
        raise InputError(f"table {name} is missing")

    def code_list(self, list_name: str) -> DataFrame:
        """Return the rows of one diagnosis code list: ICD, CCM, RPM or DEVICE."""
        codes = self["code_lists"].where(F.col("list_name") == list_name)
        return codes.select(*CODE_FILE_SCHEMAS[list_name].names)

    def require(self, *names: str) -> "Tables":
        """Validate inputs before a job writes anything, raising one error for all missing tables and columns."""
        with ThreadPoolExecutor() as pool:
            errors = [
                error for error in pool.map(self._problem, sorted(set(names))) if error
            ]
        if errors:
            raise InputError(f"unusable input in {self.source}: {'; '.join(errors)}")
        return self

    def _problem(self, name: str) -> str | None:
        try:
            self[name]
        except InputError as error:
            return str(error)
        return None
