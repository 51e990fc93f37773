"""Read delivered CSV files into typed DataFrames, resolving columns from each file's header."""

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from claimloom.operators.frames import rename_if_present, union_by_name
from claimloom.sources.extracts import (
    union_with_row_numbers,
    read_csv_grouped_by_header,
)
from claimloom.sources.files import Location
from claimloom.sources.schemas import STANDARD_COLUMN_NAMES
from claimloom.sources.tables import InputError, plain_header

_ROW_ID_COLUMN = "row_id"


def find_deliveries(
    spark: SparkSession, directory: str, names: Sequence[str]
) -> dict[str, str]:
    """Resolve each delivery in ``directory`` to the file ``<name>.csv``, falling back to the subdirectory ``<name>``."""
    paths = {name: f"{directory}/{name}.csv" for name in names}
    paths = {
        name: path if Location(spark, path).exists() else f"{directory}/{name}"
        for name, path in paths.items()
    }
    if missing := [
        name for name, path in paths.items() if not Location(spark, path).exists()
    ]:
        raise InputError(f"{directory} lacks the deliveries {', '.join(missing)}")
    return paths


def read_delivery(
    spark: SparkSession,
    path: str,
    required_fields: Sequence[StructField],
    optional_fields: Sequence[StructField] = (),
    header_mapping: Mapping[str, str] | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Recursively read the CSV files at ``path``, selecting required fields and optional ones found in any file.

    Headers are matched regardless of order, case and spacing; ``header_mapping`` maps others to column names. A missing
    required column or a value of the wrong type is an error. Only ``row_id`` may be absent: rows are then numbered by
    file name and line. If no value contains a line break, ``line_breaks=False`` lets large files be read in parallel.
    """
    required_cols = [field.name for field in required_fields]
    raw_names = {
        standard: raw
        for raw, standard in STANDARD_COLUMN_NAMES.items()
        if raw in required_cols
    }

    def resolve_column_names(df: DataFrame) -> DataFrame:
        normalized_df = df.toDF(*map(plain_header, df.columns))
        mapped_df = rename_if_present(
            normalized_df,
            {
                plain_header(header): name
                for header, name in (header_mapping or {}).items()
            },
        )
        return rename_if_present(mapped_df, raw_names)

    try:
        dfs = list(
            map(
                resolve_column_names,
                read_csv_grouped_by_header(
                    spark, path, multiLine=line_breaks, recursiveFileLookup=True
                ),
            )
        )
    except AnalysisException as error:
        raise InputError(f"no CSV files can be read at {path}") from error
    needs_row_ids = _ROW_ID_COLUMN in required_cols and not any(
        _ROW_ID_COLUMN in df.columns for df in dfs
    )
    for df in dfs:
        if missing := [
            name
            for name in required_cols
            if name not in df.columns and not (needs_row_ids and name == _ROW_ID_COLUMN)
        ]:
            raise InputError(f"{min(df.inputFiles())} lacks {', '.join(missing)}")
    combined_df = (
        union_with_row_numbers(dfs, _ROW_ID_COLUMN)
        if needs_row_ids
        else union_by_name(dfs)
    )
    fields = [
        *required_fields,
        *(field for field in optional_fields if field.name in combined_df.columns),
    ]
    return combined_df.select(
        *(F.col(field.name).cast(field.dataType) for field in fields)
    )
