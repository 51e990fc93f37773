"""Lossless reading and writing of CSV and Parquet extracts.

Nulls and empty strings lead to different business outcomes, and addresses contain line breaks. Spark's CSV
defaults preserve neither, so all CSV I/O uses the dialect below: null is an empty field, an empty string is ``""``.
"""

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.operators.frames import union_by_name
from claimloom.operators.sequences import with_ordered_window_columns
from claimloom.operators.skew import join_lookup
from claimloom.sources.files import Location, escape_glob
from claimloom.sources.schemas import CLAIMS_SCHEMA, CODE_FILE_SCHEMAS
from claimloom.sources.scratch import materialize

_MAX_HEADER_BYTES = 1 << 16
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "lineSep": "\n",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
    "parquet": {},
}
_READ_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        # Use a null sentinel that never occurs in data (U+FFFF is a noncharacter) so "" is read as an empty string.
        "nullValue": "\uffffnull\uffff",
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
    "parquet": {},
}


def _load(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | None,
    file_format: str,
    options: dict,
) -> list[DataFrame]:
    """Load files into DataFrames, one per distinct CSV header line (including its line ending).

    The parser needs an explicit LF or CRLF separator; otherwise it rewrites line endings inside quoted values.
    """
    options = {**_READ_OPTIONS[file_format], **options}
    if file_format != "csv" or "lineSep" in options:
        return [spark.read.load(path, file_format, schema, **options)]
    files = sorted(map(unquote, spark.read.options(**options).text(path).inputFiles()))
    paths_by_header = defaultdict(list)
    with ThreadPoolExecutor() as pool:
        for file, header in zip(
            files, pool.map(lambda file: _read_first_line(Location(spark, file)), files)
        ):
            paths_by_header[header].append(escape_glob(file))

    def load_group(header: bytes, paths: str | Sequence[str]) -> DataFrame:
        line_sep_option = (
            {"lineSep": "\r\n" if header.endswith(b"\r\n") else "\n"}
            if options["multiLine"]
            else {}
        )
        return spark.read.load(paths, file_format, schema, **options, **line_sep_option)

    return [
        load_group(header, paths) for header, paths in paths_by_header.items() if header
    ] or [load_group(b"", path)]


def _read_first_line(file: Location) -> bytes:
    line, line_feed, _ = file.read_start(_MAX_HEADER_BYTES).partition(b"\n")
    return line + line_feed


def write_extract(
    df: DataFrame, path: str, file_format: str = "csv", **options
) -> None:
    """Write ``df`` to a new directory. Fails if the path already exists."""
    df.write.format(file_format).options(
        **{**_WRITE_OPTIONS[file_format], **options}
    ).save(path)


def read_extract(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType,
    file_format: str = "csv",
    **options,
) -> DataFrame:
    """Read an extract with a declared schema. A CSV header or value that does not match the schema is an error.

    Multiline CSV files are not splittable, so each is read by a single task. Pass
    ``multiLine=False`` for large files known to have no line breaks inside values.
    """
    return union_by_name(_load(spark, path, schema, file_format, options))


def read_claims(
    spark: SparkSession,
    path: str,
    schema: StructType = CLAIMS_SCHEMA,
    file_format: str = "csv",
    **options,
) -> DataFrame:
    """Read a typed extract of procedure claims, or of facility claims given their schema."""
    return read_extract(spark, path, schema, file_format, **options)


def read_code_list(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """Read one delivered code list (CPT, ICD, CCM, RPM or DEVICE) with LF or CRLF line endings."""
    return read_extract(spark, path, CODE_FILE_SCHEMAS[list_name])


def read_csv_grouped_by_header(
    spark: SparkSession, path: str, **options
) -> list[DataFrame]:
    """Read CSV files with all columns as strings, returning one DataFrame per distinct header."""
    return _load(spark, path, None, "csv", options)


def read_roster_csv(
    spark: SparkSession, path: str, row_number_col: str = "row_id", **options
) -> DataFrame:
    """Read CSV files that have the same columns, all as strings, numbering rows from 1 by file name and line."""
    dfs = read_csv_grouped_by_header(spark, path, **options)
    if len({frozenset(df.columns) for df in dfs}) > 1:
        raise ValueError(f"the files at {path} do not all have the same columns")
    return union_with_row_numbers(dfs, row_number_col)


def union_with_row_numbers(dfs: Sequence[DataFrame], row_number_col: str) -> DataFrame:
    """Union file-backed DataFrames and prepend ``row_number_col``, numbering rows by file name and line.

    Rows are numbered within each file split, then offset by a running total of the per-split row counts.
    This avoids a global sort of the data.
    """
    file_split = F.struct("_metadata.file_path", "_metadata.file_block_start")
    position_cols = {"_split": file_split, "_line": F.monotonically_increasing_id()}
    combined_df = materialize(
        union_by_name(df.withColumns(position_cols) for df in dfs)
    )
    split_stats = combined_df.groupBy("_split").agg(
        F.count("*").alias("lines"), F.max("_line").alias("last_line")
    )
    offsets = with_ordered_window_columns(
        materialize(split_stats), [], ["_split"], totals={"through": F.col("lines")}
    ).select("_split", (F.col("through") - F.col("last_line")).alias("_offset"))
    numbered_df = join_lookup(combined_df, offsets, ["_split"]).select(
        (F.col("_line") + F.col("_offset")).alias(row_number_col), "*"
    )
    return numbered_df.drop("_split", "_line", "_offset")
