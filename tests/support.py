"""Test helpers for building small inputs and comparing results."""

import importlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from claimloom.session import HOT_KEY_ROWS_CONF, SMALL_TABLE_BYTES_CONF
from claimloom.sources.files import Location
from claimloom.sources.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

# Force large-table code paths on small inputs: disable broadcast joins and lower the hot-key threshold to ten rows.
LARGE_TABLE_CONF = {
    SMALL_TABLE_BYTES_CONF: "-1",
    HOT_KEY_ROWS_CONF: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def crash_before_commit(table_name: str, version: int) -> Iterator[None]:
    """Inject a failure between writing and committing the given table version, and assert that the job raises."""
    original_create_text = Location.create_text

    def failing_create_text(location: Location, text: str) -> None:
        if location.path.endswith(f"/{table_name}/_commits/{version:08d}.json"):
            raise OSError("simulated crash")
        original_create_text(location, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Location, "create_text", failing_create_text)
        yield


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def get_reference_sql(job: Callable) -> str | None:
    """Return the reference SQL for a job's expected result, or None if it has none."""
    try:
        module = importlib.import_module(f"{job.__module__}_sql")
    except ModuleNotFoundError:
        return None
    return getattr(module, f"{job.__name__.upper()}_SQL", None)


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Sort rows by their non-float values first, so floating-point error does not affect the order."""

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_float_values), [
            value for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order; floats use a tolerance."""
    actual_rows, expected_rows = (
        sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
            assert actual_row == tuple(approx_values)
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    expected = connection.sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types))
    assert_rows_equal(actual, expected.fetchall())


def table(
    spark: SparkSession, name: str, rows: Iterable[dict], **defaults
) -> DataFrame:
    """Build an input DataFrame from partial rows, filling missing columns with ``defaults`` or null."""
    arrow_table = pa.Table.from_pylist(
        [{**defaults, **row} for row in rows], to_arrow_schema(TABLE_SCHEMAS[name])
    )
    return spark.createDataFrame(arrow_table, TABLE_SCHEMAS[name])


def day(month_and_day: str | None) -> date | None:
    """Parse ``MM-DD`` as a date in 2023."""
    return month_and_day and date.fromisoformat(f"2023-{month_and_day}")


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_scans(spark: SparkSession) -> Iterator[list[str]]:
    """Record the paths scanned by DataFrames written or collected within the block, with one entry per scan."""
    paths, dataframe_cls = [], type(spark.range(0))

    def with_scan_recording(action: Callable) -> Callable:
        def wrapper(rows: DataFrame):
            leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
            for leaf in map(leaves.apply, range(leaves.size())):
                if leaf.nodeName() == "LogicalRelation":
                    paths.extend(
                        leaf.relation()
                        .location()
                        .rootPaths()
                        .mkString("\n")
                        .splitlines()
                    )
            return action(rows)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "write",
            property(with_scan_recording(dataframe_cls.write.fget)),
        )
        for name in ("collect", "count", "isEmpty"):
            patch.setattr(
                dataframe_cls, name, with_scan_recording(getattr(dataframe_cls, name))
            )
        yield paths
