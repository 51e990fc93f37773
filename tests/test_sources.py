"""Tests for file sources, databases and stored tables. Unusual strings are synthetic CSV edge cases."""

import gzip
from datetime import datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from claimloom import Tables
from claimloom.plans.claims import load_code_lists
from claimloom.plans.enrollment import import_export_files
from claimloom.plans.rosters import roster_extract_export
from claimloom.plans.stays import load_stay_files
from claimloom.rosters.enrollment import standardize_export
from claimloom.sources import extracts, stored
from claimloom.sources.scratch import materialize, materialized, get_checkpoint_dir
from claimloom.sources.tables import InputError
from tests.support import assert_rows_equal, day, settings, table


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_round_trip_preserves_edge_case_strings(spark, output, file_format):
    texts = [None, "", "\\N", "null", "007", "é😀"]
    texts += [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('",\\\r\n #\t\0a', repeat=length)
    ]
    df = spark.createDataFrame(
        [(text, text) for text in texts], "first string, last string"
    )
    assert_rows_equal(output.hand_off("texts", df, file_format), df)


def test_csv_round_trip_preserves_typed_claims(spark, tmp_path):
    claims_df = table(
        spark,
        "claims",
        [{"claim_id": 1, "loaded_at": datetime(2023, 3, 12, 2, 30, 0, 123456)}, {}],
    )
    extracts.write_extract(claims_df, str(tmp_path / "claims"))
    assert_rows_equal(extracts.read_claims(spark, str(tmp_path / "claims")), claims_df)
    with pytest.raises(AnalysisException, match="already exists"):
        extracts.write_extract(claims_df, str(tmp_path / "claims"))


@pytest.mark.parametrize(
    "content", ["short_description,code\n1,2\n", "code,short_description\n12A,x\n"]
)
def test_read_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "cpt.csv").write_text(content)
    with pytest.raises(Py4JJavaError):
        extracts.read_code_list(spark, str(tmp_path / "cpt.csv"), "CPT").collect()


@pytest.mark.parametrize("line_breaks", [True, False])
def test_rows_are_numbered_by_file_name_then_line(spark, tmp_path, line_breaks):
    for name, lines in {
        "b": range(3, 400),
        "c": range(400, 420),
        "a": range(1, 3),
        "bb": [],
    }.items():
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{line}\n" for line in ["mrn", *lines])
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        roster_df = extracts.read_roster_csv(
            spark, str(tmp_path), multiLine=line_breaks
        )
    assert_rows_equal(roster_df, [(line, str(line)) for line in range(1, 420)])


def test_embedded_newlines_are_preserved_with_mixed_line_endings(spark, tmp_path):
    (tmp_path / "a 1.csv").write_bytes(b'note\n"x\r\ny"\n')
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b'note\r\n"x\r\ny\nz"\r\n'))
    assert_rows_equal(
        extracts.read_roster_csv(spark, str(tmp_path)),
        [(1, "x\r\ny"), (2, "x\r\ny\nz")],
    )


def test_export_import_preserves_values_and_standardizes_once(
    spark, tmp_path, hostile_dir, output
):
    export_df = Tables(spark, hostile_dir)["enrollment_import"].drop("row_id")
    extracts.write_extract(export_df, str(tmp_path / "export"))
    imported_df = import_export_files(spark, str(tmp_path / "export"), output.path)
    assert_rows_equal(imported_df.drop("load_position"), standardize_export(export_df))
    assert standardize_export(imported_df).columns == imported_df.columns


def test_standardize_export_reports_missing_required_columns(spark, hostile_dir):
    with pytest.raises(InputError, match=r"lacks email \(or pat_email\), pat_dob"):
        standardize_export(
            Tables(spark, hostile_dir)["enrollment_import"].drop("pat_email", "pat_dob")
        )


def test_code_lists_load_from_files_with_crlf_line_endings(spark, tmp_path, output):
    files = {
        "ICD": b"code\r\nA1\r\nB2",
        "CCM": b'code\r\nA1\r\nA1\r\n a1\r\n""\r\n\r\n',
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    report_df = load_code_lists(
        spark, {name: str(tmp_path / name) for name in files}, output.path
    )
    expected = [
        ("ICD", "A1", 1, True),
        ("ICD", "B2", 1, True),
        ("CCM", "A1", 2, True),
        ("CCM", " a1", 1, False),
    ]
    assert_rows_equal(report_df, expected)
    assert_rows_equal(Tables(spark, output.path).code_list("ICD"), [("A1",), ("B2",)])


def test_load_stay_files_is_idempotent(spark, tmp_path, output):
    rows = [{"stay_id": 1}] * 2 + [
        {"stay_id": 2, "mbi": None},
        {"stay_id": 3, "thru_dt": day("01-01")},
    ]
    stays_df = table(
        spark, "stays", rows, mbi="", from_dt=day("01-05"), thru_dt=day("01-05")
    )
    extracts.write_extract(stays_df, str(tmp_path / "stays"))
    for _ in range(2):
        load_stay_files(spark, str(tmp_path / "stays"), output.path)
    assert_rows_equal(
        output.read("loaded_stays").select("stay_id", "copies", "stay_days"),
        [(1, 2, 0)],
    )
    assert_rows_equal(
        output.read("quarantined_stays").select("stay_id", "status"),
        [(2, "no_member"), (3, "reversed")],
    )


def test_all_missing_inputs_are_reported_at_once(spark, tmp_path):
    spark.range(1).select(F.lit("M1").alias("mrn")).write.parquet(
        str(tmp_path / "diagnoses.parquet")
    )
    with pytest.raises(
        InputError, match="table diagnoses lacks code; table stays is missing"
    ):
        Tables(spark, str(tmp_path)).require("stays", "diagnoses")


def test_failed_write_preserves_previous_table_version(spark, output):
    output.publish("numbers", spark.range(2))
    with pytest.raises(Exception, match="half way"):
        output.publish(
            "numbers",
            spark.range(9).where(F.assert_true(F.col("id") < 5, "half way").isNull()),
        )
    assert_rows_equal(output.read("numbers"), [(0,), (1,)])
    output.publish("numbers", spark.range(7, 8))
    assert_rows_equal(output.read("numbers"), [(7,)])


def test_replayed_batch_is_skipped_and_returns_original_rows(spark, output):
    output.table("numbers").add(spark.range(2), "monday")
    assert_rows_equal(
        output.table("numbers").add(spark.range(5), "monday"), [(0,), (1,)]
    )
    assert (
        output.table("numbers").batches == ["monday"]
        and output.read("numbers").count() == 2
    )


def test_upsert_keeps_latest_row_per_key_after_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(stored, "_FOLDERS_PER_TIER", 2)
    keyed_table = output.table("latest", key=["key"])
    for i, key in enumerate(["a", None, "b", "a", None, "c"]):
        keyed_table.add(
            spark.range(i, i + 1).select(F.lit(key).cast("string").alias("key"), "id"),
            str(i),
        )
    assert_rows_equal(output.read("latest"), [("a", 3), (None, 4), ("b", 2), ("c", 5)])
    assert len(keyed_table.folders) <= 3 and len(keyed_table.batches) == 6
    assert len(keyed_table.superseded_folders) + len(keyed_table.folders) == 6 + 3


def test_rerun_replaces_export_and_archives_previous_version(
    spark, hostile_dir, output
):
    for _ in range(2):
        roster_extract_export(spark, hostile_dir, output.path)
    row_count = Tables(spark, hostile_dir)["patient_roster"].count()
    assert (
        spark.read.parquet(f"{output.path}/roster_extract_parquet").count() == row_count
    )
    assert (
        spark.read.csv(
            f"{output.path}/roster_extract_csv", header=True, multiLine=True, escape='"'
        ).count()
        == row_count
    )
    assert len(list(Path(output.path, "_archive", "roster_extract_csv").iterdir())) == 1


def test_export_does_not_overwrite_unmanaged_directory(spark, output):
    spark.range(1).write.parquet(f"{output.path}/numbers")
    with pytest.raises(FileExistsError, match="not a hand-off"):
        output.hand_off("numbers", spark.range(5))


def test_concurrent_write_conflict_is_detected(spark, output):
    first_writer = output.table("numbers")
    second_writer = output.table("numbers")
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    for file in materialize(spark.range(1)).inputFiles():
        assert Path(file.removeprefix("file://")).is_relative_to(checkpoint_dir)


def test_materialized_context_cleans_up_only_its_own_files(spark):
    retained_df = materialize(spark.range(1))
    with materialized(spark.range(2)) as temp_df:
        files = [Path(file.removeprefix("file://")) for file in temp_df.inputFiles()]
        assert temp_df.count() == 2
    assert not any(file.exists() for file in files) and retained_df.count() == 1


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
