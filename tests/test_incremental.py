"""Tests that incremental merges and the nightly run match a full recompute despite crashes, reruns and late data."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimloom import Tables
from claimloom.plans import incremental
from claimloom.plans.enrollment_sql import CARE_ENROLLMENT_SQL
from claimloom.plans.nightly import nightly_run
from claimloom.plans.rosters_sql import ROSTER_CLEANUP_SQL, blank
from claimloom.reporting.views import Views
from claimloom.sources.tables import InputError
from claimloom.streaming import merges
from tests.hostile_data import generate_adversarial_tables, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    crash_before_commit,
    recorded_scans,
    get_reference_sql,
    table,
)

STORED_TABLES = {
    incremental.claims_upsert: "current_claims",
    incremental.roster_incremental_merge: "master_roster",
    incremental.dashboard_incremental_refresh: "monthly_summary",
}


@pytest.mark.parametrize("job", STORED_TABLES)
def test_job_resumes_after_crash_and_processes_new_rows(
    spark, tmp_path, hostile_dir, output, job
):
    def is_in_initial_load(row: dict) -> bool:
        return row.get("row_id", 0) < 1200 and (
            "loaded_at" not in row or row["loaded_at"].year < 2024
        )

    initial_tables = {
        name: list(filter(is_in_initial_load, rows))
        for name, rows in generate_adversarial_tables().items()
    }
    with crash_before_commit(STORED_TABLES[job], version=2):
        job(
            spark,
            write_tables(tmp_path / "earlier", initial_tables),
            output.path,
            batches=3,
        )
    for _ in range(2):
        assert_matches_sql(
            job(spark, hostile_dir, output.path, batches=2),
            connect_duckdb(hostile_dir),
            get_reference_sql(job),
        )
    if job is incremental.roster_incremental_merge:
        missing_mrn_sql = f"SELECT row_id FROM patient_roster WHERE {blank('mrn')}"
        assert_matches_sql(
            output.read("rejected_rows").select("row_id"),
            connect_duckdb(hostile_dir),
            missing_mrn_sql,
        )


def _write_delivery(
    spark, input_dir: str, delivery_id: int, years: list[int | None]
) -> None:
    """Write one file per input table, with a row per year. The first claim ID and MRN repeat in every delivery."""
    rows = [
        {
            "claim_id": 10 * delivery_id + index,
            "row_id": 100 * (year or 0) + delivery_id,
            "mrn": f"M{10 * delivery_id + index}" if index else "M",
            "loaded_at": year and datetime(year, 1, 1),
            "procedure_code": None,
            "claim_dt": date(2023, 1, 1),
        }
        for index, year in enumerate(years)
    ]
    for name in ("claims", "patient_roster", "billed_claims"):
        table_rows = (
            [rows[0] | {"claim_id": 0, "patient_id": str(delivery_id)}, *rows[1:]]
            if name == "claims"
            else rows
        )
        pq.write_table(
            table(spark, name, table_rows).toArrow(),
            f"{input_dir}/{name}.parquet/delivery [{delivery_id}].parquet",
        )


@pytest.mark.parametrize("job", STORED_TABLES)
def test_new_files_with_out_of_order_rows_are_merged(spark, tmp_path, output, job):
    input_dir = write_tables(tmp_path / "input", {})
    _write_delivery(spark, input_dir, 1, [2020, 2021, 2023])
    job(spark, input_dir, output.path, batches=1)
    _write_delivery(spark, input_dir, 2, [2022, 2019, 2023, 9000, None])
    with crash_before_commit(STORED_TABLES[job], version=3):
        job(spark, input_dir, output.path, batches=2)
    _write_delivery(spark, input_dir, 3, [2021, 2024])
    assert_matches_sql(
        job(spark, input_dir, output.path, batches=1),
        connect_duckdb(input_dir),
        get_reference_sql(job),
    )


def test_incremental_run_scans_only_new_and_modified_files(spark, tmp_path, output):
    input_dir = write_tables(tmp_path / "input", {})
    _write_delivery(spark, input_dir, 1, [2020] * 9)
    _write_delivery(spark, input_dir, 2, [2021])
    incremental.claims_upsert(spark, input_dir, output.path, batches=1)
    _write_delivery(spark, input_dir, 2, [2021, 2019])
    with recorded_scans(spark) as scans:
        current_df = incremental.claims_upsert(spark, input_dir, output.path, batches=1)
    assert {Path(path).name for path in scans if "/claims.parquet/" in path} == {
        "delivery [2].parquet"
    }
    assert_matches_sql(
        current_df,
        connect_duckdb(input_dir),
        get_reference_sql(incremental.claims_upsert),
    )


def test_master_roster_files_omit_excluded_patients_and_noop_run_writes_nothing(
    spark, hostile_dir, output
):
    incremental.roster_incremental_merge(spark, hostile_dir, output.path)
    master_dir = Path(output.path, "master_roster")
    stored_mrns = {
        mrn
        for file in master_dir.glob("*/*.parquet")
        for mrn in pq.read_table(file)["mrn"].to_pylist()
    }
    assert stored_mrns and stored_mrns.isdisjoint(
        row["mrn"] for row in generate_adversarial_tables()["exclusions"]
    )
    files_before = set(Path(output.path).rglob("*"))
    incremental.roster_incremental_merge(spark, hostile_dir, output.path)
    assert set(Path(output.path).rglob("*")) == files_before


def test_merge_claims_is_order_independent_and_idempotent(spark, hostile_dir, output):
    claims_df = Tables(spark, hostile_dir)["claims"]
    target_table = output.table("current", key=["claim_id"])
    for delivery_id, year in enumerate([2024, 2022, 2023, 2022]):
        merges.merge_claims(
            target_table,
            claims_df.where(F.year("loaded_at") == year),
            f"delivery {delivery_id}",
        )
    assert_matches_sql(
        target_table.read(),
        connect_duckdb(hostile_dir),
        get_reference_sql(incremental.claims_upsert),
    )


def test_summary_merge_rewrites_only_affected_months_and_is_idempotent(
    spark, hostile_dir, output
):
    claims_df = Views.read(Tables(spark, hostile_dir)).claims
    summary_table = output.table("summary", key=["claim_month", "diagnosis_code"])
    late_df = claims_df.where(F.col("claim_date") == date(2023, 1, 5))
    merges.merge_monthly_summary(summary_table, claims_df, "all")
    for _ in range(2):
        merges.merge_monthly_summary(summary_table, late_df, "late")
    assert_rows_equal(
        spark.read.parquet(summary_table.folders[-1]).select("claim_month").distinct(),
        [(date(2023, 1, 1),)],
    )
    assert (
        summary_table.read().agg(F.sum("total_claims")).first()[0]
        == claims_df.count() + late_df.count()
    )


def test_nightly_run_resumes_from_failed_job(spark, hostile_dir, output):
    run_date = date(2024, 7, 1)
    with crash_before_commit("enrollment_list", version=1):
        nightly_run(spark, hostile_dir, output.path, run_date)
    committed_folders = output.table("cleaned_roster").folders
    run_log_df = nightly_run(spark, hostile_dir, output.path, run_date).select(
        "place", "finished_in_run", "times_completed"
    )
    assert_rows_equal(
        run_log_df, [(1, 1, 1), (2, 1, 1), (3, 2, 1), (4, 2, 1), (5, 2, 1)]
    )
    assert output.table("cleaned_roster").folders == committed_folders
    assert_matches_sql(
        output.read("cleaned_roster"), connect_duckdb(hostile_dir), ROSTER_CLEANUP_SQL
    )
    assert_matches_sql(
        output.read("enrollment_list"), connect_duckdb(hostile_dir), CARE_ENROLLMENT_SQL
    )

    next_run_log_df = nightly_run(
        spark, hostile_dir, output.path, date(2024, 7, 2), stop_after="claims_audit"
    )
    assert_rows_equal(
        next_run_log_df.select("job", "finished_in_run"), [("claims_audit", 1)]
    )


def test_nightly_run_validates_all_inputs_before_starting(
    spark, tmp_path, hostile_dir, output
):
    for name in ("claims", "valid_cpt_codes", "code_lists"):
        Tables(spark, hostile_dir)[name].write.parquet(
            str(tmp_path / "partial" / f"{name}.parquet")
        )
    with pytest.raises(InputError, match="table patients is missing"):
        nightly_run(spark, str(tmp_path / "partial"), output.path)
    assert not Path(output.path).exists()
