"""Tests that each streaming job matches its batch result despite out-of-order files and crashes."""

import shutil
from contextlib import nullcontext
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from claimloom.plans import streams
from claimloom.plans.catalog import discover_jobs
from claimloom.session import ROCKSDB_PROVIDER_CLASS, STATE_STORE_PROVIDER_CONF
from claimloom.sources.stored import StoredTable
from claimloom.stays.kinds import INPATIENT_CLAIM_TYPE, SNF
from claimloom.streaming import claims, enrollment, stays
from claimloom.streaming.feeds import (
    run_available_now,
    for_each_batch,
    read_input_stream,
    state_on_disk,
)
from tests.hostile_data import write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    crash_before_commit,
    day,
    get_physical_plan,
    recorded_scans,
    settings,
    get_reference_sql,
    table,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize(
    ("job", "crashing_table"),
    [
        (streams.stream_claims_quality, claims.DAILY_QUALITY_TABLE),
        (streams.stream_claims_over_time, claims.DAILY_TOTALS_TABLE),
        (streams.stream_claims_dedupe, claims.CLAIM_VERSIONS_TABLE),
        (streams.stream_top_procedures, "procedure_counts"),
        (streams.stream_top_procedures, claims.TOP_PROCEDURES_TABLE),
        (streams.stream_snf_transfers, stays.TRANSFER_ALERTS_TABLE),
        (streams.stream_enrollment_intake, enrollment.DECISIONS_TABLE),
    ],
)
def test_stream_recovers_from_crash_after_first_batch(
    spark, hostile_dir, output, job, crashing_table
):
    with crash_before_commit(crashing_table, version=3):
        job(spark, hostile_dir, output.path, files_per_batch=1)
    result_df = job(spark, hostile_dir, output.path, files_per_batch=1)
    assert_matches_sql(result_df, connect_duckdb(hostile_dir), get_reference_sql(job))


def test_member_totals_recover_from_crash_between_queries(
    spark, hostile_dir, tmp_path, output
):
    job = streams.stream_member_readmissions
    landing_dir = tmp_path / "inbox"
    first_file, second_file, *remaining_files = Path(
        hostile_dir, "stays.parquet"
    ).iterdir()
    landing_dir.mkdir()

    def copy_files_and_run(*files: Path):
        for file in files:
            shutil.copy(file, landing_dir)
        return job(spark, hostile_dir, output.path, str(landing_dir))

    copy_files_and_run(first_file)
    with crash_before_commit(stays.MEMBER_READMISSIONS_TABLE, version=3):
        copy_files_and_run(second_file)
    assert_matches_sql(
        copy_files_and_run(*remaining_files),
        connect_duckdb(hostile_dir),
        get_reference_sql(job),
    )


def test_alert_is_emitted_once_after_matching_inpatient_claim_arrives(
    spark, tmp_path, output
):
    arrivals = [
        (SNF, "01-10", 0),
        (INPATIENT_CLAIM_TYPE, "01-06", 0),
        (INPATIENT_CLAIM_TYPE, "01-07", 1),
        (INPATIENT_CLAIM_TYPE, "01-10", 1),
    ]
    for stay_id, (claim_type, claim_date, expected_alerts) in enumerate(arrivals):
        claim = {
            "stay_id": stay_id,
            "mbi": "m",
            "claim_type": claim_type,
            "from_dt": day(claim_date),
            "thru_dt": day(claim_date),
        }
        table(spark, "stays", [claim]).write.parquet(
            str(tmp_path / "inbox" / str(stay_id))
        )
        run_available_now(
            stays.emit_transfer_alerts(
                read_input_stream(spark, str(tmp_path / "inbox"), "stays"), output
            )
        )
        assert_rows_equal(
            output.read(stays.TRANSFER_ALERTS_TABLE).select("stay_id"),
            [(0,)] * expected_alerts,
        )


def test_streams_with_different_checkpoints_use_distinct_batch_names(
    spark, hostile_dir, output
):
    stream_df = read_input_stream(
        spark, f"{hostile_dir}/exclusions.parquet", "exclusions"
    )
    batch_names = set()
    for job_name in ("first", "second"):
        run_available_now(
            for_each_batch(
                stream_df,
                output,
                job_name,
                lambda _, batch_name: batch_names.add(batch_name),
            )
        )
    assert len(batch_names) == 2


@pytest.mark.parametrize("job", discover_jobs([streams]).values())
def test_first_run_with_no_input_files_returns_empty_table(
    spark, empty_dir, tmp_path, job
):
    assert_matches_sql(
        job(spark, empty_dir, inbox=str(tmp_path)),
        connect_duckdb(empty_dir),
        get_reference_sql(job),
    )


@pytest.mark.parametrize(
    ("job", "result"),
    [
        (streams.stream_claims_dedupe, claims.CLAIM_VERSIONS_TABLE),
        (streams.stream_snf_transfers, stays.TRANSFER_ALERTS_TABLE),
        (streams.stream_member_readmissions, stays.MEMBER_READMISSIONS_TABLE),
    ],
)
def test_batches_with_late_data_and_hot_key_do_not_rescan_history(
    spark, tmp_path, output, job, result
):
    input_dir = write_tables(tmp_path / "input", {})
    num_batches = 12
    for batch_id in range(num_batches):
        batch_date = day("01-01") + timedelta(10 * batch_id)
        start_date = day("01-01")
        claim_specs = [
            (SNF, batch_date),
            (INPATIENT_CLAIM_TYPE, batch_date),
            (SNF, start_date),
        ]
        rows = [
            {
                "stay_id": 3 * batch_id + n,
                "claim_id": n * batch_id,
                "claim_type": claim_type,
                "from_dt": claim_date,
                "thru_dt": claim_date,
            }
            for n, (claim_type, claim_date) in enumerate(claim_specs)
        ]
        for table_name in ("stays", "claims"):
            batch_df = table(
                spark, table_name, rows, mbi="hot", loaded_at=datetime(2023, 1, 1)
            )
            pq.write_table(
                batch_df.toArrow(),
                f"{input_dir}/{table_name}.parquet/{batch_id}.parquet",
            )
    with settings(
        spark,
        {
            STATE_STORE_PROVIDER_CONF: ROCKSDB_PROVIDER_CLASS,
            "spark.sql.shuffle.partitions": "1",
        },
    ), recorded_scans(spark) as scans:
        result_df = job(spark, input_dir, output.path, files_per_batch=1)
    assert_matches_sql(result_df, connect_duckdb(input_dir), get_reference_sql(job))
    # Output is only read back to compact one tier of folders, once. Member totals are written once per run.
    assert sum(output.path in path for path in scans) == (
        0 if result == stays.MEMBER_READMISSIONS_TABLE else 8
    )
    assert len(output.table(result).folders) < 8


def write_readmitted_members(spark, landing_dir: Path, num_members: int) -> str:
    """Write an inpatient stay, two SNF claims with the same dates and a readmission per member, three copies each."""
    claim_specs = [
        (INPATIENT_CLAIM_TYPE, "01-01", "01-09"),
        *[(SNF, "01-10", "01-14")] * 2,
        (INPATIENT_CLAIM_TYPE, "01-20", "01-25"),
    ]
    rows = [
        {
            "stay_id": 4 * member + n,
            "mbi": f"m{member}",
            "claim_type": claim_type,
            "from_dt": day(start),
            "thru_dt": day(end),
        }
        for member in range(num_members)
        for n, (claim_type, start, end) in enumerate(claim_specs)
    ]
    table(spark, "stays", rows * 3).write.parquet(str(landing_dir))
    return str(landing_dir)


def remembered_rows(writer) -> int:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_member_totals_state_has_one_row_per_claim_and_one_per_member(
    spark, tmp_path, output
):
    stream_df = read_input_stream(
        spark, write_readmitted_members(spark, tmp_path / "inbox", 10), "stays"
    )
    assert (
        sum(map(remembered_rows, stays.track_member_readmissions(stream_df, output)))
        == 40 + 10
    )
    assert_rows_equal(
        output.read(stays.MEMBER_READMISSIONS_TABLE),
        [(f"m{n}", 2, day("01-25"), 2, 2) for n in range(10)],
    )


def test_alert_state_has_two_rows_per_discharge_and_three_per_transfer(
    spark, tmp_path, output
):
    stream_df = read_input_stream(
        spark, write_readmitted_members(spark, tmp_path / "inbox", 10), "stays"
    )
    assert (
        remembered_rows(stays.emit_transfer_alerts(stream_df, output))
        == 2 * 20 + 3 * 20
    )
    assert output.read(stays.TRANSFER_ALERTS_TABLE).count() == 20


def test_transfer_is_detected_regardless_of_discharge_date(spark, tmp_path):
    rows = [
        {
            "mbi": f"{offset} {gap}",
            "claim_type": claim_type,
            "from_dt": claim_date,
            "thru_dt": claim_date,
        }
        for offset in range(40)
        for gap in range(-1, 5)
        for claim_type, claim_date in (
            (INPATIENT_CLAIM_TYPE, day("01-01") + timedelta(offset)),
            (SNF, day("01-01") + timedelta(offset + gap)),
        )
    ]
    input_dir = write_tables(
        tmp_path, {"stays": [row | {"stay_id": n} for n, row in enumerate(rows)]}
    )
    alerts_df = streams.stream_snf_transfers(spark, input_dir)
    assert_rows_equal(
        alerts_df.select("mbi"),
        [(f"{offset} {gap}",) for offset in range(40) for gap in range(4)],
    )


def test_member_events_written_twice_are_deduplicated(
    spark, empty_dir, tmp_path, output
):
    landing_dir = write_readmitted_members(spark, tmp_path / "inbox", 1)
    original_write = DataFrameWriter.parquet

    def write_then_crash(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_then_crash)
        streams.stream_member_readmissions(spark, empty_dir, output.path, landing_dir)
    totals_df = streams.stream_member_readmissions(
        spark, empty_dir, output.path, landing_dir
    )
    assert (
        spark.read.parquet(f"{output.path}/{stays.MEMBER_EVENTS_TABLE}").count()
        == 2 * 3
    )
    assert_rows_equal(totals_df, [("m0", 2, day("01-25"), 2, 2)])


@pytest.mark.parametrize(
    "job", [streams.stream_snf_transfers, streams.stream_member_readmissions]
)
def test_stay_streams_default_to_rocksdb_state_store(
    spark, empty_dir, tmp_path, output, job
):
    with settings(spark, {STATE_STORE_PROVIDER_CONF: ROCKSDB_PROVIDER_CLASS}):
        spark.conf.unset(STATE_STORE_PROVIDER_CONF)
        job(
            spark,
            empty_dir,
            output.path,
            write_readmitted_members(spark, tmp_path / "inbox", 1),
        )
        assert spark.conf.get(STATE_STORE_PROVIDER_CONF, None) is None
    offset_files = list(Path(output.path).glob("_checkpoints/*/offsets/0"))
    assert offset_files and all(
        ROCKSDB_PROVIDER_CLASS in offset_file.read_text()
        for offset_file in offset_files
    )


def test_rocksdb_alerts_use_one_store_per_operator_partition_without_row_tracking(
    spark, tmp_path, output
):
    stream_df = read_input_stream(
        spark, write_readmitted_members(spark, tmp_path / "inbox", 10), "stays"
    )
    with settings(
        spark, {STATE_STORE_PROVIDER_CONF: ROCKSDB_PROVIDER_CLASS}
    ), state_on_disk(spark):
        query = (
            stays.emit_transfer_alerts(stream_df, output)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    operators = query.lastProgress.stateOperators
    assert {
        operator.numStateStoreInstances / operator.numShufflePartitions
        for operator in operators
    } == {1}
    assert all(
        operator.numRowsUpdated > 0 >= operator.numRowsTotal for operator in operators
    )
    assert output.read(stays.TRANSFER_ALERTS_TABLE).count() == 20


def test_state_on_disk_preserves_session_config(spark):
    track_rows_key = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    original_conf = spark.conf.getAll
    with state_on_disk(spark):
        assert spark.conf.getAll == original_conf
    with settings(
        spark,
        {STATE_STORE_PROVIDER_CONF: ROCKSDB_PROVIDER_CLASS, track_rows_key: "true"},
    ), state_on_disk(spark):
        assert spark.conf.get(track_rows_key) == "true"
    assert spark.conf.getAll == original_conf


def write_malformed_claims(spark, landing_dir: Path, claim_type: str) -> str:
    """Append claims of one type with duplicate or null IDs, missing members and invalid dates, two copies each."""
    start, end = ("01-10", "01-14") if claim_type == SNF else ("01-01", "01-09")
    valid_claims = [
        (1, "m", start, end),
        (1, "n", start, end),
        (None, "m", start, end),
        (2, "", start, end),
    ]
    invalid_claims = [
        (3, None, start, end),
        (4, "m", None, end),
        (5, "m", start, None),
        (6, "m", end, start),
    ]
    rows = [
        {
            "stay_id": stay_id,
            "mbi": mbi,
            "claim_type": claim_type,
            "from_dt": day(from_dt),
            "thru_dt": day(thru_dt),
        }
        for stay_id, mbi, from_dt, thru_dt in valid_claims + invalid_claims
    ]
    table(spark, "stays", rows * 2).write.parquet(str(landing_dir), mode="append")
    return str(landing_dir)


@pytest.mark.parametrize("tuned_at_first", [True, False])
def test_rocksdb_alerts_resume_with_malformed_claims_regardless_of_initial_config(
    spark, tmp_path, output, tuned_at_first
):
    def append_claims_and_build_writer(claim_type: str):
        stream_df = read_input_stream(
            spark,
            write_malformed_claims(spark, tmp_path / "inbox", claim_type),
            "stays",
        )
        return stays.emit_transfer_alerts(stream_df, output)

    with settings(spark, {STATE_STORE_PROVIDER_CONF: ROCKSDB_PROVIDER_CLASS}):
        with state_on_disk(spark) if tuned_at_first else nullcontext():
            run_available_now(append_claims_and_build_writer(SNF))
        with state_on_disk(spark):
            with crash_before_commit(stays.TRANSFER_ALERTS_TABLE, version=3):
                run_available_now(append_claims_and_build_writer(INPATIENT_CLAIM_TYPE))
            run_available_now(append_claims_and_build_writer(SNF))
    alerts_df = output.read(stays.TRANSFER_ALERTS_TABLE)
    assert_rows_equal(
        alerts_df.select("stay_id", "mbi"), [(1, "m"), (1, "n"), (None, "m"), (2, "")]
    )


def test_member_events_are_shuffled_once_before_aggregation(
    spark, tmp_path, output, monkeypatch
):
    stream_df = read_input_stream(
        spark, write_readmitted_members(spark, tmp_path / "inbox", 10), "stays"
    )
    events_writer, totals_writer = stays.track_member_readmissions(stream_df, output)
    sink_plans, original_add = [], StoredTable.add

    def capture_plan_and_add(target: StoredTable, df):
        sink_plans.append(get_physical_plan(df))
        return original_add(target, df)

    monkeypatch.setattr(StoredTable, "add", capture_plan_and_add)
    run_available_now(events_writer)
    query = totals_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    _, pre_shuffle_plan = query._jsq.explainInternal(False).split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    assert sink_plans and not any("Exchange" in plan for plan in sink_plans)


def test_rocksdb_member_totals_resume_with_malformed_claims(
    spark, empty_dir, tmp_path, output
):
    with settings(spark, {STATE_STORE_PROVIDER_CONF: ROCKSDB_PROVIDER_CLASS}):
        for claim_type in (SNF, INPATIENT_CLAIM_TYPE, SNF):
            landing_dir = write_malformed_claims(spark, tmp_path / "inbox", claim_type)
            totals_df = streams.stream_member_readmissions(
                spark, empty_dir, output.path, landing_dir
            )
    assert_rows_equal(
        totals_df,
        [
            (mbi, count, day("01-09"), count, 0)
            for mbi, count in (("m", 2), ("n", 1), ("", 1))
        ],
    )
