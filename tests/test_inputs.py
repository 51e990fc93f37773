"""Tests for jobs that read raw files, loaded tables and catalog tables. All patient data is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimloom import Tables, cli
from claimloom.plans import claims, enrollment, reporting, rosters, stays, streams
from claimloom.plans.loads import (
    clean_roster_files,
    enroll_from_files,
    load_table_files,
    report_from_stay_files,
)
from claimloom.plans.warehouse import NEEDED_COLUMNS, report_on_named_tables
from claimloom.rosters.programs import ProgramLists
from claimloom.rosters.rules import ENROLLMENT_RULES
from claimloom.sources.schemas import DIAGNOSIS_COLUMNS, STANDARD_COLUMN_NAMES
from claimloom.sources.tables import InputError
from claimloom.stays.kinds import INPATIENT_CLAIM_TYPE, SNF
from claimloom.streaming.enrollment import (
    read_enrolled_patients,
    track_enrollment_decisions,
)
from claimloom.streaming.feeds import run_available_now, read_input_stream
from tests.hostile_data import generate_adversarial_tables, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    settings,
    get_reference_sql,
)

HEADERS = [
    name.replace("_", " ").title()
    for name in (*STANDARD_COLUMN_NAMES, "pat_dob", *DIAGNOSIS_COLUMNS)
]
PATIENT_CSV_ROW = 'M1,ann,LEE,MEDICARE B,Aetna,,,"",1 Elm St,"x\r\ny\nz",Town,SC,00501,Bo,Ray,1950-01-01,I10,E11,"","",Z00'


def test_enrollment_end_to_end_from_csv_files_to_letter_list(spark, tmp_path, output):
    files = {
        "export": f"{','.join(['Chart #', *HEADERS[1:]])}\r\n{PATIENT_CSV_ROW}\r\n{PATIENT_CSV_ROW.replace('M1', 'M2')}\r\n",
        "exclusions": "MRN\r\nM2\r\n",
        "providers": "Provider Name,provider_id,first_name,last_name,email,signature\nBo Ray,7,,,bo@example.org,Bo\n",
        "ICD": "code\nI10\nE11\n",
        "CCM": "code\r\nI10\r\nE11\r\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    loaded_dir = str(tmp_path / "loaded")
    options = ["--output-dir", loaded_dir, "--headers", '{"Chart #": "mrn"}']
    cli.main(["import_export_files", str(tmp_path / "export"), *options])
    for name in ("exclusions", "providers"):
        cli.main(
            ["load_table_files", str(tmp_path / name), name, "--output-dir", loaded_dir]
        )
    claims.load_code_lists(
        spark, {name: str(tmp_path / name) for name in ("ICD", "CCM")}, loaded_dir
    )
    enrollment.run_enrollment(spark, loaded_dir, output.path)
    expected_letter = (
        "Ann",
        "Lee",
        "1 Elm St",
        "x\r\ny\nz",
        "Town",
        "SC",
        "00501",
        "Bo",
        "Ray",
        "bo@example.org",
        "Bo",
    )
    assert_rows_equal(output.read("letter_list"), [expected_letter])

    imported_df = load_table_files(
        spark, str(tmp_path / "export"), "enrollment_import", headers={"Chart #": "mrn"}
    )
    actual_df = imported_df.select(
        "row_id", "patient_chart_nbr", "pat_home_phone", "pat_email"
    )
    assert_rows_equal(actual_df, [(1, "M1", None, ""), (2, "M2", None, "")])


def test_large_csv_without_multiline_fields_loads_in_multiple_partitions(
    spark, tmp_path, output
):
    header = "claim_id,patient_id,diagnosis_codes,procedure_code,date_service,date_received,column7,loaded_at"
    lines = (
        f"{claim_id},M,A^B,80053,2023/3/4,2023/5/4,,2023-04-06 10:00:00"
        for claim_id in range(500)
    )
    (tmp_path / "claims.csv").write_text("\r\n".join([header, *lines]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8000"}):
        options = ["--output-dir", output.path, "--no-line-breaks"]
        cli.main(["load_table_files", str(tmp_path / "claims.csv"), "claims", *options])
    loaded_df = Tables(spark, output.path)["claims"]
    assert len(loaded_df.inputFiles()) > 1
    assert_rows_equal(
        loaded_df.select("claim_id", F.hour("loaded_at")),
        [(claim_id, 10) for claim_id in range(500)],
    )


@pytest.mark.parametrize(
    ("job", "names"),
    [
        (claims.claims_audit, claims.AUDIT_INPUTS),
        (reporting.dashboard_refresh, reporting.DASHBOARD_INPUTS),
    ],
)
def test_jobs_read_catalog_tables(spark, hostile_dir, job, names):
    for name in names:
        Tables(spark, hostile_dir)[name].withColumn(
            "extra", F.lit(1)
        ).createOrReplaceGlobalTempView(name)
    assert_matches_sql(
        job(spark, "catalog:global_temp"),
        connect_duckdb(hostile_dir),
        get_reference_sql(job),
    )


def test_missing_column_raises_instead_of_reading_nulls(spark, hostile_dir, tmp_path):
    Tables(spark, hostile_dir)["stays"].drop("thru_dt").write.parquet(
        str(tmp_path / "stays.parquet")
    )
    for job in (stays.snf_transfers, streams.stream_snf_transfers):
        with pytest.raises(InputError, match="table stays lacks thru_dt"):
            job(spark, str(tmp_path))


def test_job_does_not_require_unused_tables(spark, hostile_dir, tmp_path):
    (tmp_path / "billed_claims.parquet").symlink_to(
        f"{hostile_dir}/billed_claims.parquet"
    )
    job = reporting.claims_rolling_trend
    assert_matches_sql(
        job(spark, str(tmp_path)), connect_duckdb(hostile_dir), get_reference_sql(job)
    )


def test_intended_mode_excludes_ineligible_tertiary_insurance_in_batch_and_streaming(
    spark, tmp_path, output
):
    input_dir = write_tables(tmp_path / "input", generate_adversarial_tables())
    for name in ("patient_roster", "enrollment_import"):
        for file in (tmp_path / "input" / f"{name}.parquet").iterdir():
            arrow_table = pq.read_table(file)
            pq.write_table(
                arrow_table.append_column(
                    "tertiary_insurance", pa.repeat("Tricare", len(arrow_table))
                ),
                file,
            )
    assert not rosters.roster_cleanup(spark, input_dir).isEmpty()
    assert rosters.roster_cleanup_intended(spark, input_dir).isEmpty()
    assert enrollment.care_enrollment_intended(spark, input_dir).isEmpty()
    tables = Tables(spark, input_dir)
    stream_df = read_input_stream(
        spark, tables.path("enrollment_import"), "enrollment_import"
    )
    run_available_now(
        track_enrollment_decisions(
            stream_df,
            tables["exclusions"],
            ProgramLists.read(tables),
            output,
            ENROLLMENT_RULES.as_intended(),
        )
    )
    assert read_enrolled_patients(output).isEmpty()


def _write_delivery(input_dir, **files: str) -> str:
    input_dir.mkdir(exist_ok=True)
    for name, content in files.items():
        (input_dir / f"{name}.csv").write_bytes(content.encode())
    return str(input_dir)


def test_enroll_from_files_requires_all_inputs_and_maps_clinic_headers(
    spark, tmp_path, output
):
    code_lists = {"ccm_codes": "Diagnoses\r\n", "rpm_codes": "Diagnoses\r\nI10\r\n"}
    export_csv = f"{','.join(HEADERS)}\r\n{PATIENT_CSV_ROW}\r\n"
    input_dir = _write_delivery(
        tmp_path / "inbox",
        enrollment_import=export_csv,
        exclusions="MRN\r\n",
        **code_lists,
    )
    with pytest.raises(
        InputError, match="lacks the deliveries provider_contacts, device_codes"
    ):
        enroll_from_files(spark, input_dir, output.path)
    devices_csv = "Data Point,Diagnoses\r\nBlood Pressure,I10\r\n"
    contacts_csv = "Name,Mail,Signature\r\nBo Ray,bo@x.example,\r\n"
    _write_delivery(
        tmp_path / "inbox", device_codes=devices_csv, provider_contacts=contacts_csv
    )
    with pytest.raises(InputError, match="provider_contacts.csv lacks email"):
        enroll_from_files(spark, input_dir, output.path)
    enrolled_df = enroll_from_files(
        spark, input_dir, output.path, headers={"Mail": "email"}
    )
    actual_df = enrolled_df.select("address_line2", "provider_email", "rpm_device")
    assert_rows_equal(
        actual_df, [("x\r\ny\nz", "bo@x.example", "Blood Pressure Monitor")]
    )


def test_roster_files_with_different_schemas_are_unioned_and_cleaned(
    spark, tmp_path, output
):
    other_columns = "first_name,last_name,home_phone,cell_phone,email,address_line1,address_line2,city,state,zip"
    other_columns += ",main_phone,insurance_id,secondary_insurance_id,provider_name"
    insurance_columns = "primary_insurance,secondary_insurance"
    empty_fields = "," * other_columns.count(",")
    base_csv = (
        f"mrn,{insurance_columns},{other_columns}\nM1,Medicare,Aetna,{empty_fields}\n"
    )
    lines = [f"{other_columns},{insurance_columns},Tertiary Insurance,MRN"]
    lines += [
        f"{empty_fields},Medicare,Aetna,{suffix}"
        for suffix in ("TRICARE,M1", "TRICARE,M2", "Cigna,M3")
    ]
    diagnoses = [{"mrn": mrn, "code": "A,B"} for mrn in ("M1", "M2", "M3")]
    input_dir = _write_delivery(tmp_path / "inbox", a=base_csv, b="\r\n".join(lines))
    cleaned_df = clean_roster_files(
        spark,
        write_tables(tmp_path / "in", {"diagnoses": diagnoses}),
        input_dir,
        output.path,
    )
    assert_rows_equal(
        cleaned_df.select("mrn", "row_id", "tertiary_insurance"),
        [("M1", 1, None), ("M3", 4, "Cigna")],
    )
    assert output.read("mail_list").count() == 2


def test_report_from_stay_files_returns_load_counts_and_stay_metrics(
    spark, tmp_path, output
):
    stay_rows = [
        (1, INPATIENT_CLAIM_TYPE, "01", "03"),
        (2, SNF, "04", "10"),
        (2, SNF, "04", "10"),
        (3, SNF, "09", "08"),
    ]
    lines = [
        f"{stay_id},m,{claim_type},2023-01-{start},2023-01-{end},p,,"
        for stay_id, claim_type, start, end in stay_rows
    ]
    header = "stay_id,mbi,claim_type,from_dt,thru_dt,pcp_npi,diagnosis_code,loaded_at"
    eligibility_csv = "mbi,elig_start,elig_end\nm,2020-01-01,\n"
    input_dir = _write_delivery(
        tmp_path / "inbox",
        stays="\n".join([header, *lines]),
        eligibility=eligibility_csv,
    )
    overall_df = (
        report_from_stay_files(spark, input_dir, output.path)
        .where("pcp_npi IS NULL")
        .select("figure", "value")
    )
    expected_load_counts = {"rows_read": 4, "accepted_stays": 2, "quarantined_stays": 1}
    expected_metrics = {
        "discharged_patients": 1,
        "readmitted_patients": 0,
        "readmission_rate": 0,
        "average_days": 6,
    }
    assert dict(overall_df.collect()) == expected_load_counts | expected_metrics


def test_report_on_named_tables_refreshes_published_views_on_rerun(
    spark, hostile_dir, tmp_path, output
):
    tables = Tables(spark, hostile_dir)
    table_names = {name: f"dw_{name}" for name in NEEDED_COLUMNS}
    spark.sql(f"CREATE DATABASE published LOCATION '{tmp_path}/database'")
    with pytest.raises(InputError, match=r"no table for claims \(dw_claims\)"):
        report_on_named_tables(spark, "published", output.path, table_names)
    for name, physical_name in table_names.items():
        (
            tables.code_list("ICD") if name == "valid_icd_codes" else tables[name]
        ).createOrReplaceTempView(physical_name)
    for age in (70, 80):
        tables["patients"].withColumn("age", F.lit(age)).createOrReplaceTempView(
            "dw_patients"
        )
        report_on_named_tables(spark, "published", output.path, table_names)
        assert_rows_equal(
            spark.sql("SELECT age FROM published.age_distribution"), [(age,)]
        )
    tables["patients"].drop("age").createOrReplaceTempView("dw_patients")
    with pytest.raises(InputError, match="dw_patients lacks age"):
        report_on_named_tables(spark, "published", output.path, table_names)
