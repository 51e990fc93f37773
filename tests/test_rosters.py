"""Test roster rules on small inputs. All patients, phone numbers and emails are synthetic."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimloom import Mode
from claimloom.plans.enrollment import run_enrollment
from claimloom.plans.rosters import roster_cleanup, roster_row_outcomes
from claimloom.rosters import (
    cleanup,
    contacts,
    diagnoses,
    directory,
    enrollment,
    identity,
    screening,
)
from claimloom.rosters.programs import ProgramLists
from claimloom.rosters.rules import CLEANUP_RULES, ENROLLMENT_RULES
from claimloom.sources.schemas import DIAGNOSIS_COLUMNS
from tests.support import assert_rows_equal, table


def _make_roster_df(spark, *rows, **defaults):
    rows_with_ids = [
        {"row_id": row_id, "mrn": f"M{row_id}", **row}
        for row_id, row in enumerate(rows)
    ]
    default_plans = {"primary_insurance": "MEDICARE", "secondary_insurance": "Plan G"}
    return table(spark, "patient_roster", rows_with_ids, **(default_plans | defaults))


def _make_exclusions_df(spark, *mrns):
    return table(spark, "exclusions", [{"mrn": mrn} for mrn in mrns])


def _collect_row_ids(df) -> list[int]:
    return sorted(row.row_id for row in df.collect())


def _enroll(spark, rules, **values):
    defaults = {
        "patient_chart_nbr": "M1",
        "pat_cv1_plan_name": "MEDICARE",
        "pat_cv2_plan_name": "Plan G",
    }
    export = table(
        spark,
        "enrollment_import",
        [values],
        row_id=1,
        **defaults,
        **dict.fromkeys(DIAGNOSIS_COLUMNS, ""),
    )
    codes_df = table(
        spark, "code_lists", [{"code": "J44", "data_point": "Oxygen Saturation"}]
    )
    program_lists = ProgramLists(codes_df, codes_df, codes_df)
    providers = table(spark, "providers", [])
    return enrollment.enroll_roster(
        export, _make_exclusions_df(spark), providers, program_lists, rules
    ).first()


def test_null_mrn_in_exclusions_is_ignored(spark):
    roster = _make_roster_df(spark, {}, {}, {"mrn": None})
    assert _collect_row_ids(
        screening.drop_excluded(roster, _make_exclusions_df(spark, "M0", None))
    ) == [1, 2]


@pytest.mark.parametrize(
    ("rules", "kept"),
    [
        (CLEANUP_RULES, [0, 1]),
        (ENROLLMENT_RULES, [0]),
        (ENROLLMENT_RULES.as_intended(), [1]),
    ],
)
def test_primary_plan(spark, rules, kept):
    roster = _make_roster_df(
        spark, *({"primary_insurance": plan} for plan in [None, "Medicare Part B", ""])
    )
    assert _collect_row_ids(screening.keep_primary_payer(roster, rules)) == kept


@pytest.mark.parametrize(
    ("rules", "kept"),
    [
        (CLEANUP_RULES, [1, 3]),
        (ENROLLMENT_RULES, [2, 3]),
        (CLEANUP_RULES.as_intended(), []),
    ],
)
def test_secondary_plan(spark, rules, kept):
    roster = _make_roster_df(
        spark, *({"secondary_insurance": plan} for plan in [None, "", "CHAMPVA", " "])
    )
    assert _collect_row_ids(screening.drop_secondary_payers(roster, rules)) == kept


@pytest.mark.parametrize(
    ("rules", "kept"), [(CLEANUP_RULES, [0, 1]), (CLEANUP_RULES.as_intended(), [1])]
)
def test_tertiary_plan_is_checked_only_in_intended_mode(spark, rules, kept):
    roster = _make_roster_df(spark, {}, {}).withColumn(
        "tertiary_insurance", F.when(F.col("row_id") == 0, "Tricare East")
    )
    assert _collect_row_ids(screening.drop_secondary_payers(roster, rules)) == kept
    history = table(spark, "diagnoses", [{"mrn": "M0"}, {"mrn": "M1"}], code="A,B")
    assert (
        _collect_row_ids(
            cleanup.classify_row_outcomes(
                roster, _make_exclusions_df(spark), history, rules
            ).where("outcome = 'kept'")
        )
        == kept
    )


def test_deduplication_keeps_first_loaded_row_before_screening(spark):
    roster = _make_roster_df(spark, {"primary_insurance": "Other"}, {"mrn": "M0"})
    assert (
        _collect_row_ids(
            screening.deduplicate_and_screen_roster(
                roster, _make_exclusions_df(spark), CLEANUP_RULES
            )
        )
        == []
    )


@pytest.mark.parametrize(
    ("mode", "kept"),
    [
        (Mode.AS_WRITTEN, [(0, None), (2, "I10, I10"), (3, "B,A")]),
        (Mode.INTENDED, [(3, "A, B")]),
    ],
)
def test_two_diagnosis_minimum(spark, mode, kept):
    diagnosis_rows = [
        ("M1", "I10"),
        ("M1", None),
        ("M2", "I10"),
        ("M2", "I10"),
        ("M3", "B,A"),
    ]
    history = spark.createDataFrame(diagnosis_rows, ["mrn", "code"])
    roster_with_codes = diagnoses.collect_diagnoses(
        _make_roster_df(spark, {}, {}, {}, {}), history, mode
    )
    assert_rows_equal(
        diagnoses.require_min_codes(roster_with_codes).select(
            "row_id", "diagnosis_codes"
        ),
        kept,
    )


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (CLEANUP_RULES, ("555.0101", "555-0102", "mockdata+M0@example.org")),
        (
            replace(CLEANUP_RULES.as_intended(), email_domain="example.net"),
            ("5550101", "5550103", "mockdata+M0@example.net"),
        ),
    ],
)
def test_contact_details(spark, rules, expected):
    roster = _make_roster_df(
        spark,
        {
            "home_phone": "(555).01 01",
            "cell_phone": "555-0102",
            "main_phone": "555 0103",
        },
    )
    history = table(spark, "diagnoses", [{"mrn": "M0", "code": "A,B"}])
    patients = cleanup.clean_patients(
        roster, _make_exclusions_df(spark), history, rules
    )
    assert_rows_equal(patients.select("home_phone", "main_phone", "email"), [expected])


def test_provider_lookup_deduplicates_directory_and_preserves_unmatched_values(spark):
    duplicate_providers = [
        ("Al Roe", "b@example.com", "B"),
        ("Al Roe", "", "E"),
        ("Al Roe", "a@example.com", "A"),
    ]
    providers = spark.createDataFrame(
        [*duplicate_providers, ("Jo Roe", None, None)],
        ["provider_name", "email", "signature"],
    )
    rows = [(first_name, "Roe", "old") for first_name in ("Al", "Jo", "Kim")]
    df = spark.createDataFrame(
        rows, ["provider_first_name", "provider_last_name", "provider_email"]
    )
    result = directory.add_provider_contact(df, providers).select(
        "provider_email", "provider_signature"
    )
    assert_rows_equal(result, [("a@example.com", "A"), (None, None), ("old", None)])


def test_null_diagnosis_column_drops_patient_only_in_as_written_mode(spark):
    values = {"pat_def_diag_1_code": "J44", "pat_def_diag_2_code": None}
    assert _enroll(spark, ENROLLMENT_RULES, **values) is None
    assert (
        _enroll(spark, ENROLLMENT_RULES.as_intended(), **values).rpm_qualified == "RPM"
    )


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (ENROLLMENT_RULES, (", J44", None)),
        (ENROLLMENT_RULES.as_intended(), ("J44", "Pulse Oximeter")),
    ],
)
def test_empty_codes_and_oxygen_saturation_device_mapping(spark, rules, expected):
    patient = _enroll(
        spark, rules, pat_def_diag_1_code="J44", pat_def_diag_2_code="J 44"
    )
    assert (patient.combined_diagnoses, patient.rpm_device) == expected
    assert patient.ccm_qualified is None


def test_clustering_ignores_contacts_shared_by_more_than_ten_patients(spark):
    rows = (
        [{"email": "desk@example.com"}] * 11
        + [{"home_phone": "555-010-0001"}] * 9
        + [{"cell_phone": "5550100001"}]
    )
    cluster_sizes = (
        identity.cluster_by_shared_contacts(_make_roster_df(spark, *rows))
        .groupBy("cluster_size")
        .count()
    )
    assert_rows_equal(cluster_sizes, [(1, 11), (10, 10)])


def test_cleanup_writes_outputs_without_modifying_input(spark, hostile_dir, output):
    input_snapshot = {
        file: file.read_bytes() for file in Path(hostile_dir).glob("*/*.parquet")
    }
    for _ in range(2):
        roster = roster_cleanup(spark, hostile_dir, output.path)
    assert_rows_equal(output.read("mail_list"), contacts.mail_list(roster))
    assert_rows_equal(
        output.read("roster_duplicate_emails"), contacts.find_duplicate_emails(roster)
    )
    first_file = min(Path(output.path, "mail_list").glob("*.csv"))
    assert first_file.read_text().startswith(",".join(contacts.MAIL_COLUMNS))
    assert input_snapshot == {
        file: file.read_bytes() for file in Path(hostile_dir).glob("*/*.parquet")
    }

    outcomes = roster_row_outcomes(spark, hostile_dir, output.path)
    assert sorted(
        _collect_row_ids(roster) + _collect_row_ids(output.read("removed_roster_rows"))
    ) == _collect_row_ids(outcomes)


def test_enrollment_writes_outputs_with_as_of_date(spark, hostile_dir, output):
    enrolled = run_enrollment(spark, hostile_dir, output.path, as_of=date(2025, 2, 3))
    assert_rows_equal(enrolled.select("enrollment_date").distinct(), [("2025-02-03",)])
    assert_rows_equal(output.read("letter_list"), enrollment.letter_list(enrolled))
    duplicates_before, duplicates_after = (
        report.agg(F.sum("duplicate_count")).first()[0]
        for report in (
            output.read("enrollment_duplicate_emails"),
            contacts.find_duplicate_emails(enrolled),
        )
    )
    assert duplicates_before > duplicates_after
