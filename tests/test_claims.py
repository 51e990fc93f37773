"""Tests for claim rules on small inputs, and for results that reference SQL cannot reproduce exactly."""

from collections import Counter
from datetime import datetime

import pytest

from claimloom import Mode, Tables
from claimloom.claims import audit, basics, coding, patterns, quality
from claimloom.plans import claims as jobs
from claimloom.plans.claims_sql import CPT, CURRENT_CLAIMS_SUBQUERY
from tests.support import assert_rows_equal, connect_duckdb, table


def _make_codes_df(spark, *codes):
    return spark.createDataFrame([(code,) for code in codes], ["code"])


def _make_claims_df(spark, column, values):
    rows = [
        {"claim_id": claim_id, column: value} for claim_id, value in enumerate(values)
    ]
    return table(spark, "claims", rows, loaded_at=datetime(2023, 1, 1))


def test_duplicate_lookup_code_counts_twice_and_ties_break_by_lowest_code(spark):
    claims_df = _make_claims_df(
        spark, "procedure_code", [100, 100, 20, 20, 3, 99999, 99999, 99999, None]
    )
    assert_rows_equal(
        audit.top_valid_procedures(claims_df, _make_codes_df(spark, 3, 3, 20, 100)),
        [(1, 3, 2), (2, 20, 2), (3, 100, 2)],
    )
    assert_rows_equal(audit.most_frequent_code(claims_df), [(1, 99999, 3)])


@pytest.mark.parametrize(
    ("mode", "expected"), [(Mode.AS_WRITTEN, [0, 0]), (Mode.INTENDED, [0, 1])]
)
def test_dotted_codes_match_only_in_intended_mode(spark, mode, expected):
    claims_df = _make_claims_df(spark, "diagnosis_codes", ["J459", "j45.9", "X1", None])
    valid_df = basics.join_valid_codes(
        claims_df, _make_codes_df(spark, "J459", "J459"), "diagnosis_codes", mode
    )
    assert sorted(row.claim_id for row in valid_df.collect()) == expected


def test_dates_are_compared_chronologically_not_lexicographically(spark):
    rows = [
        {"claim_id": 1, "date_received": "2023/01/04"},
        {"claim_id": 2, "date_received": "2023/28/02"},
    ]
    early_df = quality.received_before_service(
        table(spark, "claims", rows, date_service="2023/15/03")
    )
    assert_rows_equal(early_df.select("claim_id", "days_early"), [(2, 15)])


def test_count_schema_violations_accepts_custom_rules(spark):
    rules = [quality.ColumnRules("code", not_null=True, unique=True, parses_as="int")]
    report_df = quality.count_schema_violations(
        _make_codes_df(spark, "1", "1", "1A", None), rules
    )
    assert_rows_equal(
        report_df, [("code", rule, 1, 25.0) for rule in ("not_null", "unique", "type")]
    )


def test_invalid_diagnoses_suggest_longest_valid_prefix(spark):
    claims_df = _make_claims_df(
        spark, "diagnosis_codes", ["j45.91^J45", "^j45.91", "J4"]
    )
    invalid_df = coding.find_invalid_diagnoses(
        claims_df, _make_codes_df(spark, "J", "J45", "J459")
    )
    assert_rows_equal(invalid_df, [("j45.91", 2, 1, "J459"), ("J4", 1, 1, None)])


def test_cooccurrence_counts_wide_records_without_expanding_all_pairs(spark):
    all_codes = [f"C{i:03d}" for i in range(300)]
    codes_by_mrn = {
        "wide": all_codes,
        "wider": [*all_codes, "D"],
        "plain": ["C001", "C002", "C002"],
    }
    diagnoses_df = table(
        spark,
        "diagnoses",
        [
            {"mrn": mrn, "code": code}
            for mrn in codes_by_mrn
            for code in codes_by_mrn[mrn]
        ],
    )
    assert_rows_equal(
        patterns.find_cooccurring_code_pairs(
            diagnoses_df, _make_codes_df(spark, *all_codes, "D")
        ),
        [("C001", "C002", 3, 3, 3, 1.0)],
    )


def test_audit_writes_tables_and_overwrites_on_rerun(spark, hostile_dir, output):
    for _ in range(2):
        findings_df = jobs.claims_audit(spark, hostile_dir, output.path)
    expected_df = basics.with_dates(
        basics.with_principal_diagnosis(Tables(spark, hostile_dir)["claims"])
    )
    assert_rows_equal(output.read("audited_claims"), expected_df)
    assert (
        output.read("early_claim_ids").count()
        == findings_df.where("finding = 'received_before_service'").first().value
    )


def test_quarantine_preserves_raw_values_and_is_idempotent(spark, hostile_dir, output):
    for _ in range(2):
        jobs.claims_typed_load(spark, hostile_dir, output.path)
    raw_df = Tables(spark, hostile_dir)["claims"]
    quarantined_df = output.read("quarantined_claims")
    assert quarantined_df.select(*raw_df.columns).exceptAll(raw_df).isEmpty()
    assert (
        quarantined_df.count() + output.read("typed_claims").count() == raw_df.count()
    )


def test_review_sample_covers_all_strata_regardless_of_partitioning(spark, hostile_dir):
    strata = connect_duckdb(hostile_dir).sql(f"""
        SELECT date_trunc('month', loaded_at)::DATE,
               CASE WHEN procedure_code IS NULL THEN 'missing' WHEN procedure_code IN {CPT} THEN 'valid'
                    ELSE 'invalid' END, list(claim_id)
        FROM {CURRENT_CLAIMS_SUBQUERY} GROUP BY ALL""")
    sample = jobs.claims_review_sample(spark, hostile_dir).collect()
    for month, status, claim_ids in strata.fetchall():
        stratum_sample = [
            row
            for row in sample
            if (row.load_month, row.code_status) == (month, status)
        ]
        assert sorted(row.draw_no for row in stratum_sample) == list(
            range(1, min(20, len(claim_ids)) + 1)
        )
        assert len({row.claim_id for row in stratum_sample} & set(claim_ids)) == len(
            stratum_sample
        )
        assert {row.stratum_claims for row in stratum_sample} == {len(claim_ids)}
    tables = Tables(spark, hostile_dir)
    assert_rows_equal(
        coding.sample_claims_for_review(
            tables["claims"].repartition(5), tables["valid_cpt_codes"]
        ),
        sample,
    )


def test_review_sample_is_unbiased(spark):
    claims_df = _make_claims_df(spark, "procedure_code", [1] * 400)
    cpt_df = _make_codes_df(spark, 1)
    sampled_ids = [
        row.claim_id
        for seed in range(4)
        for row in coding.sample_claims_for_review(
            claims_df, cpt_df, 100, seed
        ).collect()
    ]
    assert len(set(sampled_ids)) > 230
    assert all(
        70 < count < 130
        for count in Counter(claim_id // 100 for claim_id in sampled_ids).values()
    )
