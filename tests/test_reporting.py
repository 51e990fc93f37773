"""Test view publishing and compare approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from claimloom import Tables
from claimloom.plans import claims, reporting
from claimloom.reporting.estimates import QUANTILES
from claimloom.reporting.views import Views
from claimloom.sources.tables import InputError
from tests.hostile_data import write_tables
from tests.support import assert_rows_equal, connect_duckdb


@pytest.fixture(params=["large", "hostile", "empty"])
def folder(request, data_root, hostile_dir, empty_dir) -> str:
    return {
        "large": str(data_root / "sf0.1"),
        "hostile": hostile_dir,
        "empty": empty_dir,
    }[request.param]


def _approx_count(true_count: int):
    return pytest.approx(true_count, rel=0.05, abs=2)


def test_republishing_replaces_views(spark, sample_dir, hostile_dir):
    for input_dir in (sample_dir, hostile_dir):
        reporting.reporting_views_publish(spark, input_dir)
        published = spark.sql(
            "SELECT count(claim_date), sum(claim_amount) FROM claims"
        ).collect()
        assert (
            published
            == connect_duckdb(input_dir)
            .sql("SELECT count(claim_dt), sum(amount) FROM billed_claims")
            .fetchall()
        )


def test_publish_rejects_null_or_duplicate_keys(spark, hostile_dir):
    views = Views.read(Tables(spark, hostile_dir))
    invalid_df = views.providers.union(
        spark.createDataFrame([(1, "again"), (None, "no id")], views.providers.schema)
    )
    with pytest.raises(InputError, match="^providers has 2 null or repeated keys$"):
        views._replace(providers=invalid_df).publish()


def test_dashboard_writes_one_table_per_tile(spark, sample_dir, hostile_dir, output):
    reporting.dashboard_refresh(spark, sample_dir, output.path)
    tiles = reporting.dashboard_refresh(spark, hostile_dir, output.path)
    table_names = (
        "average_amount_by_diagnosis",
        "age_distribution",
        "claims_over_time",
        "claims_by_provider",
    )
    assert sum(output.read(name).count() for name in table_names) == tiles.count()


def test_patients_per_procedure(spark, folder):
    exact = connect_duckdb(folder).sql(
        """
        SELECT procedure_code, count(*), count(DISTINCT patient_id)
        FROM claims SEMI JOIN valid_cpt_codes ON code = procedure_code GROUP BY ALL ORDER BY ALL"""
    )
    expected = [
        (code, row_count, _approx_count(patient_count))
        for code, row_count, patient_count in exact.fetchall()
    ]
    assert (
        sorted(claims.approx_patients_per_procedure(spark, folder).collect())
        == expected
    )


def test_active_patients(spark, folder, output):
    exact = connect_duckdb(folder).sql("""
        WITH dated AS (SELECT date_trunc('month', claim_dt)::DATE AS month, patient_id FROM billed_claims)
        SELECT month, count(*), count(DISTINCT patient_id),
               (SELECT count(DISTINCT patient_id) FROM dated
                WHERE month BETWEEN own.month - INTERVAL 11 MONTH AND own.month)
        FROM dated own WHERE month IS NOT NULL GROUP BY month ORDER BY month""")
    expected = [
        (month, total, _approx_count(monthly), _approx_count(rolling))
        for month, total, monthly, rolling in exact.fetchall()
    ]
    assert (
        sorted(
            reporting.approx_rolling_active_patients(
                spark, folder, output.path
            ).collect()
        )
        == expected
    )
    assert all(
        len(row.sketch) < 17_000
        for row in output.read("monthly_patient_sketches").collect()
    )


def test_amount_quantiles(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT diagnosis_code, list(amount ORDER BY amount) FROM billed_claims
        WHERE amount IS NOT NULL GROUP BY ALL""")
    amounts_by_code = dict(exact.fetchall())
    estimates = reporting.approx_amount_quantiles(spark, folder).collect()
    assert len(estimates) == len(amounts_by_code)
    for row in estimates:
        amounts = amounts_by_code[row.diagnosis_code]
        assert row.amounts == len(amounts) and row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            lower_rank = bisect_left(amounts, row[name])
            upper_rank = bisect_right(amounts, row[name])
            assert lower_rank < upper_rank
            assert upper_rank >= (quantile - 0.005) * len(amounts) and lower_rank <= (
                quantile + 0.005
            ) * len(amounts)


def test_quantiles_preserve_decimal_precision_for_large_amounts(spark, tmp_path):
    amounts = [
        Decimal("1234567890123456.78"),
        Decimal("9999999999999999.99"),
        Decimal("-9999999999999999.98"),
    ]
    billed_claims = [
        {"claim_id": n, "diagnosis_code": str(amount), "amount": amount}
        for n, amount in enumerate(amounts)
    ]
    result = reporting.approx_amount_quantiles(
        spark, write_tables(tmp_path, {"billed_claims": billed_claims})
    )
    assert_rows_equal(
        result, [(str(amount), 1, amount, amount, amount) for amount in amounts]
    )


def test_frequent_diagnoses(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT code, count(*) FROM (SELECT unnest(string_split(diagnosis_codes, '^')) AS code FROM claims)
        WHERE code <> '' GROUP BY code""")
    counts = dict(exact.fetchall())
    estimates = dict(claims.approx_frequent_diagnoses(spark, folder).collect())
    total = sum(counts.values())
    assert {code for code, count in counts.items() if count >= 0.005 * total} <= set(
        estimates
    )
    for code, estimate in estimates.items():
        assert (
            counts[code] >= 0.004 * total
            and abs(estimate - counts[code]) <= 0.001 * total
        )
