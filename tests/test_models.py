"""Evaluate the models on held-out data, recomputing their metrics independently."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from claimloom import Tables
from claimloom.models import amounts, linkage, procedures, volume
from claimloom.models import stays as stay_models
from claimloom.plans import models
from claimloom.plans.claims_sql import CPT, CURRENT_CLAIMS_SUBQUERY, ICD
from claimloom.plans.stays_sql import IS_SNF, VALID_STAYS, transfers
from claimloom.reporting.dashboard import claims_over_time
from claimloom.reporting.views import Views, apply_view_schema
from claimloom.sources.scratch import materialize
from claimloom.stays.transfers import snf_claims, find_snf_transfers
from tests.hostile_data import write_tables
from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    settings,
    table,
)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def test_readmission_risk(spark, large_dir, output):
    result = models.readmission_risk_model(spark, large_dir, output.path)
    outcomes_sql = f"SELECT stay_id, readmitted FROM {transfers(VALID_STAYS)} WHERE thru_dt >= '2024-01-01'"
    assert_matches_sql(result.drop("risk"), connect_duckdb(large_dir), outcomes_sql)
    pdf = result.toPandas()
    pairwise_diffs = (
        pdf.risk[pdf.readmitted].to_numpy()[:, None]
        - pdf.risk[~pdf.readmitted].to_numpy()
    )
    auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    report = output.read("readmission_risk_quality").first()
    assert pdf.risk.between(0, 1).all() and auc > 0.65
    assert report.roc_area == pytest.approx(auc)

    stays = Tables(spark, large_dir)["stays"]
    holdout_df = stay_models.with_stay_features(
        find_snf_transfers(stays, "diagnosis_code"), stays
    ).where("year(thru_dt) > 2023")
    assert_rows_equal(
        stay_models.with_readmission_risk(
            holdout_df, PipelineModel.load(report.model_path)
        ).select(*result.columns),
        result,
    )


def test_length_of_stay(spark, large_dir, output):
    result = models.snf_length_of_stay_model(spark, large_dir, output.path)
    conn = connect_duckdb(large_dir)
    snf_sql = f"SELECT stay_id, (thru_dt - from_dt)::INT AS actual_days FROM {VALID_STAYS} WHERE {IS_SNF}"
    assert_matches_sql(
        result.drop("predicted_days"), conn, f"{snf_sql} AND from_dt >= '2024-01-01'"
    )
    pdf = result.toPandas()
    median_days = (
        conn.sql(f"{snf_sql} AND thru_dt < '2024-01-01'").df().actual_days.median()
    )
    error_ratio = (pdf.actual_days - pdf.predicted_days).abs().mean() / (
        pdf.actual_days - median_days
    ).abs().mean()
    assert pdf.predicted_days.between(0, 1000).all() and error_ratio < 0.85
    assert output.read("length_of_stay_quality").first().error_ratio == pytest.approx(
        error_ratio
    )


def test_stay_features_do_not_leak_future_data(spark, hostile_dir):
    stays = Tables(spark, hostile_dir)["stays"]
    as_of = date(2023, 12, 20)
    admissions_df = snf_claims(stays, "diagnosis_code").where(F.col("from_dt") == as_of)
    capped_thru_dt = F.when(F.col("thru_dt") > as_of, as_of).otherwise(F.col("thru_dt"))
    snapshot_df = stays.where(F.col("from_dt") < as_of).withColumn(
        "thru_dt", capped_thru_dt
    )
    snapshot_df = snapshot_df.unionByName(
        stays.join(admissions_df, "stay_id", "left_semi")
    )
    assert not admissions_df.isEmpty()
    assert_rows_equal(
        stay_models.with_stay_features(admissions_df, snapshot_df),
        stay_models.with_stay_features(admissions_df, stays),
    )


def test_procedure_suggestions(spark, sample_dir, output):
    result = models.missing_procedure_model(spark, sample_dir, output.path)
    expected_sql = f"""
        SELECT claim_id, procedure_code, CASE WHEN procedure_code IS NULL THEN 'missing'
               WHEN procedure_code IN {CPT} THEN 'held_out' ELSE 'invalid' END AS code_status
        FROM {CURRENT_CLAIMS_SUBQUERY} WHERE code_status <> 'held_out' OR loaded_at >= '2024-01-01'"""
    assert_matches_sql(
        result.drop("suggested_code"), connect_duckdb(sample_dir), expected_sql
    )
    holdout_pdf = result.where("code_status = 'held_out'").toPandas()
    accuracy = (holdout_pdf.procedure_code == holdout_pdf.suggested_code).mean()
    assert accuracy > 0.4 and output.read(
        "procedure_quality"
    ).first().accuracy == pytest.approx(accuracy)
    unseen_df = table(
        spark,
        "claims",
        [{"diagnosis_codes": codes} for codes in (None, "", "^", "???9")],
    )
    suggestions_df = procedures.with_suggested_code(
        unseen_df, output.read("procedure_model")
    )
    assert suggestions_df.dropna(subset="suggested_code").count() == 4


def test_suggestion_falls_back_to_later_diagnosis_when_first_is_unknown(
    spark, tmp_path
):
    samples = (
        [("A01", 1)] * 9 + [("Z99^B02", 2)] * 4 + [("???^B02", None), ("A01^B02", None)]
    )
    loaded_at = datetime(2023, 1, 1)
    claims = [
        {
            "claim_id": claim_id,
            "diagnosis_codes": codes,
            "procedure_code": procedure,
            "loaded_at": loaded_at,
        }
        for claim_id, (codes, procedure) in enumerate(samples)
    ]
    input_dir = write_tables(
        tmp_path, {"claims": claims, "valid_cpt_codes": [{"code": 1}, {"code": 2}]}
    )
    assert_rows_equal(
        models.missing_procedure_model(spark, input_dir).select(
            "claim_id", "suggested_code"
        ),
        [(13, 2), (14, 1)],
    )


def test_forecast_uses_older_history_but_ignores_mistyped_year(spark, tmp_path):
    def make_claim_dates(
        weeks_ago: int, monday_count: int, tuesday_count: int
    ) -> list[date]:
        start = models.FORECAST_FROM - timedelta(weeks=weeks_ago)
        return [start] * monday_count + [start + timedelta(1)] * tuesday_count

    claim_dates = [day for n in range(1, 5) for day in make_claim_dates(n, 2, 2)] + [
        day for n in range(60, 70) for day in make_claim_dates(n, 1, 4)
    ]
    billed_claims = [
        {"claim_id": n, "claim_dt": day}
        for n, day in enumerate([*claim_dates, date(1924, 1, 1)])
    ]
    forecast = models.claims_volume_forecast(
        spark, write_tables(tmp_path, {"billed_claims": billed_claims}), days=2
    )
    assert_rows_equal(
        forecast.select(F.weekday("claim_date"), "forecast_claims"),
        [(0, 1.25), (1, 5.0)],
    )


def test_linkage_matches_past_unrelated_first_record_and_ignores_placeholders(
    spark, tmp_path
):
    # Synthetic data. The duplicates' only identifier is a home phone, shared by an unrelated person with a similar-sounding name.
    duplicate = {
        "first_name": "Robert",
        "last_name": "Gray",
        "home_phone": "5550100001",
    }
    unrelated = duplicate | {"first_name": "Rupert", "last_name": "Stone"}
    roster = [
        {"row_id": 1, **unrelated},
        {"row_id": 2, **duplicate},
        {"row_id": 2**62, **duplicate},
    ]
    roster += [
        {"row_id": n, "mrn": f"M{n}", "email": "nobody@example.org"}
        for n in range(50, 62)
    ]
    roster += [
        {
            "row_id": n,
            "first_name": "Ann",
            "last_name": "Lee",
            "email": "nobody@example.org",
        }
        for n in (10, 11)
    ]
    patient_index = models.patient_record_linkage(
        spark, write_tables(tmp_path, {"patient_roster": roster}), min_chance=0.8
    )
    linked_df = patient_index.where(
        F.concat_ws(":", "source", "record_id") != F.col("person_id")
    )
    assert_rows_equal(linked_df, [("patient_roster", 2**62, "patient_roster:2")])


def test_expected_amounts(spark, sample_dir, output):
    result = models.expected_amount_model(spark, sample_dir, output.path)
    conn = connect_duckdb(sample_dir)
    amounts_sql = (
        "SELECT claim_id, amount AS claim_amount FROM billed_claims WHERE amount > 0"
    )
    assert_matches_sql(
        result.drop("expected_amount"),
        conn,
        f"{amounts_sql} AND claim_dt >= '2024-01-01'",
    )
    pdf = result.toPandas().astype(float)
    median_amount = (
        conn.sql(f"{amounts_sql} AND claim_dt < '2024-01-01'")
        .df()
        .claim_amount.median()
    )
    model_error, baseline_error = (
        np.log(prediction / pdf.claim_amount).abs().mean()
        for prediction in (pdf.expected_amount, median_amount)
    )
    error_ratio = model_error / baseline_error
    assert error_ratio < 0.45 and output.read(
        "amount_quality"
    ).first().error_ratio == pytest.approx(error_ratio, rel=1e-3)
    unseen_df = apply_view_schema(
        table(spark, "billed_claims", [{}, {"procedure_code": "?", "provider_id": -1}]),
        "claims",
    )
    predictions = (
        amounts.with_expected_amount(unseen_df, output.read("amount_model"))
        .toPandas()
        .expected_amount
    )
    assert predictions.between(median_amount / 3, median_amount * 3).all()


def test_volume_forecast(spark, large_dir, output):
    pdf = (
        models.claims_volume_forecast(spark, large_dir, output.path)
        .toPandas()
        .sort_values("claim_date")
    )
    daily_df = claims_over_time(Views.read(Tables(spark, large_dir)).claims)
    counts = dict(daily_df.dropna().collect())
    assert list(pdf.claim_date) == [date(2024, 6, day) for day in range(3, 31)]
    assert list(pdf.total_claims) == [
        counts.get(claim_date, 0) for claim_date in pdf.claim_date
    ]
    trailing_mean = (
        sum(
            count
            for claim_date, count in counts.items()
            if date(2024, 5, 6) <= claim_date < models.FORECAST_FROM
        )
        / 28
    )
    error_ratio = (pdf.total_claims - pdf.forecast_claims).abs().mean() / (
        pdf.total_claims - trailing_mean
    ).abs().mean()
    assert error_ratio < 0.3 and output.read(
        "volume_quality"
    ).first().error_ratio == pytest.approx(error_ratio)
    history_only_forecast = volume.forecast_volume(
        daily_df.where(F.col("claim_date") < models.FORECAST_FROM),
        models.FORECAST_FROM,
        28,
    )
    assert_rows_equal(
        history_only_forecast.select("claim_date", "forecast_claims"),
        zip(pdf.claim_date, pdf.forecast_claims),
    )


def test_patient_segments(spark, sample_dir, output):
    mentions = connect_duckdb(sample_dir).sql(f"""
        SELECT patient_id, code[:3] AS category, count(*) AS mentions
        FROM (SELECT DISTINCT claim_id, patient_id, unnest(string_split(diagnosis_codes, '^')) AS code
              FROM {CURRENT_CLAIMS_SUBQUERY})
        WHERE patient_id IS NOT NULL AND code IN {ICD} GROUP BY ALL""")
    counts = (
        mentions.df()
        .pivot(index="patient_id", columns="category", values="mentions")
        .fillna(0)
    )
    result = (
        models.patient_segments(spark, sample_dir, output.path)
        .toPandas()
        .set_index("patient_id")
    )
    assert result.mentions.to_dict() == counts.sum(axis=1).to_dict() and set(
        result.segment
    ) == set(range(12))
    profiles = counts.div(np.linalg.norm(counts, axis=1), axis=0)
    segments = profiles.groupby(result.segment)
    within_cluster_sse = ((profiles - segments.transform("mean")) ** 2).to_numpy().sum()
    assert (
        within_cluster_sse < 0.65 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    for row in output.read("segment_profiles").collect():
        centroid = segments.mean().loc[row.segment]
        assert row.patients == segments.size()[row.segment]
        assert row.mean_profile == pytest.approx(centroid[centroid > 0].to_dict())


def test_linkage_tolerates_changed_fields_and_does_not_merge_household_members(
    spark, tmp_path, output
):
    # Synthetic couples share a last name, address and home phone. The export has typos and changed MRNs and cell phones.
    rng = random.Random(3)
    roster = []
    export = []
    patients = []
    for person_id in range(200):
        household_id = person_id // 2
        first_name = "".join(rng.choices("bdfglmnrstaeiou", k=7))
        details = {
            "last_name": f"Family{household_id}",
            "address_line1": f"{household_id} Elm St",
            "zip": "00001",
        }
        details |= {
            "home_phone": f"555010{household_id:04d}",
            "cell_phone": f"555011{person_id:04d}",
        }
        roster.append(
            {
                "row_id": person_id,
                "mrn": f"M{person_id}",
                "first_name": first_name,
                **details,
            }
        )
        export.append(
            {
                "row_id": person_id,
                "patient_chart_nbr": (
                    f"N{person_id}" if person_id % 5 == 0 else f"m{person_id} "
                ),
                "pat_first_name": (
                    first_name[:-1] if person_id % 7 == 0 else first_name.upper()
                ),
                "pat_last_name": details["last_name"],
                "pat_home_phone": details["home_phone"],
                "pat_home_phone_num": (
                    f"555012{person_id:04d}"
                    if person_id % 11 == 1
                    else details["cell_phone"]
                ),
                "pat_home_addr_line1": details["address_line1"],
                "pat_home_addr_zip": "00001-0002",
                "pat_dob": f"{1930 + person_id % 30}-01-01",
            }
        )
        age = 94 - person_id % 30 if person_id else 20
        patients.append(
            {
                "patient_id": person_id,
                "patient_name": f"Family{household_id}, {first_name}",
                "age": age,
            }
        )
    tables = {
        "patient_roster": roster,
        "enrollment_import": export,
        "patients": patients,
    }
    input_dir = write_tables(tmp_path / "input", tables)

    def run_linkage(**options):
        patient_index = models.patient_record_linkage(
            spark, input_dir, output.path, **options
        ).toPandas()
        return patient_index.pivot(
            index="record_id", columns="source", values="person_id"
        )

    lenient_links = run_linkage(min_chance=0.5)
    default_links = run_linkage()
    assert (
        lenient_links.patient_roster.is_unique
        and lenient_links.patient_roster.equals(lenient_links.enrollment_import)
    )
    # With a new MRN and cell phone, these could be relatives with the same name, so the default threshold leaves them unlinked.
    assert list(
        default_links.index[
            default_links.enrollment_import != default_links.patient_roster
        ]
    ) == [45, 100, 155]
    assert list(
        lenient_links.index[lenient_links.patients != lenient_links.patient_roster]
    ) == [0]
    assert output.read("linkage_weights").count() == len(
        linkage.STARTING_AGREEMENT
    ) * len(linkage.LEVELS)


def make_synthetic_record(
    person_id: int, household_id: int, record_number: int
) -> dict:
    """Build a synthetic record. People with the same ``household_id`` share a last name, home phone and address."""
    person_fields = {
        "mrn": f"m{person_id}",
        "first_name": chr(ord("a") + person_id) * 5,
        "born": f"{1930 + person_id}-01-01",
    }
    person_fields |= {
        "cell_phone": f"555011{person_id:04d}",
        "email": f"p{person_id}@example.org",
    }
    household_fields = {
        "last_name": f"family{household_id}",
        "home_phone": f"555010{household_id:04d}",
        "address": f"00001 {household_id} elm st",
    }
    return {
        "record": f"roster:{person_id:02d}{record_number:02d}",
        **person_fields,
        **household_fields,
    }


def test_records_sharing_all_identifiers_are_paired_once(spark, monkeypatch):
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(linkage, "materialize", materialize_spy)
    rows = [
        make_synthetic_record(person_id, person_id, n)
        for person_id in range(20)
        for n in range(2)
    ]
    persons, _ = linkage.link_records(materialize(spark.createDataFrame(rows)))
    assert_rows_equal(
        persons.select("record", "person_id"),
        [(row["record"], row["record"][:-2] + "00") for row in rows],
    )
    assert max(row_counts) == 20


def test_splitting_skewed_blocks_does_not_change_linkage(spark):
    rows = [
        make_synthetic_record(person_id, person_id // 3, n)
        for person_id in range(12)
        for n in range(60 if person_id == 1 else 2)
    ]
    records = materialize(spark.createDataFrame(rows))
    _, unsplit_weights = linkage.link_records(records)
    with settings(spark, LARGE_TABLE_CONF):
        persons, weights = linkage.link_records(records)
    assert_rows_equal(
        persons.select("record", "person_id"),
        [(row["record"], row["record"][:-2] + "00") for row in rows],
    )
    assert_rows_equal(weights, unsplit_weights)


@pytest.mark.parametrize(
    "job",
    [
        models.readmission_risk_model,
        models.snf_length_of_stay_model,
        models.missing_procedure_model,
        models.expected_amount_model,
    ],
)
def test_model_handles_empty_training_set(spark, hostile_dir, job):
    predictions = (
        job(spark, hostile_dir, held_out_from=date(2000, 1, 1)).toPandas().iloc[:, -1]
    )
    assert len(predictions) > 0
    assert (
        predictions.isna().all()
        if job is models.missing_procedure_model
        else predictions.between(0.1, 100).all()
    )
