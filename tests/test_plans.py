"""Check that jobs limit scans of their large table and avoid work that is quadratic in a member's days."""

import pytest
from pyspark.sql import functions as F

from claimloom.plans import claims, enrollment, stays
from claimloom.plans.steps import stays as stay_steps
from claimloom.stays.histories import build_readmission_chains
from claimloom.stays.kinds import INPATIENT_CLAIM_TYPE
from tests.support import LARGE_TABLE_CONF, get_physical_plan, recorded_scans, settings


@pytest.mark.parametrize(
    ("job", "table", "most"),
    [
        (claims.claims_audit, "claims", 1),
        (enrollment.care_enrollment, "enrollment_import", 1),
        (stays.stay_cohort, "stays", 3),
    ],
)
def test_raw_table_scan_count_is_bounded_without_broadcast(
    spark, hostile_dir, job, table, most
):
    with settings(spark, LARGE_TABLE_CONF), recorded_scans(spark) as scans:
        job(spark, hostile_dir).collect()
    assert 1 <= sum(path.endswith(f"/{table}.parquet") for path in scans) <= most


@pytest.mark.parametrize(
    "step", [stay_steps.discharged_per_provider, stay_steps.busiest_providers]
)
def test_provider_counts_avoid_python_udfs_and_explode(spark, hostile_dir, step):
    plan = get_physical_plan(step(spark, hostile_dir))
    assert not any(
        operator in plan for operator in ("Python", "Pandas", "Arrow", "Generate")
    )


def test_long_readmission_chain_resolves_to_index_stay(spark):
    day = F.date_from_unix_date(F.col("id").cast("int"))
    columns = {
        "stay_id": F.col("id"),
        "mbi": F.lit("m"),
        "claim_type": F.lit(INPATIENT_CLAIM_TYPE),
    }
    columns |= {"from_dt": day, "thru_dt": day}
    chains = build_readmission_chains(spark.range(50_000).withColumns(columns))
    assert chains.where("depth = stay_id AND index_stay_id = 0").count() == 50_000
