"""Check that a hot key (a third of all rows) is spread across tasks and that plans avoid needless reads and shuffles."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimloom import Tables
from claimloom.operators.sequences import with_ordered_window_columns
from claimloom.operators.skew import find_hot_buckets, is_small, join_lookup
from claimloom.plans import claims, enrollment, rosters, stays
from claimloom.session import SMALL_TABLE_BYTES_CONF
from tests.support import (
    LARGE_TABLE_CONF,
    assert_rows_equal,
    get_physical_plan,
    settings,
)

NUM_ROWS = 3000


@pytest.fixture
def huge(spark):
    with settings(
        spark,
        {**LARGE_TABLE_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield


@pytest.fixture(params=[7, None], ids=["hot value", "hot null"])
def skewed(request, spark):
    key = F.when(F.col("id") % 3 == 0, F.lit(request.param)).otherwise(
        F.col("id") % 500
    )
    return spark.range(NUM_ROWS, numPartitions=24).select("id", key.alias("key"))


def _max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_with_different_key_types(
    spark, huge, skewed, how
):
    lookup_df = spark.range(400).select(
        (F.col("id") % 300).cast("int").alias("key"), F.col("id").alias("value")
    )
    joined_df = join_lookup(skewed, lookup_df, ["key"], how)
    assert joined_df.columns == (
        ["id", "key", "value"] if how in ("inner", "left") else ["id", "key"]
    )
    assert_rows_equal(
        joined_df, skewed.join(lookup_df, "key", how).select(*joined_df.columns)
    )


def test_salting_spreads_hot_key_across_partitions(spark, huge, skewed):
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    assert _max_partition_rows(skewed.join(lookup_df, "key", "left")) > NUM_ROWS / 3
    assert _max_partition_rows(join_lookup(skewed, lookup_df, ["key"])) < NUM_ROWS / 4


def test_uniform_keys_are_not_salted(spark, huge):
    assert find_hot_buckets(spark.range(NUM_ROWS), ["id"]) == {}


@pytest.mark.parametrize("keys", [["key"], []])
def test_skew_aware_window_matches_native_window(huge, skewed, keys):
    value = F.when(F.col("id") % 2 == 0, F.col("id"))
    window = Window.partitionBy(*keys).orderBy("id")
    result = with_ordered_window_columns(
        skewed,
        keys,
        ["id"],
        {"total": F.col("id")},
        {"before": value},
        {"after": value},
    )
    expected = skewed.select(
        "*", *(expr.over(window) for expr in (F.sum("id"), F.lag(value), F.lead(value)))
    )
    assert_rows_equal(result, expected)
    assert _max_partition_rows(result.where(F.col("total") >= 0)) < NUM_ROWS / 3


def test_broadcast_requires_known_size_below_threshold(spark, sample_dir):
    tables = Tables(spark, sample_dir)

    def get_join_plan() -> str:
        return get_physical_plan(
            join_lookup(tables["billed_claims"], tables["patients"], ["patient_id"])
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_join_plan()
        with settings(spark, {SMALL_TABLE_BYTES_CONF: "1000"}):
            assert "Broadcast" not in get_join_plan()
    assert not is_small(spark.sparkContext.emptyRDD().toDF("size_unknown int"))


@pytest.mark.parametrize(
    "job",
    [
        claims.claims_review_sample,
        rosters.roster_duplicate_emails,
        enrollment.rpm_device_demand,
    ],
)
def test_top_n_applies_partial_window_group_limit_before_shuffle(
    spark, huge, sample_dir, job
):
    limits = [
        line
        for line in get_physical_plan(job(spark, sample_dir)).splitlines()
        if "WindowGroupLimit" in line
    ]
    assert (
        0
        < sum("Partial" in line for line in limits)
        == sum("Final" in line for line in limits)
    )


def test_unused_columns_are_pruned(spark, sample_dir):
    plan = get_physical_plan(rosters.roster_duplicate_emails(spark, sample_dir))
    assert (
        "email#" in plan and "address_line1" not in plan and "collect_list" not in plan
    )


def test_claim_type_and_year_filters_are_pushed_down(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(stays.monthly_admissions(spark, sample_dir))
    assert "EqualTo(claim_type,Medicare Inpatient Claim)" in plan
    assert "GreaterThanOrEqual(from_dt,2023-01-01)" in plan
