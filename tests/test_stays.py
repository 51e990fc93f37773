"""Tests for stay rules, using member scenarios with hand-calculated expected results."""

from datetime import timedelta

import pytest

from claimloom import Mode
from claimloom.plans.stays import snf_stay_analysis, snf_top_providers, stay_cohort
from claimloom.stays import cohort, gaps, histories, measures, transfers, utilization
from claimloom.stays.kinds import INPATIENT_CLAIM_TYPE, SNF
from tests.support import assert_rows_equal, day, table

# Maps each member ID to (provider NPI, inpatient stays, SNF stay).
MEMBER_SCENARIOS = {
    "gaps of 2 and -30": ("1", ["01-01 01-05", "02-01 02-06"], "01-07 01-17"),
    "gap of 3": ("1", ["03-01 03-04"], "03-07 03-27"),
    "gap of 4": ("1", ["04-01 04-03"], "04-07 04-12"),
    "SNF months before hospital": ("2", ["09-01 09-03"], "05-01 05-06"),
    "gap of 30": ("2", ["06-01 06-02"], "07-02 07-10"),
    "back on day 30": ("2", ["08-01 08-02", "09-08 09-10"], "08-02 08-09"),
}


def _make_claim(claim_type: str, date_range: str, **fields) -> dict:
    start, end = map(day, date_range.split())
    return {"claim_type": claim_type, "from_dt": start, "thru_dt": end, **fields}


def _make_stays_df(spark, claims):
    return table(
        spark,
        "stays",
        [{"stay_id": stay_id, **claim} for stay_id, claim in enumerate(claims)],
        mbi="m",
    )


@pytest.fixture(scope="module")
def members(spark):
    claims = [
        _make_claim(claim_type, date_range, mbi=mbi, pcp_npi=provider)
        for mbi, (provider, inpatient_stays, snf_stay) in MEMBER_SCENARIOS.items()
        for claim_type, date_range in [
            *((INPATIENT_CLAIM_TYPE, date_range) for date_range in inpatient_stays),
            (SNF, snf_stay),
        ]
    ]
    return _make_stays_df(spark, claims).checkpoint()


@pytest.mark.parametrize(
    ("mode", "rate", "mean_stay", "providers"),
    [
        (Mode.AS_WRITTEN, (4, 1, 25.0), 59 / 6, [("1", 1, 2, 0), ("2", 2, 2, 1)]),
        (Mode.INTENDED, (3, 2, 66.67), 37 / 3, [("1", 1, 2, 1), ("2", 2, 1, 1)]),
    ],
)
def test_measures(members, mode, rate, mean_stay, providers):
    assert_rows_equal(measures.readmission_rate(members, mode), [rate])
    assert_rows_equal(measures.average_length_of_stay(members, mode), [(mean_stay,)])
    assert_rows_equal(measures.count_provider_readmissions(members, mode), providers)


@pytest.mark.parametrize("mode", Mode)
def test_year_filter_applies_only_to_snf_stay(spark, mode):
    next_year_date = day("12-31") + timedelta(5)
    stays_df = _make_stays_df(
        spark,
        [
            _make_claim(INPATIENT_CLAIM_TYPE, "12-20 12-29"),
            _make_claim(SNF, "12-30 12-30") | {"thru_dt": next_year_date},
        ],
    )
    assert_rows_equal(measures.readmission_rate(stays_df, mode, 2023), [(1, 0, 0.0)])
    assert_rows_equal(measures.readmission_rate(stays_df, mode, 2024), [(0, 0, None)])
    assert_rows_equal(measures.average_length_of_stay(stays_df, mode, 2024), [(6.0,)])


@pytest.mark.parametrize("mode", Mode)
def test_inpatient_stays_outside_eligibility_are_excluded(spark, members, mode):
    periods = [
        {
            "mbi": "gaps of 2 and -30",
            "elig_start": day("01-01"),
            "elig_end": day("01-31"),
        }
    ]
    rate_df = measures.readmission_rate(
        members, mode, eligibility=table(spark, "eligibility", periods)
    )
    assert_rows_equal(rate_df, [(1, 0, 0.0)])


def test_same_day_index_stay_is_not_counted_as_readmission(spark):
    stays_df = _make_stays_df(
        spark,
        [
            _make_claim(INPATIENT_CLAIM_TYPE, "01-05 01-05"),
            _make_claim(SNF, "01-05 01-05"),
        ],
    )
    assert_rows_equal(
        transfers.find_snf_transfers(stays_df).select(
            "stay_id", "gap_days", "readmitted"
        ),
        [(1, 0, False)],
    )


def test_claim_spanning_adjacent_eligibility_periods_is_excluded(spark):
    periods = [
        {"elig_start": day("01-01"), "elig_end": day("01-31")},
        {"elig_start": day("02-01")},
        {},
    ]
    eligibility_df = table(spark, "eligibility", periods, mbi="m")
    stays_df = _make_stays_df(
        spark,
        [
            _make_claim(SNF, date_range)
            for date_range in ("01-01 01-31", "01-30 02-02", "12-31 02-01")
        ],
    )
    assert_rows_equal(
        cohort.filter_within_eligibility(stays_df, eligibility_df).select("stay_id"),
        [(0,), (2,)],
    )
    assert_rows_equal(
        cohort.merge_coverage_spans(eligibility_df),
        [("m", day("01-01"), None, 2, None)],
    )


def test_readmission_chains_break_ties_by_id_and_avoid_same_day_cycles(spark):
    date_ranges = [
        "01-01 01-05",
        "01-05 01-05",
        "01-05 01-05",
        "02-04 02-06",
        "03-09 03-09",
    ]
    chains_df = histories.build_readmission_chains(
        _make_stays_df(
            spark,
            [
                _make_claim(INPATIENT_CLAIM_TYPE, date_range)
                for date_range in date_ranges
            ],
        )
    )
    assert_rows_equal(
        chains_df.drop("mbi"),
        [(0, None, 0, 0), (1, 0, 0, 1), (2, 0, 0, 1), (3, 0, 0, 1), (4, None, 4, 0)],
    )


def test_stay_pairs_and_chains_for_member_with_daily_claims(spark):
    claim_dates = [day("01-01") + timedelta(offset) for offset in range(500)]
    claims = [
        {"claim_type": claim_type, "from_dt": claim_date, "thru_dt": claim_date}
        for claim_type in (INPATIENT_CLAIM_TYPE, SNF)
        for claim_date in claim_dates
    ]
    stays_df = _make_stays_df(spark, claims)
    assert_rows_equal(
        gaps.count_stay_pairs(stays_df),
        [("m", gap, 500 - abs(gap)) for gap in range(-499, 500)],
    )
    chains_df = histories.build_readmission_chains(stays_df).select(
        "stay_id", "index_stay_id", "depth"
    )
    assert_rows_equal(chains_df, [(i, 0, i) for i in range(500)])


def test_admissions_by_quarter(members):
    expected = [
        ("1", day("01-01"), 3),
        ("1", day("04-01"), 1),
        ("2", day("04-01"), 1),
        ("2", day("07-01"), 3),
    ]
    assert_rows_equal(
        utilization.compute_admissions_trend(members, "quarter"), expected
    )


def test_analysis_and_cohort_jobs_write_the_same_cohort(spark, hostile_dir, output):
    outcomes_df = stay_cohort(spark, hostile_dir, output.path)
    cohort_df = output.read("stay_cohort")
    assert cohort_df.count() + output.read("removed_stays").count() == sum(
        row.copies for row in outcomes_df.collect()
    )
    snf_stay_analysis(spark, hostile_dir, output.path)
    assert_rows_equal(output.read("stay_cohort"), cohort_df)
    assert_rows_equal(
        output.read("snf_top_providers"), snf_top_providers(spark, hostile_dir)
    )
