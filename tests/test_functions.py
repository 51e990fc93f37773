"""Tests for column functions on hand-picked values. Phone numbers, addresses and emails are synthetic."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from claimloom.functions import codes, contact, dates, numbers, programs, text

CASES = {
    "principal_code": (
        codes.principal_code,
        {"J45^R05": "J45", "I10": "I10", "^R05": "", "": "", None: None},
    ),
    "claim_codes": (
        codes.claim_codes,
        {"^A^^ B^A": ["A", " B", "A"], "": [], None: None},
    ),
    "normalize_code": (
        codes.normalize_code,
        {" j45.9-": "J459", "é1": "1", ".": "", None: None},
    ),
    "squeeze_codes": (
        codes.squeeze_codes,
        {"A,,, B": "A,B", "A, ,B": "A,,B", None: None},
    ),
    "canonical_codes": (
        codes.canonical_codes,
        {"B, A,,B,": "A, B", ",": "", None: None},
    ),
    "canonical_codes keeping empty ones": (
        lambda column: codes.canonical_codes(column, keep_empty=True),
        {"I10,,,,": ", I10", "I10": "I10"},
    ),
    "code_count": (
        codes.code_count,
        {"I10": 1, "I10, I10": 2, "": 1, ",": 2, None: None},
    ),
    "is_blank": (
        text.is_blank,
        {None: True, "": True, "  ": True, "\t": False, "a": False},
    ),
    "is_empty": (text.is_empty, {None: True, "": True, " ": False}),
    "fill_blank": (text.fill_blank, {None: "N/A", " ": "N/A", " 7": " 7"}),
    "capitalize_first": (
        text.capitalize_first,
        {"mARY aNN": "Mary ann", "éVA": "Éva", " AL": " al", "": "", None: None},
    ),
    "split_name": (
        lambda column: F.array(*text.split_name(column)),
        {
            "Pat Van Lee": ["Pat", "Van Lee"],
            "Pat": ["Pat", None],
            "Pat ": ["Pat", ""],
            None: [None, None],
        },
    ),
    "full_name": (
        lambda column: text.full_name(F.lit("Pat"), column),
        {"Lee": "Pat Lee", None: None},
    ),
    "strip_phone": (
        contact.strip_phone,
        {"(555) 010-1234": "5550101234", "+1 555.010": "+1555.010"},
    ),
    "phone_digits": (
        contact.phone_digits,
        {"+1 555.010 x2": "15550102", "none": None, None: None},
    ),
    "phone_key": (
        contact.phone_key,
        {"555.010.1234": "5550101234", "555.010.1234 x2": None},
    ),
    "email_key": (
        contact.email_key,
        {" A@Example.com ": "a@example.com", "none": None},
    ),
    "preferred_phone": (
        lambda column: contact.preferred_phone(column, F.lit("home")),
        {"555-011": "555-011", " ": "home", None: "home"},
    ),
    "combine_address": (
        lambda column: contact.combine_address(F.lit("1 Main St"), column),
        {"Apt 2": "1 Main St\r\nApt 2", None: "1 Main St\r\n"},
    ),
    "fill_email": (
        lambda column: contact.fill_email(F.lit(""), column, "box", "example.org"),
        {"M1": "box+M1@example.org", None: "box+@example.org"},
    ),
    "parse_date": (
        dates.parse_date,
        {
            "2023/03/04": date(2023, 4, 3),
            "2024/29/2": date(2024, 2, 29),
            "2023/1/12": date(2023, 12, 1),
        }
        | dict.fromkeys(
            [
                "2023/31/02",
                "2023/29/2",
                "2023/1/13",
                "2023/0/1",
                "0000/1/1",
                "23/1/1",
                "2023/001/1",
            ]
        )
        | dict.fromkeys(
            ["2023/1/1 ", " 2023/1/1", "2023/1/1\n", "2023-01-01", "n/a", "", None]
        ),
    ),
    "parse_date with a pattern": (
        lambda column: dates.parse_date(column, "M/d/yyyy"),
        {"3/4/2023": date(2023, 3, 4), "13/4/2023": None},
    ),
    "repair_date": (
        lambda column: dates.repair_date(column, F.lit("2023/9/9")),
        {
            "2023/1/1": date(2023, 1, 1),
            "see next column": date(2023, 9, 9),
            None: date(2023, 9, 9),
        },
    ),
    "ccm_flag": (
        lambda column: programs.ccm_flag(codes.code_set(column)),
        {"A,B": "CCM", "A,A": None, None: None},
    ),
    "rpm_flag keeping the current value": (
        lambda column: programs.rpm_flag(codes.code_set(column), F.lit("old")),
        {"A": "RPM", "": "old", None: "old"},
    ),
    "monitoring_reason": (
        programs.monitoring_reason,
        {"RPM": "Monitoring Physiological Data", None: None},
    ),
    "assign_device": (
        programs.assign_device,
        {
            "Oxygen Satuation": "Pulse Oximeter",
            "Oxygen Saturation": None,
            "Weight": None,
            None: None,
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_function(spark, name):
    function, expected = CASES[name]
    input_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("value"))
    assert dict(input_df.select("value", function("value")).collect()) == expected


def test_concat_codes_propagates_null_unless_nulls_are_skipped(spark):
    columns = F.lit("A"), F.lit(None).cast("string"), F.lit("")
    row = (
        spark.range(1)
        .select(
            codes.concat_codes(*columns), codes.concat_codes(*columns, skip_nulls=True)
        )
        .first()
    )
    assert row == (None, "A,")


def test_strict_parse_date_reports_invalid_value_and_allows_null(spark):
    assert spark.range(1).select(
        dates.parse_date(F.lit(None).cast("string"), strict=True)
    ).first() == (None,)
    with pytest.raises(SparkRuntimeException, match="not a date: 2023/31/02"):
        spark.range(1).select(
            dates.parse_date(F.lit("2023/31/02"), strict=True)
        ).collect()


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [(1, 32, 3.12), (3, 32, 9.38), (107, 4000, 2.68), (2, 3, 66.67), (1, 0, None)],
)
def test_percent_rounds_half_to_even(spark, part, whole, expected):
    assert spark.range(1).select(
        numbers.percent(F.lit(part), F.lit(whole), 2)
    ).first() == (expected,)


def test_enrollment_date_defaults_to_today(spark):
    is_today = dates.enrollment_date() == F.current_date().cast("string")
    assert spark.range(1).select(
        is_today, dates.enrollment_date(date(2024, 7, 1))
    ).first() == (True, "2024-07-01")
