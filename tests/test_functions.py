from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from rosterlake.functions.columns import first_failed_rule
from rosterlake.functions.dates import as_utc, epoch_day, parse_day, utc_day
from rosterlake.functions.text import parse_id, format_percent, tokens
from rosterlake.leave.workdays import count_weekdays
from tests.support import day, frame, utc_datetime


@pytest.fixture
def assert_maps(spark):
    """Return a helper asserting that an expression maps each input key in `expected` to its value."""

    def check(schema, expression, expected):
        rows = [key if isinstance(key, tuple) else (key,) for key in expected]
        values = (
            frame(spark, schema, rows)
            .select(expression)
            .toArrow()
            .column(0)
            .to_pylist()
        )
        assert dict(zip(expected, values, strict=True)) == expected

    return check


def test_parse_id_accepts_up_to_18_ascii_digits_with_optional_space_padding(
    assert_maps,
):
    valid = {"5583010000": 5_583_010_000, " 007 ": 7, "9" * 18: 10**18 - 1}
    invalid = [None, "", "E-7", "-7", "+7", "7 7", "7.0", "\t7", "7\n", "٧", "1" * 19]
    assert_maps("text string", parse_id("text"), valid | dict.fromkeys(invalid))


def test_parse_day_accepts_unpadded_dates_and_rejects_invalid_input(assert_maps):
    valid = {"2024-3-5": day("2024-03-05"), "2024-02-29": day("2024-02-29")}
    invalid = [
        None,
        "",
        "tbd",
        "2023-2-29",
        "05/03/2024",
        "2024-3",
        " 2024-3-5",
        "2024-3-5T00",
    ]
    assert_maps("text string", parse_day("text"), valid | dict.fromkeys(invalid))


def test_epoch_day_floors_unix_seconds_to_date(assert_maps):
    expected = {
        -1: day("1969-12-31"),
        86_399: day("1970-01-01"),
        2**63 - 1: None,
        None: None,
    }
    assert_maps("seconds bigint", epoch_day("seconds"), expected)


def test_utc_day_ignores_session_timezone(assert_maps):
    expected = {
        utc_datetime("2024-09-30 23:59:59"): day("2024-09-30"),
        utc_datetime("2024-10-01 00:00:00"): day("2024-10-01"),
    }
    assert_maps("at timestamp", utc_day("at"), expected)


def test_naive_datetime_is_treated_as_utc():
    utc_time = datetime(2024, 10, 1, 7, tzinfo=UTC)
    assert as_utc(datetime(2024, 10, 1, 7)) == utc_time
    assert as_utc(utc_time.astimezone(timezone(timedelta(hours=-8)))).day == 1


def test_count_weekdays_matches_brute_force_count(assert_maps):
    days = [day("1969-12-24") + timedelta(days=n) for n in range(20)]
    expected = {
        (start, end): sum(start <= dt <= end and dt.weekday() < 5 for dt in days)
        for start in days[:8]
        for end in days[7:]
    }
    assert_maps("a date, b date", count_weekdays(F.col("a"), F.col("b")), expected)


def test_format_percent_rounds_half_up_and_trims_zero_in_second_decimal(assert_maps):
    expected = {(12, 15): "80.0", (7, 8): "87.5", (5, 6): "83.33", (29, 32): "90.63"}
    expected |= {(3, 3): "100.0", (201, 20_000): "1.01"}
    assert_maps("part bigint, whole int", format_percent("part", "whole"), expected)


def test_tokens_are_lowercased_runs_of_letters_and_digits(assert_maps):
    expected = {"": [], "A1_b\tÉté, Слово🙂x": ["a1", "b", "été", "слово", "x"]}
    assert_maps("text string", tokens("text"), expected)


def test_first_failed_rule_returns_first_false_or_null_rule(assert_maps):
    rules = {"small": F.col("n") > 0, "odd": F.col("n") % 2 == 0}
    assert_maps(
        "n int",
        first_failed_rule(rules),
        {-1: "small", None: "small", 1: "odd", 2: None},
    )
