"""Test reports on small synthetic datasets against hand-calculated results."""

import json

import pytest

from rosterlake.conduct.strikes import strike_evidence, strike_salary_run
from rosterlake.conduct.timeline import cooldown_salary_table
from rosterlake.conduct.wording import message_vocabulary
from rosterlake.leave.liability import leave_liability
from rosterlake.models.absence import absence_forecast
from rosterlake.quality.audits import strike_table_drift
from rosterlake.quality.deliveries import daily_delivery_check
from rosterlake.sources.topic import parse_messages, get_rejected_records
from tests.support import (
    assert_results_equal,
    day,
    frame,
    utc_datetime,
    collect_sorted_rows,
    write_extract,
)

HIRED = day("2020-01-01")
AUGUST = utc_datetime("2024-08-01")


def employed(*emp_ids, salary=1000, designation="Dev"):
    return [(emp_id, designation, HIRED, None, salary, "ACTIVE") for emp_id in emp_ids]


def left(emp_id):
    return (emp_id, "Dev", HIRED, day("2024-01-01"), 1000, "INACTIVE")


def flagged(sender, *month_days):
    return [
        (sender, 99, "grax", utc_datetime(f"2024-{month_day}"), True)
        for month_day in month_days
    ]


def test_strike_evidence_lists_counted_messages_with_expiry_only_for_non_final_strikes(
    spark, tmp_path
):
    september_days = [f"09-{day_of_month:02}" for day_of_month in range(1, 13)]
    messages = [
        *flagged(1, "08-30", "08-31", "09-20"),
        *flagged(2, *september_days),
        *flagged(4, "09-05"),
    ]
    messages += [
        *flagged(6, "09-05"),
        (5, 99, "fine", utc_datetime("2024-09-05"), False),
    ]
    extract_dir = write_extract(
        tmp_path,
        employment_history=[*employed(1, 2, 3, 4, 5), left(6)],
        message_history=messages,
        strike_state=[
            (3, 1000, 10, AUGUST),
            (4, 1000, 10, AUGUST),
            (5, 1000, 9, AUGUST),
        ],
    )
    evidence_df = strike_evidence(spark, extract_dir)
    columns = (
        "emp_id sent_at num_of_strikes already_final strike_no reached_limit expires_on"
    )
    assert collect_sorted_rows(evidence_df.select(columns.split())) == [
        (1, utc_datetime("2024-08-31"), 2, False, 1, False, day("2024-10-02")),
        (1, utc_datetime("2024-09-20"), 2, False, 2, False, day("2024-10-22")),
        *[
            (2, utc_datetime(f"2024-09-0{n}"), 10, False, n, False, None)
            for n in range(1, 10)
        ],
        (2, utc_datetime("2024-09-10"), 10, False, 10, True, None),
        (2, utc_datetime("2024-09-11"), 10, False, None, False, None),
        (2, utc_datetime("2024-09-12"), 10, False, None, False, None),
        (3, None, 10, True, None, False, None),
        (4, utc_datetime("2024-09-05"), 10, True, 1, False, None),
    ]
    salaries_df = strike_salary_run(spark, extract_dir).filter("num_of_strikes > 0")
    strike_counts_df = evidence_df.select("emp_id", "num_of_strikes").distinct()
    assert collect_sorted_rows(strike_counts_df) == collect_sorted_rows(
        salaries_df.select("sender", "num_of_strikes")
    )


def test_cooldown_removes_one_strike_per_month_unless_limit_reached(spark, tmp_path):
    messages = [
        *flagged(1, *["08-15"] * 4),
        *flagged(2, *["04-15"] * 10),
        *flagged(3, "09-30"),
    ]
    messages += [*flagged(4, *["08-31"] * 9, "09-01", "10-02")]
    history = employed(1, 2, 3, 4)
    extract_dir = write_extract(
        tmp_path, employment_history=history, message_history=messages
    )
    salaries_df = cooldown_salary_table(spark, extract_dir)
    columns = [
        "emp_id",
        "num_of_strikes",
        "round(current_salary)",
        "round(strike3)",
        "status",
    ]
    assert collect_sorted_rows(salaries_df.selectExpr(columns)) == [
        (1, 2, 810, None, "ACTIVE"),
        (2, 10, 349, 729, "INACTIVE"),
        (3, 0, 1000, None, "ACTIVE"),
        (4, 8, 430, 729, "ACTIVE"),
    ]


def test_drift_audit_classifies_mismatches_and_omits_consistent_rows(spark, tmp_path):
    strike_counts = {2: 10, 3: 4, 4: 0, 5: 1, 6: 1, 7: 10}
    state_rows = [
        (sender, 900 if sender == 4 else 1000, n, AUGUST)
        for sender, n in strike_counts.items()
    ]
    history = [*employed(1, 2, 4, 5, 6), left(3), left(7)]
    extract_dir = write_extract(
        tmp_path, employment_history=history, strike_state=[*state_rows, state_rows[3]]
    )
    assert collect_sorted_rows(strike_table_drift(spark, extract_dir)) == [
        (1, "untracked", None, None, 1000),
        (2, "not_deactivated", 10, 1000, 1000),
        (3, "has_left", 4, 1000, None),
        (4, "stale_salary", 0, 900, 1000),
        (5, "tracked_twice", 1, 1000, 1000),
    ]


def test_vocabulary_counts_are_case_insensitive(spark, tmp_path):
    first_ts = utc_datetime("2024-05-01")
    last_ts = utc_datetime("2024-06-01")
    messages = [
        (1, 2, "Hi, hi! UNGRAXED", first_ts, True),
        (1, 2, "hi-fi", last_ts, False),
    ]
    extract_dir = write_extract(
        tmp_path, message_history=messages, reserved_words=[("Grax",)]
    )
    assert collect_sorted_rows(message_vocabulary(spark, extract_dir)) == [
        ("fi", 1, last_ts, last_ts, False),
        ("hi", 3, first_ts, last_ts, False),
        ("ungraxed", 1, first_ts, first_ts, True),
    ]


def test_delivery_check_reports_volume_anomalies_and_missing_deliveries(
    spark, tmp_path
):
    row_counts = {"09-28": 4, "09-29": 1, "10-01": 8}
    employee_rows = [
        ("Al", 30, "1", day(f"2024-{month_day}"))
        for month_day, count in row_counts.items()
        for _ in range(count)
    ]
    leave_rows = [(1, "2024-12-24", "ACTIVE", day("2024-10-01"))]
    extract_dir = write_extract(
        tmp_path, employee_feed=employee_rows, leave_feed=leave_rows
    )
    dates = [
        day(f"2024-{month_day}") for month_day in ("09-28", "09-29", "09-30", "10-01")
    ]
    assert collect_sorted_rows(daily_delivery_check(spark, extract_dir)) == [
        ("employee_feed", dates[0], 4, None, "ok"),
        ("employee_feed", dates[1], 1, 4.0, "small"),
        ("employee_feed", dates[2], 0, 2.5, "missing"),
        ("employee_feed", dates[3], 8, 2.5, "large"),
        ("leave_feed", dates[3], 1, None, "ok"),
        *[("timeframe_feed", due_date, 0, None, "missing") for due_date in dates],
    ]


def test_unused_leave_is_valued_at_working_day_rate(spark, tmp_path):
    # 2024 has 262 weekdays, so with one holiday a salary of 26,100 gives a daily rate of 100.
    leave_requests = [
        (1, "2024-03-04"),
        (1, "2024-03-09"),
        (1, "2024-05-01"),
        (1, "2024-12-02"),
    ]
    leave_requests += [(2, "2024-03-04"), (2, "2024-03-05")]
    extract_dir = write_extract(
        tmp_path,
        employment_history=[*employed(1, 2, 3, salary=26_100), left(4)],
        holiday_feed=[("May Day", day("2024-05-01"), HIRED)],
        quota_feed=[(1, 10, 2024, HIRED), (2, 1, 2024, HIRED), (4, 30, 2024, HIRED)],
        leave_feed=[(*request, "ACTIVE", HIRED) for request in leave_requests],
    )
    assert collect_sorted_rows(leave_liability(spark, extract_dir)) == [
        ("Dev", 3, 1, 9, 900.0)
    ]


def test_forecast_is_unchanged_by_late_request_for_day_without_other_absences(
    spark, tmp_path_factory
):
    advance_requests = [
        (
            emp_id,
            f"2024-{month}-{day_of_month}",
            "ACTIVE",
            day(f"2024-0{month - emp_id % 2}-01"),
        )
        for month in (6, 7, 8, 9)
        for day_of_month in range(2, 20)
        for emp_id in range(day_of_month * month % 7 + 1)
    ]
    late_request = (1, "2024-07-24", "ACTIVE", day("2024-09-20"))
    baseline_df, with_late_request_df = (
        absence_forecast(
            spark,
            write_extract(tmp_path_factory.mktemp("leave"), leave_feed=leave_rows),
        )
        for leave_rows in (advance_requests, [*advance_requests, late_request])
    )
    assert_results_equal(baseline_df, with_late_request_df.toArrow())


@pytest.mark.parametrize(
    "tail", [",null]", ",{0}]", ",null] junk", ',{{"sender":"."}}]', ",{0}"]
)
def test_rejects_payload_with_trailing_content_after_json_object(spark, tail):
    message = json.dumps(
        {"sender": "1", "receiver": "2", "message": "hi", "timestamp": 1}
    )
    records_df = frame(
        spark, "message_topic", [(0, 0, AUGUST, message + tail.format(message))]
    )
    assert collect_sorted_rows(parse_messages(records_df)) == []
    assert collect_sorted_rows(get_rejected_records(records_df).select("reason")) == [
        ("not_object",)
    ]
