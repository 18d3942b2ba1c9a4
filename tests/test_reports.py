"""Test boundary conditions for the persisted reports and quota alert emails."""

from datetime import timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from rosterlake.leave.alerts import mail_alerts
from rosterlake.leave.status import read_stored_leave_days
from rosterlake.leave.usage import (
    find_high_yearly_leave,
    report_quota_overuse,
    report_upcoming_leave,
)
from rosterlake.staff.headcount import backfill_headcount, report_headcount
from tests.support import (
    day,
    run_with_injected_crashes,
    frame,
    utc_datetime,
    collect_sorted_rows,
    overwrite_table,
)

NEW_YEAR = day("2024-01-01")
RUN_DATE = day("2024-10-01")
YEAR_END = day("2024-12-31")
WEEKDAYS = [
    on for n in range(366) if (on := NEW_YEAR + timedelta(days=n)).weekday() < 5
]
OVERUSE_SCHEMA = (
    "emp_id bigint, leave_count bigint, leave_quota int, used_percent double"
)


def seed_employees_with_leave(warehouse, days_by_employee):
    periods = [
        (emp_id, "Dev", NEW_YEAR, None, 100, "ACTIVE") for emp_id in days_by_employee
    ]
    overwrite_table(warehouse.employment_history, periods)
    leave_keys = [
        (emp_id, date)
        for emp_id, count in days_by_employee.items()
        for date in WEEKDAYS[:count]
    ]
    overwrite_table(
        warehouse.leave_status, [(*key, "ACTIVE", NEW_YEAR) for key in leave_keys]
    )
    overwrite_table(
        warehouse.holiday_calendar, [(date, "Holiday", 2024) for date in WEEKDAYS[-8:]]
    )


def register_corrupt_file(table, folder):
    # Simulate corruption with a plain text file that has a .parquet extension.
    (folder / "broken.parquet").write_text("this is no Parquet file")
    table.adopt(str(folder / "broken.parquet"))


def mails(warehouse, year):
    files = Path(warehouse.mails, f"year={year}").rglob("*.txt")
    return sorted(line for file in files for line in file.read_text().splitlines())


def test_headcount_includes_period_ending_today_only_at_midnight(warehouse):
    overwrite_table(
        warehouse.employment_history, [(1, "Dev", NEW_YEAR, RUN_DATE, 100, "INACTIVE")]
    )
    assert collect_sorted_rows(
        report_headcount(warehouse, utc_datetime("2024-10-01 00:00"))
    ) == [("Dev", 1)]
    assert (
        collect_sorted_rows(
            report_headcount(warehouse, utc_datetime("2024-10-01 07:00"))
        )
        == []
    )


def test_backfill_overwrites_only_requested_date_range(warehouse):
    days = [day("2023-12-31") + timedelta(days=n) for n in range(3)]
    overwrite_table(
        warehouse.employment_history, [(1, "Dev", days[0], None, 100, "ACTIVE")]
    )
    backfill_headcount(warehouse, days[0], days[2])
    prior_year_files = warehouse.daily_headcount.read(
        lambda year: year == "2023"
    ).inputFiles()
    overwrite_table(
        warehouse.employment_history, [(1, "Lead", days[0], None, 100, "ACTIVE")]
    )
    backfill_headcount(warehouse, days[2], days[2])
    report = warehouse.daily_headcount.read()
    assert collect_sorted_rows(report) == [
        (days[0], "Dev", 1),
        (days[1], "Dev", 1),
        (days[2], "Lead", 1),
    ]
    assert set(prior_year_files) < set(report.inputFiles())


def test_high_leave_threshold_is_21_of_254_working_days(warehouse):
    seed_employees_with_leave(warehouse, {1: 20, 2: 21})
    leave = read_stored_leave_days(warehouse, 2024, 2024)
    holidays = warehouse.holiday_calendar.read()
    history = warehouse.employment_history.read()
    assert collect_sorted_rows(find_high_yearly_leave(leave, holidays, history)) == [
        (2, 2024, 21, 254)
    ]
    assert collect_sorted_rows(
        report_upcoming_leave(warehouse, NEW_YEAR, YEAR_END)
    ) == [(2, 21)]


def test_existing_report_is_preserved_when_input_is_corrupt(warehouse, tmp_path):
    overwrite_table(warehouse.upcoming_leave_report, [(1, 30)])
    overwrite_table(
        warehouse.employment_history, [(1, "Dev", NEW_YEAR, None, 100, "ACTIVE")]
    )
    register_corrupt_file(warehouse.leave_status, tmp_path)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        report_upcoming_leave(warehouse, RUN_DATE, YEAR_END)
    assert collect_sorted_rows(warehouse.upcoming_leave_report.read()) == [(1, 30)]


def test_overuse_report_starts_at_80_percent_and_sorts_descending(warehouse):
    seed_employees_with_leave(warehouse, {1: 11, 2: 12, 3: 18, 4: 1, 5: 1})
    overwrite_table(
        warehouse.leave_quota,
        [(1, 2024, 15), (2, 2024, 15), (3, 2024, 15), (4, 2024, 0)],
    )
    report_rows = report_quota_overuse(warehouse, 2024, RUN_DATE).collect()
    assert report_rows == [(3, 18, 15, 120.0), (2, 12, 15, 80.0)]


def test_alert_is_sent_exactly_once_per_employee_and_year_despite_crashes(
    spark, warehouse
):
    template = (
        "Dear Manager, Employee with ID {} has used {} % of their leave quota in {}."
    )
    october_overuse = frame(spark, OVERUSE_SCHEMA, [(7, 12, 15, 80.0)])
    alerts = run_with_injected_crashes(
        lambda: mail_alerts(warehouse, october_overuse, 2024, RUN_DATE)
    )
    assert collect_sorted_rows(alerts) == [(7, 2024, template.format(7, "80.0", 2024))]

    november_overuse = frame(
        spark, OVERUSE_SCHEMA, [(7, 15, 15, 100.0), (8, 5, 6, 500 / 6)]
    )
    for _ in range(2):
        mail_alerts(warehouse, november_overuse, 2024, day("2024-11-01"))
    mail_alerts(warehouse, october_overuse, 2025, day("2025-10-01"))
    assert mails(warehouse, 2024) == [
        template.format(7, "80.0", 2024),
        template.format(8, "83.33", 2024),
    ]
    assert mails(warehouse, 2025) == [template.format(7, "80.0", 2025)]
    assert warehouse.alert_ledger.read().count() == 3


def test_corrupt_alert_ledger_is_not_treated_as_empty(spark, warehouse, tmp_path):
    register_corrupt_file(warehouse.alert_ledger, tmp_path)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        mail_alerts(
            warehouse, frame(spark, OVERUSE_SCHEMA, [(7, 12, 15, 80.0)]), 2024, RUN_DATE
        )
    assert mails(warehouse, 2024) == []
