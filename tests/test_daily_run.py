import shutil
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from rosterlake.plans import daily_run
from rosterlake.plans.daily_run import (
    HOLIDAY_JOB,
    LOAD_JOBS,
    QUOTA_ALERT_JOB,
    QUOTA_OVERUSE_JOB,
    QUOTA_JOB,
    REPORT_JOBS,
    build_jobs,
    latest_run_time,
    run_due_jobs,
)
from rosterlake.sources.feeds import EMPLOYEE, HOLIDAY, LEAVE, QUOTA, TIMEFRAME
from tests.support import day, deliver_csv, utc_datetime, overwrite_table

RUN_TIME = utc_datetime("2024-10-01 07:00")


def test_monthly_and_yearly_jobs_are_skipped_off_schedule_unless_table_is_missing(
    warehouse,
):
    def get_skipped_jobs(run_date):
        return {
            job.name
            for job in build_jobs(warehouse, utc_datetime(f"{run_date} 07:00"))
            if not job.due
        }

    assert get_skipped_jobs("2024-10-02") == {QUOTA_OVERUSE_JOB, QUOTA_ALERT_JOB}
    overwrite_table(warehouse.holiday_calendar, [(day("2024-01-01"), "New Year", 2024)])
    overwrite_table(warehouse.leave_quota, [(1, 2024, 20)])
    assert get_skipped_jobs("2024-10-02") == {
        HOLIDAY_JOB,
        QUOTA_JOB,
        QUOTA_OVERUSE_JOB,
        QUOTA_ALERT_JOB,
    }
    assert get_skipped_jobs("2024-11-01") == {HOLIDAY_JOB, QUOTA_JOB}
    assert get_skipped_jobs("2025-01-01") == set()


def test_late_start_uses_latest_scheduled_run_time():
    assert latest_run_time(RUN_TIME) == RUN_TIME
    assert latest_run_time(utc_datetime("2024-10-02 06:59")) == RUN_TIME


def test_failure_blocks_downstream_jobs_and_restart_skips_completed_jobs(warehouse):
    # A single synthetic employee who uses their entire one-day leave quota.
    line_by_feed = {
        EMPLOYEE: "Al,30,1",
        TIMEFRAME: "1,Dev,0,,100",
        HOLIDAY: "New Year,2024-1-1",
        QUOTA: "1,1,2024",
        LEAVE: "1,2024-3-1,ACTIVE",
    }
    for feed, line in line_by_feed.items():
        deliver_csv(warehouse.drop_folder(feed), "delivery.csv", line)

    with patch.object(
        daily_run, "load_leave", Mock(side_effect=OSError)
    ), pytest.raises(OSError):
        run_due_jobs(warehouse, RUN_TIME)
    assert warehouse.leave_quota.exists()
    assert not warehouse.active_headcount_report.exists()

    with patch.object(daily_run, "load_quotas", Mock(side_effect=AssertionError)):
        counts = run_due_jobs(warehouse, RUN_TIME)
        assert run_due_jobs(warehouse, RUN_TIME) == counts
    assert counts == dict.fromkeys(LOAD_JOBS + REPORT_JOBS, 1) | {
        daily_run.UPCOMING_LEAVE_JOB: 0
    }
    mail_text = "".join(
        file.read_text() for file in Path(warehouse.mails).rglob("*.txt")
    )
    assert len(mail_text.splitlines()) == 1
