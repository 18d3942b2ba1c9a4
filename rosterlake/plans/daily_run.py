"""Run the daily, monthly and yearly jobs that are due at a given time.

Any scheduler can trigger the run. Checkpoints under `runs/<run time>/` record which jobs are due
and which have completed, so restarting with the same run time resumes an interrupted run.
"""

import json
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rosterlake.catalog import query
from rosterlake.functions.dates import as_utc
from rosterlake.leave.alerts import mail_alerts
from rosterlake.leave.quotas import load_quotas
from rosterlake.leave.status import load_leave
from rosterlake.leave.usage import report_quota_overuse, report_upcoming_leave
from rosterlake.leave.workdays import load_holidays
from rosterlake.policy import DAILY_RUN_AT, DEFAULT_RUN_TIME
from rosterlake.sources.feeds import FEEDS
from rosterlake.sources.files import FileStore
from rosterlake.sources.literals import create_literal_df
from rosterlake.sources.replay import deliver, export_feed
from rosterlake.staff.employees import load_employees
from rosterlake.staff.headcount import report_headcount
from rosterlake.staff.history import load_timeframes
from rosterlake.warehouse import Warehouse

log = logging.getLogger(__name__)

EMPLOYEE_JOB = "employee_master_load"
HISTORY_JOB = "employment_history_merge"
HOLIDAY_JOB = "holiday_calendar_load"
QUOTA_JOB = "leave_quota_load"
LEAVE_JOB = "leave_status_load"
HEADCOUNT_JOB = "active_headcount_report"
UPCOMING_LEAVE_JOB = "upcoming_leave_report"
QUOTA_OVERUSE_JOB = "quota_overuse_report"
QUOTA_ALERT_JOB = "quota_alert_mails"
LOAD_JOBS = (EMPLOYEE_JOB, HISTORY_JOB, HOLIDAY_JOB, QUOTA_JOB, LEAVE_JOB)
REPORT_JOBS = (HEADCOUNT_JOB, UPCOMING_LEAVE_JOB, QUOTA_OVERUSE_JOB, QUOTA_ALERT_JOB)


class Job(NamedTuple):
    """A pipeline step that starts once all of its due dependencies (`needs`) have completed."""

    name: str
    run: Callable[[], DataFrame]
    needs: Sequence[str] = ()
    due: bool = True


def latest_run_time(now: datetime) -> datetime:
    """Return the latest scheduled run time at or before `now`, so a late start resumes that run."""
    scheduled_time = datetime.combine(as_utc(now).date(), DAILY_RUN_AT, UTC)
    return (
        scheduled_time
        if scheduled_time <= as_utc(now)
        else scheduled_time - timedelta(days=1)
    )


def build_jobs(warehouse: Warehouse, run_time: datetime) -> list[Job]:
    """Build all jobs in dependency order, deriving their arguments from the run time."""
    run_date = as_utc(run_time).date()
    year = run_date.year
    year_end = date(run_date.year, 12, 31)
    is_month_start = run_date.day == 1
    is_year_start = is_month_start and run_date.month == 1

    def send_quota_alerts() -> DataFrame:
        return mail_alerts(
            warehouse, warehouse.quota_overuse_report.read(), year, run_date
        )

    holidays_due = is_year_start or not warehouse.holiday_calendar.exists()
    quotas_due = is_year_start or not warehouse.leave_quota.exists()
    return [
        Job(EMPLOYEE_JOB, lambda: load_employees(warehouse)),
        Job(HISTORY_JOB, lambda: load_timeframes(warehouse)),
        Job(HOLIDAY_JOB, lambda: load_holidays(warehouse), due=holidays_due),
        Job(QUOTA_JOB, lambda: load_quotas(warehouse), [HISTORY_JOB], quotas_due),
        Job(LEAVE_JOB, lambda: load_leave(warehouse), [HISTORY_JOB]),
        Job(HEADCOUNT_JOB, lambda: report_headcount(warehouse, run_time), LOAD_JOBS),
        Job(
            UPCOMING_LEAVE_JOB,
            lambda: report_upcoming_leave(warehouse, run_date, year_end),
            LOAD_JOBS,
        ),
        Job(
            QUOTA_OVERUSE_JOB,
            lambda: report_quota_overuse(warehouse, year, run_date),
            LOAD_JOBS,
            is_month_start,
        ),
        Job(QUOTA_ALERT_JOB, send_quota_alerts, [QUOTA_OVERUSE_JOB], is_month_start),
    ]


def run_due_jobs(warehouse: Warehouse, run_time: datetime) -> dict[str, int]:
    """Run the due jobs, concurrently where independent, and return each job's row count.

    A failed job blocks its downstream jobs. Its error is raised after the other jobs finish.
    """
    checkpoint_dir = f"{warehouse.root}/runs/{as_utc(run_time):%Y-%m-%dT%H%M%S}"
    file_store = FileStore(warehouse.spark, checkpoint_dir)
    jobs = build_jobs(warehouse, run_time)
    futures: dict[str, Future[int]] = {}

    def get_or_compute(name: str, compute: Callable[[], object]) -> object:
        """Return this run's checkpointed result for `name`, computing and saving it if missing."""
        checkpoint_path = f"{checkpoint_dir}/{name}.json"
        if not file_store.exists(checkpoint_path):
            file_store.publish_text(json.dumps(compute()), checkpoint_path)
        return json.loads(file_store.read_text(checkpoint_path))

    def run_job(job: Job) -> int:
        for dependency in job.needs:
            if dependency in futures:
                futures[dependency].result()
        row_count = get_or_compute(job.name, lambda: job.run().count())
        log.info("%s: %d rows", job.name, row_count)
        return row_count

    due_job_names = get_or_compute("due", lambda: [job.name for job in jobs if job.due])
    with ThreadPoolExecutor(len(jobs)) as pool:
        for job in jobs:
            if job.name in due_job_names:
                thread_target = inheritable_thread_target(warehouse.spark)(run_job)
                futures[job.name] = pool.submit(thread_target, job)
    return {name: future.result() for name, future in futures.items()}


def replay_all_feeds(warehouse: Warehouse, data_dir: str) -> None:
    """Stage all of an extract's archived deliveries in the drop folders for the next run."""
    for drop_folder in map(warehouse.drop_folder, FEEDS):
        deliver(export_feed(data_dir, drop_folder), drop_folder)


@query
def scheduled_warehouse_run(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Replay all archived deliveries, run the due jobs and return each job's row count."""
    warehouse = Warehouse.temporary(spark)
    warehouse.adopt(data_dir, "employment_history", "alert_ledger", missing_ok=True)
    replay_all_feeds(warehouse, data_dir)
    row_counts = run_due_jobs(warehouse, run_time)
    return create_literal_df(
        spark, list(row_counts.items()), "job string, row_count bigint"
    )
