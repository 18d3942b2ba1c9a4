"""Manager alerts for high leave quota usage, raised once per employee and year."""

from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.functions.text import format_percent
from rosterlake.leave.status import DAY_KEY, read_leave_events, stands
from rosterlake.leave.usage import is_near_quota, read_quota_overuse
from rosterlake.leave.workdays import filter_working_days
from rosterlake.policy import DEFAULT_RUN_DATE
from rosterlake.sources.extract import read_dataset
from rosterlake.sources.feeds import QUOTA
from rosterlake.sources.files import FileStore
from rosterlake.warehouse import Warehouse

# Email template with placeholders for the employee id, percentage and year.
MAIL_TEXT = (
    "Dear Manager, Employee with ID %d has used %s %% of their leave quota in %d."
)


def mail_text() -> Column:
    """Format the email body for an alert ledger row."""
    percent = format_percent("leave_count", "leave_quota")
    return F.format_string(MAIL_TEXT, "emp_id", percent, "alert_year")


def mail_alerts(
    warehouse: Warehouse, overuse: DataFrame, year: int, run_date: date
) -> DataFrame:
    """Raise monthly alerts for employees in `overuse` who have no alert for `year` yet.

    The ledger is the source of truth and emails are generated from it afterwards, so a crash
    between the two steps can delay an email but cannot lose or duplicate it. Returns all alerts
    raised for `run_date`, including those from earlier attempts.
    """
    ledger = warehouse.alert_ledger
    in_year = F.col("alert_year") == year
    alerted_ids = ledger.read().filter(in_year).select("emp_id").distinct()
    alert_metadata = {
        "alert_year": F.lit(year),
        "alert_date": F.lit(run_date),
        "mailing": F.lit(ledger.version().number + 1),
    }
    ledger.append(
        overuse.join(alerted_ids, "emp_id", "left_anti").withColumns(alert_metadata)
    )
    write_pending_mails(warehouse)
    run_alerts = ledger.read().filter(in_year & (F.col("alert_date") == run_date))
    return run_alerts.select("emp_id", "alert_year", mail_text().alias("message"))


def write_pending_mails(warehouse: Warehouse) -> None:
    """Write `mails/year=<year>/mailing=<n>/` for each ledger mailing not yet written.

    Each directory is published atomically, so its existence marks the mailing as written.
    """
    file_store = FileStore(warehouse.spark, warehouse.mails)
    alerts = warehouse.alert_ledger.read().filter(F.col("mailing").isNotNull())
    # Safe to collect: there is at most one mailing per job run.
    for year, mailing in alerts.select("alert_year", "mailing").distinct().collect():
        output_dir = f"{warehouse.mails}/year={year}/mailing={mailing}"
        if not file_store.exists(output_dir):
            staging_dir = f"{warehouse.root}/mail_drafts/{uuid4().hex}"
            alerts.filter(F.col("mailing") == mailing).select(mail_text()).write.text(
                staging_dir
            )
            file_store.publish(staging_dir, output_dir)


def first_monthly_alerts(
    events: DataFrame, holidays: DataFrame, quota_feed: DataFrame, last_run: date
) -> DataFrame:
    """Return each employee's first month start, up to `last_run`, with quota usage above 80%.

    Each run uses only data delivered by its run date. All runs (at most twelve) are evaluated
    as columns of the same aggregations, so the feed is read and shuffled once.
    """
    run_dates = [
        date(last_run.year, month, 1) for month in range(1, last_run.month + 1)
    ]

    def is_delivered_by(run_date: date) -> Column:
        return F.col("file_date") <= run_date

    def count_leave_days(run_index: int, run_date: date) -> Column:
        return F.count_if(
            F.col(f"stands{run_index}") & (F.col("leave_date") <= run_date)
        )

    events_in_range = events.filter(
        is_delivered_by(run_dates[-1])
        & F.col("leave_date").between(run_dates[0], run_dates[-1])
    )
    leave_counts = (
        filter_working_days(events_in_range, "leave_date", holidays)
        .groupBy(*DAY_KEY)
        .agg(
            *[
                stands(is_delivered_by(run_date)).alias(f"stands{i}")
                for i, run_date in enumerate(run_dates)
            ]
        )
        .groupBy("emp_id")
        .agg(
            F.array(
                [count_leave_days(i, run_date) for i, run_date in enumerate(run_dates)]
            ).alias("leave_count")
        )
    )
    max_quota_aggs = [
        F.max(F.when(is_delivered_by(run_date), F.col("leave_quota")))
        for run_date in run_dates
    ]
    quotas = (
        QUOTA.valid(quota_feed)
        .filter(F.col("quota_year") == last_run.year)
        .groupBy("emp_id")
        .agg(F.array(max_quota_aggs).alias("leave_quota"))
    )
    return (
        leave_counts.join(quotas, "emp_id")
        .withColumn("run_date", F.lit(run_dates))
        .select(
            "emp_id", F.inline(F.arrays_zip("run_date", "leave_count", "leave_quota"))
        )
        .filter(is_near_quota(inclusive=False))
        .groupBy("emp_id")
        .agg(
            F.min("run_date").alias("run_date"),
            F.min_by("leave_count", "run_date").alias("leave_count"),
            F.min_by("leave_quota", "run_date").alias("leave_quota"),
        )
    )


@query
def quota_alert_mails(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Generate emails for employees who reached 80% of their quota and have no alert this year."""
    warehouse = Warehouse.temporary(spark).adopt(
        data_dir, "alert_ledger", missing_ok=True
    )
    overuse = read_quota_overuse(spark, data_dir, run_date.year, run_date)
    return mail_alerts(warehouse, overuse, run_date.year, run_date)


@query
def monthly_quota_alert_backfill(
    spark: SparkSession, data_dir: str, last_run: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Backfill this year's monthly alerts using the data available as of each run date."""
    return first_monthly_alerts(
        read_leave_events(spark, data_dir, last_run.year, last_run.year),
        read_dataset(spark, data_dir, "holiday_feed"),
        read_dataset(spark, data_dir, "quota_feed"),
        last_run,
    )
