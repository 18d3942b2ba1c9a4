"""Leave usage metrics, relative to working days and to each employee's quota.

`leave_df` has one row per distinct `emp_id` and `leave_date`. Threshold comparisons use integer
arithmetic to avoid rounding errors at the boundary.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.functions.dates import year_bounds
from rosterlake.leave.quotas import quotas_of_year
from rosterlake.leave.status import read_leave_days, read_stored_leave_days
from rosterlake.leave.workdays import (
    count_weekdays,
    count_working_days,
    filter_working_days,
    weekday_holidays,
    with_day_kind,
)
from rosterlake.policy import DEFAULT_RUN_DATE, HEAVY_LEAVE_PERCENT, QUOTA_ALERT_PERCENT
from rosterlake.sources.extract import read_dataset
from rosterlake.staff.history import filter_active_employees
from rosterlake.warehouse import Warehouse


def charged_days(
    leave_df: DataFrame, holidays_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the leave days in a date range that fall on working days and count toward quota."""
    in_range_df = leave_df.filter(F.col("leave_date").between(first_day, last_day))
    return filter_working_days(in_range_df, "leave_date", holidays_df)


def count_days_taken(
    leave_df: DataFrame, holidays_df: DataFrame, year: int, run_date: date
) -> DataFrame:
    """Count each employee's charged days in `year` through `run_date`, as `leave_count`."""
    year_start, year_end = year_bounds(year)
    taken_df = charged_days(leave_df, holidays_df, year_start, min(run_date, year_end))
    return taken_df.groupBy("emp_id").agg(F.count("*").alias("leave_count"))


def is_near_quota(inclusive: bool = True) -> Column:
    """Check whether the quota is positive and `leave_count` exceeds its alert threshold.

    If `inclusive` is true, a count exactly at the threshold also matches.
    """
    scaled_count = F.col("leave_count") * 100
    threshold = F.col("leave_quota").cast("bigint") * QUOTA_ALERT_PERCENT
    return (F.col("leave_quota") > 0) & (
        scaled_count >= threshold if inclusive else scaled_count > threshold
    )


def find_high_upcoming_leave(
    leave_df: DataFrame,
    holidays_df: DataFrame,
    history_df: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return active employees on leave for more than 8% of a period's working days."""
    threshold = (
        count_working_days(holidays_df, first_day, last_day) * HEAVY_LEAVE_PERCENT
    )
    high_leave_df = (
        charged_days(leave_df, holidays_df, first_day, last_day)
        .groupBy("emp_id")
        .agg(F.count("*").alias("upcoming_leaves"))
        .filter(F.col("upcoming_leaves") * 100 > threshold)
    )
    return filter_active_employees(high_leave_df, history_df)


def find_high_yearly_leave(
    leave_df: DataFrame, holidays_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return each active employee and year where leave exceeds 8% of the year's working days."""
    holiday_counts_df = (
        weekday_holidays(holidays_df)
        .groupBy(F.year("holiday_date").alias("leave_year"))
        .agg(F.count("*").alias("free_days"))
    )
    weekday_count = count_weekdays(
        F.make_date("leave_year", F.lit(1), F.lit(1)),
        F.make_date("leave_year", F.lit(12), F.lit(31)),
    )
    high_leave_df = (
        filter_working_days(leave_df, "leave_date", holidays_df)
        .groupBy("emp_id", F.year("leave_date").alias("leave_year"))
        .agg(F.count("*").alias("potential_leaves"))
        .join(holiday_counts_df, "leave_year", "left")
        .withColumn(
            "working_days",
            (weekday_count - F.coalesce("free_days", F.lit(0))).cast("int"),
        )
        .filter(
            F.col("potential_leaves") * 100
            > F.col("working_days") * HEAVY_LEAVE_PERCENT
        )
        .select("emp_id", "leave_year", "potential_leaves", "working_days")
    )
    return filter_active_employees(high_leave_df, history_df)


def quota_overuse(
    leave_df: DataFrame,
    holidays_df: DataFrame,
    quotas_df: DataFrame,
    history_df: DataFrame,
    year: int,
    run_date: date,
) -> DataFrame:
    """Return active employees who have used at least 80% of their `year` quota by `run_date`."""
    overuse_df = (
        count_days_taken(leave_df, holidays_df, year, run_date)
        .join(quotas_of_year(quotas_df, year), "emp_id")
        .filter(is_near_quota())
        .withColumn("used_percent", F.try_divide("leave_count", "leave_quota") * 100)
    )
    return filter_active_employees(overuse_df, history_df)


def read_quota_overuse(
    spark: SparkSession, data_dir: str, year: int, run_date: date
) -> DataFrame:
    """Read the feeds of an extract and compute `quota_overuse` from them."""
    return quota_overuse(
        read_leave_days(spark, data_dir, year, year),
        read_dataset(spark, data_dir, "holiday_feed"),
        read_dataset(spark, data_dir, "quota_feed"),
        read_dataset(spark, data_dir, "employment_history"),
        year,
        run_date,
    )


def leave_balances(
    leave_df: DataFrame, holidays_df: DataFrame, quotas_df: DataFrame, run_date: date
) -> DataFrame:
    """Return each employee's taken, booked and remaining days for the year of `run_date`.

    `overdrawn_on` is the first leave date that exceeds the quota.
    """
    is_taken = F.col("leave_date") <= run_date
    # collect_list is bounded: one year has at most 366 distinct dates.
    usage_df = (
        charged_days(leave_df, holidays_df, *year_bounds(run_date.year))
        .groupBy("emp_id")
        .agg(
            F.count_if(is_taken).alias("taken_days"),
            F.count_if(~is_taken).alias("booked_days"),
            F.sort_array(F.collect_list("leave_date")).alias("days"),
        )
    )
    return (
        usage_df.join(quotas_of_year(quotas_df, run_date.year), "emp_id", "full")
        .fillna(0, ["taken_days", "booked_days"])
        .select(
            "emp_id",
            "leave_quota",
            "taken_days",
            "booked_days",
            (F.col("leave_quota") - F.col("taken_days") - F.col("booked_days")).alias(
                "days_left"
            ),
            (F.try_divide("taken_days", "leave_quota") * 100).alias("used_percent"),
            F.get("days", "leave_quota").alias("overdrawn_on"),
        )
    )


def count_days_by_kind(leave_df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Count charged, weekend and holiday leave days per employee and year."""
    aliases = {
        "working": "charged_days",
        "weekend": "weekend_days",
        "holiday": "holiday_days",
    }
    return (
        with_day_kind(leave_df, "leave_date", holidays_df)
        .groupBy("emp_id", F.year("leave_date").alias("leave_year"))
        .agg(
            *[
                F.count_if(F.col("day_kind") == kind).alias(name)
                for kind, name in aliases.items()
            ]
        )
    )


def report_upcoming_leave(
    warehouse: Warehouse, first_day: date, last_day: date
) -> DataFrame:
    """Daily job: overwrite the stored report of high upcoming leave and return it."""
    report_df = find_high_upcoming_leave(
        read_stored_leave_days(warehouse, first_day.year, last_day.year),
        warehouse.holiday_calendar.read(),
        warehouse.employment_history.read(),
        first_day,
        last_day,
    )
    return _publish_upcoming(warehouse, report_df)


def _publish_upcoming(warehouse: Warehouse, report_df: DataFrame) -> DataFrame:
    warehouse.upcoming_leave_report.replace(report_df)
    return warehouse.upcoming_leave_report.read()


def report_quota_overuse(warehouse: Warehouse, year: int, run_date: date) -> DataFrame:
    """Monthly job: overwrite the stored quota overuse report and return it, highest usage first."""
    report_df = quota_overuse(
        read_stored_leave_days(warehouse, year, year),
        warehouse.holiday_calendar.read(),
        warehouse.leave_quota.read(),
        warehouse.employment_history.read(),
        year,
        run_date,
    )
    return _publish_overuse(warehouse, report_df)


def _publish_overuse(warehouse: Warehouse, report_df: DataFrame) -> DataFrame:
    warehouse.quota_overuse_report.replace(report_df)
    return warehouse.quota_overuse_report.read().orderBy(
        F.desc("used_percent"), "emp_id"
    )


@query
def upcoming_leave_report(
    spark: SparkSession,
    data_dir: str,
    first_day: date = DEFAULT_RUN_DATE,
    last_day: date | None = None,
) -> DataFrame:
    """Employees whose upcoming leave exceeds 8% of the working days left, by default this year."""
    last_day = last_day or date(first_day.year, 12, 31)
    report_df = find_high_upcoming_leave(
        read_leave_days(spark, data_dir, first_day.year, last_day.year),
        read_dataset(spark, data_dir, "holiday_feed"),
        read_dataset(spark, data_dir, "employment_history"),
        first_day,
        last_day,
    )
    return _publish_upcoming(Warehouse.temporary(spark), report_df)


@query
def quota_overuse_report(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_RUN_DATE.year,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Employees who have used at least 80% of their annual leave quota, highest usage first."""
    report_df = read_quota_overuse(spark, data_dir, year, run_date)
    return _publish_overuse(Warehouse.temporary(spark), report_df)


@query
def year_leave_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose taken and planned leave exceeds 8% of working days, per year."""
    return find_high_yearly_leave(
        read_leave_days(spark, data_dir),
        read_dataset(spark, data_dir, "holiday_feed"),
        read_dataset(spark, data_dir, "employment_history"),
    )


@query
def quota_balance(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Each employee's leave balance for the year, and the date the quota is first exceeded."""
    return leave_balances(
        read_leave_days(spark, data_dir, run_date.year, run_date.year),
        read_dataset(spark, data_dir, "holiday_feed"),
        read_dataset(spark, data_dir, "quota_feed"),
        run_date,
    )


@query
def leave_day_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave days charged, and those excluded as weekends or holidays, per employee and year."""
    holidays_df = read_dataset(spark, data_dir, "holiday_feed")
    return count_days_by_kind(read_leave_days(spark, data_dir), holidays_df)
