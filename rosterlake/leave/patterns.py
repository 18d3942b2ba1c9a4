"""Patterns in leave: long absences, late changes and cancellations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.functions.dates import month_start, weekdays_before
from rosterlake.leave.status import (
    DAY_KEY,
    leave_requests,
    read_leave_days,
    read_leave_events,
    stands,
)
from rosterlake.leave.workdays import filter_working_days, weekday_holidays
from rosterlake.sources.extract import read_dataset


def _find_consecutive_holidays(holidays: DataFrame) -> DataFrame:
    """Return the length (`free_days`) of each holiday run, keyed by the next weekday's index.

    The row count is at most the number of holidays, which is bounded by the calendar.
    """
    return (
        weekday_holidays(holidays)
        .select(weekdays_before("holiday_date").alias("number"))
        .withColumn(
            "run", F.col("number") - F.row_number().over(Window.orderBy("number"))
        )
        .groupBy("run")
        .agg((F.max("number") + 1).alias("number"), F.count("*").alias("free_days"))
        .drop("run")
    )


def find_continuous_absences(leave: DataFrame, holidays: DataFrame) -> DataFrame:
    """Group each employee's leave on consecutive working days into continuous absences."""
    employee_window = Window.partitionBy("emp_id").orderBy("number")
    skipped_weekdays = F.col("number") - F.lag("number").over(employee_window) - 1
    return (
        filter_working_days(leave, "leave_date", holidays)
        .withColumn("number", weekdays_before("leave_date"))
        .join(_find_consecutive_holidays(holidays), "number", "left")
        .withColumn("after_work", skipped_weekdays > F.coalesce("free_days", F.lit(0)))
        .withColumn("spell", F.count_if("after_work").over(employee_window))
        .groupBy("emp_id", "spell")
        .agg(
            F.min("leave_date").alias("first_day"),
            F.max("leave_date").alias("last_day"),
            F.count("*").cast("int").alias("working_days"),
        )
        .withColumn("calendar_days", F.datediff("last_day", "first_day") + 1)
        .drop("spell")
    )


def restatements_by_month(events: DataFrame) -> DataFrame:
    """Compare each month's leave days as of the first of the next month with current totals."""
    is_on_time = F.col("file_date") <= F.date_add(F.last_day("leave_date"), 1)
    reported = F.col("reported")
    final = F.col("final")
    return (
        events.groupBy(*DAY_KEY)
        .agg(stands(is_on_time).alias("reported"), stands().alias("final"))
        .filter(reported | final)
        .groupBy(month_start("leave_date").alias("month_start"))
        .agg(
            F.count_if(reported).alias("reported_days"),
            F.count_if(final & ~reported).alias("added_days"),
            F.count_if(reported & ~final).alias("withdrawn_days"),
            F.count_if(final).alias("final_days"),
        )
    )


def cancellations_by_notice(events: DataFrame) -> DataFrame:
    """Count requests and cancellations by leave month and notice period."""
    notice_days = F.datediff("leave_date", "filed_on")
    notice_band = (
        F.when(notice_days < 0, "late")
        .when(notice_days <= 7, "week")
        .when(notice_days <= 31, "month")
        .otherwise("longer")
    )
    return (
        leave_requests(events)
        .groupBy(
            month_start("leave_date").alias("month_start"),
            notice_band.alias("notice_band"),
        )
        .agg(F.count("*").alias("requests"), F.count_if("cancelled").alias("cancelled"))
        .withColumn("cancel_rate", F.col("cancelled") / F.col("requests"))
    )


@query
def leave_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge individual leave days into continuous absences, bridging weekends and holidays."""
    holidays = read_dataset(spark, data_dir, "holiday_feed")
    return find_continuous_absences(read_leave_days(spark, data_dir), holidays)


@query
def leave_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late filings and cancellations changed previously reported monthly leave."""
    return restatements_by_month(read_leave_events(spark, data_dir))


@query
def leave_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report leave cancellation rates by month and notice period."""
    return cancellations_by_notice(read_leave_events(spark, data_dir))
