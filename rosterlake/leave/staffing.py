"""Daily staffing levels and checks for leave outside employment periods."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.functions.dates import year_bounds
from rosterlake.leave.status import read_leave_days
from rosterlake.leave.usage import charged_days
from rosterlake.leave.workdays import filter_working_days
from rosterlake.operators.intervals import covers, count_periods_by_day, locate
from rosterlake.operators.joins import salted_join
from rosterlake.policy import DEFAULT_RUN_DATE
from rosterlake.sources.extract import read_dataset
from rosterlake.sources.scratch import materialize
from rosterlake.staff.headcount import get_designation_stints
from rosterlake.staff.history import filter_dated_periods

# Maps a leave date's `placement` relative to the employment periods to its `finding`.
_FINDINGS = {
    "none": "never_employed",
    "before": "before_hire",
    "between": "in_gap",
    "after": "after_exit",
}


def find_leave_outside_employment(leave: DataFrame, history: DataFrame) -> DataFrame:
    """Return leave days outside the employee's employment periods, labeled with a `finding`."""
    return (
        locate(leave, filter_dated_periods(history), ["emp_id"], "leave_date")
        .filter("placement != 'inside'")
        .withColumnRenamed("placement", "finding")
        .replace(_FINDINGS, subset="finding")
    )


def daily_staffing(
    history: DataFrame,
    leave: DataFrame,
    holidays: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Count staff employed, on leave and present per working day and designation.

    Each stint is joined to an array of the employee's leave days, bounded in size by the date
    range. The join is salted to spread skewed ids, such as placeholders, across tasks.
    """
    stints = materialize(get_designation_stints(history, first_day, last_day))
    headcounts = filter_working_days(
        count_periods_by_day(stints, ["designation"], "employed"), "day", holidays
    )
    leave_by_employee = (
        charged_days(leave, holidays, first_day, last_day)
        .groupBy("emp_id")
        .agg(F.collect_list("leave_date").alias("days"))
    )
    absences = salted_join(stints, leave_by_employee, ["emp_id"], "inner").select(
        F.explode(F.filter("days", covers)).alias("day"),
        "designation",
        F.lit(1).alias("absent"),
    )
    return (
        headcounts.unionByName(absences, allowMissingColumns=True)
        .groupBy(F.col("day").alias("work_day"), "designation")
        .agg(F.sum("employed").alias("employed"), F.count("absent").alias("on_leave"))
        .withColumn("present", F.col("employed") - F.col("on_leave"))
    )


@query
def leave_outside_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report leave that falls on days when the person was not employed."""
    history = read_dataset(spark, data_dir, "employment_history")
    return find_leave_outside_employment(read_leave_days(spark, data_dir), history)


@query
def daily_staffing_report(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_RUN_DATE.year
) -> DataFrame:
    """Report employed, on-leave and present headcounts per working day and designation."""
    return daily_staffing(
        read_dataset(spark, data_dir, "employment_history"),
        read_leave_days(spark, data_dir, year, year),
        read_dataset(spark, data_dir, "holiday_feed"),
        *year_bounds(year),
    )
