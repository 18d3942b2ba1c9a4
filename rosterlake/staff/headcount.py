"""Headcount reports: point-in-time snapshots, daily counts and yearly rollups."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.functions.dates import as_utc
from rosterlake.functions.sketches import distinct_sketch, merged_estimate
from rosterlake.operators.intervals import (
    clip_periods,
    covers,
    count_periods_by_day,
    ends_after,
    drop_empty_periods,
    merge_overlapping_periods,
)
from rosterlake.policy import DEFAULT_RUN_DATE, DEFAULT_RUN_TIME
from rosterlake.sources.extract import read_dataset
from rosterlake.sources.table import year_range_filter
from rosterlake.staff.employees import get_employees_as_of
from rosterlake.staff.history import filter_dated_periods, get_top_positions
from rosterlake.warehouse import Warehouse


def compute_active_headcount(history: DataFrame, report_time: datetime) -> DataFrame:
    """Count distinct employees per designation whose period includes `report_time`.

    Dates are treated as midnight UTC and both bounds are inclusive, so a period that ends on
    the report date is counted only at exactly midnight.
    """
    utc_time = as_utc(report_time)
    report_date = utc_time.date()
    end_cutoff = (
        report_date - timedelta(days=1) if utc_time.time() == time.min else report_date
    )
    active = history.filter(
        (F.col("start_date") <= report_date) & ends_after(F.lit(end_cutoff))
    )
    return active.groupBy("designation").agg(
        F.count_distinct("emp_id").alias("no_of_active_emp")
    )


def report_headcount(warehouse: Warehouse, report_time: datetime) -> DataFrame:
    """Overwrite the stored headcount report and return it. Runs daily."""
    report = compute_active_headcount(warehouse.employment_history.read(), report_time)
    warehouse.active_headcount_report.replace(report)
    return warehouse.active_headcount_report.read()


def build_roster(history: DataFrame, employee_feed: DataFrame, day: date) -> DataFrame:
    """Return everyone employed on `day` with their position, plus name and age if known by then."""
    positions = get_top_positions(history.filter(covers(F.lit(day))))
    return positions.join(
        get_employees_as_of(employee_feed, day), "emp_id", "left"
    ).select("emp_id", "emp_name", "age", "designation", "start_date", "salary")


def get_designation_stints(
    history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return continuous periods per employee and designation, clipped to the date range."""
    return merge_overlapping_periods(
        clip_periods(filter_dated_periods(history), first_day, last_day),
        ["emp_id", "designation"],
    )


def daily_headcount(history: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count distinct employees per designation for each day in the date range."""
    stints = get_designation_stints(history, first_day, last_day)
    counts = count_periods_by_day(stints, ["designation"], "no_of_active_emp")
    return counts.withColumnRenamed("day", "report_day")


def backfill_headcount(
    warehouse: Warehouse, first_day: date, last_day: date
) -> DataFrame:
    """Backfill the daily headcount table for a date range and return the rows in that range.

    Only the affected year partitions are rewritten. Rows outside the range are preserved.
    """
    report_table = warehouse.daily_headcount
    in_range = F.col("report_day").between(first_day, last_day)
    partition_filter = year_range_filter(first_day.year, last_day.year)
    recomputed = daily_headcount(
        warehouse.employment_history.read(), first_day, last_day
    )
    report_table.update(
        lambda existing: existing.filter(~in_range).unionByName(recomputed),
        keep_if_empty=False,
        partitions=partition_filter,
    )
    return report_table.read(partition_filter).filter(in_range)


def build_yearly_sketches(history: DataFrame, last_day: date) -> DataFrame:
    """Build a mergeable distinct-employee sketch per year and designation through `last_day`."""
    periods = drop_empty_periods(filter_dated_periods(history)).filter(
        F.col("start_date") <= last_day
    )
    last_active_day = F.least(F.date_sub("end_date", 1), F.lit(last_day))
    report_year = F.explode(F.sequence(F.year("start_date"), F.year(last_active_day)))
    return (
        periods.withColumn("report_year", report_year)
        .groupBy("report_year", "designation")
        .agg(distinct_sketch("emp_id").alias("employee_sketch"))
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct employees by year and designation, with subtotals and a grand total."""
    rollup_levels = F.lit(["both", "year", "designation", "total"])
    return (
        sketches.cube("report_year", "designation")
        .agg(
            F.get(rollup_levels, F.grouping_id().cast("int")).alias("rollup_level"),
            merged_estimate("employee_sketch").alias("employees"),
        )
        .select("rollup_level", "report_year", "designation", "employees")
    )


@query
def active_headcount_report(
    spark: SparkSession, data_dir: str, report_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count currently active employees per designation."""
    warehouse = Warehouse.temporary(spark).adopt(data_dir, "employment_history")
    return report_headcount(warehouse, report_time)


@query
def active_roster(
    spark: SparkSession, data_dir: str, day: date = date(2024, 7, 1)
) -> DataFrame:
    """List everyone employed on a date, with designation, salary, name and age as of that date."""
    history = read_dataset(spark, data_dir, "employment_history")
    return build_roster(history, read_dataset(spark, data_dir, "employee_feed"), day)


@query
def headcount_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2020, 1, 1),
    last_day: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Backfill the daily headcount per designation over a multi-year date range."""
    warehouse = Warehouse.temporary(spark).adopt(data_dir, "employment_history")
    return backfill_headcount(warehouse, first_day, last_day)


@query
def approx_headcount_rollup(
    spark: SparkSession, data_dir: str, last_day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate distinct employees per year and designation, with totals, from stored sketches."""
    sketches = build_yearly_sketches(
        read_dataset(spark, data_dir, "employment_history"), last_day
    )
    return roll_up_sketches(
        Warehouse.temporary(spark).publish("headcount_sketches", sketches)
    )
