"""Payroll cost and salary distribution reports."""

from calendar import isleap
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.operators.intervals import resolve_overlaps_by_day
from rosterlake.policy import DEFAULT_RUN_DATE
from rosterlake.sources.extract import read_dataset
from rosterlake.staff.history import POSITION_RANKING, filter_dated_periods, is_open

SALARY_BANDS = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def days_in_year(year: int) -> int:
    """Return the number of days in `year`, used to prorate annual salaries."""
    return 366 if isleap(year) else 365


def get_daily_positions(
    history: DataFrame, months: Sequence[date] | Column
) -> DataFrame:
    """Resolve each employee to a single position per day in `months`, encoded as day bitmasks."""
    return resolve_overlaps_by_day(
        filter_dated_periods(history), ["emp_id"], POSITION_RANKING, months
    )


def compute_monthly_payroll(history: DataFrame, year: int) -> DataFrame:
    """Compute a year's salary cost per month and designation, counting each employee-day once."""
    positions = get_daily_positions(
        history, [date(year, month, 1) for month in range(1, 13)]
    )
    days = F.bit_count("day_mask").cast("bigint")
    # Aggregate by employee first to reuse the `positions` partitioning and avoid a distinct count.
    employee_totals = positions.groupBy("emp_id", "month_start", "designation").agg(
        F.sum(days).alias("days"),
        F.sum(days * F.coalesce("salary", F.lit(0))).alias("salary_days"),
    )
    return employee_totals.groupBy("month_start", "designation").agg(
        F.count("*").alias("employees"),
        F.sum("days").alias("employee_days"),
        (F.sum("salary_days") / days_in_year(year)).alias("salary_cost"),
    )


def compute_salary_bands(
    history: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Compute approximate salary quantiles of current employees per designation.

    `relative_error` bounds the error in each quantile's rank, not in its value.
    """
    quantiles = F.percentile_approx(
        "salary", list(SALARY_BANDS.values()), int(1 / relative_error)
    )
    band_columns = [
        F.col("quantiles")[i].alias(name) for i, name in enumerate(SALARY_BANDS)
    ]
    return (
        history.filter(is_open() & F.col("emp_id").isNotNull() & (F.col("salary") > 0))
        .groupBy("emp_id", "designation")
        .agg(F.max("salary").alias("salary"))
        .groupBy("designation")
        .agg(F.count("*").alias("employees"), quantiles.alias("quantiles"))
        .select("designation", "employees", *band_columns)
    )


@query
def monthly_payroll_cost(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_RUN_DATE.year
) -> DataFrame:
    """Prorate annual salaries by days employed and sum them per month and designation."""
    return compute_monthly_payroll(
        read_dataset(spark, data_dir, "employment_history"), year
    )


@query
def approx_salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th salary percentiles for each designation."""
    return compute_salary_bands(read_dataset(spark, data_dir, "employment_history"))
