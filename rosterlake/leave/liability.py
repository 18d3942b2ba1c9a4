"""Accounting liability for unused leave."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.functions.dates import year_bounds
from rosterlake.leave.quotas import quotas_of_year
from rosterlake.leave.status import read_leave_days
from rosterlake.leave.usage import count_days_taken
from rosterlake.leave.workdays import count_working_days
from rosterlake.policy import DEFAULT_RUN_DATE
from rosterlake.sources.extract import read_dataset
from rosterlake.staff.history import is_open, get_top_positions


def compute_leave_liability(
    leave: DataFrame,
    holidays: DataFrame,
    quotas: DataFrame,
    history: DataFrame,
    run_date: date,
) -> DataFrame:
    """Compute current employees' unused leave and its value per designation, as of `run_date`.

    The daily rate is the annual salary divided by the year's working days. Each balance is
    floored at zero so overuse does not offset others. Null or negative salaries count as zero.
    """
    year = run_date.year
    untaken_days = F.greatest(
        F.col("leave_quota") - F.zeroifnull("leave_count"), F.lit(0)
    )
    salary = F.greatest("salary", F.lit(0)).cast("double")
    working_days = count_working_days(holidays, *year_bounds(year))
    return (
        get_top_positions(history.filter(is_open()))
        .join(quotas_of_year(quotas, year), "emp_id", "left")
        .join(count_days_taken(leave, holidays, year, run_date), "emp_id", "left")
        .groupBy("designation")
        .agg(
            F.count("*").alias("employees"),
            F.count_if(F.col("leave_quota").isNull()).alias("without_quota"),
            F.sum(untaken_days).alias("untaken_days"),
            F.sum(untaken_days * salary).alias("liability"),
        )
        .withColumn("liability", F.try_divide("liability", working_days))
    )


@query
def leave_liability(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report the cost of paying out this year's unused leave, per designation."""
    return compute_leave_liability(
        read_leave_days(spark, data_dir, run_date.year, run_date.year),
        read_dataset(spark, data_dir, "holiday_feed"),
        read_dataset(spark, data_dir, "quota_feed"),
        read_dataset(spark, data_dir, "employment_history"),
        run_date,
    )
