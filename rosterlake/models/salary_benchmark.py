"""Estimate expected salary from designation and length of service."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.operators.joins import Lookup
from rosterlake.policy import DEFAULT_RUN_DATE
from rosterlake.sources.extract import read_dataset
from rosterlake.sources.scratch import materialize
from rosterlake.staff.history import filter_dated_periods, is_open, get_top_positions


def benchmark_salaries(history: DataFrame, day: date) -> DataFrame:
    """Return each current employee's expected salary and actual-to-expected pay ratio.

    The model is least squares on log salary, with an intercept per designation and a shared
    slope for years of service. Centring both variables within each designation eliminates the
    intercepts, so the exact fit takes one aggregation regardless of the number of designations.
    """
    periods = filter_dated_periods(history)
    is_eligible = is_open() & (F.col("salary") > 0) & F.col("designation").isNotNull()
    service_years = (F.datediff(F.lit(day), F.min("start_date")) / 365.25).alias(
        "service_years"
    )
    employees = materialize(
        get_top_positions(periods.filter(is_eligible))
        .join(periods.groupBy("emp_id").agg(service_years), "emp_id")
        .select("emp_id", "designation", "salary", "service_years")
    )
    designation_stats = employees.groupBy("designation").agg(
        F.avg("service_years").alias("mean_service"),
        F.avg(F.log("salary")).alias("mean_log_salary"),
        F.regr_sxy(F.log("salary"), "service_years").alias("products"),
        F.regr_sxx(F.log("salary"), "service_years").alias("squares"),
    )
    slope = designation_stats.select(
        F.zeroifnull(F.try_divide(F.sum("products"), F.sum("squares")))
    )
    centred_log_salary = F.log("salary") - F.col("mean_log_salary")
    service_effect = slope.scalar() * (F.col("service_years") - F.col("mean_service"))
    return (
        Lookup(designation_stats, ["designation"])
        .join(employees)
        .withColumn("pay_ratio", F.exp(centred_log_salary - service_effect))
        .selectExpr(
            *employees.columns, "salary / pay_ratio AS expected_salary", "pay_ratio"
        )
    )


@query
def salary_benchmark_model(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare each current employee's salary with that predicted from designation and tenure."""
    return benchmark_salaries(read_dataset(spark, data_dir, "employment_history"), day)
