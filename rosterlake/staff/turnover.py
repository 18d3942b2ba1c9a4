"""Employee turnover, cohort retention and designation transitions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.functions.dates import month_start
from rosterlake.operators.intervals import covers, merge_overlapping_periods
from rosterlake.operators.merge import deduplicate_by_rank
from rosterlake.policy import DEFAULT_RUN_DATE
from rosterlake.sources.extract import read_dataset
from rosterlake.staff.history import POSITION_RANKING, filter_dated_periods


def get_employment_stints(history: DataFrame) -> DataFrame:
    """Merge periods into continuous employment stints, ignoring salary and designation changes.

    Each stint includes the employee's earliest start date as `hire_day`.
    """
    hire_day = F.min("start_date").over(Window.partitionBy("emp_id"))
    return merge_overlapping_periods(
        filter_dated_periods(history), ["emp_id"]
    ).withColumn("hire_day", hire_day)


def compute_monthly_turnover(history: DataFrame) -> DataFrame:
    """Compute hires, rehires, exits and closing headcount, omitting months with no events."""
    hire_type = F.when(F.col("start_date") == F.col("hire_day"), "hires").otherwise(
        "rehires"
    )
    events = F.array(
        F.struct(F.col("start_date").alias("day"), hire_type.alias("event")),
        F.struct(F.col("end_date").alias("day"), F.lit("exits").alias("event")),
    )
    event_counts = [
        F.count_if(F.col("event") == e).alias(e) for e in ("hires", "rehires", "exits")
    ]
    # An unpartitioned window is safe here: the running total is over one row per month.
    cumulative_window = Window.orderBy("month_start")
    return (
        get_employment_stints(history)
        .select(F.inline(events))
        .filter(F.col("day").isNotNull())
        .groupBy(month_start("day").alias("month_start"))
        .agg(*event_counts)
        .withColumn(
            "closing_headcount",
            F.sum(F.expr("hires + rehires - exits")).over(cumulative_window),
        )
    )


def compute_cohort_retention(history: DataFrame, last_day: date) -> DataFrame:
    """Compute retention per hire-year cohort at each anniversary through `last_day`.

    An employee's first stint is exploded to all their anniversaries and provides the eligible
    count. Later stints are exploded only to the anniversaries they might cover.
    """
    is_first_stint = F.col("start_date") == F.col("hire_day")
    last_year = F.year(
        F.least(F.when(~is_first_stint, F.col("end_date")), F.lit(last_day))
    )
    anniversary = F.add_months("hire_day", 12 * F.col("years_since_hire"))
    return (
        get_employment_stints(history.filter(F.col("start_date") <= last_day))
        .withColumn("year", F.explode(F.sequence(F.year("start_date"), last_year)))
        .withColumn("years_since_hire", F.col("year") - F.year("hire_day"))
        .filter((F.col("years_since_hire") >= 1) & (anniversary <= last_day))
        .groupBy(F.year("hire_day").alias("hire_year"), "years_since_hire")
        .agg(
            F.count_if(is_first_stint).alias("eligible"),
            F.count_if(covers(anniversary)).alias("retained"),
        )
        .withColumn("retention_rate", F.col("retained") / F.col("eligible"))
    )


def count_designation_transitions(history: DataFrame) -> DataFrame:
    """Count designation changes between an employee's consecutive periods, per (from, to) pair."""
    positions = filter_dated_periods(history).select("emp_id", *POSITION_RANKING)
    window = Window.partitionBy("emp_id").orderBy("start_date")
    return (
        deduplicate_by_rank(
            positions, ["emp_id", "start_date"], ["salary", "designation"]
        )
        .select(
            "emp_id",
            F.lag("designation").over(window).alias("from_designation"),
            F.col("designation").alias("to_designation"),
            (F.col("salary").cast("bigint") - F.lag("salary").over(window)).alias(
                "change"
            ),
        )
        .filter("from_designation != to_designation")
        .groupBy("from_designation", "to_designation")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("emp_id").alias("employees"),
            F.avg("change").alias("mean_salary_change"),
        )
    )


@query
def monthly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hires, rehires, exits and closing headcount per month."""
    return compute_monthly_turnover(read_dataset(spark, data_dir, "employment_history"))


@query
def hire_cohort_retention(
    spark: SparkSession, data_dir: str, last_day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report the share of each hire-year cohort that is employed on each hire anniversary."""
    return compute_cohort_retention(
        read_dataset(spark, data_dir, "employment_history"), last_day
    )


@query
def designation_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between designations, with the mean salary change for each pair."""
    return count_designation_transitions(
        read_dataset(spark, data_dir, "employment_history")
    )
