"""Employee overview: one row per current employee with position, leave, alerts and conduct."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.conduct.messages import in_strike_window
from rosterlake.conduct.strikes import flags_to_strikes, salary_factor
from rosterlake.conduct.traffic import flags_by_person
from rosterlake.leave.quotas import quotas_of_year
from rosterlake.leave.status import read_leave_days
from rosterlake.leave.usage import count_days_taken
from rosterlake.policy import DEFAULT_RUN_DATE
from rosterlake.sources.extract import read_dataset
from rosterlake.staff.history import is_open, get_top_positions
from rosterlake.warehouse import Warehouse


def build_overview(
    history: DataFrame,
    leave: DataFrame,
    holidays: DataFrame,
    quotas: DataFrame,
    alert_ledger: DataFrame,
    messages: DataFrame,
    run_date: date,
) -> DataFrame:
    """Build the overview as of `run_date`.

    Each input is reduced to one row per employee before the join.
    """
    year = run_date.year
    alerted_ids = (
        alert_ledger.filter(F.col("alert_year") == year).select("emp_id").distinct()
    )
    flag_counts = flags_by_person(messages.filter(in_strike_window(run_date)), run_date)
    detail_dfs = [
        count_days_taken(leave, holidays, year, run_date),
        quotas_of_year(quotas, year),
        alerted_ids.withColumn("alerted", F.lit(True)),
        flag_counts.selectExpr(
            "emp_id", "sent_recent flags_sent", "received_recent flags_received"
        ),
    ]
    current_positions = get_top_positions(history.filter(is_open())).select(
        "emp_id", "designation", "salary"
    )
    return (
        reduce(
            lambda acc, df: acc.join(df, "emp_id", "left"),
            detail_dfs,
            current_positions,
        )
        .fillna(
            {"leave_count": 0, "alerted": False, "flags_sent": 0, "flags_received": 0}
        )
        .withColumn(
            "current_salary",
            F.col("salary") * salary_factor(flags_to_strikes("flags_sent")),
        )
    )


@query
def employee_overview(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Publish an overview of current employees: position, leave usage, alerts and conduct."""
    overview = build_overview(
        read_dataset(spark, data_dir, "employment_history"),
        read_leave_days(spark, data_dir, run_date.year, run_date.year),
        read_dataset(spark, data_dir, "holiday_feed"),
        read_dataset(spark, data_dir, "quota_feed"),
        read_dataset(spark, data_dir, "alert_ledger"),
        read_dataset(spark, data_dir, "message_history"),
        run_date,
    )
    return Warehouse.temporary(spark).publish("employee_overview", overview)
