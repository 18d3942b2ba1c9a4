"""Strike counts over time, using either a daily rolling window or a monthly cooldown."""

from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.conduct.messages import in_strike_window
from rosterlake.conduct.strikes import (
    flags_to_strikes,
    salary_factor,
    strike_salary_columns,
    status_by_strikes,
)
from rosterlake.functions.dates import start_of_day, month_start, utc_day
from rosterlake.operators.intervals import mask_contains_day
from rosterlake.policy import DEFAULT_RUN_DATE, STRIKE_LIMIT, STRIKE_WINDOW_DAYS
from rosterlake.sources.extract import read_dataset
from rosterlake.staff.history import get_open_salaries
from rosterlake.staff.payroll import days_in_year, get_daily_positions


def count_daily_flags(messages: DataFrame) -> DataFrame:
    """Count flagged messages per sender and UTC `day` as `flags`, omitting days with none."""
    by_day = messages.filter("flag").groupBy("sender", utc_day("sent_at").alias("day"))
    return by_day.agg(F.count("*").alias("flags"))


def with_cooldown(monthly_flags: DataFrame) -> DataFrame:
    """Add `opening_strikes` and `closing_strikes` based on each sender's monthly `new_flags`.

    The count decreases by one at the start of each month, floored at zero, but reaching the limit
    is permanent. The input may omit months without flags. No recursion is needed: cumulative flags
    minus elapsed months is a running balance, and the strikes carried into a month equal that
    balance minus its running minimum.
    """
    sender_window = Window.partitionBy("sender").orderBy("month_start")
    prior_months = sender_window.rowsBetween(Window.unboundedPreceding, -1)
    month_index = F.year("month_start") * 12 + F.month("month_start")
    balance = F.zeroifnull(F.sum("new_flags").over(prior_months)) - month_index
    is_final = (
        F.max(F.col("carried") + F.col("new_flags")).over(prior_months) >= STRIKE_LIMIT
    )
    opening_strikes = (
        F.when(is_final, STRIKE_LIMIT).otherwise(F.col("carried")).cast("int")
    )
    return (
        monthly_flags.withColumn("balance", balance)
        .withColumn("carried", F.col("balance") - F.min("balance").over(sender_window))
        .withColumn("opening_strikes", opening_strikes)
        .withColumn(
            "closing_strikes",
            flags_to_strikes(F.col("opening_strikes") + F.col("new_flags")),
        )
        .drop("balance", "carried")
    )


def cooldown_by_month(messages: DataFrame) -> DataFrame:
    """Return each sender's monthly strikes from their first flag to the last month in the data."""
    last_month = messages.select(month_start(utc_day(F.max("sent_at")))).scalar()
    sender_window = Window.partitionBy("sender").orderBy("flagged_month")
    next_flagged_month = F.lead("flagged_month").over(sender_window)
    months = F.sequence("flagged_month", "quiet_until", F.expr("INTERVAL 1 MONTH"))
    new_flags = F.when(
        F.col("month_start") == F.col("flagged_month"), F.col("count")
    ).otherwise(0)
    monthly_flags = (
        messages.filter("flag")
        .groupBy("sender", month_start(utc_day("sent_at")).alias("flagged_month"))
        .count()
        .withColumn(
            "quiet_until", F.coalesce(F.add_months(next_flagged_month, -1), last_month)
        )
        .withColumn("month_start", F.explode(months))
        .select("sender", "month_start", new_flags.alias("new_flags"))
    )
    return with_cooldown(monthly_flags).select(
        "sender",
        "month_start",
        "opening_strikes",
        "new_flags",
        "closing_strikes",
        salary_factor("closing_strikes").alias("salary_factor"),
        status_by_strikes("closing_strikes").alias("status"),
    )


def salaries_after_cooldown(
    messages: DataFrame, history: DataFrame, run_date: date
) -> DataFrame:
    """Return each current employee's per-strike salaries and status as of the end of `run_date`."""
    run_month = F.lit(run_date.replace(day=1))
    flagged = messages.filter(
        F.col("flag") & (F.col("sent_at") < start_of_day(run_date + timedelta(1)))
    )
    flags = flagged.select(
        "sender", month_start(utc_day("sent_at")).alias("month_start"), "flag"
    )
    # Add a run-month row per employee, which also carries forward senders with no flags that month.
    employees = get_open_salaries(history).withColumnRenamed("emp_id", "sender")
    employees = employees.withColumns(
        {"month_start": run_month, "employed": F.lit(True)}
    )
    monthly_flags = (
        flags.unionByName(employees, allowMissingColumns=True)
        .groupBy("sender", "month_start")
        .agg(
            F.count("flag").alias("new_flags"),
            F.max("open_salary").alias("open_salary"),
            F.bool_or("employed").alias("employed"),
        )
    )
    current_strikes = with_cooldown(monthly_flags).filter("employed")
    return current_strikes.select(
        F.col("sender").alias("emp_id"),
        *strike_salary_columns(F.col("open_salary"), F.col("closing_strikes")),
        status_by_strikes("closing_strikes").alias("status"),
    )


def find_peak_strikes(messages: DataFrame) -> DataFrame:
    """Return each sender's peak rolling flag count and the first day the count reached the limit.

    The count only increases on days with a flagged message, so other days can be skipped.
    """
    rolling_window = (
        Window.partitionBy("sender")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-STRIKE_WINDOW_DAYS, Window.currentRow)
    )
    peak_count = F.max("in_window").over(Window.partitionBy("sender"))
    return (
        count_daily_flags(messages)
        .withColumn("in_window", F.sum("flags").over(rolling_window))
        .withColumn("peak_count", peak_count)
        .groupBy("sender", "peak_count")
        .agg(
            F.min(F.when(F.expr("in_window = peak_count"), F.col("day"))).alias(
                "peak_day"
            ),
            F.min(F.when(F.col("in_window") >= STRIKE_LIMIT, F.col("day"))).alias(
                "limit_day"
            ),
        )
    )


def compute_monthly_deductions(
    messages: DataFrame, history: DataFrame, month: date
) -> DataFrame:
    """Compute a month's gross pay and deduction for employees who had strikes while employed."""
    first_day = month.replace(day=1)
    days = [
        first_day + timedelta(days=n)
        for n in range(monthrange(month.year, month.month)[1])
    ]
    in_range = in_strike_window(first_day) & (
        F.col("sent_at") < start_of_day(days[-1] + timedelta(1))
    )
    # The array is bounded: at most one entry per day of the month and its lookback window.
    flag_days = (
        count_daily_flags(messages.filter(in_range))
        .groupBy(F.col("sender").alias("emp_id"))
        .agg(F.collect_list(F.struct("day", "flags")).alias("flag_days"))
    )
    window_entries = F.filter(
        "flag_days",
        lambda entry: F.datediff("pay_day", entry.day).between(0, STRIKE_WINDOW_DAYS),
    )
    flag_count = F.aggregate(
        window_entries, F.lit(0).cast("bigint"), lambda acc, x: acc + x.flags
    )
    daily_pay = F.coalesce("salary", F.lit(0)) / days_in_year(month.year)
    return (
        get_daily_positions(history, [first_day])
        .join(flag_days, "emp_id")
        .withColumn("pay_day", F.explode(F.lit(days)))
        .filter(mask_contains_day("day_mask", "pay_day"))
        .withColumn("strikes", flags_to_strikes(flag_count))
        .groupBy("emp_id")
        .agg(
            F.count_if(F.col("strikes") > 0).cast("int").alias("struck_days"),
            F.sum(daily_pay).alias("gross_pay"),
            F.sum(daily_pay * (1 - salary_factor("strikes"))).alias("deduction"),
        )
        .filter("struck_days > 0")
    )


@query
def monthly_cooldown_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly strikes, removing one at the start of each month unless ten were reached."""
    return cooldown_by_month(read_dataset(spark, data_dir, "message_history"))


@query
def cooldown_salary_table(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the strike table under the monthly cooldown policy, with a salary column per strike."""
    messages = read_dataset(spark, data_dir, "message_history")
    history = read_dataset(spark, data_dir, "employment_history")
    return salaries_after_cooldown(messages, history, run_date)


@query
def strike_limit_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill rolling 31-day counts to find each sender's peak day and first day at the limit."""
    return find_peak_strikes(read_dataset(spark, data_dir, "message_history"))


@query
def strike_payroll_deductions(
    spark: SparkSession, data_dir: str, month: date = date(2024, 9, 1)
) -> DataFrame:
    """Compute a month's salary deductions, prorated daily for changes in strikes and salary."""
    history = read_dataset(spark, data_dir, "employment_history")
    return compute_monthly_deductions(
        read_dataset(spark, data_dir, "message_history"), history, month
    )
