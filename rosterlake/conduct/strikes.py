"""Strike job: recount strikes, reduce salaries and deactivate employees with ten strikes."""

import logging
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.conduct.messages import (
    in_strike_window,
    move_staged_messages,
    recent_flags,
    window_start,
)
from rosterlake.functions.columns import ColumnOrName, as_column
from rosterlake.functions.dates import as_utc, utc_day
from rosterlake.operators.joins import Lookup, with_scan_position
from rosterlake.policy import (
    ACTIVE,
    DEFAULT_RUN_DATE,
    DEFAULT_RUN_TIME,
    INACTIVE,
    STRIKE_LIMIT,
    STRIKE_SALARY_FACTOR,
    STRIKE_WINDOW_DAYS,
)
from rosterlake.sources.extract import read_dataset
from rosterlake.sources.scratch import materialize_with_metric, with_row_ids
from rosterlake.sources.topic import parse_messages
from rosterlake.sources.word_list import reserved_words
from rosterlake.staff.history import is_open, get_open_salaries
from rosterlake.warehouse import Warehouse

log = logging.getLogger(__name__)

_STORED_INPUTS = ("message_history", "employment_history", "strike_state")


def flags_to_strikes(flag_count: ColumnOrName) -> Column:
    """Convert a flagged message count to strikes, capped at `STRIKE_LIMIT`. Null counts as zero."""
    return F.least(F.coalesce(flag_count, F.lit(0)), F.lit(STRIKE_LIMIT)).cast("int")


def salary_factor(strikes: ColumnOrName) -> Column:
    """Return the fraction of salary remaining after the given number of strikes."""
    return F.pow(F.lit(STRIKE_SALARY_FACTOR), strikes)


def strike_salary_columns(salary: Column, strikes: Column) -> list[Column]:
    """Build `actual_salary`, `strike1` to `strike10`, `current_salary` and `num_of_strikes`.

    Each `strikeN` column holds the salary after N strikes, or null if there are fewer than N.
    """
    strike_cols = [
        F.when(strikes >= n, salary * salary_factor(F.lit(n))).alias(f"strike{n}")
        for n in range(1, STRIKE_LIMIT + 1)
    ]
    return [
        salary.cast("bigint").alias("actual_salary"),
        *strike_cols,
        (salary * salary_factor(strikes)).alias("current_salary"),
        strikes.alias("num_of_strikes"),
    ]


def status_by_strikes(strikes: ColumnOrName) -> Column:
    """Return the employment status for a strike count: inactive at the limit, otherwise active."""
    return F.when(as_column(strikes) >= STRIKE_LIMIT, INACTIVE).otherwise(ACTIVE)


def count_flags(messages: DataFrame) -> DataFrame:
    """Count flagged messages per sender as `flags`, omitting senders with none."""
    return messages.filter("flag").groupBy("sender").agg(F.count("*").alias("flags"))


def build_strike_table(
    state: DataFrame,
    history: DataFrame,
    recent_messages: DataFrame,
    run_time: datetime,
    follow_raises: bool = False,
) -> DataFrame:
    """Return the strike table with strikes recounted from `recent_messages`.

    Employees with an open employment period are added at their current salary, which remains
    their base salary unless `follow_raises` is set. Strikes expire as their messages leave the
    window and only count during employment, except that reaching the limit is permanent.
    """
    tracked = (
        state.filter(F.col("sender").isNotNull())
        .groupBy("sender")
        .agg(
            F.max("actual_salary").alias("tracked_salary"),
            F.max("num_of_strikes").alias("stored_strikes"),
            F.min("load_time").alias("tracked_since"),
        )
    )
    salaries = get_open_salaries(history).withColumnRenamed("emp_id", "sender")
    employees = salaries.join(count_flags(recent_messages), "sender", "left")
    is_new = F.col("tracked_since").isNull()
    base_salary = F.when(is_new, F.col("open_salary")).otherwise(
        F.col("tracked_salary")
    )
    if follow_raises:
        base_salary = F.coalesce("open_salary", "tracked_salary")
    is_final = F.col("stored_strikes") >= STRIKE_LIMIT
    strikes = F.when(is_final, STRIKE_LIMIT).otherwise(flags_to_strikes("flags"))
    return tracked.join(employees, "sender", "full").select(
        "sender",
        *strike_salary_columns(base_salary, strikes),
        F.coalesce("tracked_since", F.lit(as_utc(run_time))).alias("load_time"),
    )


def struck_out(state: DataFrame, recent_messages: DataFrame | None = None) -> DataFrame:
    """Return each distinct `emp_id` at the strike limit in `state` or `recent_messages`."""
    ids = state.filter(F.col("num_of_strikes") >= STRIKE_LIMIT).select("sender")
    if recent_messages is not None:
        ids = ids.union(
            count_flags(recent_messages)
            .filter(F.col("flags") >= STRIKE_LIMIT)
            .select("sender")
        )
    return ids.distinct().withColumnRenamed("sender", "emp_id")


def close_employment(
    history: DataFrame, employee_ids: DataFrame, run_date: date
) -> DataFrame:
    """Close the open periods of `employee_ids` on `run_date`. The IDs must be distinct."""
    marked_history = Lookup(
        employee_ids.withColumn("leaves", F.lit(True)), ["emp_id"]
    ).join(history)
    should_close = F.col("leaves") & is_open()
    updates = {
        "end_date": F.when(should_close, F.lit(run_date)).otherwise(F.col("end_date")),
        "status": F.when(should_close, INACTIVE).otherwise(F.col("status")),
    }
    return marked_history.withColumns(updates).select(history.columns)


def recount_strikes(
    warehouse: Warehouse,
    recent_messages: DataFrame,
    run_time: datetime,
    follow_raises: bool = False,
) -> int:
    """Overwrite the strike table and return the number of senders with at least one strike."""
    state_table = warehouse.strike_state
    history = warehouse.employment_history.read()
    state_table.update(
        lambda df: build_strike_table(
            df, history, recent_messages, run_time, follow_raises
        )
    )
    sender_count = state_table.read().filter("num_of_strikes > 0").count()
    log.info("%d senders have a strike at %s", sender_count, run_time)
    return sender_count


def deactivate_employees(
    warehouse: Warehouse, employee_ids: DataFrame, run_date: date
) -> DataFrame:
    """Close the open periods of `employee_ids` in the warehouse and return the employment history.

    Skips rewriting the table when there is nobody new to deactivate, which is the common case.
    """
    history_table = warehouse.employment_history
    open_ids = history_table.read().filter(is_open()).select("emp_id").distinct()
    ids_to_close, count = materialize_with_metric(
        employee_ids.join(open_ids, "emp_id", "left_semi"), F.count("*")
    )
    if count:
        history_table.update(
            lambda df: close_employment(with_scan_position(df), ids_to_close, run_date)
        )
    return history_table.read()


def run_strike_job(
    warehouse: Warehouse, run_time: datetime, follow_raises: bool = False
) -> int:
    """Ingest staged messages, recount strikes and deactivate employees at the limit.

    Intended to run periodically. Returns the number of senders with at least one strike.
    """
    run_date = as_utc(run_time).date()
    move_staged_messages(warehouse)
    sender_count = recount_strikes(
        warehouse, recent_flags(warehouse, run_date), run_time, follow_raises
    )
    deactivate_employees(warehouse, struck_out(warehouse.strike_state.read()), run_date)
    return sender_count


def get_strike_messages(
    messages: DataFrame, history: DataFrame, state: DataFrame, run_date: date
) -> DataFrame:
    """Return current employees' flagged messages in the strike window, with `num_of_strikes`.

    An employee's oldest ten messages get a `strike_no`, and the tenth is marked `reached_limit`;
    later ones add no penalty. Reaching the limit is permanent, so `expires_on` is only set for
    employees below it. Employees at the limit in `state` are marked `already_final` and get a row
    even if they have no recent messages.
    """
    flagged = messages.filter(F.col("flag") & in_strike_window(run_date))
    flagged = with_row_ids(
        flagged.selectExpr("sender AS emp_id", "receiver", "sent_at", "message")
    )
    oldest_first = Window.partitionBy("emp_id").orderBy(
        "sent_at", "receiver", "message", "row_id"
    )
    # Spark also applies this limit before the shuffle, so high-volume senders do not cause skew.
    ranks = flagged.select(
        "row_id", F.row_number().over(oldest_first).alias("strike_no")
    )
    ranked = flagged.join(
        ranks.filter(F.col("strike_no") <= STRIKE_LIMIT), "row_id", "left"
    )
    strikes = F.when(F.col("already_final"), STRIKE_LIMIT).otherwise(
        flags_to_strikes("count")
    )
    employees_with_strikes = (
        get_open_salaries(history)
        .join(flagged.groupBy("emp_id").count(), "emp_id", "left")
        .join(
            struck_out(state).withColumn("already_final", F.lit(True)), "emp_id", "left"
        )
        .fillna({"already_final": False})
        .withColumn("num_of_strikes", strikes)
        .filter("num_of_strikes > 0")
    )
    reaches_limit = F.col("strike_no").eqNullSafe(STRIKE_LIMIT)
    expiry_date = F.date_add(utc_day("sent_at"), STRIKE_WINDOW_DAYS + 1)
    return (
        Lookup(employees_with_strikes, ["emp_id"])
        .join(ranked, "inner")
        .unionByName(
            employees_with_strikes.filter("count IS NULL"), allowMissingColumns=True
        )
        .select(
            *("emp_id", "num_of_strikes", "already_final", "strike_no"),
            *("receiver", "sent_at", "message"),
            (reaches_limit & ~F.col("already_final")).alias("reached_limit"),
            F.when(F.col("num_of_strikes") < STRIKE_LIMIT, expiry_date).alias(
                "expires_on"
            ),
        )
    )


def compare_strikes_by_time_basis(flagged: DataFrame, run_date: date) -> DataFrame:
    """Count each sender's flagged messages in the strike window by broker time and payload time."""
    start_time = window_start(run_date)
    return (
        flagged.groupBy("sender")
        .agg(
            F.count_if(F.col("broker_time") >= start_time).alias("broker_count"),
            F.count_if(F.col("sent_seconds") >= int(start_time.timestamp())).alias(
                "payload_count"
            ),
        )
        .withColumn("num_of_strikes", flags_to_strikes("broker_count"))
    )


@query
def strike_salary_run(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Recompute the strike table over the last 31 days, reducing salary by 10% per strike."""
    warehouse = Warehouse.temporary(spark).adopt(data_dir, *_STORED_INPUTS)
    recount_strikes(
        warehouse, recent_flags(warehouse, as_utc(run_time).date()), run_time
    )
    return warehouse.strike_state.read()


@query
def strike_deactivation(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the employment history after deactivating employees with ten strikes."""
    warehouse = Warehouse.temporary(spark).adopt(data_dir, *_STORED_INPUTS)
    ids_at_limit = struck_out(
        warehouse.strike_state.read(), recent_flags(warehouse, run_date)
    )
    return deactivate_employees(warehouse, ids_at_limit, run_date)


@query
def broker_time_strike_counts(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare strike counts by broker time and payload time, since sender clocks may be wrong."""
    messages = parse_messages(read_dataset(spark, data_dir, "message_topic"))
    return compare_strikes_by_time_basis(
        reserved_words(spark, data_dir).matching(messages, "message"), run_date
    )


@query
def strike_evidence(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the message and expiry date of each strike, for use in employee appeals."""
    messages = read_dataset(spark, data_dir, "message_history")
    history = read_dataset(spark, data_dir, "employment_history")
    state = read_dataset(spark, data_dir, "strike_state")
    return get_strike_messages(messages, history, state, run_date)
