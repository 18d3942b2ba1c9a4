"""Flagged message metrics by sender, receiver and date."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.conduct.messages import in_strike_window
from rosterlake.functions.dates import month_start, utc_day
from rosterlake.functions.sketches import distinct_sketch, merged_estimate
from rosterlake.leave.status import read_leave_days
from rosterlake.operators.intervals import locate, mask_contains_day
from rosterlake.operators.joins import Lookup, with_scan_position
from rosterlake.policy import DEFAULT_RUN_DATE, STRIKE_WINDOW_DAYS
from rosterlake.sources.extract import read_dataset
from rosterlake.sources.scratch import materialize
from rosterlake.staff.history import filter_dated_periods
from rosterlake.staff.payroll import get_daily_positions


def message_count_aggs() -> list[Column]:
    """Return aggregate expressions for the total (`messages`) and `flagged` message counts."""
    return [F.count("*").alias("messages"), F.count_if("flag").alias("flagged")]


def summed_count_aggs() -> list[Column]:
    """Return aggregate expressions that sum the counts from `message_count_aggs`."""
    return [F.sum("messages").alias("messages"), F.sum("flagged").alias("flagged")]


def with_flag_rate(counts: DataFrame) -> DataFrame:
    """Add `flag_rate`, the fraction of messages that are flagged."""
    return counts.withColumn("flag_rate", F.try_divide("flagged", "messages"))


def explode_by_participant(messages: DataFrame, name: str) -> DataFrame:
    """Explode each message into a sender row (`sent` is true) and a receiver row."""
    roles = F.array(
        F.struct(F.col("sender").alias(name), F.lit(True).alias("sent")),
        F.struct(F.col("receiver").alias(name), F.lit(False).alias("sent")),
    )
    return messages.select("*", F.inline(roles))


def flags_by_person(messages: DataFrame, run_date: date) -> DataFrame:
    """Count flagged messages sent and received per employee, overall and in the strike window."""
    is_sent = F.col("sent")
    is_recent = in_strike_window(run_date)
    return (
        explode_by_participant(messages.filter("flag"), "emp_id")
        .groupBy("emp_id")
        .agg(
            F.count_if(is_sent).alias("sent_total"),
            F.count_if(~is_sent).alias("received_total"),
            F.count_if(is_sent & is_recent).alias("sent_recent"),
            F.count_if(~is_sent & is_recent).alias("received_recent"),
        )
    )


def find_repeat_targets(messages: DataFrame, min_days: int = 3) -> DataFrame:
    """Return directed sender-receiver pairs with flagged messages on at least `min_days` days."""
    flagged_at = F.when(F.col("flag"), F.col("sent_at"))
    pair_window = Window.partitionBy(
        F.least("sender", "receiver"), F.greatest("sender", "receiver")
    )
    return (
        messages.filter("sender != receiver")
        .groupBy("sender", "receiver")
        .agg(
            *message_count_aggs(),
            F.count_distinct(utc_day(flagged_at)).alias("flagged_days"),
            F.min(flagged_at).alias("first_flagged"),
            F.max(flagged_at).alias("last_flagged"),
        )
        .filter("flagged > 0")
        .withColumn(
            "flagged_back", F.sum("flagged").over(pair_window) - F.col("flagged")
        )
        .filter(F.col("flagged_days") >= min_days)
    )


def count_off_duty_messages(
    messages: DataFrame, history: DataFrame, leave: DataFrame
) -> DataFrame:
    """Count each sender's messages sent while not employed and while on leave."""
    daily_counts = messages.groupBy(
        F.col("sender").alias("emp_id"), utc_day("sent_at").alias("day")
    ).agg(*message_count_aggs(), F.max("sent_at").alias("last_sent"))
    leave_flags = leave.select(
        "emp_id", F.col("leave_date").alias("day"), F.lit(True).alias("on_leave")
    )
    counts_with_leave = daily_counts.join(leave_flags, ["emp_id", "day"], "left")
    not_employed = F.col("placement") != "inside"
    situation = F.when(not_employed, "not_employed").when(F.col("on_leave"), "on_leave")
    return (
        locate(counts_with_leave, filter_dated_periods(history), ["emp_id"], "day")
        .withColumn("situation", situation)
        .filter(F.col("situation").isNotNull())
        .groupBy(F.col("emp_id").alias("sender"), "situation")
        .agg(*summed_count_aggs(), F.max("last_sent").alias("last_sent"))
    )


def flags_between_designations(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Count total and flagged messages by sender and receiver designation as of the send date.

    Only the sender join runs on individual messages, which must be read directly from storage.
    They are then pre-aggregated by receiver, day and sender designation to limit receiver skew.
    """
    dated_messages = messages.select(
        "sender", "receiver", "flag", utc_day("sent_at").alias("day")
    )
    dated_messages = with_scan_position(
        dated_messages.withColumn("month_start", month_start("day"))
    )
    # Expand periods only for the months in which the employee sent or received a message.
    active_months = (
        explode_by_participant(dated_messages, "emp_id")
        .groupBy("emp_id")
        .agg(F.collect_set("month_start"))
    )
    periods = Lookup(active_months.toDF("emp_id", "months"), ["emp_id"]).join(
        with_scan_position(history), "inner"
    )
    positions = get_daily_positions(periods, F.col("months")).drop(
        "start_date", "salary"
    )
    position_lookup = Lookup(positions, ["emp_id", "month_start"])
    covers_day = mask_contains_day("day_mask", "day")

    def with_designation(df: DataFrame, role: str) -> DataFrame:
        joined = position_lookup.join(df, on=[role, "month_start"], where=covers_day)
        return joined.withColumnRenamed("designation", f"{role}_designation")

    receiver_counts = materialize(
        with_designation(dated_messages, "sender")
        .groupBy("receiver", "month_start", "day", "sender_designation")
        .agg(*message_count_aggs())
    )
    enriched_counts = with_designation(receiver_counts, "receiver")
    pair_counts = enriched_counts.groupBy(
        "sender_designation", "receiver_designation"
    ).agg(*summed_count_aggs())
    return with_flag_rate(pair_counts)


def estimate_rolling_senders(messages: DataFrame) -> DataFrame:
    """Return message counts and approximate distinct senders for each day's strike window.

    Messages are pre-aggregated into two sketches per day, and only the daily rows are exploded
    across windows. Each day also emits empty rows to fill any following days without messages.
    """
    daily_sketches = messages.groupBy(utc_day("sent_at").alias("day")).agg(
        F.count("*").alias("messages"),
        distinct_sketch("sender").alias("senders"),
        distinct_sketch(F.when(F.col("flag"), F.col("sender"))).alias(
            "flagged_senders"
        ),
    )
    # Unpartitioned windows are safe here: there is at most one row per calendar day.
    gap_end = F.date_sub(F.lead("day").over(Window.orderBy("day")), 1)
    last_day = F.max("day").over(Window.partitionBy())
    expiry_date = F.date_add("day", STRIKE_WINDOW_DAYS)

    def null_if_expired(col_name: str) -> Column:
        return F.when(F.col("report_day") <= expiry_date, F.col(col_name))

    return (
        daily_sketches.withColumn(
            "until", F.least(F.greatest(expiry_date, gap_end), last_day)
        )
        .withColumn("report_day", F.explode(F.sequence("day", "until")))
        .groupBy("report_day")
        .agg(
            F.coalesce(F.sum(null_if_expired("messages")), F.lit(0)).alias("messages"),
            merged_estimate(null_if_expired("senders")).alias("senders"),
            merged_estimate(null_if_expired("flagged_senders")).alias(
                "flagged_senders"
            ),
        )
    )


@query
def flagged_sent_received_counts(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count total and recent flagged messages sent and received by each employee."""
    return flags_by_person(read_dataset(spark, data_dir, "message_history"), run_date)


@query
def repeat_target_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sender-receiver pairs with repeated flagged messages, with counts both ways."""
    return find_repeat_targets(read_dataset(spark, data_dir, "message_history"))


@query
def off_duty_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accounts that sent messages while their owner was not employed or was on leave."""
    return count_off_duty_messages(
        read_dataset(spark, data_dir, "message_history"),
        read_dataset(spark, data_dir, "employment_history"),
        read_leave_days(spark, data_dir),
    )


@query
def flag_rate_by_designation_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flag rates by sender and receiver designation as of the send date."""
    history = read_dataset(spark, data_dir, "employment_history")
    return flags_between_designations(
        read_dataset(spark, data_dir, "message_history"), history
    )


@query
def approx_rolling_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 31-day distinct senders per day, for all and for flagged messages."""
    return estimate_rolling_senders(read_dataset(spark, data_dir, "message_history"))
