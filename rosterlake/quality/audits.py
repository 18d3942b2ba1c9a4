"""Validity and consistency checks for the feeds, the message topic and the warehouse tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.functions.columns import first_failed_rule
from rosterlake.functions.dates import month_start
from rosterlake.functions.text import parse_id
from rosterlake.operators.intervals import end_day_number
from rosterlake.operators.sequences import find_gaps
from rosterlake.policy import STRIKE_LIMIT
from rosterlake.sources.extract import read_dataset
from rosterlake.sources.feeds import FEEDS, LEAVE, QUOTA, Feed
from rosterlake.staff.history import (
    get_active_ids,
    filter_dated_periods,
    get_open_salaries,
    status_from_end_date,
)

# Foreign key columns whose IDs should all exist in the employment history.
ID_COLUMNS = (
    "employee_feed.emp_id",
    "leave_feed.emp_id",
    "quota_feed.emp_id",
    "message_history.sender",
    "message_history.receiver",
    "strike_state.sender",
)


def count_validation_results_by_month(
    feed_dfs: dict[Feed, DataFrame], history_df: DataFrame
) -> DataFrame:
    """Count valid and rejected rows by feed, delivery month and rejection reason.

    Leave and quota rows that are otherwise valid must also belong to an active employee.
    """

    def validate_feed(feed: Feed, df: DataFrame) -> DataFrame:
        id_to_check = (
            F.col("emp_id") if feed in (LEAVE, QUOTA) else F.lit(None).cast("bigint")
        )
        return df.withColumn("fault", feed.fault()).select(
            F.lit(feed.dataset).alias("feed"),
            month_start("file_date").alias("month_start"),
            "fault",
            F.when(F.col("fault").isNull(), id_to_check).alias("emp_id"),
        )

    validated_df = reduce(
        DataFrame.unionByName, [validate_feed(*item) for item in feed_dfs.items()]
    )
    is_inactive = F.col("emp_id").isNotNull() & F.col("active").isNull()
    validation_result = F.coalesce(
        "fault", F.when(is_inactive, "not_active").otherwise("ok")
    )
    return (
        validated_df.groupBy(validated_df.columns)
        .count()
        .join(
            get_active_ids(history_df).withColumn("active", F.lit(True)),
            "emp_id",
            "left",
        )
        .groupBy("feed", "month_start", validation_result.alias("verdict"))
        .agg(F.sum("count").alias("row_count"))
    )


def find_continuity_violations(history_df: DataFrame) -> DataFrame:
    """Find employees with duplicates, gaps, overlaps, empty or extra open periods, or wrong statuses.

    Periods that share a start date are pre-aggregated: for all but the longest, the next period
    starts on that same date. The window then processes one row per employee and start date.
    """
    start_day = F.unix_date("start_date")
    end_day = end_day_number()
    per_period_df = (
        filter_dated_periods(history_df)
        .groupBy("emp_id", "start_date", "end_date")
        .agg(
            (F.count("*") - 1).alias("duplicates"),
            F.count_if(~F.col("status").eqNullSafe(status_from_end_date())).alias(
                "wrong_status"
            ),
        )
    )
    per_start_df = per_period_df.groupBy("emp_id", "start_date").agg(
        F.sum("duplicates").alias("duplicates"),
        F.sum("wrong_status").alias("wrong_status"),
        F.count_if(end_day <= start_day).alias("empty"),
        F.count_if(F.col("end_date").isNull()).alias("open"),
        (
            F.count_if(end_day < start_day) - (F.max(end_day) < start_day).cast("int")
        ).alias("inner_gaps"),
        (
            F.count_if(end_day > start_day) - (F.max(end_day) > start_day).cast("int")
        ).alias("inner_overlaps"),
        F.max(end_day).alias("last_end"),
    )
    violation_counts = {
        "duplicates": F.sum("duplicates"),
        "gaps": F.sum("inner_gaps") + F.count_if(F.expr("last_end < next_start")),
        "overlaps_next": F.sum("inner_overlaps")
        + F.count_if(F.expr("last_end > next_start")),
        "empty_periods": F.sum("empty"),
        "extra_open": F.greatest(F.sum("open") - 1, F.lit(0)),
        "wrong_status": F.sum("wrong_status"),
    }
    employee_window = Window.partitionBy("emp_id").orderBy("start_date")
    return (
        per_start_df.withColumn("next_start", F.lead(start_day).over(employee_window))
        .groupBy("emp_id")
        .agg(*[count.alias(name) for name, count in violation_counts.items()])
        .filter(F.greatest(*violation_counts) > 0)
    )


def count_unknown_ids(id_dfs: dict[str, DataFrame], history_df: DataFrame) -> DataFrame:
    """Count rows per ID missing from the history, for each named single-column DataFrame."""

    def normalize_ids(source_name: str, df: DataFrame) -> DataFrame:
        [(col_name, dtype)] = df.dtypes
        emp_id = parse_id(col_name) if dtype == "string" else F.col(col_name)
        return df.select(F.lit(source_name).alias("used_in"), emp_id.alias("emp_id"))

    return (
        reduce(DataFrame.unionByName, [normalize_ids(*item) for item in id_dfs.items()])
        .filter(F.col("emp_id").isNotNull())
        .groupBy("used_in", "emp_id")
        .agg(F.count("*").alias("row_count"))
        .join(history_df.select("emp_id").distinct(), "emp_id", "left_anti")
        .select("used_in", "emp_id", "row_count")
    )


def find_strike_state_mismatches(
    strike_state_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Find employees whose strike state and history disagree; `finding` is the first failed rule."""
    tracked_df = (
        strike_state_df.filter(F.col("sender").isNotNull())
        .groupBy(F.col("sender").alias("emp_id"))
        .agg(
            F.count("*").alias("stored_rows"),
            F.max("actual_salary").alias("tracked_salary"),
            F.max("num_of_strikes").alias("num_of_strikes"),
        )
    )
    employed_df = get_open_salaries(history_df).withColumn("employed", F.lit(True))
    at_strike_limit = F.col("num_of_strikes") >= STRIKE_LIMIT
    is_inactive = F.col("employed").isNull()
    rules = {
        "untracked": F.col("stored_rows").isNotNull(),
        "not_deactivated": is_inactive | ~at_strike_limit,
        "has_left": at_strike_limit | ~is_inactive,
        "stale_salary": is_inactive
        | F.col("tracked_salary").eqNullSafe(F.col("open_salary")),
        "tracked_twice": F.col("stored_rows") == 1,
    }
    return (
        tracked_df.join(employed_df, "emp_id", "full")
        .withColumn("finding", first_failed_rule(rules))
        .filter(F.col("finding").isNotNull())
        .select("emp_id", "finding", "num_of_strikes", "tracked_salary", "open_salary")
    )


def find_offset_gaps(records_df: DataFrame) -> DataFrame:
    """Find missing offset ranges per topic partition, with the broker times around each gap."""
    return find_gaps(
        records_df, ["topic_partition"], "topic_offset", "broker_time"
    ).selectExpr(
        "topic_partition",
        "before + 1 AS first_missing",
        "after - 1 AS last_missing",
        "after - 1 - before AS missing_records",
        "carry_before AS time_before",
        "carry_after AS time_after",
    )


@query
def feed_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected rows by feed, delivery month and rejection reason."""
    feed_dfs = {feed: read_dataset(spark, data_dir, feed.dataset) for feed in FEEDS}
    return count_validation_results_by_month(
        feed_dfs, read_dataset(spark, data_dir, "employment_history")
    )


@query
def history_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees whose history violates continuity rules, with a count per violation type."""
    return find_continuity_violations(
        read_dataset(spark, data_dir, "employment_history")
    )


@query
def cross_feed_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs in feeds, messages or tables that are missing from the employment history."""
    id_dfs = {}
    for qualified_name in ID_COLUMNS:
        dataset, column = qualified_name.split(".")
        id_dfs[qualified_name] = read_dataset(spark, data_dir, dataset).select(column)
    return count_unknown_ids(
        id_dfs, read_dataset(spark, data_dir, "employment_history")
    )


@query
def strike_table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drift between the strike table and the history that would cause incorrect salary cuts."""
    history_df = read_dataset(spark, data_dir, "employment_history")
    return find_strike_state_mismatches(
        read_dataset(spark, data_dir, "strike_state"), history_df
    )


@query
def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offsets that a consumer configured to tolerate data loss would silently skip."""
    return find_offset_gaps(read_dataset(spark, data_dir, "message_topic"))
