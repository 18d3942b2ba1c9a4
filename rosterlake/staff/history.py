"""Merge logic and common filters for the employment history table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.functions.dates import epoch_day
from rosterlake.functions.text import parse_id
from rosterlake.operators.intervals import make_contiguous
from rosterlake.operators.merge import apply_diff, diff_rows, deduplicate_by_rank
from rosterlake.policy import ACTIVE, INACTIVE
from rosterlake.sources.extract import read_dataset
from rosterlake.sources.feeds import TIMEFRAME
from rosterlake.sources.replay import replay_feed
from rosterlake.sources.table import Batch
from rosterlake.warehouse import Warehouse

PERIOD_COLUMNS = ("emp_id", "designation", "start_date", "end_date", "salary")

# Ranking columns that determine an employee's position when their periods overlap.
POSITION_RANKING = ("start_date", "salary", "designation")


def is_open() -> Column:
    """Return a predicate for open periods: ACTIVE status and no end date."""
    return (F.col("status") == ACTIVE) & F.col("end_date").isNull()


def status_from_end_date() -> Column:
    """Derive a period's status: ACTIVE if `end_date` is null, otherwise INACTIVE."""
    return F.when(F.col("end_date").isNull(), ACTIVE).otherwise(INACTIVE)


def filter_dated_periods(history: DataFrame) -> DataFrame:
    """Keep rows where both `emp_id` and `start_date` are non-null."""
    return history.filter(F.col("emp_id").isNotNull() & F.col("start_date").isNotNull())


def get_active_ids(history: DataFrame) -> DataFrame:
    """Return the distinct IDs of employees with an ACTIVE row, regardless of its dates."""
    active = history.filter((F.col("status") == ACTIVE) & F.col("emp_id").isNotNull())
    return active.select("emp_id").distinct()


def filter_active_employees(df: DataFrame, history: DataFrame) -> DataFrame:
    """Filter `df` to active employees. Assumes `df` has only a few rows per employee."""
    return df.join(get_active_ids(history), "emp_id", "left_semi")


def get_open_salaries(history: DataFrame) -> DataFrame:
    """Return each employee's highest salary across their open periods as `open_salary`."""
    open_periods = history.filter(is_open() & F.col("emp_id").isNotNull())
    return open_periods.groupBy("emp_id").agg(F.max("salary").alias("open_salary"))


def get_top_positions(periods: DataFrame) -> DataFrame:
    """Return the top-ranked period for each employee according to `POSITION_RANKING`."""
    positions = periods.filter(F.col("emp_id").isNotNull()).select(
        "emp_id", *POSITION_RANKING
    )
    return deduplicate_by_rank(positions, ["emp_id"], POSITION_RANKING)


def normalize_history_periods(history: DataFrame) -> DataFrame:
    """Prepare history rows for merging: drop the status and convert empty designations to null."""
    periods = filter_dated_periods(history).select(*PERIOD_COLUMNS)
    return periods.withColumn("designation", F.nullif("designation", F.lit("")))


def parse_feed_periods(timeframe_feed: DataFrame) -> DataFrame:
    """Prepare valid feed rows for merging: parse numeric IDs and convert epoch times to dates."""
    return TIMEFRAME.valid(timeframe_feed).select(
        parse_id("emp_id").alias("emp_id"),
        F.nullif("designation", F.lit("")).alias("designation"),
        epoch_day("start_date").alias("start_date"),
        epoch_day("end_date").alias("end_date"),
        "salary",
    )


def merge_history(history: DataFrame, timeframe_feed: DataFrame) -> DataFrame:
    """Merge the feed into the history as contiguous periods, one per employee and start date."""
    combined = normalize_history_periods(history).unionByName(
        parse_feed_periods(timeframe_feed)
    )
    contiguous = make_contiguous(combined, ["emp_id"], ["salary", "designation"])
    return contiguous.withColumn("status", status_from_end_date())


def load_timeframes(warehouse: Warehouse, day: date | None = None) -> DataFrame:
    """Merge pending timeframe files, up to `day` if given, and return the history. Runs daily."""
    history = warehouse.employment_history

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        history.update(lambda existing: merge_history(existing, batch_df), batch)

    warehouse.drop_folder(TIMEFRAME).drain(merge_batch, day)
    return history.read()


def merge_history_with_cdc(
    warehouse: Warehouse, timeframe_feed: DataFrame
) -> DataFrame:
    """Store, apply and return the change set (deletes and inserts) from merging the feed.

    Downstream systems need only these rows to sync their own copy of the history.
    """
    changes_table = warehouse.employment_history_changes

    def capture_and_apply_changes(existing: DataFrame) -> DataFrame:
        changes_table.replace(
            diff_rows(existing, merge_history(existing, timeframe_feed))
        )
        return apply_diff(existing, changes_table.read())

    warehouse.employment_history.update(capture_and_apply_changes, keep_if_empty=False)
    return changes_table.read()


@query
def employment_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all timeframe files in one run into a contiguous designation and salary history."""
    warehouse = Warehouse.temporary(spark).adopt(
        data_dir, "employment_history", missing_ok=True
    )
    drop_folder = warehouse.drop_folder(TIMEFRAME)
    return replay_feed(
        data_dir, drop_folder, lambda: load_timeframes(warehouse), instalments=1
    )


@query
def employment_history_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deletes and inserts that sync the stored history with the timeframe feed."""
    warehouse = Warehouse.temporary(spark).adopt(data_dir, "employment_history")
    return merge_history_with_cdc(
        warehouse, read_dataset(spark, data_dir, "timeframe_feed")
    )
