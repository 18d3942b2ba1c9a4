"""Load the employee master table and its change log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.functions.text import parse_id
from rosterlake.operators.joins import Lookup
from rosterlake.operators.merge import deduplicate_by_rank, upsert
from rosterlake.policy import DEFAULT_RUN_DATE
from rosterlake.sources.extract import read_dataset
from rosterlake.sources.feeds import EMPLOYEE
from rosterlake.sources.replay import replay_feed
from rosterlake.sources.table import Batch
from rosterlake.warehouse import Warehouse

# Prefer the latest delivery; age and name only break ties within a delivery.
RECORD_RANKING = ("file_date", "age", "emp_name")

CHANGE_LOG_SCHEMA = "emp_id bigint, version_no int, file_date date, emp_name string, age int, change_kind string"


def get_valid_records(feed_df: DataFrame) -> DataFrame:
    """Return the valid feed rows with numeric ids.

    Validating before deduplication prevents invalid rows from superseding valid ones.
    """
    return EMPLOYEE.valid(feed_df).select(
        parse_id("emp_id").alias("emp_id"), "emp_name", "age", "file_date"
    )


def get_employees_as_of(feed_df: DataFrame, as_of_date: date) -> DataFrame:
    """Return the employee master as of a date, including that day's delivery."""
    valid_df = get_valid_records(feed_df.filter(F.col("file_date") <= as_of_date))
    return deduplicate_by_rank(valid_df, ["emp_id"], RECORD_RANKING)


def load_employees(warehouse: Warehouse) -> DataFrame:
    """Daily job: upsert pending employee files into the master table and return it.

    Only employees in the incoming files are merged. All other rows are copied unchanged.
    """
    master = warehouse.employee_master

    def load_batch(batch_df: DataFrame, batch: Batch) -> None:
        updates_df = get_valid_records(batch_df)

        def merge_updates(target_df: DataFrame) -> DataFrame:
            if not master.exists():
                return upsert(target_df, updates_df, ["emp_id"], RECORD_RANKING)
            update_keys = Lookup.keys_of(updates_df, ["emp_id"])
            matched_df = update_keys.join(target_df, "left_semi")
            merged_df = upsert(matched_df, updates_df, ["emp_id"], RECORD_RANKING)
            return update_keys.join(target_df, "left_anti").unionByName(merged_df)

        master.update(merge_updates, batch)

    warehouse.drop_folder(EMPLOYEE).drain(load_batch)
    return master.read()


def find_new_versions(feed_df: DataFrame, change_log_df: DataFrame) -> DataFrame:
    """Return the new record versions to append to the change log.

    Version numbers continue from each employee's last logged version. Deliveries on or before
    that version's date have already been processed and are skipped.
    """
    incoming_df = deduplicate_by_rank(
        get_valid_records(feed_df), ["emp_id", "file_date"], RECORD_RANKING
    )
    last_logged_df = deduplicate_by_rank(
        change_log_df.drop("change_kind"), ["emp_id"], ["version_no"]
    )
    emp_window = Window.partitionBy("emp_id")
    ordered_window = emp_window.orderBy("file_date")
    is_logged = F.col("version_no").isNotNull()
    tracked_fields = F.struct("emp_name", "age")
    last_version = F.coalesce(F.max("version_no").over(emp_window), F.lit(0))
    return (
        incoming_df.unionByName(last_logged_df, allowMissingColumns=True)
        .withColumn(
            "logged_on", F.max(F.when(is_logged, F.col("file_date"))).over(emp_window)
        )
        .withColumn("last_version", last_version)
        .filter(
            is_logged
            | F.col("logged_on").isNull()
            | (F.col("file_date") > F.col("logged_on"))
        )
        .withColumn(
            "changed",
            ~tracked_fields.eqNullSafe(F.lag(tracked_fields).over(ordered_window)),
        )
        .filter(F.col("changed") & ~is_logged)
        .withColumn(
            "version_no", F.col("last_version") + F.row_number().over(ordered_window)
        )
        .withColumn(
            "change_kind",
            F.when(F.col("version_no") == 1, "insert").otherwise("update"),
        )
        .select(change_log_df.columns)
    )


def append_change_log(warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
    """Append the feed's new versions to the stored change log, and return the log."""
    change_log = warehouse.table("employee_change_log", CHANGE_LOG_SCHEMA)
    change_log.append(find_new_versions(feed_df, change_log.read()))
    return change_log.read()


@query
def employee_master_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all archived deliveries and return each employee's latest valid record."""
    warehouse = Warehouse.temporary(spark)
    return replay_feed(
        data_dir, warehouse.drop_folder(EMPLOYEE), lambda: load_employees(warehouse)
    )


@query
def employee_change_log(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return a numbered version for every insert or update of an employee record.

    The log is backfilled with deliveries before `run_date`; the rest are appended incrementally.
    """
    warehouse = Warehouse.temporary(spark)
    feed_df = read_dataset(spark, data_dir, "employee_feed")
    append_change_log(warehouse, feed_df.filter(F.col("file_date") < run_date))
    return append_change_log(warehouse, feed_df.filter(F.col("file_date") >= run_date))
