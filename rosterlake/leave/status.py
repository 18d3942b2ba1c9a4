"""Derive daily leave status from application and cancellation events.

Each row of the leave feed is an event for one employee and date. A date is a leave day if it
has more applications than cancellations, regardless of event order.
"""

from datetime import MAXYEAR, MINYEAR

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.functions.columns import prevent_pushdown
from rosterlake.functions.dates import parse_day
from rosterlake.operators.joins import Lookup, with_scan_position
from rosterlake.policy import ACTIVE, CANCELLED
from rosterlake.sources.extract import read_dataset
from rosterlake.sources.feeds import LEAVE
from rosterlake.sources.replay import replay_feed
from rosterlake.sources.scratch import cached
from rosterlake.sources.table import Batch, Table, year_range_filter
from rosterlake.staff.history import get_active_ids
from rosterlake.warehouse import Warehouse

DAY_KEY = ("emp_id", "leave_date")


def parse_leave_events(leave_feed: DataFrame) -> DataFrame:
    """Return valid applications and cancellations, with `leave_date` parsed as a date."""
    return (
        leave_feed.filter(
            F.col("emp_id").isNotNull() & F.col("status").isin(ACTIVE, CANCELLED)
        )
        .withColumn("leave_date", prevent_pushdown(parse_day("leave_date")))
        .filter(F.col("leave_date").isNotNull())
        .select(*DAY_KEY, "status", "file_date")
    )


def vote() -> Column:
    """Return 1 for an application and -1 for a cancellation."""
    return F.when(F.col("status") == ACTIVE, 1).otherwise(-1)


def stands(known: Column | None = None) -> Column:
    """Return an aggregate that is true if a day's applications outnumber its cancellations.

    If `known` is given, only events matching that predicate are counted.
    """
    return F.sum(vote() if known is None else F.when(known, vote()).otherwise(0)) > 0


def leave_days(events: DataFrame) -> DataFrame:
    """Return the distinct (`emp_id`, `leave_date`) pairs with active leave."""
    return (
        events.groupBy(*DAY_KEY)
        .agg(stands().alias("stands"))
        .filter("stands")
        .drop("stands")
    )


def leave_requests(events: DataFrame) -> DataFrame:
    """Return each requested leave day with its first `filed_on` date and `cancelled` flag."""
    filed_on = F.min(F.when(F.col("status") == ACTIVE, F.col("file_date")))
    return (
        events.groupBy(*DAY_KEY)
        .agg(filed_on.alias("filed_on"), (~stands()).alias("cancelled"))
        .filter(F.col("filed_on").isNotNull())
    )


def read_leave_events(
    spark: SparkSession,
    data_dir: str,
    first_year: int = MINYEAR,
    last_year: int = MAXYEAR,
) -> DataFrame:
    """Read valid events from an extract's leave feed for leave dates in a range of years.

    Valid date strings start with the year, so other years are filtered at the scan, before parsing.
    """
    in_year_range = F.col("leave_date").between(
        f"{first_year:04}", f"{last_year:04}-99"
    )
    return parse_leave_events(
        read_dataset(spark, data_dir, "leave_feed").filter(in_year_range)
    )


def read_leave_days(
    spark: SparkSession,
    data_dir: str,
    first_year: int = MINYEAR,
    last_year: int = MAXYEAR,
) -> DataFrame:
    """Read the leave days for a range of years from an extract's leave feed."""
    return leave_days(read_leave_events(spark, data_dir, first_year, last_year))


def read_stored_leave_days(
    warehouse: Warehouse, first_year: int, last_year: int
) -> DataFrame:
    """Read the leave days for a range of years from the leave status table."""
    statuses = warehouse.leave_status.read(year_range_filter(first_year, last_year))
    in_year_range = F.year("leave_date").between(first_year, last_year)
    return statuses.filter(in_year_range & (F.col("status") == ACTIVE)).select(*DAY_KEY)


def reconcile(log: DataFrame) -> DataFrame:
    """Return one status per employee and day, with the latest `ingest_date` for that status."""

    def max_ingest_date(status: str) -> Column:
        return F.max(F.when(F.col("status") == status, F.col("ingest_date")))

    ingest_date = F.when(stands(), max_ingest_date(ACTIVE)).otherwise(
        max_ingest_date(CANCELLED)
    )
    return log.groupBy(*DAY_KEY).agg(
        F.when(stands(), ACTIVE).otherwise(CANCELLED).alias("status"),
        ingest_date.alias("ingest_date"),
    )


def load_leave(warehouse: Warehouse) -> DataFrame:
    """Load pending leave events for active employees and return the updated statuses.

    Runs daily. Only source events are appended to the log. Statuses are recomputed from it for
    the employees and days in each batch; other rows in those months are copied unchanged.
    """
    log = warehouse.leave_log
    status_table = warehouse.leave_status

    def load_batch(df: DataFrame, batch: Batch) -> None:
        events = parse_leave_events(df).withColumnRenamed("file_date", "ingest_date")
        active_ids = Lookup(
            get_active_ids(warehouse.employment_history.read()), ["emp_id"]
        )
        salting = active_ids.salting_of(events, store_counts=True)
        matched_events = active_ids.join(
            with_scan_position(events), "left_semi", salting=salting
        )
        with cached(matched_events.select(events.columns)) as batch_events:
            _append_and_upsert_statuses(batch_events, batch, log, status_table)
        log.tidy()

    warehouse.drop_folder(LEAVE).drain(load_batch)
    return status_table.read()


def _append_and_upsert_statuses(
    batch_events: DataFrame, batch: Batch, log: Table, status_table: Table
) -> None:
    """Append a batch to the log and upsert the affected statuses without rereading the batch."""
    months = log.partitions_of(batch_events)
    log_version = log.version()
    logged_events = log.read(months, log_version.number)
    # After a crash the log may already contain the batch, so avoid counting its events twice.
    new_events = batch_events.limit(0) if log_version.has(batch) else batch_events
    log.append(log.gathered(batch_events), batch)

    def upsert_statuses(existing_statuses: DataFrame) -> DataFrame:
        if not (log_version.holds(months) or status_table.version().holds(months)):
            return status_table.gathered(reconcile(new_events))
        affected_keys = Lookup.keys_of(batch_events, DAY_KEY)
        # Reuse the log's salting: statuses have one row per key, so they add no hot keys.
        salting = affected_keys.salting_of(logged_events)
        prior_events = affected_keys.join(
            with_scan_position(logged_events), "left_semi", salting=salting
        ).select(logged_events.columns)
        updated_statuses = status_table.gathered(
            reconcile(prior_events.unionByName(new_events))
        )
        return affected_keys.join(
            existing_statuses, "left_anti", salting=salting
        ).unionByName(updated_statuses)

    status_table.update(upsert_statuses, batch, partitions=months)


@query
def leave_status_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived leave feed and return one status per active employee and day."""
    warehouse = Warehouse.temporary(spark).adopt(data_dir, "employment_history")
    return replay_feed(
        data_dir, warehouse.drop_folder(LEAVE), lambda: load_leave(warehouse)
    )
