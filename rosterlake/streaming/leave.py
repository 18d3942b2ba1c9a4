"""Leave metrics updated on each delivery of the leave feed rather than by a scheduled run."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterlake.catalog import query
from rosterlake.functions.dates import month_start, year_bounds
from rosterlake.leave.quotas import quotas_of_year
from rosterlake.leave.status import DAY_KEY, parse_leave_events, vote
from rosterlake.leave.usage import is_near_quota
from rosterlake.leave.workdays import filter_working_days
from rosterlake.operators.joins import Lookup
from rosterlake.policy import DEFAULT_RUN_DATE
from rosterlake.sources.extract import read_dataset
from rosterlake.sources.feeds import LEAVE
from rosterlake.sources.keyed_table import MergeOnReadTable
from rosterlake.sources.replay import replay_deliveries
from rosterlake.sources.scratch import materialize
from rosterlake.sources.table import Batch, Table
from rosterlake.streaming.sinks import DEFAULT_INTERVAL, start_foreach_batch
from rosterlake.warehouse import Warehouse

_VOTES_SCHEMA = "emp_id bigint, leave_date date, votes bigint"


def _leave_day_delta(before: Column, after: Column) -> Column:
    """Return 1 if a change in net votes makes a day a leave day, -1 if it reverts one, else 0."""
    return (after > 0).cast("int") - (before > 0).cast("int")


def net_votes(votes: DataFrame) -> DataFrame:
    """Sum `votes` per employee and day."""
    return votes.groupBy(*DAY_KEY).agg(F.sum("votes").alias("votes"))


def compute_absence_deltas(
    new_votes: DataFrame, previous_votes: DataFrame
) -> DataFrame:
    """Compute `on_leave` and `cancelled` deltas from the net `votes` per employee and day."""
    previous = previous_votes.withColumnRenamed("votes", "earlier")
    before = F.coalesce("earlier", F.lit(0))
    leave_delta = _leave_day_delta(before, before + F.col("votes"))
    return new_votes.join(previous, list(DAY_KEY), "left").select(
        "leave_date",
        leave_delta.alias("on_leave"),
        (F.col("earlier").isNull().cast("int") - leave_delta).alias("cancelled"),
    )


def absence_counts(warehouse: Warehouse) -> Table:
    """Return the table maintained by `start_absence_counts`."""
    return warehouse.table(
        "absence_counts", "leave_date date, on_leave bigint, cancelled bigint"
    )


def start_absence_counts(
    leave_feed: DataFrame, warehouse: Warehouse, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Maintain per-date counts of employees who are on leave and who cancelled their leave.

    Each batch looks up the net votes for its keys in a state table partitioned by month, then
    adjusts the counts for days whose status changed. State is written last, so a retry still
    reads the previous votes.
    """
    counts = absence_counts(warehouse)
    votes_table = warehouse.table(
        "absence_votes", _VOTES_SCHEMA, month_start("leave_date")
    )
    state = MergeOnReadTable(votes_table, net_votes)

    def update_counts(batch_df: DataFrame, batch: Batch) -> None:
        votes = materialize(net_votes(batch_df.withColumn("votes", vote())))
        previous = state.read_keys(
            Lookup.keys_of(votes, DAY_KEY), votes_table.partitions_of(votes)
        )
        deltas = compute_absence_deltas(votes, previous)
        aggs = [F.sum(name).alias(name) for name in ("on_leave", "cancelled")]
        counts.update(
            lambda stored: stored.union(deltas).groupBy("leave_date").agg(*aggs), batch
        )
        state.add(votes, batch)

    checkpoint = warehouse.checkpoint("absence_counts")
    return start_foreach_batch(
        parse_leave_events(leave_feed), update_counts, checkpoint, interval
    )


def find_first_threshold_crossings(votes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the first delivery at which each employee's leave days reached 80% of their quota.

    `votes` holds net votes per employee, working day and `file_date`. Each delivery is evaluated
    separately, so the result does not depend on how deliveries are batched. Rows with a null
    `file_date` carry the balance from previously processed deliveries.
    """
    running_votes = F.sum("votes").over(
        Window.partitionBy(*DAY_KEY).orderBy("file_date")
    )
    leave_count = F.sum("turns").over(Window.partitionBy("emp_id").orderBy("file_date"))
    return (
        votes.withColumn(
            "turn", _leave_day_delta(running_votes - F.col("votes"), running_votes)
        )
        .groupBy("emp_id", "file_date")
        .agg(F.sum("turn").alias("turns"))
        .withColumn("leave_count", leave_count)
        .join(quotas, "emp_id")
        .filter(is_near_quota() & F.col("file_date").isNotNull())
        .groupBy("emp_id", "leave_quota")
        .agg(
            F.min("file_date").alias("alert_date"),
            F.min_by("leave_count", "file_date").alias("leave_count"),
        )
    )


def early_alerts(warehouse: Warehouse, year: int) -> Table:
    """Return the alert ledger written by `start_quota_alerts`."""
    schema = "emp_id bigint, alert_date date, leave_count bigint, leave_quota int"
    return warehouse.table(f"early_alerts_{year}", schema)


def start_quota_alerts(
    leave_feed: DataFrame,
    holidays: DataFrame,
    quotas: DataFrame,
    year: int,
    warehouse: Warehouse,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Alert once per employee when their taken and booked leave in `year` reaches 80% of quota.

    The stream must provide complete deliveries in date order. Each batch resumes from the stored
    net votes of its employees. State is written last, so a retry still reads the previous votes.
    """
    ledger = early_alerts(warehouse, year)
    state = MergeOnReadTable(
        warehouse.table(f"charged_votes_{year}", _VOTES_SCHEMA), net_votes
    )
    year_quotas = materialize(quotas_of_year(quotas, year))

    def append_alerts(batch_df: DataFrame, batch: Batch) -> None:
        grouped = filter_working_days(batch_df, "leave_date", holidays).groupBy(
            *DAY_KEY, "file_date"
        )
        votes = materialize(grouped.agg(F.sum(vote()).alias("votes")))
        batch_keys = Lookup.keys_of(votes, ["emp_id"])
        all_votes = votes.unionByName(
            state.read_keys(batch_keys), allowMissingColumns=True
        )
        crossings = find_first_threshold_crossings(
            all_votes, batch_keys.join(year_quotas, "left_semi")
        )
        existing_alerts = batch_keys.join(ledger.read(), "left_semi")
        ledger.append(crossings.join(existing_alerts, "emp_id", "left_anti"), batch)
        ledger.tidy()
        state.add(votes, batch)

    year_events = parse_leave_events(leave_feed).filter(
        F.col("leave_date").between(*year_bounds(year))
    )
    return start_foreach_batch(
        year_events,
        append_alerts,
        warehouse.checkpoint(f"early_alerts_{year}"),
        interval,
    )


@query
def stream_absence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the leave feed and return the number of employees on leave per day."""
    warehouse = Warehouse.temporary(spark)
    for deliveries in replay_deliveries(spark, data_dir, LEAVE):
        start_absence_counts(deliveries, warehouse, interval=None).awaitTermination()
    return absence_counts(warehouse).read()


@query
def stream_quota_alerts(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_RUN_DATE.year
) -> DataFrame:
    """Return one alert per employee, for the delivery that took their leave to 80% of quota."""
    warehouse = Warehouse.temporary(spark)
    holidays = read_dataset(spark, data_dir, "holiday_feed")
    quotas = read_dataset(spark, data_dir, "quota_feed")
    for deliveries in replay_deliveries(spark, data_dir, LEAVE):
        start_quota_alerts(
            deliveries, holidays, quotas, year, warehouse, None
        ).awaitTermination()
    return early_alerts(warehouse, year).read()
