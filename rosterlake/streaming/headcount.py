"""Open positions per designation, updated incrementally from the timeframe change stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterlake.catalog import query
from rosterlake.operators.intervals import end_day_number
from rosterlake.operators.joins import Lookup
from rosterlake.operators.merge import deduplicate_by_rank
from rosterlake.sources.feeds import TIMEFRAME
from rosterlake.sources.keyed_table import MergeOnReadTable
from rosterlake.sources.replay import replay_deliveries
from rosterlake.sources.scratch import materialize
from rosterlake.sources.table import Batch, Table
from rosterlake.staff.history import parse_feed_periods, normalize_history_periods
from rosterlake.streaming.sinks import DEFAULT_INTERVAL, start_foreach_batch
from rosterlake.warehouse import Warehouse


def open_positions(warehouse: Warehouse) -> Table:
    """Return the report table maintained by `start_open_positions`."""
    schema = "designation string, employees bigint, salary_sum bigint"
    return warehouse.table("open_positions", schema)


def start_open_positions(
    timeframe_feed: DataFrame,
    warehouse: Warehouse,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Track headcount and total salary per designation for employees whose latest period is open.

    The state holds each employee's latest period and is seeded from the stored history. It is a
    maximum, so it does not depend on arrival order. Each batch applies the delta between its
    employees' old and new periods to the report. State is written last, so a retry still reads
    the old periods.
    """
    changes = parse_feed_periods(timeframe_feed)
    state = MergeOnReadTable(
        warehouse.table("latest_periods", changes.schema.simpleString()), _latest
    )
    report = open_positions(warehouse)
    seed_batch = Batch("stored history", 0)
    state.add(
        normalize_history_periods(warehouse.employment_history.read()), seed_batch
    )
    report.replace(_totals(_to_report_deltas(state.read(), 1)), seed_batch)

    def update_report(periods: DataFrame, batch: Batch) -> None:
        previous = materialize(state.read_keys(Lookup.keys_of(periods, ["emp_id"])))
        deltas = _to_report_deltas(_latest(previous.unionByName(periods)), 1).union(
            _to_report_deltas(previous, -1)
        )
        report.update(
            lambda stored: _totals(stored.union(deltas)), batch, keep_if_empty=False
        )
        state.add(periods, batch)

    return start_foreach_batch(
        changes, update_report, warehouse.checkpoint("open_positions"), interval
    )


def _latest(periods: DataFrame) -> DataFrame:
    return deduplicate_by_rank(
        periods, ["emp_id"], ["start_date", end_day_number(), "salary", "designation"]
    )


def _to_report_deltas(periods: DataFrame, sign: int) -> DataFrame:
    """Convert open periods to report deltas; `sign` is 1 to add them or -1 to retract them."""
    salary = F.zeroifnull("salary").cast("bigint")
    return periods.filter(F.col("end_date").isNull()).select(
        "designation",
        F.lit(sign).alias("employees"),
        (sign * salary).alias("salary_sum"),
    )


def _totals(deltas: DataFrame) -> DataFrame:
    aggs = [F.sum(name).alias(name) for name in ("employees", "salary_sum")]
    return deltas.groupBy("designation").agg(*aggs).filter("employees > 0")


@query
def stream_open_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the timeframe feed and return open headcount and total salary per designation."""
    warehouse = Warehouse.temporary(spark).adopt(data_dir, "employment_history")
    for deliveries in replay_deliveries(spark, data_dir, TIMEFRAME):
        start_open_positions(deliveries, warehouse, interval=None).awaitTermination()
    return open_positions(warehouse).read()
