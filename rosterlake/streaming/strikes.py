"""Strike counts under the 31-day rule, updated as messages arrive and as strikes expire."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterlake.catalog import query
from rosterlake.conduct.messages import append_messages, recent_flags
from rosterlake.conduct.strikes import (
    deactivate_employees,
    recount_strikes,
    status_by_strikes,
    struck_out,
)
from rosterlake.functions.dates import as_utc, start_of_day
from rosterlake.operators.words import WordMatcher
from rosterlake.policy import DEFAULT_RUN_TIME, STRIKE_CYCLE_MINUTES
from rosterlake.sources.replay import replay_topic
from rosterlake.sources.scratch import cached
from rosterlake.sources.table import Batch
from rosterlake.sources.topic import parse_messages, with_heartbeats
from rosterlake.sources.word_list import reserved_words
from rosterlake.streaming.sinks import start_foreach_batch
from rosterlake.warehouse import Warehouse

STRIKE_INTERVAL = f"{STRIKE_CYCLE_MINUTES} minutes"


def start_strike_cycle(
    records: DataFrame,
    words: WordMatcher,
    warehouse: Warehouse,
    clock: Callable[[], datetime],
    interval: str | None = STRIKE_INTERVAL,
) -> StreamingQuery:
    """Run the conduct pipeline in one job: store messages, recount strikes, deactivate employees.

    The recount runs on every trigger, so strikes expire and salaries are restored even when the
    topic is idle. `clock` supplies each recount's run time; messages dated after that day are not
    counted yet. Only the append needs guarding against retries, as the other steps are derived
    from the stored tables.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(words.flag(batch_df, "message")) as flagged:
            append_messages(warehouse, flagged, batch, require_receiver=False)
        run_time = as_utc(clock())
        run_date = run_time.date()
        before_cutoff = F.col("sent_at") < start_of_day(run_date + timedelta(days=1))
        recount_strikes(
            warehouse, recent_flags(warehouse, run_date).filter(before_cutoff), run_time
        )
        deactivate_employees(
            warehouse, struck_out(warehouse.strike_state.read()), run_date
        )

    checkpoint = warehouse.checkpoint("strike_cycle")
    return start_foreach_batch(
        parse_messages(with_heartbeats(records)), process_batch, checkpoint, interval
    )


def cycle_standings(warehouse: Warehouse) -> DataFrame:
    """Return each tracked employee's strikes, salary and status as of the latest recount."""
    return warehouse.strike_state.read().select(
        F.col("sender").alias("emp_id"),
        "num_of_strikes",
        "current_salary",
        status_by_strikes("num_of_strikes").alias("status"),
    )


@query
def strike_cycle_from_stream(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Replay the topic into the history; return current employees' strikes, salary and status."""
    warehouse = Warehouse.temporary(spark).adopt(
        data_dir, "message_history", "employment_history"
    )
    words = reserved_words(spark, data_dir)
    for records in replay_topic(spark, data_dir):
        start_strike_cycle(
            records, words, warehouse, lambda: run_time, None
        ).awaitTermination()
    return cycle_standings(warehouse)


@query
def timed_strike_recount(
    spark: SparkSession,
    data_dir: str,
    first_tick: datetime = DEFAULT_RUN_TIME,
    weeks: int = 5,
) -> DataFrame:
    """Return weekly snapshots of the strike table as strikes expire after the topic goes idle."""
    warehouse = Warehouse.temporary(spark).adopt(
        data_dir, "message_history", "employment_history"
    )
    words = reserved_words(spark, data_dir)

    def run_cycle(records: DataFrame, week: int) -> DataFrame:
        run_time = as_utc(first_tick) + timedelta(weeks=week)
        start_strike_cycle(
            records, words, warehouse, lambda: run_time, None
        ).awaitTermination()
        return cycle_standings(warehouse).select(
            F.lit(run_time.date()).alias("run_date"), "*"
        )

    for records in replay_topic(spark, data_dir):
        first_snapshot = run_cycle(records, 0)
    return reduce(
        DataFrame.union,
        (run_cycle(records, week + 1) for week in range(weeks)),
        first_snapshot,
    )
