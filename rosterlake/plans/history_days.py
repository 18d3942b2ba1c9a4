"""Apply timeframe merges and terminations to the employment history one day at a time.

A merge can reopen or add a period for a terminated employee. To keep them inactive, each day's
merge is followed by that day's strike run, which uses a persistent list of terminated employees.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.conduct.messages import recent_flags
from rosterlake.conduct.strikes import count_flags, deactivate_employees, struck_out
from rosterlake.functions.dates import start_of_day
from rosterlake.operators.joins import Lookup, with_scan_position
from rosterlake.policy import STRIKE_LIMIT
from rosterlake.sources.feeds import TIMEFRAME
from rosterlake.sources.replay import deliver, export_feed
from rosterlake.sources.table import Batch
from rosterlake.staff.history import load_timeframes, get_open_salaries
from rosterlake.warehouse import Warehouse

_DAY_STARTED_MARKER = "day begun"


def process_pending_days(warehouse: Warehouse) -> DataFrame:
    """Process pending timeframe deliveries by day and return the history with a `struck_out` flag.

    The most recently started day is rerun first. Its files are not merged twice, and its
    strike run is a no-op unless it was interrupted.
    """
    dismissed_table = warehouse.dismissed
    _terminate_employees(warehouse, struck_out(warehouse.strike_state.read()))
    pending_days = warehouse.drop_folder(TIMEFRAME).waiting_days()
    if last_started_day := dismissed_table.last_batch(_DAY_STARTED_MARKER):
        pending_days.insert(0, date.fromisoformat(last_started_day))
    for day in pending_days:
        dismissed_table.mark(Batch(_DAY_STARTED_MARKER, day.isoformat()))
        history_df = load_timeframes(warehouse, day)
        flags_df = recent_flags(warehouse, day).filter(
            F.col("sent_at") < start_of_day(day + timedelta(1))
        )
        at_limit_df = count_flags(flags_df).filter(F.col("flags") >= STRIKE_LIMIT)
        at_limit_df = at_limit_df.select(F.col("sender").alias("emp_id"))
        _terminate_employees(
            warehouse,
            at_limit_df.join(get_open_salaries(history_df), "emp_id", "left_semi"),
        )
        deactivate_employees(warehouse, dismissed_table.read(), day)
    dismissed_lookup = Lookup(
        dismissed_table.read().withColumn("struck_out", F.lit(True)), ["emp_id"]
    )
    history_df = warehouse.employment_history.read()
    joined_df = dismissed_lookup.join(with_scan_position(history_df)).select(
        *history_df.columns, "struck_out"
    )
    return joined_df.fillna(False, ["struck_out"])


def _terminate_employees(warehouse: Warehouse, employee_ids_df: DataFrame) -> None:
    dismissed_table = warehouse.dismissed
    dismissed_table.append(
        employee_ids_df.dropna().join(dismissed_table.read(), "emp_id", "left_anti")
    )
    dismissed_table.tidy()


@query
def daily_history_and_strike_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employment history after a merge and a strike run for each timeframe feed day."""
    warehouse = Warehouse.temporary(spark)
    warehouse.adopt(data_dir, "employment_history", "message_history", "strike_state")
    drop_folder = warehouse.drop_folder(TIMEFRAME)
    deliver(export_feed(data_dir, drop_folder, by_day=True), drop_folder)
    return process_pending_days(warehouse)
