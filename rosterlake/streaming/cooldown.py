"""Streaming strike tracking with a monthly cooldown.

One strike is removed each month. Reaching ten strikes deactivates the sender permanently.
"""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterlake.catalog import query
from rosterlake.conduct.messages import append_messages
from rosterlake.conduct.strikes import (
    salary_factor,
    strike_salary_columns,
    status_by_strikes,
)
from rosterlake.conduct.timeline import with_cooldown
from rosterlake.functions.dates import as_utc, start_of_day, month_start, utc_day
from rosterlake.functions.text import parse_id
from rosterlake.operators.joins import Lookup, with_scan_position
from rosterlake.operators.words import WordMatcher
from rosterlake.policy import DEFAULT_RUN_DATE, INACTIVE, STRIKE_LIMIT
from rosterlake.sources.extract import read_dataset
from rosterlake.sources.keyed_table import MergeOnReadTable, KeyedTable
from rosterlake.sources.replay import replay_topic
from rosterlake.sources.scratch import cached
from rosterlake.sources.table import Batch
from rosterlake.sources.topic import parse_messages, with_heartbeats
from rosterlake.sources.word_list import reserved_words
from rosterlake.staff.history import is_open
from rosterlake.streaming.monitors import to_participant_deltas, flag_counters
from rosterlake.streaming.sinks import start_foreach_batch
from rosterlake.streaming.strikes import STRIKE_INTERVAL
from rosterlake.warehouse import SALARY_LADDER_SCHEMA, Warehouse

_CALENDAR = "calendar"
_STANDINGS = "standings"
_HISTORY = "history"
_SALARIES = "cooldown salaries"


def earliest_strikes(strikes: DataFrame) -> DataFrame:
    """Keep each sender's first ten strikes per month, as later ones cannot affect the result.

    Spark also applies the limit before the shuffle, so high-volume senders do not cause skew.
    """
    window = Window.partitionBy("sender", month_start(utc_day("broker_time")))
    row_number = F.row_number().over(window.orderBy("broker_time"))
    return (
        strikes.withColumn("n", row_number).filter(F.col("n") <= STRIKE_LIMIT).drop("n")
    )


def compute_cooldown_standings(strikes: DataFrame, month: date) -> DataFrame:
    """Compute each sender's strike count, salary factor and deactivation time as of `month`.

    `strikes` must not contain records later than that month.
    """
    monthly_strikes = (
        strikes.withColumn("month_start", month_start(utc_day("broker_time")))
        .unionByName(strikes.select("sender", F.lit(month).alias("month_start")), True)
        .groupBy("sender", "month_start")
        .agg(F.sort_array(F.collect_list("broker_time")).alias("times"))
        .withColumn("new_flags", F.size("times"))
    )
    deactivation_time = F.get("times", STRIKE_LIMIT - F.col("opening_strikes") - 1)
    latest_strike_count = F.max_by("closing_strikes", "month_start")
    return (
        with_cooldown(monthly_strikes)
        .groupBy("sender")
        .agg(
            latest_strike_count.alias("num_of_strikes"),
            salary_factor(latest_strike_count).alias("salary_factor"),
            F.min(deactivation_time).alias("deactivated_at"),
        )
    )


class CooldownState:
    """Persistent state for one job: its strikes and the `standings` derived from them.

    Stores the relevant strike timestamps rather than a count, so late-arriving records are
    attributed to the correct month.
    """

    def __init__(self, warehouse: Warehouse, job_name: str):
        strikes_table = warehouse.table(
            f"{job_name}_strikes", "sender string, broker_time timestamp"
        )
        self._strikes = MergeOnReadTable(strikes_table, earliest_strikes)
        schema = "sender string, num_of_strikes int, salary_factor double, deactivated_at timestamp"
        path = warehouse.table_path(f"{job_name}_standings")
        self.standings = KeyedTable(warehouse.spark, path, schema, ["sender"])

    def advance(self, strikes: DataFrame, as_of_date: date, batch: Batch) -> None:
        """Add strikes up to `as_of_date` and upsert the standings of their senders.

        When a new month starts, standings are recomputed for all senders.
        """
        self._strikes.add(strikes, batch)
        last_processed_month = self.standings.changes.last_batch(_CALENDAR) or ""
        month = max(as_of_date.replace(day=1).isoformat(), last_processed_month)
        if month == last_processed_month:
            affected = self._strikes.read_keys(Lookup.keys_of(strikes, ["sender"]))
        else:
            affected = self._strikes.read()
        # Include the month in the batch ID so a retry in a later month still applies its cooldown.
        month_batch = Batch(batch.writer, f"{batch.id} in {month}")
        self.standings.upsert(
            compute_cooldown_standings(affected, date.fromisoformat(month)), month_batch
        )
        self.standings.changes.mark(Batch(_CALENDAR, month))


def cooldown_standings_table(warehouse: Warehouse) -> KeyedTable:
    """Return the standings table maintained by `start_cooldown`."""
    return CooldownState(warehouse, "cooldown").standings


def start_cooldown(
    records: DataFrame,
    words: WordMatcher,
    warehouse: Warehouse,
    interval: str | None = STRIKE_INTERVAL,
) -> StreamingQuery:
    """Start a streaming query that tracks each sender's strikes by broker time.

    Every record advances the clock, whether or not it is flagged.
    """
    state = CooldownState(warehouse, "cooldown")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if as_of_date := _latest_broker_date(batch_df):
            flagged = words.matching(parse_messages(batch_df), "message")
            with cached(flagged.select("sender", "broker_time")) as strikes:
                state.advance(strikes, as_of_date, batch)

    return start_foreach_batch(
        records, process_batch, warehouse.checkpoint("cooldown"), interval
    )


def start_cooldown_cycle(
    records: DataFrame,
    words: WordMatcher,
    warehouse: Warehouse,
    clock: Callable[[], datetime],
    interval: str | None = STRIKE_INTERVAL,
) -> StreamingQuery:
    """Start the cooldown pipeline: store flagged messages, cut salaries and deactivate employees.

    A micro-batch runs on every trigger, so salaries recover when `clock` enters a new month even
    if no records arrive. Messages use broker timestamps and are counted in the "employee_flags"
    `flag_counters` table.
    """
    state = CooldownState(warehouse, "cooldown_cycle")
    id_columns = {
        name: parse_id(name).cast("string") for name in ("sender", "receiver")
    }
    # An interrupted run may have left end dates that are not yet applied to the history.
    _close_employment_periods(warehouse)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(words.flag(batch_df, "message").filter("flag")) as flagged:
            append_messages(warehouse, flagged, batch, require_receiver=False)
            normalized = flagged.withColumns(id_columns)
            deltas = to_participant_deltas(normalized).filter("person IS NOT NULL")
            flag_counters(warehouse, "employee_flags").add(deltas, batch)
            strikes = normalized.filter("sender IS NOT NULL").select(
                "sender", "broker_time"
            )
            as_of_date = max(
                as_utc(clock()).date(), _latest_broker_date(strikes) or date.min
            )
            state.advance(strikes, as_of_date, batch)
        _update_salaries(warehouse, state.standings)
        _insert_new_employees(warehouse, state.standings)
        _close_employment_periods(warehouse)

    messages = parse_messages(with_heartbeats(records), broker_clock=True)
    return start_foreach_batch(
        messages, process_batch, warehouse.checkpoint("cooldown_cycle"), interval
    )


def cooldown_salaries(warehouse: Warehouse) -> DataFrame:
    """Read the table maintained by `start_cooldown_cycle`, with one salary column per strike."""
    return _salary_table(warehouse).read().drop("open_starts", "former_end")


def _salary_table(warehouse: Warehouse) -> KeyedTable:
    """Return the cooldown salary table, keyed by `emp_id`.

    `open_starts` and `former_end` identify the closed periods to correct when a late-arriving
    record changes their end date.
    """
    schema = (
        f"emp_id bigint, {SALARY_LADDER_SCHEMA}, status string, end_date date, "
        "open_starts array<struct<start_date: date>>, former_end date"
    )
    path = warehouse.table_path("cooldown_salaries")
    return KeyedTable(warehouse.spark, path, schema, ["emp_id"])


def _latest_broker_date(records: DataFrame) -> date | None:
    return records.select(utc_day(F.max("broker_time"))).first()[0]


def _with_emp_id(standings: DataFrame) -> DataFrame:
    return standings.withColumn("emp_id", F.col("sender").cast("bigint"))


def _build_salary_rows(employees: DataFrame, standings: DataFrame) -> DataFrame:
    strike_count = F.zeroifnull("num_of_strikes")
    return employees.join(standings, "emp_id", "left").select(
        "emp_id",
        *strike_salary_columns(F.col("actual_salary"), strike_count),
        status_by_strikes(strike_count).alias("status"),
        utc_day("deactivated_at").alias("end_date"),
        "open_starts",
        "former_end",
    )


def _update_salaries(warehouse: Warehouse, standings: KeyedTable) -> None:
    """Update salary rows for employees whose standings changed since the last processed version."""
    salaries = _salary_table(warehouse)
    version = standings.changes.version().number
    changed = _with_emp_id(standings.read(salaries.changes.last_batch(_STANDINGS) or 0))
    existing = salaries.read_keys(Lookup.keys_of(changed, ["emp_id"])).selectExpr(
        "emp_id", "actual_salary", "open_starts", "end_date AS former_end"
    )
    salaries.upsert(_build_salary_rows(existing, changed), Batch(_STANDINGS, version))


def _insert_new_employees(warehouse: Warehouse, standings: KeyedTable) -> None:
    """Insert current employees missing from the salary table, once per history version."""
    salaries = _salary_table(warehouse)
    history = warehouse.employment_history
    version = history.version().number
    new_employees = (
        history.read(version=version)
        .filter(is_open() & F.col("emp_id").isNotNull())
        .groupBy("emp_id")
        .agg(
            F.max("salary").alias("actual_salary"),
            F.collect_set(F.struct("start_date")).alias("open_starts"),
        )
        .join(salaries.read(), "emp_id", "left_anti")
        .withColumn("former_end", F.lit(None).cast("date"))
    )
    salary_rows = _build_salary_rows(new_employees, _with_emp_id(standings.read()))
    salaries.upsert(salary_rows, Batch(_HISTORY, version))


def _close_employment_periods(warehouse: Warehouse) -> None:
    """Apply new and changed end dates to the history, skipping the rewrite if there are none."""
    salaries = _salary_table(warehouse)
    history = warehouse.employment_history
    batch = Batch(_SALARIES, salaries.changes.version().number)
    end_date_changes = (
        salaries.read(history.last_batch(_SALARIES) or 0)
        .filter("end_date IS DISTINCT FROM former_end")
        .selectExpr("emp_id", "end_date AS new_end", "former_end", "open_starts")
    )
    was_closed = F.expr(
        "end_date = former_end AND array_contains(open_starts, struct(start_date))"
    )
    should_close = F.col("new_end").isNotNull() & (is_open() | was_closed)
    updates = {
        "end_date": F.when(should_close, F.col("new_end")).otherwise(F.col("end_date")),
        "status": F.when(should_close, INACTIVE).otherwise(F.col("status")),
    }
    if not end_date_changes.isEmpty():
        lookup = Lookup(end_date_changes, ["emp_id"])
        history.update(
            lambda existing: lookup.join(with_scan_position(existing)).withColumns(
                updates
            ),
            batch,
        )


@query
def stream_strike_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return each sender's final strike count under the monthly cooldown."""
    warehouse = Warehouse.temporary(spark)
    words = reserved_words(spark, data_dir)
    for records in replay_topic(spark, data_dir):
        start_cooldown(records, words, warehouse, interval=None).awaitTermination()
    return cooldown_standings_table(warehouse).read()


@query
def cooldown_cycle_from_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cooldown salary table as of the first month start after the last topic record."""
    warehouse = Warehouse.temporary(spark).adopt(data_dir, "employment_history")
    words = reserved_words(spark, data_dir)
    day = utc_day("broker_time")
    topic = read_dataset(spark, data_dir, "message_topic")
    first_day, next_month = topic.select(
        F.min(day), F.date_add(F.last_day(F.max(day)), 1)
    ).first()

    def run_cycle(records: DataFrame, as_of_date: date | None) -> None:
        now = start_of_day(as_of_date or DEFAULT_RUN_DATE)
        start_cooldown_cycle(
            records, words, warehouse, lambda: now, None
        ).awaitTermination()

    for records in replay_topic(spark, data_dir):
        run_cycle(records, first_day)
    run_cycle(records, next_month)
    return cooldown_salaries(warehouse)
