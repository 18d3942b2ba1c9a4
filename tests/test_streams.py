"""Test that streaming jobs produce the same tables regardless of record order or crash point."""

import json
import os
import time
from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from rosterlake.catalog import load_sql
from rosterlake.operators.words import WordMatcher
from rosterlake.plans import feed_streams
from rosterlake.plans.topic_streams import STREAMS
from rosterlake.policy import DEFAULT_RUN_TIME
from rosterlake.sources.extract import SCHEMAS, dataset_path, read_dataset
from rosterlake.sources.topic import (
    read_folder_stream,
    from_kafka,
    kafka_options,
    tail_folder,
)
from rosterlake.sources.word_list import reserved_words
from rosterlake.streaming import (
    cooldown,
    exchanges,
    flagging,
    headcount,
    leave,
    monitors,
    strikes,
)
from tests.support import (
    arrow_table,
    assert_results_equal,
    day,
    run_with_injected_crashes,
    frame,
    utc_datetime,
    collect_sorted_rows,
    run_sql,
    overwrite_table,
)

# Synthetic message payload.
PAYLOAD = '{"sender": "1", "receiver": "2", "message": "grax", "timestamp": 1}'
NOON = utc_datetime("2024-09-02 12:00")


@pytest.fixture(scope="module")
def words(spark, odd_dir):
    return reserved_words(spark, odd_dir)


@pytest.fixture
def spool(tmp_path):
    (tmp_path / "spool").mkdir()
    return tmp_path / "spool"


@pytest.fixture
def expected(odd_dir):
    def run_reference_query(query_name):
        result = run_sql(odd_dir, load_sql(query_name))
        assert result.num_rows > 0
        return result

    return run_reference_query


@pytest.fixture
def run_roughly(spark, odd_dir, warehouse, spool):
    """Return a runner that streams a dataset in three micro-batches with fault injection.

    Rows are shuffled unless the job requires delivery order. Crashes are injected throughout
    the second batch, and its checkpoint commit is then deleted to force a replay.
    """

    def run(start_query, dataset="message_topic", in_delivery_order=False):
        rows = pq.read_table(dataset_path(odd_dir, dataset))
        if in_delivery_order:
            rows = rows.sort_by("file_date")
            file_dates = rows["file_date"].to_pylist()
            batch_starts = [
                file_dates.index(file_dates[len(file_dates) * n // 3]) for n in range(3)
            ]
        else:
            rows = rows.take(Random(4).sample(range(len(rows)), len(rows)))
            batch_starts = [len(rows) * n // 3 for n in range(3)]

        def process_available():
            start_query(
                spark.readStream.schema(SCHEMAS[dataset]).parquet(str(spool))
            ).awaitTermination()

        for batch_id, (start, stop) in enumerate(pairwise([*batch_starts, len(rows)])):
            pq.write_table(rows[start:stop], spool / f"{batch_id}.parquet")
            if batch_id == 1:
                run_with_injected_crashes(process_available)
                [commits_dir] = Path(warehouse.root).glob("checkpoints/*/commits")
                for commit_file in commits_dir.glob("*1*"):
                    commit_file.unlink()
            process_available()

    return run


def publish(spool, dataset, rows):
    """Write dataset rows to a new Parquet file in the spool directory."""
    pq.write_table(arrow_table(rows, SCHEMAS[dataset]), spool / "_draft")
    (spool / "_draft").rename(spool / f"{uuid4()}.parquet")


def publish_records(spool, *records, at=NOON):
    """Write (partition, offset, payload) topic records to a new spool file."""
    publish(
        spool,
        "message_topic",
        [(*record_id, at, payload) for *record_id, payload in records],
    )


def count_rows_written(warehouse):
    """Count the rows in all warehouse table files, including those of superseded versions."""
    files = Path(warehouse.root, "tables").rglob("*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_flagging(run_roughly, words, warehouse, expected):
    run_roughly(
        lambda records_df: flagging.start_flagging(records_df, words, warehouse, None)
    )
    assert_results_equal(
        warehouse.staged_messages.read(), expected("message_flag_stream")
    )


def test_dead_letters(run_roughly, warehouse, expected):
    run_roughly(
        lambda records_df: flagging.start_dead_letters(records_df, warehouse, None)
    )
    assert_results_equal(
        flagging.dead_letters(warehouse), expected("message_dead_letters")
    )


def test_deduplication(run_roughly, warehouse, expected):
    run_roughly(
        lambda records_df: flagging.start_deduplication(records_df, warehouse, None)
    )
    assert_results_equal(
        flagging.distinct_messages(warehouse), expected("stream_message_dedupe")
    )


def test_flag_counters(run_roughly, words, warehouse, expected):
    run_roughly(
        lambda records_df: monitors.start_flag_counters(
            records_df, words, warehouse, None
        )
    )
    assert_results_equal(
        monitors.flag_counters(warehouse).read(), expected("stream_flag_counters")
    )


def test_hourly_rates(run_roughly, words, warehouse, expected):
    run_roughly(
        lambda records_df: monitors.start_hourly_rates(
            records_df, words, warehouse, None
        )
    )
    assert_results_equal(
        monitors.hourly_rates(warehouse), expected("stream_hourly_flag_rate")
    )


def test_escalations(run_roughly, words, warehouse, expected):
    run_roughly(
        lambda records_df: exchanges.start_escalations(
            records_df, words, warehouse, None
        )
    )
    assert_results_equal(
        exchanges.escalations(warehouse).read(), expected("stream_flagged_replies")
    )


def test_conversations(run_roughly, words, warehouse, expected):
    run_roughly(
        lambda records_df: exchanges.start_conversations(
            records_df, words, warehouse, None
        )
    )
    flagged_df = exchanges.read_flagged_conversations(warehouse)
    assert_results_equal(flagged_df, expected("stream_flagged_conversations"))


def test_cooldown(run_roughly, words, warehouse, expected):
    run_roughly(
        lambda records_df: cooldown.start_cooldown(records_df, words, warehouse, None)
    )
    assert_results_equal(
        cooldown.cooldown_standings_table(warehouse).read(),
        expected("stream_strike_cooldown"),
    )


def test_strike_cycle(run_roughly, words, warehouse, expected, odd_dir):
    def start_query(records_df):
        return strikes.start_strike_cycle(
            records_df, words, warehouse, lambda: DEFAULT_RUN_TIME, None
        )

    warehouse.adopt(odd_dir, "message_history", "employment_history")
    run_roughly(start_query)
    standings_df = strikes.cycle_standings(warehouse)
    assert_results_equal(standings_df, expected("strike_cycle_from_stream"))
    open_periods_df = warehouse.employment_history.read().filter(
        "status = 'ACTIVE' AND end_date IS NULL"
    )
    active_df = standings_df.filter("status = 'ACTIVE'").select("emp_id")
    assert collect_sorted_rows(
        open_periods_df.select("emp_id").dropna().distinct()
    ) == collect_sorted_rows(active_df)


def test_cooldown_cycle(spark, run_roughly, words, warehouse, expected, odd_dir):
    def start_query(records_df):
        return cooldown.start_cooldown_cycle(
            records_df, words, warehouse, lambda: next_month, None
        )

    latest_ts = max(
        row[2]
        for row in collect_sorted_rows(read_dataset(spark, odd_dir, "message_topic"))
    )
    next_month = latest_ts.replace(day=1) + timedelta(days=31)
    initial_rows = collect_sorted_rows(
        warehouse.adopt(odd_dir, "employment_history").employment_history.read()
    )
    run_roughly(start_query)
    salaries_df = cooldown.cooldown_salaries(warehouse)
    assert_results_equal(salaries_df, expected("cooldown_cycle_from_stream"))
    end_dates = dict(
        salaries_df.filter("status = 'INACTIVE'").select("emp_id", "end_date").collect()
    )
    expected_rows = [
        (
            (emp_id, title, start_date, end_dates[emp_id], salary, "INACTIVE")
            if emp_id in end_dates and (end_date, status) == (None, "ACTIVE")
            else (emp_id, title, start_date, end_date, salary, status)
        )
        for emp_id, title, start_date, end_date, salary, status in initial_rows
    ]
    assert expected_rows != initial_rows
    expected_history = arrow_table(expected_rows, SCHEMAS["employment_history"])
    assert_results_equal(warehouse.employment_history.read(), expected_history)


@pytest.mark.parametrize(
    "start, read, later",
    [
        (strikes.start_strike_cycle, strikes.cycle_standings, 100),
        (cooldown.start_cooldown_cycle, cooldown.cooldown_salaries, 90),
    ],
)
def test_salaries_recover_while_topic_is_idle(
    spark, words, warehouse, spool, start, read, later
):
    def wait_for_salary(salary):
        deadline = time.monotonic() + 120
        while collect_sorted_rows(
            read(warehouse).selectExpr("round(current_salary)")
        ) != [(salary,)]:
            assert not query.awaitTermination(1) and time.monotonic() < deadline

    overwrite_table(
        warehouse.employment_history,
        [(1, "Dev", day("2024-01-01"), None, 100, "ACTIVE")],
    )
    payload = PAYLOAD.replace(": 1}", f": {int(NOON.timestamp())}}}")
    publish_records(spool, (0, 0, payload), (0, 1, payload))
    now = NOON
    query = start(
        read_folder_stream(spark, str(spool)), words, warehouse, lambda: now, "1 second"
    )
    try:
        wait_for_salary(81)
        now = utc_datetime("2024-10-15")
        wait_for_salary(later)
    finally:
        query.stop()


def test_streams_match_words_exceeding_pattern_size_limit(spark, warehouse, spool):
    join_matcher = WordMatcher(
        frame(spark, "word string", [("GRAX",)]), max_pattern_characters=0
    )
    reply = json.dumps(
        {"sender": "2", "receiver": "1", "message": "Grax!", "timestamp": 2}
    )
    publish_records(spool, (0, 0, PAYLOAD), (0, 1, PAYLOAD.replace("grax", "fine")))
    publish_records(spool, (0, 2, reply), at=NOON + timedelta(minutes=1))
    jobs = [STREAMS[name] for name in ("flag_counters", "hourly_rates", "escalations")]
    records_df = read_folder_stream(spark, str(spool))
    for query in [job(records_df, join_matcher, warehouse, None) for job in jobs]:
        query.awaitTermination()
    counters_df = monitors.flag_counters(warehouse).read().drop("last_flagged")
    assert collect_sorted_rows(counters_df) == [("1", 1, 1), ("2", 1, 1)]
    assert collect_sorted_rows(
        monitors.hourly_rates(warehouse).select("messages", "flagged")
    ) == [(3, 2)]
    escalations_df = exchanges.escalations(warehouse).read()
    assert collect_sorted_rows(
        escalations_df.select("topic_offset", "reply_offset")
    ) == [(0, 2)]


@pytest.mark.parametrize(
    "job", ["open_positions", "absence_counts", "early_alerts", "cooldown"]
)
def test_single_row_batch_has_low_write_amplification(
    spark, words, warehouse, spool, job
):
    dataset = (
        "message_topic" if job in STREAMS else feed_streams.FEED_BY_STREAM[job].dataset
    )
    make_row = {
        "timeframe_feed": lambda n: (str(n), "Dev", 0, None, 100, NOON.date()),
        "leave_feed": lambda n: (n, "2024-09-03", "ACTIVE", NOON.date()),
        "message_topic": lambda n: (0, n, NOON, PAYLOAD.replace('"1"', f'"{n}"')),
    }[dataset]
    rows_written = []
    for batch_size in (500, 1):
        publish(spool, dataset, map(make_row, range(batch_size)))
        if job in STREAMS:
            query = STREAMS[job](
                read_folder_stream(spark, str(spool)), words, warehouse, None
            )
        else:
            query = feed_streams.start(job, str(spool), warehouse, 2024, None)
        query.awaitTermination()
        rows_written.append(count_rows_written(warehouse))
    assert rows_written[0] >= 500 and rows_written[1] - rows_written[0] <= 2


def test_absence_counts(run_roughly, warehouse, expected):
    run_roughly(
        lambda feed_df: leave.start_absence_counts(feed_df, warehouse, None),
        "leave_feed",
    )
    assert_results_equal(
        leave.absence_counts(warehouse).read(), expected("stream_absence_counts")
    )


def test_quota_alerts(spark, run_roughly, warehouse, expected, odd_dir):
    def start_query(feed_df):
        return leave.start_quota_alerts(
            feed_df, holidays_df, quotas_df, 2024, warehouse, None
        )

    holidays_df = read_dataset(spark, odd_dir, "holiday_feed")
    quotas_df = read_dataset(spark, odd_dir, "quota_feed")
    run_roughly(start_query, "leave_feed", in_delivery_order=True)
    assert_results_equal(
        leave.early_alerts(warehouse, 2024).read(), expected("stream_quota_alerts")
    )


def test_open_positions(run_roughly, warehouse, expected, odd_dir):
    def start_query(feed_df):
        return headcount.start_open_positions(feed_df, warehouse, None)

    warehouse.adopt(odd_dir, "employment_history")
    run_roughly(start_query, "timeframe_feed")
    assert_results_equal(
        headcount.open_positions(warehouse).read(), expected("stream_open_headcount")
    )


def test_running_query_processes_new_records_and_skips_empty_batches(
    spark, words, warehouse, spool
):
    records_df = read_folder_stream(spark, str(spool))
    query = flagging.start_flagging(records_df, words, warehouse, "100 milliseconds")
    try:
        publish_records(spool, (0, 0, "no message"))
        query.processAllAvailable()
        assert not warehouse.staged_messages.exists()
        publish_records(spool, (0, 1, PAYLOAD))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(warehouse.staged_messages.read()) == [
        (0, 1, "1", "2", "grax", 1, True)
    ]


def test_tailing_query_starts_at_latest_offsets_and_catches_up_after_restart(
    words, warehouse, spool
):
    def process_available():
        records_df = tail_folder(str(spool), warehouse.start_offsets("flagging"))
        flagging.start_flagging(records_df, words, warehouse, None).awaitTermination()
        return collect_sorted_rows(
            warehouse.staged_messages.read().select("topic_partition", "topic_offset")
        )

    publish_records(spool, (0, 5, PAYLOAD))
    assert process_available() == []
    publish_records(spool, (0, 9, PAYLOAD), (1, 0, PAYLOAD))
    assert process_available() == [(0, 9), (1, 0)]


def test_deduplication_state_stays_bounded_with_retention_limit(
    spark, words, warehouse, spool
):
    job, days = "distinct_messages", range(4)
    for n in days:
        message = {"sender": 1, "receiver": 2, "message": "grax", "timestamp": n}
        reply = json.dumps(message | {"sender": 2, "receiver": 1})
        ts = NOON + timedelta(days=n)
        rows = [(0, 3 * n, ts, json.dumps(message))]
        rows += [
            (0, 3 * n + copy_number, ts + timedelta(minutes=copy_number), reply)
            for copy_number in (1, 2)
        ]
        pq.write_table(
            arrow_table(rows, SCHEMAS["message_topic"]), spool / f"{n}.parquet"
        )
        os.utime(spool / f"{n}.parquet", (n, n))
    reader = spark.readStream.schema(SCHEMAS["message_topic"]).option(
        "maxFilesPerTrigger", 1
    )
    records_df = reader.parquet(str(spool))
    query = STREAMS[job](
        records_df, words, warehouse, interval=None, forget_after="1 hour"
    )
    query.awaitTermination()
    assert spark.read.parquet(warehouse.table_path(job)).count() == 2 * len(days)
    state_row_counts = [
        sum(state.numRowsTotal for state in p.stateOperators)
        for p in query.recentProgress
    ]
    assert 0 < state_row_counts[-1] <= state_row_counts[0]


def test_from_kafka_converts_rows_to_topic_schema(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records_df = from_kafka(frame(spark, schema, [(None, "é".encode(), 3, 7, NOON)]))
    assert_results_equal(
        records_df, arrow_table([(3, 7, NOON, "é")], SCHEMAS["message_topic"])
    )


def test_only_tailing_consumer_tolerates_data_loss():
    strict_options, tail_options = (
        kafka_options("broker:9092", "messages", tail) for tail in (False, True)
    )
    assert (strict_options["startingOffsets"], strict_options["failOnDataLoss"]) == (
        "earliest",
        "true",
    )
    assert (tail_options["startingOffsets"], tail_options["failOnDataLoss"]) == (
        "latest",
        "false",
    )
