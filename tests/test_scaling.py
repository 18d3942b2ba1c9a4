"""Test the requirements for cluster runs: efficient query plans and a shared scratch directory."""

import re
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from rosterlake.catalog import all_queries
from rosterlake.conduct import traffic
from rosterlake.leave import staffing
from rosterlake.operators.joins import salted_join
from rosterlake.sources import scratch
from rosterlake.sources.replay import replay_topic
from rosterlake.streaming.flagging import start_deduplication
from tests.support import (
    day,
    frame,
    utc_datetime,
    physical_plan,
    collect_sorted_rows,
    settings,
)

# Expected shuffle counts for queries that run as a single lazy plan.
SHUFFLE_COUNTS = {
    "flagged_sent_received_counts": 1,
    "broker_time_strike_counts": 1,
    "whole_word_strike_review": 1,
    "message_vocabulary": 1,
    "strike_limit_backfill": 2,
    "leave_restatements": 2,
    "active_roster": 2,
    "strike_table_drift": 2,
    "leave_outside_employment": 3,
    "monthly_payroll_cost": 3,
    "hire_cohort_retention": 3,
    "off_duty_messages": 4,
}


@pytest.fixture
def plan_of(spark, sample_dir, no_broadcasts):
    return lambda name: physical_plan(all_queries()[name](spark, sample_dir))


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_plan_has_no_extra_shuffles_nested_loop_joins_or_python_udfs(plan_of, name):
    operators = re.findall(r"^\(\d+\) (\w+)", plan_of(name), re.MULTILINE)
    assert operators.count("Exchange") == SHUFFLE_COUNTS[name]
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", " ".join(operators))


def test_broadcast_calendar_join_does_not_shuffle_leave(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2kb"}):
        plan = physical_plan(all_queries()["quota_balance"](spark, sample_dir))
    assert re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE).count("Exchange") == 4


def test_flag_count_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("strike_payroll_deductions")
    assert "EqualTo(flag,true)" in plan
    assert "GreaterThanOrEqual(sent_at" in plan
    assert "message:string" not in plan


def test_json_payload_is_parsed_once(plan_of):
    assert plan_of("broker_time_strike_counts").count("from_json") == 1


def test_per_sender_window_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("strike_evidence"))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized = scratch.materialize(spark.range(2))
    assert collect_sorted_rows(materialized) == [(0,), (1,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.inputFiles()
    )


def test_scratch_cleanup_deletes_only_results_created_in_scope(spark):
    def list_scratch_dirs():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())

    long_lived = scratch.materialize(spark.range(2))
    initial_dirs = list_scratch_dirs()
    with scratch.short_lived():
        scratch.materialize(long_lived)
        assert list_scratch_dirs() > initial_dirs
    assert list_scratch_dirs() == initial_dirs and long_lived.count() == 2


def test_local_stream_caps_state_partitions_at_core_count(spark, sample_dir, warehouse):
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        records = next(replay_topic(spark, sample_dir))
        query = start_deduplication(records, warehouse, interval=None)
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    state = query.lastProgress.stateOperators[0]
    assert state.numShufflePartitions == spark.sparkContext.defaultParallelism


def test_outlier_months_do_not_cause_history_row_explosion(spark):
    periods = [
        (emp_id, "Dev", day("1900-01-01"), None, 1, "ACTIVE") for emp_id in range(200)
    ]
    outlier_rows = [
        (0, 1, "", utc_datetime(f"{1900 + n}-06-01"), False) for n in range(500)
    ]
    messages = frame(spark, "message_history", outlier_rows)
    history = frame(spark, "employment_history", periods)
    with patch.object(traffic, "Lookup", wraps=traffic.Lookup) as lookup_spy:
        pairs = traffic.flags_between_designations(messages, history)
    assert collect_sorted_rows(pairs) == [("Dev", "Dev", 500, 0, 0.0)]
    assert max(call.args[0].count() for call in lookup_spy.call_args_list) == 2 * 500


def test_periods_for_skewed_placeholder_id_are_distributed_across_partitions(
    spark, no_broadcasts
):
    monday = day("2024-03-04")
    tuesday = day("2024-03-05")
    periods = [
        (0, f"Job {n}", tuesday if n % 4 else monday, None, 1, "ACTIVE")
        for n in range(800)
    ]
    history = frame(spark, "employment_history", periods)
    leave = frame(spark, "emp_id bigint, leave_date date", [(0, monday)])
    holidays = frame(spark, "holiday_feed")
    with patch.object(staffing, "salted_join", wraps=salted_join) as join_spy:
        report = staffing.daily_staffing(history, leave, holidays, monday, tuesday)
    totals = report.groupBy("work_day").sum("employed", "on_leave", "present")
    assert collect_sorted_rows(totals) == [
        (monday, 200, 200, 0),
        (tuesday, 800, 0, 800),
    ]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = salted_join(*join_spy.call_args.args).select(
            F.spark_partition_id().alias("task")
        )
        assert (
            max(
                count
                for _, count in collect_sorted_rows(
                    partition_ids.groupBy("task").count()
                )
            )
            <= 400
        )


def test_salted_join_supports_map_columns(spark, no_broadcasts):
    facts = spark.range(100).selectExpr("0L AS id", "struct(map('n', id)) AS tags")
    assert len(salted_join(facts, spark.range(1), ["id"], "inner").collect()) == 100
