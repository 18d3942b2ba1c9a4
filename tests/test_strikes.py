"""End-to-end tests of the strike job, from staging to deactivation, using synthetic messages."""

import shutil

import pytest
from rosterlake.conduct.strikes import run_strike_job
from tests.support import (
    day,
    run_with_injected_crashes,
    frame,
    utc_datetime,
    collect_sorted_rows,
    overwrite_table,
)

HIRE_DATE = day("2024-01-01")
RUN_TIME = utc_datetime("2024-10-01 07:00")
MUCH_LATER = utc_datetime("2024-12-01 07:00")


def seed_employees(warehouse, emp_ids, salary=100_000):
    periods = [(emp_id, "Dev", HIRE_DATE, None, salary, "ACTIVE") for emp_id in emp_ids]
    overwrite_table(warehouse.employment_history, periods)


def stage_messages(warehouse, senders, sent_at="2024-09-15", is_flagged=True):
    epoch_seconds = int(utc_datetime(sent_at).timestamp())
    rows = [
        (0, offset, str(sender), "1", "grax", epoch_seconds, is_flagged)
        for offset, sender in enumerate(senders)
    ]
    staging_table = warehouse.staged_messages
    staging_table.append(
        frame(warehouse.spark, staging_table.schema.simpleString(), rows)
    )


def standings(warehouse):
    return {row.sender: row for row in warehouse.strike_state.read().collect()}


def test_each_strike_cuts_salary_ten_percent_and_tenth_deactivates_despite_crashes(
    warehouse,
):
    flag_counts = [0, 1, 3, 10, 12]
    seed_employees(warehouse, flag_counts)
    stage_messages(
        warehouse,
        [sender for sender in flag_counts for _ in range(sender)] + ["unknown"],
    )
    assert run_with_injected_crashes(lambda: run_strike_job(warehouse, RUN_TIME)) == 4

    state_by_sender = standings(warehouse)
    assert [state_by_sender[n].num_of_strikes for n in flag_counts] == [0, 1, 3, 10, 10]
    expected_salaries = [100_000, 90_000, 72_900, 34_867.84401, 34_867.84401]
    assert [state_by_sender[n].current_salary for n in flag_counts] == pytest.approx(
        expected_salaries
    )
    assert (state_by_sender[3].strike2, state_by_sender[3].strike4) == (
        pytest.approx(81_000),
        None,
    )
    inactive_df = warehouse.employment_history.read().filter("status = 'INACTIVE'")
    assert collect_sorted_rows(inactive_df.select("emp_id", "end_date")) == [
        (n, RUN_TIME.date()) for n in (10, 12)
    ]
    assert warehouse.message_history.read().count() == sum(flag_counts)
    assert collect_sorted_rows(warehouse.message_quarantine.read().select("fault")) == [
        ("bad_id",)
    ]
    assert not warehouse.staged_messages.exists()

    history_version = warehouse.employment_history.version()
    assert run_strike_job(warehouse, MUCH_LATER) == 2
    state_by_sender = standings(warehouse)
    assert [state_by_sender[n].num_of_strikes for n in flag_counts] == [0, 0, 0, 10, 10]
    assert warehouse.employment_history.version() == history_version


def test_31_day_lookback_starts_at_midnight_and_duplicate_open_periods_count_once(
    warehouse,
):
    seed_employees(warehouse, [1, 1])
    stage_messages(warehouse, [1], "2024-08-30 23:59:59")
    stage_messages(warehouse, [1], "2024-08-31 00:00:00")
    run_strike_job(warehouse, RUN_TIME)
    assert standings(warehouse)[1].num_of_strikes == 1


def test_salary_raise_updates_strike_state_only_with_follow_raises(warehouse):
    seed_employees(warehouse, [1])
    run_strike_job(warehouse, RUN_TIME)
    seed_employees(warehouse, [1], salary=120_000)
    run_strike_job(warehouse, RUN_TIME)
    assert standings(warehouse)[1].actual_salary == 100_000
    run_strike_job(warehouse, RUN_TIME, follow_raises=True)
    assert standings(warehouse)[1].actual_salary == 120_000
