"""Test validation, quarantining and crash recovery in the CSV loads.

All names, IDs and malformed files are synthetic.
"""

from pathlib import Path
from unittest.mock import patch

import pytest

from rosterlake.leave import status
from rosterlake.leave.status import load_leave
from rosterlake.leave.workdays import load_holidays
from rosterlake.operators import joins
from rosterlake.sources.feeds import EMPLOYEE, HOLIDAY, LEAVE, TIMEFRAME
from rosterlake.staff.employees import load_employees, append_change_log
from rosterlake.staff.history import (
    load_timeframes,
    merge_history_with_cdc,
    merge_history,
)
from rosterlake.warehouse import Warehouse
from tests.support import (
    day,
    run_with_injected_crashes,
    deliver_csv,
    frame,
    utc_datetime,
    collect_sorted_rows,
    settings,
    overwrite_table,
)

JANUARY = day("2024-01-01")
MARCH = day("2024-03-01")
MARCH_NOON = int(utc_datetime("2024-03-01 12:00").timestamp())


@pytest.fixture
def staffed(spark, warehouse):
    """Return a warehouse in which employee 1 is active and employee 2 has left."""
    periods = [
        (1, "Dev", JANUARY, None, 100, "ACTIVE"),
        (2, "Dev", JANUARY, MARCH, 90, "INACTIVE"),
    ]
    warehouse.employment_history.replace(frame(spark, "employment_history", periods))
    return warehouse


@pytest.fixture(params=["10mb", "-1"], ids=["broadcast", "shuffled"])
def either_join(request, spark):
    """Run a test once with broadcast joins and once with shuffle joins."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


def file_names(folder):
    return sorted(path.name for path in Path(folder).rglob("*.csv"))


def test_invalid_records_are_quarantined_without_superseding_valid_records(warehouse):
    drop_folder = warehouse.drop_folder(EMPLOYEE)
    deliver_csv(
        drop_folder,
        "2024-01-01.csv",
        '"Doe, ""A""",1, 007',
        "Bo,99,8",
        "Bo,100,8",
        "Cy,30,E-9",
    )
    deliver_csv(
        drop_folder, "2024-03-01.csv", ",30,7", "Di,n/a,7", "Di,30", "Di,30,7,x"
    )
    deliver_csv(drop_folder, "swapped.csv", "emp_id,age,name", "7,30,8", header=False)
    assert collect_sorted_rows(load_employees(warehouse)) == [
        (7, 'Doe, "A"', 1, JANUARY),
        (8, "Bo", 99, JANUARY),
    ]
    assert collect_sorted_rows(drop_folder.quarantine.read()) == [
        ("employee/2024-01-01.csv", "bad_age", "Bo,100,8"),
        ("employee/2024-01-01.csv", "bad_id", "Cy,30,E-9"),
        ("employee/2024-03-01.csv", "malformed", "Di,30"),
        ("employee/2024-03-01.csv", "malformed", "Di,30,7,x"),
        ("employee/2024-03-01.csv", "malformed", "Di,n/a,7"),
        ("employee/2024-03-01.csv", "no_name", ",30,7"),
        ("employee/swapped.csv", "bad_header", "7,30,8"),
        ("employee/swapped.csv", "bad_header", "emp_id,age,name"),
    ]


def test_load_without_new_files_is_noop_and_ignores_in_progress_uploads(warehouse):
    drop_folder = warehouse.drop_folder(EMPLOYEE)
    deliver_csv(drop_folder, "2024-01-01.csv", "Al,30,1")
    deliver_csv(drop_folder, "_uploading.csv", "Bo,30,2")
    load_employees(warehouse)
    initial_version = warehouse.employee_master.version()
    assert collect_sorted_rows(load_employees(warehouse)) == [(1, "Al", 30, JANUARY)]
    assert warehouse.employee_master.version() == initial_version
    assert file_names(drop_folder.archive) == ["2024-01-01.csv"]
    assert file_names(drop_folder.incoming) == ["_uploading.csv"]


def test_files_are_archived_only_after_a_successful_load(warehouse):
    drop_folder = warehouse.drop_folder(EMPLOYEE)
    deliver_csv(drop_folder, "2024-01-01.csv", "Al,30,1")
    with pytest.raises(ZeroDivisionError):
        drop_folder.drain(lambda df, batch: 1 / 0)
    assert file_names(drop_folder.archive) == []
    assert load_employees(warehouse).count() == 1
    assert file_names(drop_folder.archive) == ["2024-01-01.csv"]


def test_spreadsheet_export_with_byte_order_mark_is_accepted(warehouse):
    lines = ["\ufeffReason,Date\r", "Spring,2024-3-1\r"]
    deliver_csv(warehouse.drop_folder(HOLIDAY), "list.csv", *lines, header=False)
    assert collect_sorted_rows(load_holidays(warehouse)) == [(MARCH, "Spring", 2024)]


def test_later_holiday_loads_do_not_duplicate_dates(warehouse):
    drop_folder = warehouse.drop_folder(HOLIDAY)
    deliver_csv(
        drop_folder, "list.csv", "Spring,2024-3-1", ",2024-3-2", "Never,2024-2-30"
    )
    load_holidays(warehouse)
    deliver_csv(drop_folder, "list.csv", "Founding,2024-03-01", "New Year,2024-01-01")
    calendar = run_with_injected_crashes(lambda: load_holidays(warehouse))
    assert collect_sorted_rows(calendar) == [
        (JANUARY, "New Year", 2024),
        (MARCH, "Spring", 2024),
    ]


def test_leave_rows_are_logged_exactly_once_despite_crashes(staffed):
    drop_folder = staffed.drop_folder(LEAVE)
    requests = [
        "1,2024-5-6,ACTIVE",
        "1,2024-5-7,ACTIVE",
        "1,2024-05-07,ACTIVE",
        "2,2024-5-6,ACTIVE",
    ]
    deliver_csv(
        drop_folder, "2024-01-01.csv", *requests, "1,2023-5-8,ACTIVE", "1,tbd,ACTIVE"
    )
    deliver_csv(
        drop_folder,
        "2024-03-01.csv",
        "1,2024-05-06,CANCELLED",
        "1,2024-05-07,CANCELLED",
    )
    assert collect_sorted_rows(
        run_with_injected_crashes(lambda: load_leave(staffed))
    ) == [
        (1, day("2023-05-08"), "ACTIVE", JANUARY),
        (1, day("2024-05-06"), "CANCELLED", MARCH),
        (1, day("2024-05-07"), "ACTIVE", JANUARY),
    ]
    assert staffed.leave_log.read().count() == 6
    assert drop_folder.quarantine.read().count() == 1
    assert file_names(drop_folder.archive) == ["2024-01-01.csv", "2024-03-01.csv"]


def test_new_period_closes_open_period_in_history_without_status_column(
    spark, warehouse, tmp_path
):
    existing = frame(spark, "employment_history", [(1, "Dev", JANUARY, None, 100, "")])
    existing.drop("status").write.parquet(str(tmp_path / "history"))
    warehouse.employment_history.adopt(str(tmp_path / "history"))
    drop_folder = warehouse.drop_folder(TIMEFRAME)
    conflicting_rows = [f"1,Lead,{MARCH_NOON},,150", f"1,Chief,{MARCH_NOON},,140"]
    deliver_csv(
        drop_folder, "raise.csv", *conflicting_rows, f"1,Chief,{MARCH_NOON}000,,999"
    )
    assert collect_sorted_rows(load_timeframes(warehouse)) == [
        (1, "Dev", JANUARY, MARCH, 100, "INACTIVE"),
        (1, "Lead", MARCH, None, 150, "ACTIVE"),
    ]
    assert collect_sorted_rows(drop_folder.quarantine.read().select("fault")) == [
        ("bad_date",)
    ]


def test_cdc_merge_matches_full_merge_and_is_idempotent(spark, staffed):
    feed = frame(spark, "timeframe_feed", [("1", "Lead", MARCH_NOON, None, 150, MARCH)])
    merged = collect_sorted_rows(merge_history(staffed.employment_history.read(), feed))
    assert merge_history_with_cdc(staffed, feed).count() == 3
    assert collect_sorted_rows(staffed.employment_history.read()) == merged
    assert merge_history_with_cdc(staffed, feed).count() == 0


def test_change_log_is_append_only_and_skips_unchanged_records(spark, warehouse):
    deliveries = [("Al", 30, "1", JANUARY), ("Al", 30, "1", day("2024-02-01"))]
    initial_files = append_change_log(
        warehouse, frame(spark, "employee_feed", deliveries)
    ).inputFiles()
    feed = frame(spark, "employee_feed", [*deliveries, ("Al", 31, "1", MARCH)])
    append_change_log(warehouse, feed)
    log = append_change_log(warehouse, feed)
    assert collect_sorted_rows(log) == [
        (1, 1, JANUARY, "Al", 30, "insert"),
        (1, 2, MARCH, "Al", 31, "update"),
    ]
    assert set(initial_files) < set(log.inputFiles())


def test_directory_is_loaded_as_single_delivery(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a name with spaces and 100%"))
    drop_folder = warehouse.drop_folder(EMPLOYEE)
    deliver_csv(drop_folder, "site 2024-03-01/part 0.csv", "Al,30,1")
    deliver_csv(drop_folder, "site 2024-03-01/more/part 0.csv", "Bo,30,2", header=False)
    deliver_csv(drop_folder, "2024-01-01.csv", "Cy,30,3")
    assert collect_sorted_rows(load_employees(warehouse)) == [
        (1, "Al", 30, MARCH),
        (3, "Cy", 30, JANUARY),
    ]
    rejected_row = ("employee/site 2024-03-01", "bad_header", "Bo,30,2")
    assert collect_sorted_rows(drop_folder.quarantine.read()) == [rejected_row]


def test_leave_load_rewrites_only_affected_month_partitions(staffed):
    drop_folder = staffed.drop_folder(LEAVE)
    deliver_csv(
        drop_folder,
        "2024-01-01.csv",
        "1,2024-5-6,ACTIVE",
        "1,2024-6-6,ACTIVE",
        "1,2024-6-7,ACTIVE",
    )
    initial_files = set(load_leave(staffed).inputFiles())
    deliver_csv(drop_folder, "2024-03-01.csv", "1,2024-6-7,CANCELLED")
    statuses = load_leave(staffed)
    assert [row[2] for row in collect_sorted_rows(statuses)] == [
        "ACTIVE",
        "ACTIVE",
        "CANCELLED",
    ]
    [unchanged_file] = initial_files & set(statuses.inputFiles())
    assert "2024-05" in unchanged_file


def test_initial_loads_handle_duplicates_and_edge_cases_without_key_lookups(staffed):
    employee_rows = ["Al,30,1", "Al,30,1", "Al,31,01", "Bo,30,", ",30,2"]
    deliver_csv(staffed.drop_folder(EMPLOYEE), "2024-01-01.csv", *employee_rows)
    leave_rows = ["1,2024-5-6,ACTIVE", "1,2024-5-6,ACTIVE", "1,2024-05-06,CANCELLED"]
    edge_case_rows = [
        ",2024-5-6,ACTIVE",
        "1,,ACTIVE",
        "1,2024-5-7,",
        "1,0001-1-1,CANCELLED",
    ]
    deliver_csv(
        staffed.drop_folder(LEAVE), "2024-01-01.csv", *leave_rows, *edge_case_rows
    )
    with patch.object(
        joins.Lookup, "keys_of", wraps=joins.Lookup.keys_of
    ) as keys_of_spy:
        assert collect_sorted_rows(load_employees(staffed)) == [(1, "Al", 31, JANUARY)]
        assert collect_sorted_rows(load_leave(staffed)) == [
            (1, day("0001-01-01"), "CANCELLED", JANUARY),
            (1, day("2024-05-06"), "ACTIVE", JANUARY),
        ]
    keys_of_spy.assert_not_called()


def test_leave_load_does_not_reread_current_batch_from_log(staffed):
    drop_folder = staffed.drop_folder(LEAVE)
    deliver_csv(drop_folder, "2024-01-01.csv", "1,2024-5-6,CANCELLED")
    load_leave(staffed)
    initial_files = staffed.leave_log.read().inputFiles()
    deliver_csv(drop_folder, "2024-03-01.csv", "1,2024-5-6,ACTIVE")
    with patch.object(status, "reconcile", wraps=status.reconcile) as reconcile_spy:
        assert collect_sorted_rows(load_leave(staffed)) == [
            (1, day("2024-05-06"), "CANCELLED", JANUARY)
        ]
    [votes] = reconcile_spy.call_args.args
    assert [
        path for path in votes.inputFiles() if "/leave_log/" in path
    ] == initial_files


@pytest.mark.usefixtures("either_join")
def test_leave_rows_logged_before_crash_are_not_double_counted(staffed):
    overwrite_table(staffed.leave_log, [(1, day("2024-05-06"), "CANCELLED", JANUARY)])
    deliver_csv(staffed.drop_folder(LEAVE), "2024-03-01.csv", "1,2024-5-6,ACTIVE")
    statuses = run_with_injected_crashes(lambda: load_leave(staffed))
    assert collect_sorted_rows(statuses) == [
        (1, day("2024-05-06"), "CANCELLED", JANUARY)
    ]
    assert staffed.leave_log.read().count() == 2


@pytest.mark.usefixtures("either_join")
def test_imported_statuses_for_other_keys_are_preserved_without_log(
    spark, staffed, tmp_path
):
    unaffected = [
        (None, MARCH, "ACTIVE", JANUARY),
        (1, None, None, None),
        *[(2, MARCH, "", None)] * 2,
    ]
    schema = staffed.leave_status.schema.simpleString()
    existing = frame(spark, schema, [*unaffected, (1, MARCH, "ACTIVE", JANUARY)])
    existing.write.parquet(str(tmp_path / "statuses"))
    staffed.leave_status.adopt(str(tmp_path / "statuses"))
    deliver_csv(staffed.drop_folder(LEAVE), "2024-03-01.csv", "1,2024-3-1,CANCELLED")
    assert collect_sorted_rows(load_leave(staffed)) == [
        *unaffected[:2],
        (1, MARCH, "CANCELLED", MARCH),
        *unaffected[2:],
    ]


def test_deliveries_without_valid_rows_load_nothing(staffed):
    deliver_csv(staffed.drop_folder(EMPLOYEE), "2024-01-01.csv")
    deliver_csv(staffed.drop_folder(LEAVE), "2024-01-01.csv", "2,2024-5-6,ACTIVE", ",,")
    assert (
        collect_sorted_rows(load_employees(staffed))
        == collect_sorted_rows(load_leave(staffed))
        == []
    )
    assert not staffed.leave_log.exists()


@pytest.mark.usefixtures("no_broadcasts")
def test_leave_load_scans_only_materialized_counts_and_log_for_hot_keys(staffed):
    drop_folder = staffed.drop_folder(LEAVE)
    for table in (staffed.leave_log, staffed.leave_status):
        overwrite_table(table, [(1, day("2024-05-06"), "ACTIVE", JANUARY)])
    deliver_csv(drop_folder, "2024-03-01.csv", "1,2024-5-6,CANCELLED")
    with patch.object(joins, "Salting", wraps=joins.Salting) as salting_spy:
        assert collect_sorted_rows(load_leave(staffed)) == [
            (1, day("2024-05-06"), "CANCELLED", MARCH)
        ]
    counts, log = (
        call.args[0] for call in salting_spy.call_args_list if "emp_id" in call.args[1]
    )
    assert collect_sorted_rows(counts) == [(1, 1)]
    assert all(staffed.leave_log.path in path for path in log.inputFiles())


@pytest.mark.usefixtures("either_join")
def test_all_log_rows_for_hot_key_reconcile_to_single_status(staffed):
    drop_folder = staffed.drop_folder(LEAVE)
    duplicate_rows = [
        "1,2024-5-6,ACTIVE",
        "1,2024-5-7,ACTIVE",
        "2,2024-5-6,ACTIVE",
        ",2024-5-6,",
    ] * 200
    deliver_csv(drop_folder, "2024-01-01.csv", *duplicate_rows)
    load_leave(staffed)
    deliver_csv(drop_folder, "2024-03-01.csv", *["1,2024-05-06,CANCELLED"] * 200)
    assert collect_sorted_rows(load_leave(staffed)) == [
        (1, day("2024-05-06"), "CANCELLED", MARCH),
        (1, day("2024-05-07"), "ACTIVE", JANUARY),
    ]
    assert staffed.leave_log.read().count() == 600
