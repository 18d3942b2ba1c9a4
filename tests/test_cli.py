"""End-to-end CLI tests. All employees and messages are synthetic."""

import json
import re
from pathlib import Path

import pytest

from rosterlake.catalog import all_queries
from rosterlake.cli import main
from rosterlake.sources.feeds import TIMEFRAME
from rosterlake.streaming.flagging import dead_letters
from rosterlake.streaming.headcount import open_positions
from rosterlake.streaming.leave import absence_counts, early_alerts
from tests.support import (
    day,
    deliver_csv,
    frame,
    utc_datetime,
    collect_sorted_rows,
    overwrite_table,
)

RUN_TIME_ARGS = ("--at", "2024-10-02T07:00")


@pytest.fixture
def run(warehouse, capsys):
    """Return a function that runs a CLI command against the warehouse and returns its stdout."""

    def run_command(name, *args):
        main([name, warehouse.root, *map(str, args)])
        return capsys.readouterr().out

    return run_command


def test_daily_run_flagging_and_salary_deduction_end_to_end(
    spark, run, warehouse, tmp_path
):
    deliver_csv(
        warehouse.drop_folder(TIMEFRAME), "hires.csv", "1,Dev,0,,1000", "2,Dev,0,,n/a"
    )
    assert "timeframe/hires.csv" in run("audit", "timeframe")
    run("daily", *RUN_TIME_ARGS)
    assert "Dev" in run("show", "active_headcount_report")

    words_path = tmp_path / "words.json"
    topic_dir = tmp_path / "topic"
    noon = utc_datetime("2024-10-01 12:00")
    words_path.write_text('["GRAX"]')
    payload = json.dumps({"sender": "1", "receiver": "2", "message": "you grax"})
    frame(spark, "message_topic", [(0, 0, noon, payload)]).write.parquet(str(topic_dir))
    for name in ("flagging_by_broker_clock", "dead_letters"):
        run("stream", name, "--words", words_path, "--folder", topic_dir, "--once")
    run("strikes", *RUN_TIME_ARGS)
    assert collect_sorted_rows(
        warehouse.strike_state.read().select("current_salary")
    ) == [(900.0,)]
    assert collect_sorted_rows(dead_letters(warehouse).select("reason")) == [
        ("missing_field",)
    ]

    words_path.write_text("[]")
    assert "you grax" in run("reflag", "--words", words_path)
    run("strikes", *RUN_TIME_ARGS)
    assert collect_sorted_rows(
        warehouse.strike_state.read().select("current_salary")
    ) == [(1000.0,)]


def test_follow_command_processes_feeds_as_streams(spark, run, warehouse, tmp_path):
    file_date = day("2024-02-01")
    overwrite_table(warehouse.leave_quota, [(1, 2024, 1)])
    for name, dataset, row in [
        ("open_positions", "timeframe_feed", ("1", "Dev", 0, None, 1000, file_date)),
        ("absence_counts", "leave_feed", (1, "2024-2-1", "ACTIVE", file_date)),
        ("early_alerts", "leave_feed", (1, "2024-2-1", "ACTIVE", file_date)),
    ]:
        frame(spark, dataset, [row]).write.parquet(str(tmp_path / name))
        run("follow", name, tmp_path / name, "--once", *RUN_TIME_ARGS)
    assert collect_sorted_rows(open_positions(warehouse).read()) == [("Dev", 1, 1000)]
    assert collect_sorted_rows(absence_counts(warehouse).read()) == [(file_date, 1, 0)]
    assert collect_sorted_rows(early_alerts(warehouse, 2024).read()) == [
        (1, file_date, 1, 1)
    ]


def test_queries_are_listed_and_run_by_name(spark, sample_dir, tmp_path, capsys):
    main(["queries"])
    query_names = [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert query_names == list(all_queries())
    main(
        [
            "query",
            "working_day_calendar",
            sample_dir,
            "--output",
            str(tmp_path / "days"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "days")).count() == 365 + 365 + 366


def test_documentation_lists_every_query():
    markdown = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", markdown, re.MULTILINE)) == list(
        all_queries()
    )
