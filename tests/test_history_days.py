"""Test interleaved daily history merges and dismissals. All employees and messages are synthetic."""

from rosterlake.catalog import load_sql
from rosterlake.plans.history_days import (
    daily_history_and_strike_runs,
    process_pending_days,
)
from rosterlake.sources.feeds import TIMEFRAME
from tests.support import (
    assert_results_equal,
    connect,
    day,
    run_with_injected_crashes,
    deliver_csv,
    utc_datetime,
    collect_sorted_rows,
    overwrite_table,
)

START_SQL = """
CREATE TABLE whole_feed AS FROM timeframe_feed;
CREATE TABLE out AS SELECT sender FROM strike_state WHERE num_of_strikes >= 10;
"""
DAY_SQL = """
CREATE OR REPLACE VIEW timeframe_feed AS FROM whole_feed WHERE file_date = '{day}';
CREATE OR REPLACE TABLE merged AS {merge};
INSERT INTO out
    SELECT sender FROM ({messages})
    WHERE flag AND sent_day BETWEEN DATE '{day}' - 31 AND '{day}'
      AND sender IN (SELECT emp_id FROM merged WHERE end_date IS NULL)
    GROUP BY sender HAVING count(*) >= 10;
UPDATE merged SET status = 'INACTIVE', end_date = '{day}'
    WHERE end_date IS NULL AND emp_id IN (FROM out);
CREATE OR REPLACE TABLE history AS FROM merged;
CREATE OR REPLACE VIEW employment_history AS FROM history;
"""


def test_sample_history_matches_day_by_day_reference_sql(spark, sample_dir):
    subqueries = {
        "merge": load_sql("employment_history_merge"),
        "messages": load_sql("utc_messages"),
    }
    with connect(sample_dir) as conn:
        conn.execute(START_SQL)
        for (file_date,) in sorted(
            conn.sql("SELECT DISTINCT file_date FROM whole_feed").fetchall()
        ):
            conn.execute(DAY_SQL.format(day=file_date, **subqueries))
        final_sql = "SELECT *, (emp_id IN (FROM out)) IS TRUE AS struck_out FROM employment_history"
        expected = conn.sql(final_sql).to_arrow_table()
    assert_results_equal(daily_history_and_strike_runs(spark, sample_dir), expected)


def test_later_delivery_does_not_reactivate_dismissed_employee_despite_crashes(
    warehouse,
):
    hire_date = day("2024-01-01")
    promotion_ts = int(utc_datetime("2024-09-10").timestamp())
    overwrite_table(
        warehouse.employment_history,
        [(n, "Dev", hire_date, None, 100, "ACTIVE") for n in (1, 2)],
    )
    overwrite_table(
        warehouse.message_history,
        [(1, 2, "grax", utc_datetime("2024-07-20"), True, None)] * 10,
    )
    drop_folder = warehouse.drop_folder(TIMEFRAME)
    deliver_csv(drop_folder, "2024-08-01.csv", f"nobody,Dev,{promotion_ts},,1")
    deliver_csv(
        drop_folder,
        "2024-09-15.csv",
        f"1,Lead,{promotion_ts},,150",
        f"2,Lead,{promotion_ts},,150",
    )
    assert collect_sorted_rows(
        run_with_injected_crashes(lambda: process_pending_days(warehouse))
    ) == [
        (1, "Dev", hire_date, day("2024-09-10"), 100, "INACTIVE", True),
        (1, "Lead", day("2024-09-10"), day("2024-09-15"), 150, "INACTIVE", True),
        (2, "Dev", hire_date, day("2024-09-10"), 100, "INACTIVE", False),
        (2, "Lead", day("2024-09-10"), None, 150, "ACTIVE", False),
    ]
    assert collect_sorted_rows(drop_folder.quarantine.read().select("fault")) == [
        ("bad_id",)
    ]
