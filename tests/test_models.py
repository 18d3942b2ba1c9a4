"""Compare models with simple baselines on holdout data and check for temporal data leakage."""

import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from rosterlake.catalog import load_sql
from rosterlake.models.absence import absence_forecast
from rosterlake.models.attrition import attrition_risk_model
from rosterlake.models.cancellation import leave_cancellation_model
from rosterlake.models.flag_scores import flag_classifier
from rosterlake.models.leave_seasons import leave_season_clusters
from rosterlake.models.salary_benchmark import salary_benchmark_model
from rosterlake.models.unusual_senders import (
    daily_behaviour,
    score_days,
    unusual_sender_scores,
)
from rosterlake.sources.extract import SCHEMAS, dataset_path
from tests.support import (
    connect,
    day,
    frame,
    utc_datetime,
    physical_plan,
    collect_sorted_rows,
    run_sql,
)

CENSUS_SQL = """
WITH periods AS ({}), cases AS (
    SELECT emp_id, year, max(designation) AS designation
    FROM periods JOIN range(1800, 2025) years(year)
        ON make_date(year, 9, 1) BETWEEN start_date AND last_date
    GROUP BY ALL
)
SELECT *, NOT EXISTS (FROM cases n WHERE n.emp_id = c.emp_id AND n.year = c.year + 1) AS has_left
FROM cases c
"""

TOKEN_BASELINE_SQL = r"""
WITH messages AS MATERIALIZED (
    SELECT row_number() OVER () AS id, flag, sent_day >= '2024-09-01' AS held_out,
           list_distinct(regexp_extract_all(lower(message), '[\pL\pN]+')) AS tokens
    FROM ({})
), uses AS (
    SELECT id, flag, held_out, unnest(tokens) AS token FROM messages
), shares AS (
    SELECT token, avg(flag::INTEGER) AS share FROM uses WHERE NOT held_out GROUP BY token
)
SELECT m.flag, coalesce(max(share), 0) AS score
FROM messages m LEFT JOIN uses USING (id) LEFT JOIN shares USING (token)
WHERE m.held_out
GROUP BY id, m.flag
"""

CURRENT_PAY_SQL = """
SELECT emp_id, designation, salary, (
    SELECT (DATE '2024-10-01' - min(start_date)) / 365.25
    FROM employment_history h WHERE h.emp_id = p.emp_id) AS service_years
FROM ({}) p
WHERE salary > 0 AND designation IS NOT NULL AND start_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY emp_id ORDER BY start_date DESC, salary DESC, designation DESC)
ORDER BY emp_id
"""


@pytest.fixture
def altered_dir(odd_dir, tmp_path):
    """Return a factory that clones the edge-case extract, replacing one dataset via a SQL query."""

    def replace_dataset(dataset, sql):
        for name in SCHEMAS.keys() - {dataset}:
            Path(dataset_path(str(tmp_path), name)).symlink_to(
                dataset_path(odd_dir, name)
            )
        with connect(odd_dir) as connection:
            connection.sql(f"COPY ({sql}) TO '{dataset_path(str(tmp_path), dataset)}'")
        return str(tmp_path)

    return replace_dataset


def query_to_pandas(data_dir, sql):
    return run_sql(data_dir, sql).to_pandas()


def auc(labels, scores):
    """Compute ROC AUC: the probability that a positive example outscores a negative one."""
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def assert_same_scores(reference, actual):
    """Assert that rows match, with a tolerance for model fitting noise in the last column."""
    expected = [
        (*key, pytest.approx(score, abs=1e-4))
        for *key, score in collect_sorted_rows(reference)
    ]
    assert expected
    assert collect_sorted_rows(actual) == expected


def test_attrition_auc_is_comparable_to_designation_baseline(spark, large_sample_dir):
    census = query_to_pandas(
        large_sample_dir, CENSUS_SQL.format(load_sql("covering_periods"))
    )
    training = census[census.year < 2023]
    holdout = census[census.year == 2023].set_index("emp_id")
    rates = training.groupby("designation", dropna=False).has_left.mean()
    baseline = holdout.designation.map(rates).fillna(training.has_left.mean())
    scored = (
        attrition_risk_model(spark, large_sample_dir).toPandas().set_index("emp_id")
    )
    assert scored.has_left.to_dict() == holdout.has_left.to_dict()
    assert scored.risk.between(0, 1).all()
    assert auc(scored.has_left, scored.risk) > max(
        auc(holdout.has_left, baseline) - 0.03, 0.5
    )


def test_attrition_risk_ignores_data_after_census_date(spark, odd_dir, altered_dir):
    as_of_dir = altered_dir(
        "employment_history",
        "SELECT * REPLACE (if(end_date > '2023-09-01', NULL, end_date) AS end_date, '' AS status) "
        "FROM employment_history WHERE start_date <= '2023-09-01'",
    )
    risks = [attrition_risk_model(spark, extract) for extract in (odd_dir, as_of_dir)]
    assert_same_scores(*[scored.drop("has_left") for scored in risks])


def test_cancellation_auc_is_comparable_to_lead_time_baseline(spark, large_sample_dir):
    requests_sql = f"FROM ({load_sql('leave_requests')}) WHERE filed_on >= '2024-07-01'"
    result = leave_cancellation_model(spark, large_sample_dir).toArrow()
    assert collect_sorted_rows(result.drop("cancel_score")) == collect_sorted_rows(
        run_sql(large_sample_dir, requests_sql)
    )
    scored = result.to_pandas(date_as_object=False)
    assert scored.cancel_score.between(0, 1).all()
    past_leave = scored[scored.leave_date < "2024-10-01"]
    baseline_auc = auc(
        past_leave.cancelled, past_leave.leave_date - past_leave.filed_on
    )
    assert auc(past_leave.cancelled, past_leave.cancel_score) > max(
        baseline_auc - 0.03, 0.5
    )


def test_cancellation_scores_ignore_later_cancellations(spark, odd_dir, altered_dir):
    sql = "FROM leave_feed WHERE file_date < '2024-07-01' OR status = 'ACTIVE'"
    extracts = (odd_dir, altered_dir("leave_feed", sql))
    scores = [leave_cancellation_model(spark, extract) for extract in extracts]
    assert_same_scores(*[scored.drop("cancelled") for scored in scores])


def test_flag_classifier_auc_is_comparable_to_token_baseline(spark, large_sample_dir):
    baseline = query_to_pandas(
        large_sample_dir, TOKEN_BASELINE_SQL.format(load_sql("utc_messages"))
    )
    scored = flag_classifier(spark, large_sample_dir).toArrow().to_pandas()
    assert (len(scored), scored.flag.sum()) == (len(baseline), baseline.flag.sum())
    assert scored.score.between(0, 1).all()
    assert auc(scored.flag, scored.score) > max(
        auc(baseline.flag, baseline.score) - 0.05, 0.9
    )


def test_message_scores_ignore_case_and_later_flags(spark, odd_dir, altered_dir):
    uppercase_dir = altered_dir(
        "message_history",
        "SELECT * REPLACE (upper(message) AS message, "
        "flag AND epoch(sent_at) < epoch(DATE '2024-09-01') AS flag) FROM message_history",
    )
    scores = [flag_classifier(spark, extract) for extract in (odd_dir, uppercase_dir)]
    assert_same_scores(*[scored.drop("flag") for scored in scores])


def test_absence_forecast_outperforms_bookings_baseline(spark, large_sample_dir):
    votes = query_to_pandas(large_sample_dir, load_sql("leave_votes"))
    forecast = (
        absence_forecast(spark, large_sample_dir).toPandas().set_index("work_day")
    )

    def count_daily_absences(leave_votes):
        is_active = leave_votes.groupby(["leave_date", "emp_id"]).vote.sum() > 0
        return list(is_active.groupby("leave_date").sum()[forecast.index])

    september_sql = f"FROM ({load_sql('working_days')}) WHERE strftime(work_day, '%Y-%m') = '2024-09'"
    assert sorted(forecast.index) == sorted(
        query_to_pandas(large_sample_dir, september_sql).work_day
    )
    assert list(forecast.booked) == count_daily_absences(
        votes[votes.file_date < day("2024-09-01")]
    )
    assert list(forecast.actual) == count_daily_absences(votes)
    mae = forecast[["forecast", "booked"]].sub(forecast.actual, axis=0).abs().mean()
    assert mae.forecast < 0.8 * mae.booked


def test_absence_forecast_ignores_later_deliveries(spark, odd_dir, altered_dir):
    as_of_dir = altered_dir(
        "leave_feed", "FROM leave_feed WHERE file_date < '2024-09-01'"
    )
    forecasts = [absence_forecast(spark, extract) for extract in (odd_dir, as_of_dir)]
    assert_same_scores(*[forecast.drop("actual") for forecast in forecasts])


@pytest.mark.parametrize("extract", ["odd_dir", "large_sample_dir"])
def test_salary_benchmark_matches_numpy_least_squares(spark, request, extract):
    data_dir = request.getfixturevalue(extract)
    staff = query_to_pandas(data_dir, CURRENT_PAY_SQL.format(load_sql("open_periods")))
    features = np.column_stack([pd.get_dummies(staff.designation), staff.service_years])
    staff["expected_salary"] = np.exp(
        features @ np.linalg.lstsq(features, np.log(staff.salary))[0]
    )
    staff["pay_ratio"] = staff.salary / staff.expected_salary
    fitted = salary_benchmark_model(spark, data_dir).orderBy("emp_id").toPandas()
    pd.testing.assert_frame_equal(fitted, staff, rtol=1e-8)


@pytest.mark.parametrize("extract", ["odd_dir", "large_sample_dir"])
def test_season_clusters_fit_no_worse_than_calendar_quarters(spark, request, extract):
    data_dir = request.getfixturevalue(extract)
    sql = f"SELECT emp_id, month(leave_date) AS month FROM ({load_sql('leave_days')})"
    days = query_to_pandas(data_dir, f"{sql} WHERE year(leave_date) = 2023")
    profiles = pd.crosstab(days.emp_id, days.month, normalize="index")
    quarters = pd.crosstab(days.emp_id, (days.month - 1) // 3).idxmax(axis=1)

    def compute_inertia(labels):
        return (
            ((profiles - profiles.groupby(labels).transform("mean")) ** 2).sum().sum()
        )

    clusters = leave_season_clusters(spark, data_dir).toPandas().set_index("emp_id")
    assert clusters.leave_days.to_dict() == days.emp_id.value_counts().to_dict()
    assert clusters.cluster_id.between(0, 3).all()
    assert compute_inertia(clusters.cluster_id) <= compute_inertia(quarters) + 1e-9


def test_nighttime_burst_to_new_contacts_has_highest_anomaly_score(spark):
    # Synthetic data: steady low- and high-volume senders, one burst, and a one-time sender.
    events = [
        (sender, 10 + n % 3, f"2024-09-{day_of_month:02} {9 + n % 6:02}:00")
        for sender, base_volume in ((1, 4), (2, 200))
        for day_of_month in range(1, 29)
        for n in range(base_volume + day_of_month % 3)
    ]
    events += [(1, new_contact, "2024-09-20 03:00") for new_contact in range(100, 130)]
    events += [(3, 3, "2024-09-20 03:00")]
    messages = [
        (sender, receiver, "", utc_datetime(sent_at), False)
        for sender, receiver, sent_at in events
    ]
    scored = score_days(daily_behaviour(frame(spark, "message_history", messages)))
    top, runner_up = scored.orderBy("score", ascending=False).take(2)
    assert (top.sender, top.day) == (1, day("2024-09-20"))
    assert min(top.volume_score, top.hours_score, top.contacts_score) > 5
    assert runner_up.score < 2


def test_every_sender_and_day_gets_a_finite_score(spark, odd_dir):
    sql = f"SELECT sender, sent_day, count(*) FROM ({load_sql('utc_messages')}) GROUP BY ALL"
    scored = unusual_sender_scores(spark, odd_dir).where("score BETWEEN 0 AND 1e6")
    assert collect_sorted_rows(
        scored.select("sender", "day", "messages")
    ) == collect_sorted_rows(run_sql(odd_dir, sql))


def test_sender_scoring_plan_has_single_sort(spark):
    messages = frame(
        spark, "message_history", [(1, 2, "", utc_datetime("2024-09-02 09:00"), False)]
    )
    plan = physical_plan(score_days(daily_behaviour(messages)))
    assert re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE).count("Sort") == 1


def test_unusual_hours_are_relative_to_other_days_and_include_null_timestamps(spark):
    timestamps = ["2024-09-02 09:00"] * 40 + ["2024-09-03 10:00", "2024-09-03 23:00"]
    messages = [(1, 2, "", utc_datetime(sent_at), False) for sent_at in timestamps] + [
        (1, 3, "", None, False)
    ]
    assert collect_sorted_rows(
        daily_behaviour(frame(spark, "message_history", messages))
    ) == [
        (1, None, 1, 1, 0),
        (1, day("2024-09-02"), 40, 0, 0),
        (1, day("2024-09-03"), 2, 1, 0),
    ]
