"""Predict leave cancellations from the notice period and the employee's cancellation history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.functions.dates import month_start
from rosterlake.leave.status import leave_requests, read_leave_events
from rosterlake.models import regression
from rosterlake.sources.scratch import materialize
from rosterlake.sources.table import Table
from rosterlake.warehouse import Warehouse

# Prior strength: beyond this many requested days, an employee's own rate outweighs the company's.
_PRIOR_REQUESTS = 20


def _habits_table(warehouse: Warehouse) -> Table:
    schema = "emp_id bigint, requests bigint, cancellations bigint"
    return warehouse.table("cancellation_habits", schema)


def _features(warehouse: Warehouse) -> regression.Features:
    prior = regression.overall_rate(
        _habits_table(warehouse).read(), "cancellations", "requests"
    )
    log_odds = regression.log_odds(
        F.col("cancellations"), F.col("requests"), prior, _PRIOR_REQUESTS
    )
    notice_days = F.datediff("leave_date", "filed_on")
    return {
        "notice": F.log1p(F.greatest(notice_days, F.lit(0))),
        "lateness": F.log1p(F.greatest(-notice_days, F.lit(0))),
        "habit": log_odds,
    }


def train_cancellation(warehouse: Warehouse, events: DataFrame, cutoff: date) -> None:
    """Fit and store a logistic regression on the events delivered before `cutoff`.

    Requests for leave on or after `cutoff` are excluded, as they could still be cancelled. Days
    filed together are cancelled together, so to avoid target leakage each request's cancellation
    rate feature is computed from the employee's other filing months.
    """
    training_events = events.filter(
        (F.col("file_date") < cutoff) & (F.col("leave_date") < cutoff)
    )
    counts = {"requests": F.count("*"), "cancellations": F.count_if("cancelled")}
    employee_window = Window.partitionBy("emp_id")
    month_window = Window.partitionBy("emp_id", month_start("filed_on"))
    other_month_counts = {
        name: count.over(employee_window) - count.over(month_window)
        for name, count in counts.items()
    }
    requests = materialize(leave_requests(training_events))
    totals = [count.alias(name) for name, count in counts.items()]
    _habits_table(warehouse).replace(requests.groupBy("emp_id").agg(*totals))
    training_df = requests.withColumns(other_month_counts)
    weights = regression.fit_logistic(training_df, _features(warehouse), "cancelled")
    regression.store_weights(warehouse, "cancellation", weights)


def score_cancellation(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Add `cancel_score`, the cancellation probability predicted by the stored model."""
    weights = regression.load_weights(warehouse, "cancellation")
    score = regression.probability(weights, _features(warehouse))
    enriched_requests = requests.join(_habits_table(warehouse).read(), "emp_id", "left")
    return enriched_requests.select(*requests.columns, score.alias("cancel_score"))


@query
def leave_cancellation_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Return each request filed since `cutoff` with its cancellation probability and outcome."""
    warehouse = Warehouse.temporary(spark)
    events = read_leave_events(spark, data_dir)
    train_cancellation(warehouse, events, cutoff)
    return score_cancellation(
        warehouse, leave_requests(events).filter(F.col("filed_on") >= cutoff)
    )
