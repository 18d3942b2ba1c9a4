"""Forecast a month's absences from the leave booked before the month starts."""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.functions.dates import month_start
from rosterlake.leave.status import DAY_KEY, read_leave_events, stands
from rosterlake.leave.workdays import day_range, filter_working_days
from rosterlake.models import regression
from rosterlake.sources.extract import read_dataset
from rosterlake.sources.scratch import materialize


def forecast_month(events: DataFrame, holidays: DataFrame, month: date) -> DataFrame:
    """Return `booked` (as of month start), `actual` and `forecast` absences per working day.

    The model learns from earlier months how a day's count changes after its month starts.
    Cancellations scale with the day's own bookings. Late filings scale with the month's average
    bookings and with the horizon, since later days leave more time to file. To avoid data leakage,
    a past day is used for training only if it appears in an event filed before the forecast month.
    """
    first_day = month.replace(day=1)
    last_day = month.replace(day=monthrange(month.year, month.month)[1])
    status_flags = {
        "booked": stands(F.col("file_date") < month_start("leave_date")),
        "known": stands(F.col("file_date") < first_day),
        "actual": stands(),
        "mentioned": F.bool_or(F.col("file_date") < first_day),
    }
    daily_counts = (
        events.filter(F.col("leave_date") <= last_day)
        .groupBy(*DAY_KEY)
        .agg(*[flag.alias(name) for name, flag in status_flags.items()])
        .unionByName(
            day_range(events.sparkSession, first_day, last_day, "leave_date"), True
        )
        .groupBy(F.col("leave_date").alias("work_day"))
        .agg(*[F.count_if(name).alias(name) for name in status_flags])
        .filter((F.col("mentioned") > 0) | (F.col("work_day") >= first_day))
    )
    monthly_avg = F.avg("booked").over(Window.partitionBy(month_start("work_day")))
    days = materialize(
        filter_working_days(daily_counts, "work_day", holidays).withColumn(
            "level", monthly_avg
        )
    )

    horizon = F.dayofmonth("work_day") / 31
    features = {
        "booked": F.col("booked"),
        "level": F.col("level"),
        "level_by_horizon": F.col("level") * horizon,
        "level_by_horizon_squared": F.col("level") * horizon * horizon,
    }
    is_past = F.col("work_day") < first_day
    weights = regression.fit_least_squares(
        days.filter(is_past), features, F.expr("known - booked")
    )
    forecast = F.greatest(
        F.col("booked") + regression.weighted_sum(weights, features), F.lit(0.0)
    )
    return days.filter(~is_past).select(
        "work_day", "booked", "actual", forecast.alias("forecast")
    )


@query
def absence_forecast(
    spark: SparkSession, data_dir: str, month: date = date(2024, 9, 1)
) -> DataFrame:
    """Return a month's daily absence forecast as of the day before it starts, with actuals."""
    holidays = read_dataset(spark, data_dir, "holiday_feed")
    return forecast_month(read_leave_events(spark, data_dir), holidays, month)
