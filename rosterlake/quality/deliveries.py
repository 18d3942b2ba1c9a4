"""Completeness and volume checks for the daily feeds."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.policy import DEFAULT_RUN_DATE
from rosterlake.sources.extract import read_dataset
from rosterlake.sources.feeds import EMPLOYEE, LEAVE, TIMEFRAME, Feed
from rosterlake.sources.literals import create_literal_df
from rosterlake.sources.scratch import materialize

DAILY_FEEDS = (EMPLOYEE, TIMEFRAME, LEAVE)


def check_daily_volumes(
    feed_dfs: dict[Feed, DataFrame],
    last_day: date,
    lookback_days: int = 28,
    tolerance_factor: int = 3,
) -> DataFrame:
    """Classify each feed's daily volume from its first delivery through `last_day`.

    `verdict` is "missing" for no rows, "small" or "large" if the count differs from `usual_rows`
    (the median of deliveries in the lookback window) by more than `tolerance_factor`, and "ok"
    otherwise. A feed with no deliveries is missing on every day since the first delivery of any
    feed, and at least on `last_day`.
    """
    count_dfs = [
        df.filter(F.col("file_date") <= last_day)
        .groupBy(F.lit(feed.dataset).alias("feed"), "file_date")
        .count()
        for feed, df in feed_dfs.items()
    ]
    # These DataFrames and windows stay small: one row per feed and calendar day.
    daily_counts_df = materialize(reduce(DataFrame.unionByName, count_dfs))
    first_day = daily_counts_df.select(
        F.coalesce(F.min("file_date"), F.lit(last_day))
    ).scalar()
    names_df = create_literal_df(
        daily_counts_df.sparkSession,
        [[feed.dataset] for feed in feed_dfs],
        "feed string",
    )
    missing_feeds_df = names_df.join(daily_counts_df, "feed", "left_anti").withColumn(
        "file_date", first_day
    )
    feed_window = Window.partitionBy("feed")
    day_before_next_delivery = F.date_sub(
        F.lead("file_date").over(feed_window.orderBy("file_date")), 1
    )
    lookback_window = feed_window.orderBy(F.unix_date("due_day")).rangeBetween(
        -lookback_days, -1
    )
    row_count = F.col("row_count")
    median_count = F.col("usual_rows")
    volume_status = (
        F.when(row_count == 0, "missing")
        .when(row_count * tolerance_factor < median_count, "small")
        .when(row_count > median_count * tolerance_factor, "large")
        .otherwise("ok")
    )
    return (
        daily_counts_df.unionByName(missing_feeds_df, allowMissingColumns=True)
        .withColumn("until", F.coalesce(day_before_next_delivery, F.lit(last_day)))
        .withColumn("due_day", F.explode(F.sequence("file_date", "until")))
        .withColumn(
            "row_count", F.when(F.col("due_day") == F.col("file_date"), F.col("count"))
        )
        .withColumn("usual_rows", F.percentile("row_count", 0.5).over(lookback_window))
        .fillna(0, ["row_count"])
        .select(
            "feed", "due_day", "row_count", "usual_rows", volume_status.alias("verdict")
        )
    )


@query
def daily_delivery_check(
    spark: SparkSession, data_dir: str, last_day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report daily feed volumes, flagging missing and unusually small or large deliveries."""
    feed_dfs = {
        feed: read_dataset(spark, data_dir, feed.dataset) for feed in DAILY_FEEDS
    }
    return check_daily_volumes(feed_dfs, last_day)
