"""Detect anomalies in a sender's daily activity, which may indicate a compromised account."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.functions.dates import time_slot, utc_day
from rosterlake.sources.extract import read_dataset

# A three-hour bucket counts as odd hours for a sender if it holds less than this share of the
# messages they sent on other days.
_HOURS_PER_BUCKET = 3
_ODD_HOUR_SHARE_THRESHOLD = 0.03

# Maps each per-sender daily count column to its score column.
_SIGNALS = {
    "messages": "volume_score",
    "odd_hour_messages": "hours_score",
    "one_off_contacts": "contacts_score",
}


def daily_behaviour(messages: DataFrame) -> DataFrame:
    """Count each sender's daily messages, odd-hour messages and receivers contacted only that day.

    Time buckets are pivoted into columns, so one sort by sender serves every window here and in
    `score_days`, and even the busiest sender contributes only one row per day to that sort.
    """
    buckets_per_day = 24 // _HOURS_PER_BUCKET
    bucket = F.pmod(
        time_slot("sent_at", 60 * _HOURS_PER_BUCKET), F.lit(buckets_per_day)
    )
    # Messages with a null timestamp go into an extra bucket.
    bucket = F.coalesce(bucket, F.lit(buckets_per_day))
    bucket_counts = {
        f"part_{n}": F.count_if(F.col("part") == n) for n in range(buckets_per_day + 1)
    }

    def sum_other_days(count_col: str) -> Column:
        return F.sum(count_col).over(Window.partitionBy("sender")) - F.col(count_col)

    def count_odd_hour_messages(count_col: str) -> Column:
        is_odd_hour = sum_other_days(
            count_col
        ) < _ODD_HOUR_SHARE_THRESHOLD * sum_other_days("messages")
        return F.when(is_odd_hour, F.col(count_col)).otherwise(0)

    bucketed_messages = messages.select(
        "sender", utc_day("sent_at").alias("day"), bucket.alias("part")
    )
    one_off_contacts = (
        messages.groupBy("sender", "receiver")
        .agg(
            utc_day(F.min("sent_at")).alias("day"),
            utc_day(F.max("sent_at")).alias("last_day"),
        )
        .filter("day = last_day")
        .select("sender", "day", F.lit(True).alias("is_one_off"))
    )
    return (
        bucketed_messages.unionByName(one_off_contacts, allowMissingColumns=True)
        .groupBy("sender", "day")
        .agg(
            *[count.alias(name) for name, count in bucket_counts.items()],
            F.count("is_one_off").alias("one_off_contacts"),
        )
        .withColumn("messages", sum(map(F.col, bucket_counts)))
        .withColumn(
            "odd_hour_messages", sum(map(count_odd_hour_messages, bucket_counts))
        )
        .select("sender", "day", *_SIGNALS)
    )


def score_days(daily_counts: DataFrame) -> DataFrame:
    """Compute a one-sided z-score for each count against the sender's other days.

    Counts go through the Anscombe transform, 2 * sqrt(n + 3/8), which gives Poisson noise a
    standard deviation of about 1. The variance is floored at 1, so one extra message does not
    make a low-volume sender an outlier. `score` is the Euclidean norm of the three scores, or 0
    if the sender has no other days.
    """
    sender_window = Window.partitionBy("sender")
    other_days = F.col("other_days")

    def z_score(signal: str) -> Column:
        value = 2 * F.sqrt(F.col(signal) + 3 / 8)
        mean = F.try_divide(F.sum(value).over(sender_window) - value, other_days)
        mean_square = F.try_divide(
            F.sum(value * value).over(sender_window) - value * value, other_days
        )
        variance = F.greatest(mean_square - mean * mean, F.lit(1.0))
        stddev = F.sqrt(variance * F.try_divide(other_days + 1, other_days))
        return F.greatest((value - mean) / stddev, F.lit(0.0))

    return (
        daily_counts.withColumn("other_days", F.count("*").over(sender_window) - 1)
        .withColumns({score: z_score(signal) for signal, score in _SIGNALS.items()})
        .withColumn(
            "score", F.sqrt(sum(F.col(score) ** 2 for score in _SIGNALS.values()))
        )
    )


@query
def unusual_sender_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sender's active days against their baseline volume, hours and contacts."""
    return score_days(daily_behaviour(read_dataset(spark, data_dir, "message_history")))
