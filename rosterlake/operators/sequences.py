"""Gap detection and sessionization that avoid sorting all rows of a key in a single task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.dates import MICROS_PER_MINUTE, time_slot


def find_gaps(
    df: DataFrame, keys: Sequence[str], sequence_col: str, value_col: str
) -> DataFrame:
    """Find the gaps in each key's sequence of distinct integers.

    Returns the numbers on either side of each gap as `before` and `after`, and their `value_col`
    values as `carry_before` and `carry_after`. Searches within blocks of 2^21 numbers, then
    between blocks in groups of 2^21, then between groups, so no window partition exceeds a few
    million rows.
    """
    ranges_df = df.select(
        *keys,
        F.col(sequence_col).alias("low"),
        F.col(sequence_col).alias("high"),
        F.col(value_col).alias("at_low"),
        F.col(value_col).alias("at_high"),
    )
    adjacent_pair_dfs = []
    for block_cols in ([F.shiftright("low", 21)], [F.shiftright("low", 42)], []):
        block_window = Window.partitionBy(*keys, *block_cols).orderBy("low")
        adjacent_pair_dfs.append(
            ranges_df.select(
                *keys,
                F.col("high").alias("before"),
                F.lead("low").over(block_window).alias("after"),
                F.col("at_high").alias("carry_before"),
                F.lead("at_low").over(block_window).alias("carry_after"),
            )
        )
        ranges_df = ranges_df.groupBy(*keys, *block_cols).agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.min_by("at_low", "low").alias("at_low"),
            F.max_by("at_high", "high").alias("at_high"),
        )
    return reduce(DataFrame.unionByName, adjacent_pair_dfs).filter("after - 1 > before")


def merge_sessions(
    intervals_df: DataFrame,
    keys: Sequence[str],
    gap_minutes: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals (`started_at`, `ended_at`) into sessions, summing `sum_cols`.

    Inactivity longer than `gap_minutes` starts a new session. An interval can be a single event
    or an existing session, so sessions can be extended incrementally. Intervals that start in
    the same `gap_minutes` bucket always share a session and are pre-aggregated, which bounds
    each window partition by time range rather than event volume.
    """
    session_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *[F.sum(name).alias(name) for name in sum_cols],
    ]
    key_window = Window.partitionBy(*keys).orderBy("started_at")
    max_prior_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("started_at") - F.unix_micros(max_prior_end)
    return (
        intervals_df.groupBy(*keys, time_slot("started_at", gap_minutes))
        .agg(*session_aggs)
        .withColumn("_after_pause", idle_micros > gap_minutes * MICROS_PER_MINUTE)
        .withColumn("_session", F.count_if("_after_pause").over(key_window))
        .groupBy(*keys, "_session")
        .agg(*session_aggs)
        .drop("_session")
    )
