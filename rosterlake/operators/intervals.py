"""Operators on half-open date intervals: `start_date` is inclusive and `end_date` is exclusive.

A null `end_date` means the period is open-ended. Rows are aggregated to one per key and date
before every window, so partition size is bounded by the number of dates even for skewed keys.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import ColumnOrName, as_column
from rosterlake.operators.merge import deduplicate_by_rank

_OPEN_END_DAY = 2**31 - 1


def end_day_number() -> Column:
    """Return `end_date` as days since the epoch, with open ends sorting last."""
    return F.coalesce(F.unix_date("end_date"), F.lit(_OPEN_END_DAY))


def ends_after(day: Column) -> Column:
    """Return whether a period is open-ended or ends after `day`."""
    return F.col("end_date").isNull() | (F.col("end_date") > day)


def covers(day: Column) -> Column:
    """Return whether a period covers `day`."""
    return (F.col("start_date") <= day) & ends_after(day)


def drop_empty_periods(periods: DataFrame) -> DataFrame:
    """Keep only the periods that cover at least one day."""
    return periods.filter(
        F.col("start_date").isNotNull() & ends_after(F.col("start_date"))
    )


def clip_periods(periods: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Clip periods to the range from `first_day` to `last_day`, inclusive."""
    overlaps = (F.col("start_date") <= last_day) & ends_after(F.lit(first_day))
    bounds = {
        "start_date": F.greatest("start_date", F.lit(first_day)),
        "end_date": F.least("end_date", F.date_add(F.lit(last_day), 1)),
    }
    return drop_empty_periods(periods.filter(overlaps).withColumns(bounds))


def make_contiguous(
    periods: DataFrame, keys: Sequence[str], rank_cols: Sequence[str]
) -> DataFrame:
    """Make each key's periods contiguous by ending each one where the next starts.

    Periods with the same start are deduplicated by latest end, then by `rank_cols`. The last
    period keeps its own end, and is dropped if that equals its start.
    """
    deduped = deduplicate_by_rank(
        periods, [*keys, "start_date"], [end_day_number(), *rank_cols]
    )
    next_start = F.lead("start_date").over(
        Window.partitionBy(*keys).orderBy("start_date")
    )
    contiguous = deduped.withColumn("end_date", F.coalesce(next_start, "end_date"))
    return contiguous.filter(~F.col("end_date").eqNullSafe(F.col("start_date")))


def _get_max_end_per_start(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        drop_empty_periods(periods)
        .groupBy(*keys, "start_date")
        .agg(F.max(end_day_number()).alias("_end"))
    )


def merge_overlapping_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping or adjacent periods (gaps and islands)."""
    start_window = Window.partitionBy(*keys).orderBy("start_date")
    previous_max_end = F.max("_end").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    end = F.nullif(F.max("_end"), F.lit(_OPEN_END_DAY))
    return (
        _get_max_end_per_start(periods, keys)
        .withColumn("_after_gap", F.unix_date("start_date") > previous_max_end)
        .withColumn("_stint", F.count_if("_after_gap").over(start_window))
        .groupBy(*keys, "_stint")
        .agg(
            F.min("start_date").alias("start_date"),
            F.date_from_unix_date(end).alias("end_date"),
        )
        .drop("_stint")
    )


def count_periods_by_day(
    periods: DataFrame, group_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Count each group's periods covering each `day`, as `count_col`. Periods must have an end.

    Only starts and ends are shuffled, and days are exploded after the running sum, so the cost
    does not grow with the length of the periods. Days with a count of 0 are omitted.
    """
    deltas = F.array(
        F.struct(F.col("start_date").alias("_from"), F.lit(1).alias("_step")),
        F.struct(F.col("end_date").alias("_from"), F.lit(-1).alias("_step")),
    )
    date_window = Window.partitionBy(*group_cols).orderBy("_from")
    days = F.sequence("_from", F.date_sub("_until", 1))
    return (
        periods.select(*group_cols, F.inline(deltas))
        .groupBy(*group_cols, "_from")
        .agg(F.sum("_step").alias("_step"))
        .withColumn(count_col, F.sum("_step").over(date_window))
        .withColumn("_until", F.lead("_from").over(date_window))
        .filter(F.col(count_col) > 0)
        .select(F.explode(days).alias("day"), *group_cols, count_col)
    )


def locate(
    points: DataFrame, periods: DataFrame, keys: Sequence[str], day: str
) -> DataFrame:
    """Add `placement`, the position of each point's day relative to the periods of its key.

    The value is "inside" a period, "before" or "after" all periods, "between" two, or "none" if
    the key has no periods. Points must be aggregated to one per key and day. They are unioned
    and sorted with the period starts, which avoids joining a point to every period of its key.
    """
    starts = _get_max_end_per_start(periods, keys).withColumnRenamed("start_date", day)
    key_window = Window.partitionBy(*keys)
    running_max_end = F.max("_end").over(key_window.orderBy(day))
    last_start = F.max(F.when(F.col("_end").isNotNull(), F.col(day))).over(key_window)
    placement = (
        F.when(F.col("_last_start").isNull(), "none")
        .when(F.col("_reached").isNull(), "before")
        .when(F.col("_reached") > F.unix_date(day), "inside")
        .when(F.col("_last_start") > F.col(day), "between")
        .otherwise("after")
    )
    return (
        points.unionByName(starts, allowMissingColumns=True)
        .withColumns({"_reached": running_max_end, "_last_start": last_start})
        .filter(F.col("_end").isNull())
        .select(*points.columns, placement.alias("placement"))
    )


def resolve_overlaps_by_day(
    periods: DataFrame,
    keys: Sequence[str],
    rank_cols: Sequence[str],
    months: Sequence[date] | Column,
) -> DataFrame:
    """Resolve overlaps by assigning each day to the highest-ranked period that covers it.

    Returns the keys, `rank_cols`, `month_start` and `day_mask` for each period and each of
    `months` in which it applies. Bit n of the mask represents day n + 1 of the month. A bitmask
    needs one row per month instead of 31, and a month has fewer than 500 distinct date ranges,
    which bounds the size of each window partition. `months` may be a per-row array column.
    """
    months = (
        months
        if isinstance(months, Column)
        else F.lit(list(months)).cast("array<date>")
    )
    month = F.col("month_start")
    start_bit = F.greatest(F.datediff("start_date", month), F.lit(0))
    end_bit = F.least(F.datediff("end_date", month), F.dayofmonth(F.last_day(month)))
    monthly_masks = (
        drop_empty_periods(periods)
        .withColumn("month_start", F.explode(months))
        .filter(start_bit < end_bit)
        .select(
            *keys,
            *rank_cols,
            month,
            (_bit_mask(end_bit) - _bit_mask(start_bit)).alias("day_mask")
        )
    )
    higher_rank_window = (
        Window.partitionBy(*keys, "month_start")
        .orderBy(*[F.desc(name) for name in rank_cols], "day_mask")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assigned_mask = F.coalesce(F.bit_or("day_mask").over(higher_rank_window), F.lit(0))
    return (
        deduplicate_by_rank(
            monthly_masks, [*keys, "month_start", "day_mask"], rank_cols
        )
        .withColumn(
            "day_mask", F.col("day_mask").bitwiseAND(F.bitwise_not(assigned_mask))
        )
        .filter("day_mask != 0")
    )


def mask_contains_day(day_mask: ColumnOrName, day: ColumnOrName) -> Column:
    """Return whether a mask from `resolve_overlaps_by_day` includes `day`, a date in its month."""
    return F.getbit(as_column(day_mask), F.dayofmonth(day) - 1) == 1


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
