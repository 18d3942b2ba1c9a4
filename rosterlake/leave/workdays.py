"""Holiday calendar and working-day helpers. Working days are Monday to Friday, except holidays."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.functions.dates import is_weekday, weekdays_before
from rosterlake.operators.merge import upsert
from rosterlake.policy import DEFAULT_RUN_DATE
from rosterlake.sources.extract import read_dataset
from rosterlake.sources.feeds import HOLIDAY
from rosterlake.sources.replay import replay_feed
from rosterlake.sources.table import Batch
from rosterlake.warehouse import Warehouse


def weekday_holidays(holidays_df: DataFrame) -> DataFrame:
    """Return the distinct weekday holiday dates in a holiday feed or the stored calendar."""
    is_valid_weekday = is_weekday("holiday_date") & F.year("holiday_date").between(
        1, 9999
    )
    return (
        HOLIDAY.valid(holidays_df)
        .filter(is_valid_weekday)
        .select("holiday_date")
        .distinct()
    )


def with_day_kind(df: DataFrame, date_col: str, holidays_df: DataFrame) -> DataFrame:
    """Add a `day_kind` column: "weekend", "holiday" or "working", in that order of precedence."""
    holiday_dates_df = weekday_holidays(holidays_df)
    day_kind = (
        F.when(~is_weekday(date_col), "weekend")
        .when(F.col("holiday_date").isNotNull(), "holiday")
        .otherwise("working")
    )
    joined_df = df.join(
        holiday_dates_df, F.col(date_col) == F.col("holiday_date"), "left"
    )
    return joined_df.select(*df.columns, day_kind.alias("day_kind"))


def filter_working_days(
    df: DataFrame, date_col: str, holidays_df: DataFrame
) -> DataFrame:
    """Return the rows where `date_col` is a working day."""
    holiday_dates_df = weekday_holidays(holidays_df)
    return df.filter(is_weekday(date_col)).join(
        holiday_dates_df, F.col(date_col) == F.col("holiday_date"), "left_anti"
    )


def day_range(
    spark: SparkSession, first_day: date, last_day: date, date_col: str
) -> DataFrame:
    """Generate one row per date from `first_day` to `last_day`, inclusive."""
    offsets_df = spark.range(0, (last_day - first_day).days + 1, numPartitions=1)
    return offsets_df.select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias(date_col)
    )


def count_weekdays(first_day: Column, last_day: Column) -> Column:
    """Count the weekdays in an inclusive date range."""
    return weekdays_before(F.date_add(last_day, 1)) - weekdays_before(first_day)


def count_working_days(
    holidays_df: DataFrame, first_day: date, last_day: date
) -> Column:
    """Count the working days in a date range, as a scalar expression for use in another query."""
    holiday_dates_df = weekday_holidays(holidays_df).filter(
        F.col("holiday_date").between(first_day, last_day)
    )
    return (
        count_weekdays(F.lit(first_day), F.lit(last_day))
        - holiday_dates_df.select(F.count("*")).scalar()
    )


def build_calendar(
    holidays_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Build a date dimension with `day_kind` and the working days elapsed and left in each year.

    Both counts include the row's own date if it is a working day.
    """
    first_day = date(first_year, 1, 1)
    last_day = date(last_year, 12, 31)
    dates_df = day_range(holidays_df.sparkSession, first_day, last_day, "calendar_date")
    n_working = F.count_if(F.col("day_kind") == "working")
    year_window = Window.partitionBy(F.year("calendar_date"))
    return with_day_kind(dates_df, "calendar_date", holidays_df).withColumns(
        {
            "working_days_elapsed": n_working.over(
                year_window.orderBy("calendar_date")
            ).cast("int"),
            "working_days_left": n_working.over(
                year_window.orderBy(F.desc("calendar_date"))
            ).cast("int"),
        }
    )


def load_holidays(warehouse: Warehouse) -> DataFrame:
    """Yearly job: upsert pending holiday lists into the calendar and return the calendar.

    If a date has several reasons, the maximum is kept, so the result is independent of load order.
    """
    calendar = warehouse.holiday_calendar

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        updates_df = batch_df.select(
            "holiday_date", "reason", F.year("holiday_date").alias("leave_year")
        )
        calendar.update(
            lambda target_df: upsert(
                target_df, updates_df, ["holiday_date"], ["reason"]
            ),
            batch,
        )

    warehouse.drop_folder(HOLIDAY).drain(upsert_batch)
    return calendar.read()


@query
def holiday_calendar_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holiday calendar, one row per date, built by replaying all archived holiday lists."""
    warehouse = Warehouse.temporary(spark)
    return replay_feed(
        data_dir, warehouse.drop_folder(HOLIDAY), lambda: load_holidays(warehouse)
    )


@query
def working_day_calendar(
    spark: SparkSession,
    data_dir: str,
    first_year: int = DEFAULT_RUN_DATE.year - 2,
    last_year: int = DEFAULT_RUN_DATE.year,
) -> DataFrame:
    """The calendar underlying the leave thresholds, with working days elapsed and remaining."""
    return build_calendar(
        read_dataset(spark, data_dir, "holiday_feed"), first_year, last_year
    )
