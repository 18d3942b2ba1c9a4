"""Date and time helpers. Dates are in UTC regardless of the session or system time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
MICROS_PER_MINUTE = 60_000_000

_MIN_EPOCH_SECONDS = int(datetime(1900, 1, 1, tzinfo=UTC).timestamp())
_MAX_EPOCH_SECONDS = int(datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC).timestamp())
_REFERENCE_MONDAY = date(1970, 1, 5)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime.combine(day, time.min, UTC)


def year_bounds(year: int) -> tuple[date, date]:
    """Return the first and last day of `year`."""
    return date(year, 1, 1), date(year, 12, 31)


def parse_day(text: ColumnOrName) -> Column:
    """Parse a yyyy-M-d date with optional zero padding, returning null for invalid input."""
    text = as_column(text)
    is_well_formed = text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
    return F.when(is_well_formed, text.try_cast("date"))


def is_plausible_epoch(seconds: ColumnOrName) -> Column:
    """Check that Unix seconds fall in the years 1900 to 9999, to catch millisecond values."""
    return as_column(seconds).between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)


def epoch_day(seconds: ColumnOrName) -> Column:
    """Convert Unix seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(as_column(seconds) / SECONDS_PER_DAY).try_cast("int")
    )


def utc_day(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a UTC date."""
    return epoch_day(F.unix_seconds(timestamp))


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def time_slot(timestamp: ColumnOrName, minutes: int) -> Column:
    """Return a timestamp's bucket index, using fixed-width buckets of `minutes` minutes."""
    return F.floor(F.unix_seconds(timestamp) / (60 * minutes))


def is_weekday(day: ColumnOrName) -> Column:
    """Check whether a date falls on Monday through Friday."""
    return F.weekday(day) < 5


def weekdays_before(day: ColumnOrName) -> Column:
    """Count weekdays from a reference Monday to `day`; Friday and the next Monday differ by 1."""
    weeks = F.floor(F.datediff(day, F.lit(_REFERENCE_MONDAY)) / 7)
    return weeks * 5 + F.least(F.weekday(day), F.lit(5))
