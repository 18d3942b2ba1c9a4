"""Registry of streaming jobs for the leave and timeframe feeds.

Each job watches a folder for new deliveries, which are Parquet files with the extract schema.
"""

from pyspark.sql.streaming import StreamingQuery

from rosterlake.session import stream_reader
from rosterlake.sources.extract import SCHEMAS
from rosterlake.sources.feeds import LEAVE, TIMEFRAME
from rosterlake.streaming.headcount import start_open_positions
from rosterlake.streaming.leave import start_absence_counts, start_quota_alerts
from rosterlake.streaming.sinks import DEFAULT_INTERVAL
from rosterlake.warehouse import Warehouse

FEED_BY_STREAM = {
    "open_positions": TIMEFRAME,
    "absence_counts": LEAVE,
    "early_alerts": LEAVE,
}


def start(
    name: str,
    folder: str,
    warehouse: Warehouse,
    year: int,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Start the named job. Early alerts cover `year` and use the holidays and quotas as of startup."""
    schema = SCHEMAS[FEED_BY_STREAM[name].dataset]
    stream_df = stream_reader(warehouse.spark).schema(schema).parquet(folder)
    if name == "open_positions":
        return start_open_positions(stream_df, warehouse, interval)
    if name == "absence_counts":
        return start_absence_counts(stream_df, warehouse, interval)
    holidays_df = warehouse.holiday_calendar.read()
    quotas_df = warehouse.leave_quota.read()
    return start_quota_alerts(
        stream_df, holidays_df, quotas_df, year, warehouse, interval
    )
