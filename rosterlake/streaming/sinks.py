"""Helpers for starting streaming queries with exactly-once output across restarts.

An `interval` such as "10 seconds" sets a processing-time trigger. With None, the query processes
the available data and stops, which suits backfills and scheduled runs.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rosterlake.sources.files import FileStore
from rosterlake.sources.scratch import short_lived
from rosterlake.sources.table import Batch
from rosterlake.warehouse import Warehouse

DEFAULT_INTERVAL = "10 seconds"


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, Batch], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Call `handler` on each micro-batch, passing the `Batch` it must use for idempotent writes.

    The `Batch` includes the query ID from the checkpoint metadata, so a query with a new
    checkpoint, whose batch IDs restart at 0, is not mistaken for a retry.
    """
    file_store = FileStore(stream.sparkSession, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(file_store.read_text(f"{checkpoint}/metadata"))["id"]
        with short_lived():
            handler(batch_df, Batch(f"stream {query_id}", batch_id))

    return _start(stream.writeStream.foreachBatch(process_batch), checkpoint, interval)


def start_file_sink(
    stream: DataFrame, warehouse: Warehouse, name: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to the table `name` through Spark's file sink; see `read_file_sink`."""
    writer = stream.writeStream.format("parquet").option(
        "path", warehouse.table_path(name)
    )
    return _start(writer, warehouse.checkpoint(name), interval)


def read_file_sink(warehouse: Warehouse, name: str, schema: str) -> DataFrame:
    """Read the committed rows of a table written by `start_file_sink`."""
    return warehouse.spark.read.schema(schema).parquet(warehouse.table_path(name))


def _start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
