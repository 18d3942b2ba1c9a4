"""SparkSession setup for the CLI, and session configuration helpers used by operators."""

import re

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 timestamps have no statistics, which prevents file skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams never drop late records, so their state must be able to grow beyond the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended defaults, none of which affect results."""
    builder = SparkSession.builder.appName("rosterlake")
    return builder.config(map=_DEFAULT_SETTINGS | (settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution cannot resize.

    Uses the session setting, capped at the core count in local mode, where more would not help.
    """
    num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else num_partitions
    )


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that uses `shuffle_partitions` for shuffles and state stores.

    The reader uses a copy of the session, so the override does not affect other queries.
    """
    stream_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if stream_session.conf.isModifiable(key):
            stream_session.conf.set(key, value)
    stream_session.conf.set(_SHUFFLE_PARTITIONS_KEY, shuffle_partitions(spark))
    return stream_session.readStream


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; a negative value means disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
