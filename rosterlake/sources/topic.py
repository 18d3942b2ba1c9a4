"""Read records from the message topic and parse their JSON payloads.

A record has `topic_partition`, `topic_offset`, `broker_time` and `payload` columns. Functions
that take records accept both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.columns import prevent_pushdown, first_failed_rule
from rosterlake.session import shuffle_partitions, stream_reader
from rosterlake.sources.extract import SCHEMAS
from rosterlake.sources.table import Batch, Table

RECORD_SCHEMA = SCHEMAS["message_topic"]

_METADATA_COLUMNS = ("topic_partition", "topic_offset", "broker_time")
_STRING_FIELDS = ("sender", "receiver", "message")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def kafka_options(servers: str, topic: str, tail: bool = False) -> dict[str, str]:
    """Return Kafka source options that start at the earliest offsets and fail on data loss.

    With `tail`, a new job starts at the latest offsets and skips expired ones.
    """
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "latest" if tail else "earliest",
        "failOnDataLoss": "false" if tail else "true",
    }


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the record schema."""
    return kafka_df.select(
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").cast("string").alias("payload"),
    )


def read_kafka_stream(
    spark: SparkSession, servers: str, topic: str, tail: bool = False
) -> DataFrame:
    """Read a Kafka topic as a stream of records. Requires the spark-sql-kafka package."""
    reader = (
        stream_reader(spark)
        .format("kafka")
        .options(**kafka_options(servers, topic, tail))
    )
    # Without minPartitions, each Kafka partition is read by a single task, regardless of skew.
    return from_kafka(reader.option("minPartitions", shuffle_partitions(spark)).load())


def read_folder_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic records that are mirrored to a folder as Parquet files."""
    return stream_reader(spark).schema(RECORD_SCHEMA).parquet(folder)


def with_heartbeats(records_df: DataFrame) -> DataFrame:
    """Add an all-null heartbeat record per trigger, so that every trigger runs a micro-batch."""
    heartbeats = records_df.sparkSession.readStream.format("rate-micro-batch")
    heartbeats = heartbeats.options(rowsPerBatch=1, numPartitions=1).load()
    return records_df.unionByName(heartbeats.select(), allowMissingColumns=True)


def tail_folder(folder: str, start_offsets: Table) -> DataFrame:
    """Stream like `read_folder_stream`, but from the latest offsets and ignoring expired files.

    The first call saves each partition's latest offset in `start_offsets`. Later calls reuse
    those offsets, so records that arrive while the job is down are not skipped.
    """
    spark = start_offsets.spark
    existing_df = (
        spark.read.schema(RECORD_SCHEMA)
        .option("ignoreMissingFiles", True)
        .parquet(folder)
    )
    latest_df = existing_df.groupBy("topic_partition").agg(
        F.max("topic_offset").alias("start_offset")
    )
    start_offsets.append(latest_df, Batch("first start", 0))
    reader = (
        stream_reader(spark).schema(RECORD_SCHEMA).option("ignoreMissingFiles", True)
    )
    # Safe to broadcast: one row per topic partition, regardless of message volume.
    offsets_df = F.broadcast(start_offsets.read())
    return (
        reader.parquet(folder)
        .join(offsets_df, "topic_partition", "left")
        .filter("start_offset IS NULL OR topic_offset > start_offset")
        .drop("start_offset")
    )


def _with_parsed_body(df: DataFrame, timestamp_type: str) -> DataFrame:
    """Parse the payload into `body`, which is null unless it is exactly one complete JSON object.

    `from_json` stops after the first value and would accept trailing content. To detect this, the
    payload is wrapped in an array with a trailing sentinel that must parse intact. The sentinel is
    longer than the payload, so the payload cannot forge it and close the array itself.
    """
    fields = f"sender: string, receiver: string, message: string, timestamp: {timestamp_type}"
    sentinel = F.repeat(F.lit("."), F.octet_length("payload"))
    wrapped = F.concat(
        F.lit("["), "payload", F.lit(',{"sender":"'), sentinel, F.lit('"}]')
    )
    items = F.from_json(wrapped, f"array<struct<{fields}>>", _STRICT_JSON_OPTIONS)
    body = F.when(F.get("items", 1)["sender"] == sentinel, F.get("items", 0))
    return (
        df.withColumn("items", prevent_pushdown(items))
        .withColumn("body", body)
        .drop("items")
    )


def _has_fields(*fields: str) -> Column:
    return F.expr(" AND ".join(f"body.{field} IS NOT NULL" for field in fields))


def parse_messages(records_df: DataFrame, broker_clock: bool = False) -> DataFrame:
    """Parse valid records into `sender`, `receiver`, `message` and `sent_seconds` columns.

    All four payload fields are required, and the timestamp must be a 64-bit integer. Ids remain
    strings. With `broker_clock`, broker time is used instead and the payload timestamp is optional.
    """
    sent_seconds = (
        F.unix_seconds("broker_time") if broker_clock else F.col("body.timestamp")
    )
    return (
        _with_parsed_body(records_df, "string" if broker_clock else "bigint")
        .filter(_has_fields(*_STRING_FIELDS) & sent_seconds.isNotNull())
        .select(
            *_METADATA_COLUMNS,
            *[f"body.{field}" for field in _STRING_FIELDS],
            sent_seconds.alias("sent_seconds"),
        )
    )


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the records that `parse_messages` drops, with their payload and rejection `reason`."""
    is_complete = _has_fields(*_STRING_FIELDS, "timestamp")
    rules = {
        "no_payload": F.col("payload").isNotNull(),
        "not_object": F.col("body").isNotNull(),
        "missing_field": is_complete,
    }
    reason = F.coalesce(first_failed_rule(rules), F.lit("bad_timestamp"))
    # Reparse only the few rejected records, with a string timestamp, to determine the reason.
    rejected_df = _with_parsed_body(
        _with_parsed_body(records_df, "bigint").filter(~is_complete), "string"
    )
    return rejected_df.select(
        "topic_partition", "topic_offset", reason.alias("reason"), "payload"
    )
