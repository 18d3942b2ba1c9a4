"""Streaming jobs on the message topic: flagging and staging, dead letters, and deduplication."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterlake.catalog import query
from rosterlake.conduct.messages import daily_volume, move_staged_messages, window_start
from rosterlake.functions.dates import as_utc
from rosterlake.operators.words import WordMatcher
from rosterlake.policy import DEFAULT_RUN_DATE
from rosterlake.sources.extract import read_dataset
from rosterlake.sources.replay import replay_topic, replay_in_batches
from rosterlake.sources.scratch import create_scratch_folder
from rosterlake.sources.table import Batch
from rosterlake.sources.topic import parse_messages, get_rejected_records, tail_folder
from rosterlake.sources.word_list import read_word_list, reserved_words, write_word_list
from rosterlake.streaming.sinks import (
    DEFAULT_INTERVAL,
    read_file_sink,
    start_file_sink,
    start_foreach_batch,
)
from rosterlake.warehouse import Warehouse

# Number of salt buckets that a message's duplicates are spread over in the first dedup pass.
DUPLICATE_SALT_BUCKETS = 1024


def start_flagging(
    records: DataFrame,
    words: WordMatcher,
    warehouse: Warehouse,
    interval: str | None = DEFAULT_INTERVAL,
    broker_clock: bool = False,
) -> StreamingQuery:
    """Stage every valid message, flagging those that contain a reserved word.

    A batch without valid messages adds no data to the staging table. With `broker_clock`,
    messages use the broker timestamp, so senders cannot backdate a strike.
    """

    def stage_batch(batch_df: DataFrame, batch: Batch) -> None:
        warehouse.staged_messages.append(words.flag(batch_df, "message"), batch)

    messages = parse_messages(records, broker_clock)
    return start_foreach_batch(
        messages, stage_batch, warehouse.checkpoint("flagging"), interval
    )


def start_dead_letters(
    records: DataFrame, warehouse: Warehouse, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Write the records that flagging rejects to a dead-letter table for repair and replay."""
    return start_file_sink(
        get_rejected_records(records), warehouse, "dead_letters", interval
    )


def dead_letters(warehouse: Warehouse) -> DataFrame:
    """Read the table written by `start_dead_letters`."""
    schema = (
        "topic_partition bigint, topic_offset bigint, reason string, payload string"
    )
    return read_file_sink(warehouse, "dead_letters", schema)


def start_deduplication(
    records: DataFrame,
    warehouse: Warehouse,
    interval: str | None = DEFAULT_INTERVAL,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Deduplicate messages by content, across topic partitions and micro-batches.

    The state stores a SHA-256 digest of each message rather than its text. `forget_after`, e.g.
    "10 days", sets a watermark that bounds the state: a duplicate arriving after that delay may
    be emitted again, and records older than the watermark are dropped.
    """
    content_cols = ["sender", "receiver", "sent_seconds", "message"]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*content_cols)), 256))
    salt = F.pmod(
        F.hash("topic_partition", "topic_offset"), F.lit(DUPLICATE_SALT_BUCKETS)
    )
    messages = parse_messages(records).withColumns({"digest": digest, "lane": salt})
    if forget_after:
        messages = messages.withWatermark("broker_time", forget_after)
    # Streams deduplicate only after the shuffle, so run a salted pass first to spread hot keys.
    for keys in (["digest", "lane"], ["digest"]):
        dedupe = (
            messages.dropDuplicatesWithinWatermark
            if forget_after
            else messages.dropDuplicates
        )
        messages = dedupe(keys)
    return start_file_sink(
        messages.select(content_cols), warehouse, "distinct_messages", interval
    )


def distinct_messages(warehouse: Warehouse) -> DataFrame:
    """Read the table written by `start_deduplication`."""
    schema = "sender string, receiver string, sent_seconds bigint, message string"
    return read_file_sink(warehouse, "distinct_messages", schema)


@query
def message_flag_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run flagging on the archived topic and word list, and return the staging table."""
    warehouse = Warehouse.temporary(spark)
    word_list_path = f"{warehouse.root}/reserved_words"
    write_word_list(read_dataset(spark, data_dir, "reserved_words"), word_list_path)
    words = WordMatcher(read_word_list(spark, word_list_path))
    for records in replay_topic(spark, data_dir):
        start_flagging(records, words, warehouse, interval=None).awaitTermination()
    return warehouse.staged_messages.read()


@query
def broker_clock_flag_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages staged with broker timestamps, including those sent without a timestamp."""
    warehouse = Warehouse.temporary(spark)
    words = reserved_words(spark, data_dir)
    for records in replay_topic(spark, data_dir):
        start_flagging(
            records, words, warehouse, None, broker_clock=True
        ).awaitTermination()
    return warehouse.staged_messages.read()


@query
def broker_tail_consumer(
    spark: SparkSession, data_dir: str, joined_at: datetime | None = None
) -> DataFrame:
    """Return the messages staged by a job that starts from the latest offsets at `joined_at`.

    `joined_at` defaults to the start of the current strike window. This replays the archived
    topic; use `read_kafka_stream(..., tail=True)` to run the same job against a live broker.
    """
    warehouse = Warehouse.temporary(spark)
    words = reserved_words(spark, data_dir)
    mirror_dir = create_scratch_folder(spark, "spool")
    cutoff_seconds = int(
        as_utc(joined_at or window_start(DEFAULT_RUN_DATE)).timestamp()
    )
    topic = read_dataset(spark, data_dir, "message_topic")
    for _ in replay_in_batches(
        topic, F.unix_seconds("broker_time"), mirror_dir, [cutoff_seconds]
    ):
        records = tail_folder(mirror_dir, warehouse.start_offsets("flagging"))
        start_flagging(records, words, warehouse, interval=None).awaitTermination()
    return warehouse.staged_messages.read()


@query
def message_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archived topic, move it into the history, and return the history's daily volume."""
    warehouse = Warehouse.temporary(spark).adopt(data_dir, "message_history")
    words = reserved_words(spark, data_dir)
    for records in replay_topic(spark, data_dir):
        start_flagging(records, words, warehouse, interval=None).awaitTermination()
        move_staged_messages(warehouse)
    return daily_volume(warehouse.message_history.read())


@query
def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid topic records with their rejection reason."""
    warehouse = Warehouse.temporary(spark)
    for records in replay_topic(spark, data_dir):
        start_dead_letters(records, warehouse, interval=None).awaitTermination()
    return dead_letters(warehouse)


@query
def stream_message_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's messages, deduplicated so that one message cannot cause two strikes."""
    warehouse = Warehouse.temporary(spark)
    for records in replay_topic(spark, data_dir):
        start_deduplication(records, warehouse, interval=None).awaitTermination()
    return distinct_messages(warehouse)
