"""Streaming escalation detection and sessionization of messages between two people."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterlake.catalog import query
from rosterlake.functions.dates import time_slot, utc_day
from rosterlake.operators.joins import Lookup, two_sided_salted_join
from rosterlake.operators.sequences import merge_sessions
from rosterlake.operators.words import WordMatcher
from rosterlake.sources.replay import replay_topic
from rosterlake.sources.scratch import materialize
from rosterlake.sources.table import Batch, Table
from rosterlake.sources.topic import parse_messages
from rosterlake.sources.word_list import reserved_words
from rosterlake.streaming.sinks import DEFAULT_INTERVAL, start_foreach_batch
from rosterlake.warehouse import Warehouse

REPLY_WINDOW_MINUTES = 10
CONVERSATION_GAP_MINUTES = 30

_SECONDS_PER_HOUR = 3600
_OPEN_SESSION_SENTINEL = 2**63 - 1


def join_flagged_replies(flagged: DataFrame) -> DataFrame:
    """Join flagged messages to flagged replies within ten minutes, where either side `is_new`.

    The join key includes both participants and a ten-minute time bucket, so a message is only
    compared with replies in the same or the next bucket. Salting handles skew within a bucket.
    """
    time_bucket = time_slot("broker_time", REPLY_WINDOW_MINUTES)
    messages = flagged.withColumn(
        "slot", F.explode(F.array(time_bucket, time_bucket + 1))
    )
    replies = flagged.select(
        F.col("topic_partition").alias("reply_partition"),
        F.col("topic_offset").alias("reply_offset"),
        F.col("receiver").alias("sender"),
        F.col("sender").alias("receiver"),
        F.col("broker_time").alias("replied_at"),
        F.col("is_new").alias("is_new_reply"),
        time_bucket.alias("slot"),
    )
    join_condition = F.expr(
        "(is_new OR is_new_reply) AND replied_at > broker_time "
        f"AND replied_at <= broker_time + INTERVAL {REPLY_WINDOW_MINUTES} MINUTES"
    )
    return two_sided_salted_join(
        messages, replies, ["sender", "receiver", "slot"], join_condition
    )


def start_escalations(
    records: DataFrame,
    words: WordMatcher,
    warehouse: Warehouse,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Start a query that appends each escalation once both messages arrive, in either order.

    Flagged messages are kept without their text in a state table partitioned by day. Each batch
    reads only the partitions within the reply window of its messages, and joins only stored
    messages sent in the opposite direction. The state table is written last so that a retry
    does not see the batch's messages twice.
    """
    schema = (
        "topic_partition bigint, topic_offset bigint, sender string, receiver string, "
        "broker_time timestamp"
    )
    state_table = warehouse.table("flagged_records", schema, utc_day("broker_time"))
    reply_window = F.expr(f"INTERVAL {REPLY_WINDOW_MINUTES} MINUTES")
    window_bounds = F.explode(
        F.array(
            F.col("broker_time") - reply_window, F.col("broker_time") + reply_window
        )
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        flagged = words.matching(batch_df.filter("sender != receiver"), "message")
        incoming = materialize(flagged.select(state_table.schema.names))
        existing = state_table.read(
            state_table.partitions_of(
                incoming.select(window_bounds.alias("broker_time"))
            )
        )
        participant_keys = Lookup.keys_of(incoming, ["sender", "receiver"])
        candidates = participant_keys.join(
            existing, "left_semi", on=["receiver", "sender"]
        )
        combined = incoming.withColumn("is_new", F.lit(True)).union(
            candidates.withColumn("is_new", F.lit(False))
        )
        for table, df in (
            (escalations(warehouse), join_flagged_replies(combined)),
            (state_table, incoming),
        ):
            table.append(table.gathered(df), batch)
            table.tidy()

    checkpoint = warehouse.checkpoint("escalations")
    return start_foreach_batch(
        parse_messages(records), process_batch, checkpoint, interval
    )


def escalations(warehouse: Warehouse) -> Table:
    """Return the output table of `start_escalations`."""
    schema = (
        "topic_partition bigint, topic_offset bigint, reply_partition bigint, "
        "reply_offset bigint, sender string, receiver string, replied_at timestamp"
    )
    return warehouse.table("escalations", schema)


def conversations(warehouse: Warehouse) -> Table:
    """Return the conversations table.

    It is partitioned by `ended_before`, an exclusive upper bound on `ended_at` in Unix seconds.
    """
    schema = (
        "person_a string, person_b string, started_at timestamp, ended_at timestamp, "
        "messages bigint, flagged bigint, ended_before bigint"
    )
    return warehouse.table("conversations", schema, F.col("ended_before"))


def read_flagged_conversations(warehouse: Warehouse) -> DataFrame:
    """Read conversations with at least one flagged message, including those still open."""
    return conversations(warehouse).read().filter("flagged > 0").drop("ended_before")


def start_conversations(
    records: DataFrame,
    words: WordMatcher,
    warehouse: Warehouse,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Start a query that sessionizes messages into conversations, split on gaps over 30 minutes.

    Spark's session windows require a watermark and would drop late records. Instead,
    conversations move to a closed partition after at least an hour of inactivity. Each batch
    rewrites only the open partition and any closed ones that its earliest record could affect.
    """
    table = conversations(warehouse)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        epoch_seconds = F.unix_seconds("broker_time")
        min_time, max_time = batch_df.select(
            F.min(epoch_seconds), F.max(epoch_seconds)
        ).first()
        if min_time is None:
            return

        def is_affected_partition(ended_before: str) -> bool:
            return int(ended_before) > min_time - 60 * CONVERSATION_GAP_MINUTES

        new_sessions = words.flag(parse_messages(batch_df), "message").select(
            F.least("sender", "receiver").alias("person_a"),
            F.greatest("sender", "receiver").alias("person_b"),
            F.col("broker_time").alias("started_at"),
            F.col("broker_time").alias("ended_at"),
            F.lit(1).alias("messages"),
            F.col("flag").cast("int").alias("flagged"),
        )
        merged = merge_sessions(
            table.read(is_affected_partition)
            .drop("ended_before")
            .unionByName(new_sessions),
            ["person_a", "person_b"],
            CONVERSATION_GAP_MINUTES,
            ["messages", "flagged"],
        )
        cutoff = (max_time // _SECONDS_PER_HOUR - 1) * _SECONDS_PER_HOUR
        partition_value = F.when(F.unix_seconds("ended_at") < cutoff, cutoff).otherwise(
            _OPEN_SESSION_SENTINEL
        )
        table.replace(
            merged.withColumn("ended_before", partition_value),
            batch,
            partitions=is_affected_partition,
        )

    return start_foreach_batch(
        records, process_batch, warehouse.checkpoint("conversations"), interval
    )


@query
def stream_flagged_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find escalations in the topic: flagged messages with a flagged reply within ten minutes."""
    warehouse = Warehouse.temporary(spark)
    words = reserved_words(spark, data_dir)
    for records in replay_topic(spark, data_dir):
        start_escalations(records, words, warehouse, interval=None).awaitTermination()
    return escalations(warehouse).read()


@query
def stream_flagged_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conversations in the topic that contain a flagged message, for conduct team review."""
    warehouse = Warehouse.temporary(spark)
    words = reserved_words(spark, data_dir)
    for records in replay_topic(spark, data_dir):
        start_conversations(records, words, warehouse, interval=None).awaitTermination()
    return read_flagged_conversations(warehouse)
