"""Running aggregates of the message stream. State grows with people and hours, not volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterlake.catalog import query
from rosterlake.conduct.traffic import (
    explode_by_participant,
    summed_count_aggs,
    with_flag_rate,
)
from rosterlake.functions.dates import MICROS_PER_MINUTE, is_plausible_epoch
from rosterlake.operators.words import WordMatcher
from rosterlake.policy import STRIKE_CYCLE_MINUTES
from rosterlake.sources.keyed_table import MergeOnReadTable
from rosterlake.sources.replay import replay_topic
from rosterlake.sources.table import Batch
from rosterlake.sources.topic import parse_messages
from rosterlake.sources.word_list import reserved_words
from rosterlake.streaming.sinks import DEFAULT_INTERVAL, start_foreach_batch
from rosterlake.warehouse import Warehouse


def flag_counters(
    warehouse: Warehouse, name: str = "flag_counters"
) -> MergeOnReadTable:
    """Return a flag counter table, by default the one maintained by `start_flag_counters`."""
    schema = "person string, flagged_sent bigint, flagged_received bigint, last_flagged timestamp"
    aggs = [
        F.sum(column).alias(column) for column in ("flagged_sent", "flagged_received")
    ]
    aggs.append(F.max("last_flagged").alias("last_flagged"))
    table = warehouse.table(name, schema)
    return MergeOnReadTable(table, lambda counts: counts.groupBy("person").agg(*aggs))


def to_participant_deltas(flagged: DataFrame) -> DataFrame:
    """Convert each flagged message to counter deltas for its sender and receiver."""
    return explode_by_participant(flagged, "person").select(
        "person",
        F.col("sent").cast("int").alias("flagged_sent"),
        (~F.col("sent")).cast("int").alias("flagged_received"),
        F.col("broker_time").alias("last_flagged"),
    )


def start_flag_counters(
    records: DataFrame,
    words: WordMatcher,
    warehouse: Warehouse,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Count the flagged messages that each person has sent and received."""

    def update_counts(batch_df: DataFrame, batch: Batch) -> None:
        flag_counters(warehouse).add(
            to_participant_deltas(words.matching(batch_df, "message")), batch
        )

    checkpoint = warehouse.checkpoint("flag_counters")
    return start_foreach_batch(
        parse_messages(records), update_counts, checkpoint, interval
    )


def hourly_rates(warehouse: Warehouse) -> DataFrame:
    """Read the counts maintained by `start_hourly_rates` and add the flag rate."""
    rates = with_flag_rate(_hourly_counts_table(warehouse).read())
    return rates.select(
        "hour_start", "messages", "flagged", "flag_rate", "late_messages"
    )


def _hourly_counts_table(warehouse: Warehouse) -> MergeOnReadTable:
    schema = (
        "hour_start timestamp, messages bigint, flagged bigint, late_messages bigint"
    )
    aggs = [*summed_count_aggs(), F.sum("late_messages").alias("late_messages")]
    table = warehouse.table("hourly_rates", schema)
    return MergeOnReadTable(
        table, lambda counts: counts.groupBy("hour_start").agg(*aggs)
    )


def start_hourly_rates(
    records: DataFrame,
    words: WordMatcher,
    warehouse: Warehouse,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Count messages, flags and late arrivals per event-time hour.

    A message is late if its delay exceeds one strike cycle. There is no watermark, so a message
    updates the hour in which it was sent no matter how late it arrives.
    """
    sent_seconds = F.col("sent_seconds")
    delay_micros = F.unix_micros("broker_time") - F.unix_micros(
        F.timestamp_seconds(sent_seconds)
    )
    is_late = delay_micros > STRIKE_CYCLE_MINUTES * MICROS_PER_MINUTE

    def update_counts(batch_df: DataFrame, batch: Batch) -> None:
        deltas = words.flag(batch_df, "message").select(
            F.timestamp_seconds(sent_seconds - F.pmod(sent_seconds, 3600)).alias(
                "hour_start"
            ),
            F.lit(1).alias("messages"),
            F.col("flag").cast("int").alias("flagged"),
            is_late.cast("int").alias("late_messages"),
        )
        _hourly_counts_table(warehouse).add(deltas, batch)

    messages = parse_messages(records).filter(is_plausible_epoch(sent_seconds))
    return start_foreach_batch(
        messages, update_counts, warehouse.checkpoint("hourly_rates"), interval
    )


@query
def stream_flag_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return each person's count of flagged messages sent and received."""
    warehouse = Warehouse.temporary(spark)
    words = reserved_words(spark, data_dir)
    for records in replay_topic(spark, data_dir):
        start_flag_counters(records, words, warehouse, interval=None).awaitTermination()
    return flag_counters(warehouse).read()


@query
def stream_hourly_flag_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return volume, flag rate and late arrivals per event-time hour."""
    warehouse = Warehouse.temporary(spark)
    words = reserved_words(spark, data_dir)
    for records in replay_topic(spark, data_dir):
        start_hourly_rates(records, words, warehouse, interval=None).awaitTermination()
    return hourly_rates(warehouse)
