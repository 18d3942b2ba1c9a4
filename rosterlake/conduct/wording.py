"""Message text analysis for applying, evaluating and extending the reserved word list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.functions.text import tokens
from rosterlake.operators.words import WordMatcher
from rosterlake.sources.extract import read_dataset
from rosterlake.sources.word_list import reserved_words
from rosterlake.warehouse import Warehouse


def reflag_history(warehouse: Warehouse, matcher: WordMatcher) -> DataFrame:
    """Rewrite the full history with flags from `matcher` and return messages whose flag changed.

    Each row stores its `former_flag`, so listing the changes needs no second text search.
    """
    history = warehouse.message_history
    history.update(
        lambda df: matcher.flag(df.withColumn("former_flag", F.col("flag")), "message")
    )
    changed_messages = history.read().filter("flag != former_flag")
    return changed_messages.selectExpr(
        "sender", "receiver", "sent_at", "message", "flag AS new_flag"
    )


def count_substring_and_token_matches(
    messages: DataFrame, matcher: WordMatcher
) -> DataFrame:
    """Count each sender's messages matching a reserved word as a substring and as a token."""
    return (
        matcher.hits(messages.select("sender", "message"), "message")
        .groupBy("sender")
        .agg(
            F.count("*").alias("substring_hits"),
            F.count_if(F.arrays_overlap("hits", tokens("message"))).alias(
                "whole_word_hits"
            ),
        )
        .withColumn("doubtful_hits", F.col("substring_hits") - F.col("whole_word_hits"))
    )


def word_usage(messages: DataFrame, matcher: WordMatcher) -> DataFrame:
    """Return the message count, distinct sender count and last use of each reserved word."""
    word_stats = (
        matcher.hits(messages.select("sender", "sent_at", "message"), "message")
        .select(F.explode("hits").alias("word"), "sender", "sent_at")
        .groupBy("word")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("sender").alias("senders"),
            F.max("sent_at").alias("last_used"),
        )
    )
    return matcher.words.join(word_stats, "word", "left").fillna(
        0, ["messages", "senders"]
    )


def find_suspect_tokens(
    messages: DataFrame, matcher: WordMatcher, min_flagged: int = 5, min_lift: int = 3
) -> DataFrame:
    """Return non-reserved tokens whose flag rate is at least `min_lift` times the overall rate."""
    totals = messages.select(
        F.struct(F.count("*").alias("messages"), F.count_if("flag").alias("flagged"))
    ).scalar()
    # Multiply as decimals to avoid overflow and keep the threshold comparison exact.
    observed = F.col("flagged").cast("decimal(19)") * F.col("totals.messages")
    expected = F.col("messages").cast("decimal(19)") * F.col("totals.flagged")
    candidates = (
        token_flag_counts(messages)
        .filter(F.col("flagged") >= min_flagged)
        .withColumn("totals", totals)
        .filter(observed >= expected * min_lift)
        .withColumn("lift", observed.cast("double") / expected.cast("double"))
        .drop("totals")
    )
    return (
        matcher.flag(candidates, "token", "listed").filter("NOT listed").drop("listed")
    )


def token_flag_counts(messages: DataFrame) -> DataFrame:
    """Count the total (`messages`) and `flagged` messages containing each `token`."""
    return (
        messages.select(
            "flag", F.explode(F.array_distinct(tokens("message"))).alias("token")
        )
        .groupBy("token")
        .agg(F.count("*").alias("messages"), F.count_if("flag").alias("flagged"))
    )


def build_vocabulary(messages: DataFrame, matcher: WordMatcher) -> DataFrame:
    """Return each token's occurrence count, first and last use, and `is_reserved` flag."""
    token_stats = (
        messages.select("sent_at", F.explode(tokens("message")).alias("token"))
        .groupBy("token")
        .agg(
            F.count("*").alias("occurrences"),
            F.min("sent_at").alias("first_used"),
            F.max("sent_at").alias("last_used"),
        )
    )
    return matcher.flag(token_stats, "token", "is_reserved")


def frequent_tokens(messages: DataFrame, min_support: float = 0.0015) -> DataFrame:
    """Return tokens with an estimated relative frequency of at least `min_support`, per flag.

    Each task builds a fixed-size frequent-items sketch, so the vocabulary is never shuffled.
    The frequency error is at most `min_support` / 3. Sketches are merged in two stages.
    """
    max_items_tracked = int(12 / min_support)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("token"), F.lit(max_items_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(int(2 / min_support))
    )
    return (
        messages.select("flag", F.explode(tokens("message")).alias("token"))
        .withColumn("merger", F.spark_partition_id() % 256)
        .groupBy("flag", "merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("total"))
        .groupBy("flag")
        .agg(top_k.alias("top"), F.sum("total").alias("total"))
        .select("flag", "total", F.inline("top").alias("token", "occurrences"))
        .filter(F.col("occurrences") >= F.col("total") * min_support)
        .drop("total")
    )


@query
def history_reflag_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill flags using the current word list and return messages whose flag changed."""
    warehouse = Warehouse.temporary(spark).adopt(data_dir, "message_history")
    return reflag_history(warehouse, reserved_words(spark, data_dir))


@query
def whole_word_strike_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare substring and whole-word matches per sender to find possible false positives."""
    messages = read_dataset(spark, data_dir, "message_history")
    return count_substring_and_token_matches(messages, reserved_words(spark, data_dir))


@query
def reserved_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each reserved word's message count, sender count and last use, if any."""
    messages = read_dataset(spark, data_dir, "message_history")
    return word_usage(messages, reserved_words(spark, data_dir))


@query
def suspect_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new reserved words from tokens that are overrepresented in flagged messages."""
    messages = read_dataset(spark, data_dir, "message_history")
    return find_suspect_tokens(messages, reserved_words(spark, data_dir))


@query
def message_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all words in messages with usage counts and dates, for choosing reserved words."""
    messages = read_dataset(spark, data_dir, "message_history")
    return build_vocabulary(messages, reserved_words(spark, data_dir))


@query
def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for the most frequent words in flagged and in unflagged messages."""
    return frequent_tokens(read_dataset(spark, data_dir, "message_history"))
