"""Score message text using historical flags, without the reserved word list.

A single word can flag a message, regardless of its other words. A message's score is therefore
the maximum risk of its tokens; an additive model would dilute that signal.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.conduct.wording import token_flag_counts
from rosterlake.functions.dates import start_of_day
from rosterlake.functions.text import tokens
from rosterlake.operators.joins import Lookup
from rosterlake.sources.extract import read_dataset
from rosterlake.sources.scratch import with_row_ids
from rosterlake.sources.table import Table
from rosterlake.warehouse import Warehouse


def _token_risks_table(warehouse: Warehouse) -> Table:
    return warehouse.table("token_risks", "token string, risk double")


def train_flag_scores(warehouse: Warehouse, messages: DataFrame) -> None:
    """Store the smoothed flag rate of every token that appears in a flagged message.

    Adding one to the denominator ranks a token seen once below one flagged many times.
    """
    counts = token_flag_counts(messages).filter("flagged > 0")
    _token_risks_table(warehouse).replace(
        counts.withColumn("risk", F.expr("flagged / (messages + 1)"))
    )


def score_messages(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Replace each message's text with a `score` from 0 to 1, using the stored model."""
    passthrough_cols = [name for name in messages.columns if name != "message"]
    token = F.explode_outer(F.array_distinct(tokens("message"))).alias("token")
    return (
        Lookup(_token_risks_table(warehouse).read(), ["token"])
        .join(with_row_ids(messages).select("row_id", *passthrough_cols, token))
        .groupBy("row_id", *passthrough_cols)
        .agg(F.zeroifnull(F.max("risk")).alias("score"))
        .drop("row_id")
    )


@query
def flag_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 9, 1)
) -> DataFrame:
    """Train on messages sent before `cutoff`; return the score and flag of each one sent since."""
    warehouse = Warehouse.temporary(spark)
    messages = read_dataset(spark, data_dir, "message_history")
    is_before_cutoff = F.col("sent_at") < start_of_day(cutoff)
    train_flag_scores(warehouse, messages.filter(is_before_cutoff))
    return score_messages(warehouse, messages.filter(~is_before_cutoff))
