"""Message graph analysis: conflict groups, centrality and community detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.conduct.traffic import (
    message_count_aggs,
    summed_count_aggs,
    with_flag_rate,
)
from rosterlake.functions.dates import utc_day
from rosterlake.operators.graph import (
    symmetrize_edges,
    connected_components,
    detect_communities,
    page_rank,
)
from rosterlake.operators.joins import Lookup
from rosterlake.sources.extract import read_dataset
from rosterlake.sources.scratch import materialize


def find_conflict_groups(messages: DataFrame) -> DataFrame:
    """Find connected components over employee pairs with flagged messages on multiple days."""
    edges = materialize(
        messages.filter("flag AND sender != receiver")
        .groupBy(
            F.least("sender", "receiver").alias("src"),
            F.greatest("sender", "receiver").alias("dst"),
        )
        .agg((utc_day(F.min("sent_at")) < utc_day(F.max("sent_at"))).alias("repeated"))
        .filter("repeated")
        .drop("repeated")
    )
    components = connected_components(edges).toDF("emp_id", "group_id")
    by_employee = symmetrize_edges(edges).groupBy(F.col("src").alias("emp_id"))
    members = materialize(
        components.join(by_employee.agg(F.count("*").alias("links")), "emp_id")
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    members_with_size = Lookup(group_sizes, ["group_id"]).join(members)
    return members_with_size.select("emp_id", "group_id", "group_size", "links")


def _count_messages_by_pair(messages: DataFrame) -> DataFrame:
    """Count total and flagged messages per directed pair, materializing the result for reuse."""
    to_others = messages.filter("sender != receiver")
    by_pair = to_others.groupBy(
        F.col("sender").alias("src"), F.col("receiver").alias("dst")
    )
    return materialize(by_pair.agg(*message_count_aggs()))


def influence(messages: DataFrame) -> DataFrame:
    """Return each employee's message-weighted PageRank and number of flagged messages sent."""
    pair_counts = _count_messages_by_pair(messages)
    ranks = page_rank(
        pair_counts.select("src", "dst", F.col("messages").alias("weight"))
    )
    sent = pair_counts.groupBy(F.col("src").alias("id")).agg(
        F.sum("flagged").alias("flagged")
    )
    ranks_with_flags = ranks.join(sent, "id", "left").fillna(0, ["flagged"])
    return ranks_with_flags.toDF("emp_id", "influence", "flagged_sent")


def detect_informal_teams(messages: DataFrame) -> DataFrame:
    """Return each employee's team, its size and the flag rate of its members' messages to others.

    Edge weights are message counts normalized by the geometric mean of both endpoints' total
    traffic. This prevents a hub account, such as a help desk, from merging separate teams.
    """
    pair_counts = _count_messages_by_pair(messages)
    by_employee = symmetrize_edges(pair_counts).groupBy("src")
    traffic = by_employee.agg(
        F.sum("messages").alias("traffic"), F.count("*").alias("links")
    )
    traffic_lookup = Lookup(traffic, ["src"], weight="links")
    edges = pair_counts.groupBy(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).agg(F.sum("messages").alias("weight"))
    for endpoint in ("src", "dst"):
        edges = traffic_lookup.join(edges, on=[endpoint]).drop("links")
        edges = edges.withColumn("weight", F.col("weight") / F.sqrt("traffic")).drop(
            "traffic"
        )
    # Integer sums are order-independent, so tie-breaking between labels is deterministic.
    teams = detect_communities(
        edges.withColumn("weight", F.ceil(F.col("weight") * 1e9))
    )
    members = teams.toDF("emp_id", "team_id")
    sent = pair_counts.groupBy(F.col("src").alias("emp_id")).agg(*summed_count_aggs())
    team_totals = (
        members.join(sent, "emp_id", "left")
        .fillna(0, ["messages", "flagged"])
        .groupBy("team_id")
        .agg(F.count("*").alias("team_size"), *summed_count_aggs())
    )
    members_with_stats = Lookup(with_flag_rate(team_totals), ["team_id"]).join(members)
    return members_with_stats.select(
        "emp_id",
        "team_id",
        "team_size",
        *[
            F.col(name).alias(f"team_{name}")
            for name in ("messages", "flagged", "flag_rate")
        ],
    )


@query
def conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employees linked by repeated flagged messages into one case per conflict."""
    return find_conflict_groups(read_dataset(spark, data_dir, "message_history"))


@query
def message_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute employee centrality in the message graph to prioritize conduct cases by reach."""
    return influence(read_dataset(spark, data_dir, "message_history"))


@query
def informal_team_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer teams from the message graph, since no organization chart is available."""
    return detect_informal_teams(read_dataset(spark, data_dir, "message_history"))
