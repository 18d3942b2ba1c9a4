"""Cluster employees into four groups by seasonal leave pattern, using k-means.

Spark ML's KMeans uses random initialization. Initializing from the calendar quarters instead
gives deterministic clusters, numbered in calendar order, that fit at least as well as quarters.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.catalog import query
from rosterlake.leave.status import read_leave_days
from rosterlake.policy import DEFAULT_RUN_DATE
from rosterlake.sources.literals import create_literal_df
from rosterlake.sources.scratch import materialize
from rosterlake.sources.table import Table
from rosterlake.warehouse import Warehouse

Centres = dict[int, list[float]]

_MONTHS = range(12)
_CENTRE_SCHEMA = "cluster_id int, centre array<double>"


def build_leave_profiles(leave: DataFrame) -> DataFrame:
    """Return each employee's `leave_days`, monthly `shares` and zero-based peak `quarter`."""
    monthly_counts = F.array(
        [F.count_if(F.month("leave_date") == month + 1) for month in _MONTHS]
    )
    quarterly_counts = F.array(
        [F.count_if(F.quarter("leave_date") == q + 1) for q in range(4)]
    )
    peak_quarter = F.array_position(quarterly_counts, F.array_max(quarterly_counts)) - 1
    return (
        leave.groupBy("emp_id")
        .agg(
            F.count("*").alias("leave_days"),
            monthly_counts.alias("shares"),
            peak_quarter.cast("int").alias("quarter"),
        )
        .withColumn(
            "shares", F.transform("shares", lambda days: days / F.col("leave_days"))
        )
    )


def nearest_centre(centres: Centres) -> Column:
    """Return a struct of the squared `distance` and `cluster_id` of a profile's nearest centre."""

    def squared_distance(centre: list[float]) -> Column:
        diffs = F.zip_with("shares", F.lit(centre), lambda share, mean: share - mean)
        return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)

    candidates = F.array(
        [F.struct(squared_distance(centre), F.lit(n)) for n, centre in centres.items()]
    )
    return F.array_min(
        candidates.cast("array<struct<distance: double, cluster_id: int>>")
    )


def fit_centres(profiles: DataFrame, tolerance: float = 0.002) -> Centres:
    """Run Lloyd's algorithm until the relative decrease in cost is at most `tolerance`."""
    # Round to nine decimals so that summation order cannot flip a borderline cluster assignment.
    mean_shares = F.array(
        [F.round(F.avg(F.col("shares")[month]), 9) for month in _MONTHS]
    )
    centres = dict(profiles.groupBy("quarter").agg(mean_shares).collect())
    cost = float("inf")
    while True:
        assignments = profiles.select(
            "shares", F.inline(F.array(nearest_centre(centres)))
        )
        clusters = (
            assignments.groupBy("cluster_id")
            .agg(mean_shares, F.sum("distance"))
            .collect()
        )
        centres = {cluster_id: centre for cluster_id, centre, _ in clusters}
        cost, previous_cost = sum(distance for *_, distance in clusters), cost
        if cost >= previous_cost * (1 - tolerance):
            return centres


def season_centres_table(warehouse: Warehouse) -> Table:
    """Return the table of cluster centres: each cluster's mean share of leave per month."""
    return warehouse.table("leave_season_centres", _CENTRE_SCHEMA)


def cluster_by_season(warehouse: Warehouse, leave: DataFrame) -> DataFrame:
    """Fit and store the centres for a year's leave, and assign each employee to a cluster."""
    profiles = materialize(build_leave_profiles(leave))
    centres = fit_centres(profiles)
    centres_df = create_literal_df(
        warehouse.spark, list(centres.items()), _CENTRE_SCHEMA
    )
    season_centres_table(warehouse).replace(centres_df)
    cluster_id = nearest_centre(centres)["cluster_id"].alias("cluster_id")
    return profiles.select("emp_id", "leave_days", cluster_id)


@query
def leave_season_clusters(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_RUN_DATE.year - 1
) -> DataFrame:
    """Cluster employees by the season in which they take leave, for planning staff cover."""
    leave = read_leave_days(spark, data_dir, year, year)
    return cluster_by_season(Warehouse.temporary(spark), leave)
