"""Deduplication, upserts and row-level diffs between tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import ColumnOrName


def deduplicate_by_rank(
    df: DataFrame, keys: Sequence[str], rank_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the greatest `rank_by` values for each key. Nulls rank lowest.

    The remaining columns break ties, so the result does not depend on row order. Using an
    aggregate instead of a window means each task shuffles one row per key, even for skewed keys.
    """
    rank_cols = [
        col if isinstance(col, str) else col.alias(f"_rank{i}")
        for i, col in enumerate(rank_by)
    ]
    used_cols = {*keys, *(col for col in rank_by if isinstance(col, str))}
    other_cols = [name for name in df.columns if name not in used_cols]
    top_ranked_df = df.groupBy(*keys).agg(
        F.max(F.struct(*rank_cols, *other_cols)).alias("_best")
    )
    return top_ranked_df.select(
        [name if name in keys else f"_best.{name}" for name in df.columns]
    )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    rank_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Insert rows with new keys and replace target rows with higher-ranked source rows.

    The operation is idempotent and independent of the order in which deliveries are applied.
    """
    return deduplicate_by_rank(target_df.unionByName(source_df), keys, rank_by)


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence count differs, with `change_kind` and `copies`."""
    signed_df = old_df.withColumn("_sign", F.lit(-1)).unionByName(
        new_df.withColumn("_sign", F.lit(1))
    )
    net_df = (
        signed_df.groupBy(*old_df.columns)
        .agg(F.sum("_sign").alias("_net"))
        .filter("_net != 0")
    )
    return net_df.select(
        *old_df.columns,
        F.when(F.col("_net") > 0, "insert").otherwise("delete").alias("change_kind"),
        F.abs("_net").alias("copies"),
    )


def apply_diff(old_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply the inserts and deletes returned by `diff_rows`."""
    sign = F.when(F.col("change_kind") == "insert", 1).otherwise(-1)
    signed_df = changes_df.select(
        *old_df.columns, (sign * F.col("copies")).alias("_copies")
    )
    counts_df = (
        old_df.withColumn("_copies", F.lit(1))
        .unionByName(signed_df)
        .groupBy(*old_df.columns)
        .agg(F.sum("_copies").alias("_copies"))
        .filter("_copies > 0")
    )
    # Explode in chunks to bound the array size for heavily duplicated rows.
    chunk_size = 10_000
    chunk_starts = F.sequence(F.lit(1), "_copies", F.lit(chunk_size))
    copy_indices = F.sequence(
        "_start", F.least(F.col("_start") + chunk_size - 1, F.col("_copies"))
    )
    return (
        counts_df.withColumn("_start", F.explode(chunk_starts))
        .withColumn("_copy", F.explode(copy_indices))
        .select(old_df.columns)
    )
