"""Tables with one row per key, designed for small, frequent streaming updates."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.operators.joins import Lookup
from rosterlake.operators.merge import deduplicate_by_rank
from rosterlake.sources.table import Batch, PartitionFilter, Table


class MergeOnReadTable:
    """A table that appends changes and merges them per key on read, for example by summing.

    Each batch writes only its own changes. `merge_fn` must give the same result however the rows
    are grouped, because compaction periodically merges small appends into larger ones.
    """

    def __init__(self, changes: Table, merge_fn: Callable[[DataFrame], DataFrame]):
        self.changes = changes
        self._fold = merge_fn

    def add(self, df: DataFrame, batch: Batch) -> None:
        """Merge rows into the table, unless `batch` is already committed."""
        self.changes.append(self._fold(df), batch)
        self.changes.tidy(self._fold)

    def read(self) -> DataFrame:
        """Return the current merged rows."""
        return self._fold(self.changes.read())

    def read_keys(
        self, keys: Lookup, partitions: PartitionFilter | None = None
    ) -> DataFrame:
        """Return the current rows for `keys`. A small key set avoids shuffling other rows."""
        return self._fold(keys.join(self.changes.read(partitions), "left_semi"))


class KeyedTable:
    """A `MergeOnReadTable` that keeps the latest revision of each key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.changes = Table(spark, path, f"{schema}, revision bigint")
        self._latest = lambda df: deduplicate_by_rank(df, keys, ["revision"])
        self._folded = MergeOnReadTable(self.changes, self._latest)

    def upsert(self, df: DataFrame, batch: Batch) -> None:
        """Upsert rows, using the next version number of `changes` as their revision."""
        updates_df = df.withColumn("revision", F.lit(self.changes.version().number + 1))
        self._folded.add(updates_df.select(self.changes.schema.names), batch)

    def read(self, revised_after: int = 0) -> DataFrame:
        """Return the latest row per key, optionally only for keys changed after a version."""
        revisions_df = self.changes.read().filter(F.col("revision") > revised_after)
        return self._latest(revisions_df).drop("revision")

    def read_keys(self, keys: Lookup) -> DataFrame:
        """Return the current rows for `keys`."""
        return self._folded.read_keys(keys).drop("revision")
