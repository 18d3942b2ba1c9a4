"""Join operators that keep partitions balanced when join keys are skewed.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
which is not the case for a side that was just aggregated. These operators handle skew explicitly.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType

from rosterlake.session import broadcast_threshold, shuffle_partitions
from rosterlake.sources.scratch import materialize, materialize_with_metric

_MIN_ROWS_PER_SALT_BUCKET = 16
_KEYS_PER_WORD = 4
_WORDS_PER_PAGE = 1 << 10
_MOST_WORDS = 1 << 23


def with_scan_position(scanned_df: DataFrame) -> DataFrame:
    """Add a `_position` column so that salting can distribute exact duplicates.

    The input must not have been shuffled: only a scan has a deterministic order on task retry.
    """
    return scanned_df.withColumn("_position", F.monotonically_increasing_id())


class Salting:
    """Distributes the hot keys of `facts` across salt buckets (`_lane`); other keys use bucket 0.

    The target bucket size is an eighth of the average rows per task. A key is hot if it needs
    more than one bucket, so there are fewer than eight hot keys per task. The salt is a hash of
    the row, so unlike a random salt it is stable across retries. Exact duplicates must first be
    aggregated or made distinct using `with_scan_position`. If the facts are pre-aggregated,
    `weight` names their count column.
    """

    def __init__(
        self, facts: DataFrame, keys: Sequence[str], weight: str | None = None
    ):
        num_partitions = shuffle_partitions(facts.sparkSession)
        key_hash = F.xxhash64(*keys)
        row_count = F.sum(weight or F.lit(1)).alias("size")
        key_counts = facts.groupBy(key_hash.alias("key_hash")).agg(row_count)
        bucket_size = F.greatest(
            F.sum("size") / (8 * num_partitions), F.lit(_MIN_ROWS_PER_SALT_BUCKET)
        )
        buckets_needed = (
            F.col("size") / key_counts.select(bucket_size).scalar()
        ).alias("needed")
        # Round bucket counts to a few tiers, so each row needs only a few set membership checks.
        tiers = defaultdict(list)
        for row in (
            key_counts.select("key_hash", buckets_needed).filter("needed > 1").collect()
        ):
            tiers[min(4 ** math.ceil(math.log(row.needed, 4)), num_partitions)].append(
                row.key_hash
            )
        bucket_counts = [
            F.when(key_hash.isin(hashes), count) for count, hashes in tiers.items()
        ]
        self._lanes = F.coalesce(*bucket_counts, F.lit(1))
        self.join_keys = [*keys, "_lane"]

    def spread(self, facts: DataFrame) -> DataFrame:
        """Assign each fact row to one of its key's salt buckets."""
        # Spark cannot hash maps or variants, so cast them to strings.
        hash_cols = [
            (
                F.col(name).cast("string")
                if "map<" in dtype or "variant" in dtype
                else name
            )
            for name, dtype in facts.dtypes
        ]
        return facts.withColumn("_lane", F.pmod(F.hash(*hash_cols), self._lanes))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row to all of its key's salt buckets."""
        return lookup.withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), self._lanes - 1))
        )

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        how: str = "left",
        where: Column | None = None,
    ) -> DataFrame:
        """Run a salted shuffle join (inner or any left type), splitting hot keys across tasks.

        Rows match if their keys are equal and they satisfy the optional `where` condition.
        """
        joined = _join(
            self.spread(facts), self.replicate(lookup), self.join_keys, how, where
        )
        return joined.drop("_lane")


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Detect the hot keys of `facts` and run a salted join with `lookup`."""
    return Salting(facts, keys).join(facts, lookup, how)


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], where: Column
) -> DataFrame:
    """Run an inner join that handles hot keys on either side, including keys hot on both.

    Each side is salted independently and replicated across the other side's salt buckets.
    """
    left_salting = Salting(left, keys)
    right_salting = Salting(right, keys)
    left = right_salting.replicate(
        left_salting.spread(left).withColumnRenamed("_lane", "_across")
    )
    right = right_salting.spread(right).withColumnRenamed("_lane", "_down")
    right = left_salting.replicate(right).withColumnsRenamed(
        {"_lane": "_across", "_down": "_lane"}
    )
    return _join(left, right, [*keys, "_across", "_lane"], "inner", where).drop(
        "_across", "_lane"
    )


class Lookup:
    """The lookup side of a join, materialized once with an estimate of its size.

    Uses a broadcast join if it fits the session's broadcast threshold, and a salted shuffle join
    otherwise. If a column holds the number of fact rows per key, pass its name as `weight` to
    skip the counting pass over the facts.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], weight: str | None = None):
        self._keys, self._weight = list(keys), weight
        self._rows, size_bytes = materialize_with_metric(
            df, F.sum(_estimate_row_bytes(df))
        )
        self._fits = (size_bytes or 0) <= broadcast_threshold(df.sparkSession)

    @classmethod
    def keys_of(cls, df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Build a lookup of the distinct keys in `df`, for semi and anti joins."""
        return cls(df.select(*keys).distinct(), keys)

    def salting_of(
        self, facts: DataFrame, store_counts: bool = False
    ) -> Salting | None:
        """Return a reusable `Salting` for `facts`, or None if the lookup is broadcast.

        Spark scans cached facts twice for this, unless `store_counts` materializes the key counts.
        """
        if self._fits:
            return None
        if store_counts:
            return Salting(
                materialize(facts.groupBy(self._keys).count()), self._keys, "count"
            )
        return Salting(facts, self._keys)

    def join(
        self,
        facts: DataFrame,
        how: str = "left",
        on: Sequence[str] | None = None,
        where: Column | None = None,
        salting: Salting | None = None,
    ) -> DataFrame:
        """Join `facts` to the lookup. `on` names the fact-side join keys if they differ.

        Pass a `salting` that covers the hot keys of `facts` to skip hot key detection.
        """
        keys = list(on or self._keys)
        key_mapping = dict(zip(self._keys, keys, strict=True))
        lookup = self._rows.toDF(
            *(key_mapping.get(name, name) for name in self._rows.columns)
        )
        if self._fits:
            return _join(facts, F.broadcast(lookup), keys, how, where)
        salting = salting or Salting(
            lookup if self._weight else facts, keys, self._weight
        )
        # Force a sort-merge join, or Spark might still broadcast based on the compressed size.
        return salting.join(facts, lookup.hint("merge"), how, where)


class BloomFilter:
    """A Bloom filter over a materialized DataFrame's keys, to prune rows before a shuffle join.

    Uses two bytes per key, with a false positive rate of about 0.5%. Its size is capped at 64 MB,
    so the false positive rate rises once the number of keys exceeds that capacity.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        num_words = min(df.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
        key_hash = F.xxhash64(*keys)
        word_index = F.shiftrightunsigned(key_hash, 24) % num_words
        positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63) for shift in range(0, 24, 6)
        )
        bits = (
            F.call_function("shiftleft", F.expr("1L"), pos.cast("int"))
            for pos in positions
        )
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        pages = (
            df.select(word_index.alias("word"), mask.alias("bits"))
            .union(df.sparkSession.range(num_words).selectExpr("id", "0L"))
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
            .groupBy(F.floor(F.col("word") / _WORDS_PER_PAGE).alias("_page"))
            .agg(
                F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
                    "_words"
                )
            )
        )
        self._pages = F.broadcast(pages)
        self._holds = (F.floor(word_index / _WORDS_PER_PAGE) == F.col("_page")) & (
            F.get("_words", (word_index % _WORDS_PER_PAGE).cast("int")).bitwiseAND(mask)
            == mask
        )

    def passed(self, facts: DataFrame) -> DataFrame:
        """Return the fact rows whose key may be in the filter, including false positives."""
        return facts.join(self._pages, self._holds, "left_semi")

    def stopped(self, facts: DataFrame) -> DataFrame:
        """Return the fact rows whose key is definitely not in the filter."""
        return facts.join(self._pages, self._holds, "left_anti")


def _join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    conditions += [] if where is None else [where]
    return facts.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size; file sizes understate long, highly compressible strings."""
    size_bytes = F.lit(8 * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType) or not isinstance(
            field.dataType, AtomicType
        ):
            size_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size_bytes
