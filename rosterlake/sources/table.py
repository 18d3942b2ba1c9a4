"""Versioned Parquet tables with atomic commits.

Spark writes every change to a new folder under `data/`. A numbered manifest under `commits/`
then lists the folders that make up the table. Readers use the latest manifest, so they never
see a partial write, a job can read the table that it overwrites, and every earlier version
remains available as a backup.
"""

import json
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlake.sources.files import FileStore

PartitionFilter = Callable[[str], bool]

FOLDERS_PER_COMPACTION = 12


class Batch(NamedTuple):
    """An idempotency key for a write.

    Each writer commits batches sequentially, so only its latest batch can be retried.
    """

    writer: str
    id: int | str


class Part(NamedTuple):
    """A folder of Parquet files and its partition value, if any."""

    path: str
    partition: str | None = None
    times_merged: int = 0


class Version(NamedTuple):
    """A table snapshot: its data folders and the last batch committed by each writer."""

    number: int
    parts: list[Part]
    batches: dict[str, int | str]

    def has(self, batch: Batch) -> bool:
        """Return whether `batch` is its writer's last committed batch as of this version."""
        return self.batches.get(batch.writer) == batch.id

    def holds(self, partitions: PartitionFilter) -> bool:
        """Return whether there is any data to read for the selected partitions."""
        return bool(_prune_parts(self.parts, partitions))


class ConcurrentWriteError(RuntimeError):
    """Another writer replaced rows that this write was about to replace."""


class Table:
    """A versioned table at `path`, which reads as empty until the first write.

    `partition_by` is an optional low-cardinality expression, such as a year or date. Reads and
    overwrites can then be limited by a partition filter, which receives the values as strings.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._partition_by = partition_by
        self._files = FileStore(spark, path)

    def version(self, number: int | None = None) -> Version:
        """Return the given version, by default the latest. Version 0 is the initial empty table."""
        number = self._newest_version() if number is None else number
        if number == 0:
            if set(self._files.names(self.path)) - {"commits", "data"}:
                raise OSError(f"{self.path} holds files that are not a table")
            return Version(0, [], {})
        manifest = json.loads(self._files.read_text(self._commit_path(number)))
        return Version(
            number, [Part(*part) for part in manifest["parts"]], manifest["batches"]
        )

    def exists(self) -> bool:
        """Return whether the table contains any data."""
        return bool(self.version().parts)

    def has(self, batch: Batch | None) -> bool:
        """Return whether `batch` is its writer's last committed batch."""
        return batch is not None and self.last_batch(batch.writer) == batch.id

    def last_batch(self, writer: str) -> int | str | None:
        """Return the id of the last batch committed by `writer`."""
        return self.version().batches.get(writer)

    def mark(self, batch: Batch) -> None:
        """Commit an empty batch to record the writer's progress."""
        if not self.has(batch):
            self._commit([], batch=batch)

    def read(
        self, partitions: PartitionFilter | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the DataFrame.

        `partitions` only prunes folders: adopted data is unpartitioned and is always read.
        """
        return self._read(_prune_parts(self.version(version).parts, partitions))

    def partitions_of(self, df: DataFrame) -> PartitionFilter:
        """Return a filter for the partitions that `df` would be written to."""
        values = df.select(self._partition_by.cast("string")).distinct().collect()
        return {value for (value,) in values}.__contains__

    def adopt(self, parquet_path: str) -> None:
        """Initialize the table from existing Parquet data without copying or modifying it."""
        if self.version().number:
            raise FileExistsError(f"{self.path} has been written already")
        self._commit(
            [Part(FileStore(self.spark, parquet_path).qualified(parquet_path))]
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows, unless `batch` is already committed."""
        if not self.has(batch):
            self._commit(self._write(df), batch=batch)

    def replace(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        *,
        keep_if_empty: bool = False,
        partitions: PartitionFilter | None = None,
    ) -> None:
        """Overwrite the whole table, or the selected partitions, with `df`.

        With `keep_if_empty`, empty input is treated as accidental and the existing rows are kept.
        """
        if not self.has(batch):
            self._swap(self._replaceable(partitions), df, batch, keep_if_empty)

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
        *,
        keep_if_empty: bool = True,
        partitions: PartitionFilter | None = None,
    ) -> None:
        """Overwrite the current rows with the result of `transform`, using optimistic concurrency.

        Concurrent appends are preserved. A concurrent overwrite of the same rows raises
        `ConcurrentWriteError`. Unlike in `replace`, `keep_if_empty` defaults to True.
        """
        if not self.has(batch):
            old_parts = self._replaceable(partitions)
            self._swap(
                old_parts, transform(self._read(old_parts)), batch, keep_if_empty
            )

    def left_of(self, version: int) -> list[Part]:
        """Return the parts of an earlier version that are still in the current version."""
        active_parts = set(self.version().parts)
        return [part for part in self.version(version).parts if part in active_parts]

    def clear_through(self, version: int) -> None:
        """Remove the rows present in `version`, keeping those appended since."""
        self._commit([], self.left_of(version))

    def restore(self) -> None:
        """Roll back the last data change by committing a new version."""
        current = self.version()
        history = (
            self.version(number).parts for number in reversed(range(current.number))
        )
        previous = next((parts for parts in history if parts != current.parts), [])
        if not all(
            self._files.exists(self._location(part))
            for part in previous
            if _is_managed(part)
        ):
            raise FileNotFoundError(
                f"the former version of {self.path} has been removed"
            )
        self._commit(previous, current.parts)

    def compact(self) -> None:
        """Compact partitions that span multiple folders, and partition any adopted data."""
        parts = self.version().parts
        folder_counts = Counter(part.partition for part in parts)
        to_compact = {
            partition for partition, count in folder_counts.items() if count > 1
        }
        if self._partition_by is not None:
            to_compact.add(None)
        if old_parts := [part for part in parts if part.partition in to_compact]:
            self._commit(self._write(self.gathered(self._read(old_parts))), old_parts)

    def tidy(self, merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df) -> None:
        """Run tiered compaction on partitions with `FOLDERS_PER_COMPACTION` folders at one level.

        When called after each append, this keeps the folder count and write amplification
        logarithmic in the number of appends. `merge_fn` may aggregate or deduplicate the rows.
        """
        tiers = defaultdict(list)
        for part in filter(_is_managed, self.version().parts):
            tiers[part.times_merged, part.partition].append(part)
        to_compact = [
            part
            for tier in tiers.values()
            if len(tier) >= FOLDERS_PER_COMPACTION
            for part in tier
        ]
        for level in {part.times_merged for part in to_compact}:
            old_parts = [part for part in to_compact if part.times_merged == level]
            new_parts = self._write(self.gathered(merge_fn(self._read(old_parts))))
            self._commit(
                [part._replace(times_merged=level + 1) for part in new_parts], old_parts
            )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows before a write to avoid small or oversized files in each partition."""
        if self._partition_by is None:
            return df.hint("rebalance")
        return (
            df.withColumn("slice", self._partition_by)
            .hint("rebalance", "slice")
            .drop("slice")
        )

    def expired_folders(self, keep_versions: int = 2) -> list[str]:
        """List the data folders that no retained version references, for manual cleanup.

        The result includes uncommitted writes, so call this only while no job writes to the table.
        """
        latest_version = self.version().number
        retained_versions = range(
            max(latest_version - keep_versions, 0) + 1, latest_version + 1
        )
        parts = [
            part
            for version in retained_versions
            for part in self.version(version).parts
        ]
        in_use = {part.path.split("/")[1] for part in parts if _is_managed(part)}
        data_dir = f"{self.path}/data"
        return [
            f"{data_dir}/{name}"
            for name in self._files.names(data_dir)
            if name not in in_use
        ]

    def _replaceable(self, partitions: PartitionFilter | None) -> list[Part]:
        if partitions and any(part.partition is None for part in self.version().parts):
            self.compact()
        return _prune_parts(self.version().parts, partitions)

    def _swap(
        self,
        old_parts: Sequence[Part],
        df: DataFrame,
        batch: Batch | None,
        keep_if_empty: bool,
    ) -> None:
        new_parts = self._write(df)
        self._commit(
            new_parts, [] if keep_if_empty and not new_parts else old_parts, batch
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _newest_version(self) -> int:
        """Binary search the contiguous version numbers for the latest, avoiding a full listing."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _read(self, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(nulls).limit(0)
        return self.spark.read.schema(self.schema).parquet(*map(self._location, parts))

    def _location(self, part: Part) -> str:
        return f"{self.path}/{part.path}" if _is_managed(part) else part.path

    def _write(self, df: DataFrame) -> list[Part]:
        """Write `df` to a new, uncommitted folder and return its parts (none if `df` is empty)."""
        folder = f"data/{uuid4().hex}"
        target = f"{self.path}/{folder}"
        df = df.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        if self._partition_by is not None:
            df.withColumn("slice", self._partition_by).write.partitionBy(
                "slice"
            ).parquet(target)
            names = self._files.names(target)
            return [
                Part(f"{folder}/{name}", name.removeprefix("slice=")) for name in names
            ]
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.parquet(target)
        return [Part(folder)] if observation.get["rows"] else []

    def _commit(
        self,
        added: Sequence[Part],
        removed: Sequence[Part] = (),
        batch: Batch | None = None,
    ) -> None:
        """Commit the next version, retrying on top of any concurrent appends."""
        removed_parts = set(removed)
        published = not (added or removed or batch)
        while not published:
            current = self.version()
            if not removed_parts <= set(current.parts):
                raise ConcurrentWriteError(self.path)
            parts = [
                part for part in current.parts if part not in removed_parts
            ] + list(added)
            batches = current.batches | ({batch.writer: batch.id} if batch else {})
            manifest = json.dumps({"parts": parts, "batches": batches})
            published = self._files.publish_text(
                manifest, self._commit_path(current.number + 1)
            )


def year_range_filter(start_year: int, end_year: int) -> PartitionFilter:
    """Return an inclusive year range filter for a table partitioned by year or month."""
    return (
        lambda partition: partition[:4].isdigit()
        and start_year <= int(partition[:4]) <= end_year
    )


def _is_managed(part: Part) -> bool:
    return part.path.startswith("data/")


def _prune_parts(
    parts: Sequence[Part], partitions: PartitionFilter | None
) -> list[Part]:
    if partitions is None:
        return list(parts)
    return [
        part for part in parts if part.partition is None or partitions(part.partition)
    ]
