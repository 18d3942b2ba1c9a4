"""Rebuild tables by replaying an extract's archived rows through the production jobs.

Feeds are written back to drop folders as CSV files, and streams are read from a spool folder.
Rows are replayed unchanged in batches, oldest first. The job stops after each batch and resumes
from its persisted state, as it does between daily runs.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.functions.dates import month_start
from rosterlake.functions.text import is_blank
from rosterlake.session import shuffle_partitions, stream_reader
from rosterlake.sources.csv_files import DIALECT
from rosterlake.sources.drop_folder import DropFolder
from rosterlake.sources.extract import read_dataset
from rosterlake.sources.feeds import Feed
from rosterlake.sources.scratch import create_scratch_folder

DEFAULT_REPLAY_BATCHES = 2

# Large deliveries are split into a folder of part files with roughly this many lines each.
MIN_PIECE_LINES = 10_000
MAX_PIECE_LINES = 5_000_000


class Delivery(NamedTuple):
    """The staging path of an exported file or folder, and its target name in the drop folder."""

    path: str
    name: str


def export_feed(
    data_dir: str, drop_folder: DropFolder, by_day: bool = False
) -> list[Delivery]:
    """Export the drop folder's feed from an extract as CSV with headers, split by `file_date`.

    Feeds that are not `dated` are grouped by month unless `by_day` is set.
    """
    feed = drop_folder.feed
    delivery_date = (
        F.col("file_date") if feed.dated or by_day else month_start("file_date")
    )
    # Range partitioning keeps small deliveries together and spreads large ones across tasks.
    range_keys = ("file_date", F.xxhash64(F.col("_metadata.row_index"), *feed.columns))
    export_df = (
        read_dataset(drop_folder.spark, data_dir, feed.dataset)
        .repartitionByRange(shuffle_partitions(drop_folder.spark), *range_keys)
        .select(*feed.columns, F.concat(delivery_date, F.lit(".csv")))
        .toDF(*feed.header.split(","), "delivery")
    )
    writer = export_df.write.options(
        **DIALECT, header=True, maxRecordsPerFile=MAX_PIECE_LINES
    )
    return _export_to_staging(writer.format("csv").partitionBy("delivery"), drop_folder)


def export_lines(lines_df: DataFrame, drop_folder: DropFolder) -> list[Delivery]:
    """Reconstruct the files of the drop folder's feed from archived raw lines.

    File names come from the data, so they are URL-encoded to prevent hidden files and path
    traversal.
    """
    prefix = f"{drop_folder.feed.name}/"
    num_partitions = shuffle_partitions(drop_folder.spark)
    lines_df = lines_df.filter(F.col("file_path").startswith(prefix))
    chunk_size = min(
        max(lines_df.count() // (8 * num_partitions), MIN_PIECE_LINES), MAX_PIECE_LINES
    )
    lines_df = lines_df.withColumn("piece", F.floor(F.col("line_no") / chunk_size))
    first_line = F.min(F.when(~is_blank("line_text"), F.struct("line_no", "line_text")))
    headers_df = (
        lines_df.groupBy("file_path", "piece")
        .agg(first_line.alias("first"))
        .withColumn("header", F.min("first").over(Window.partitionBy("file_path")))
        .filter("first != header")
        .select("file_path", "piece", "header.*")
    )
    encoded_name = F.url_encode(F.substr("file_path", F.lit(len(prefix) + 1)))
    for pattern, replacement in ((r"\A\.", "%2E"), (r"\A_", "%5F"), (r"\*", "%2A")):
        encoded_name = F.regexp_replace(encoded_name, pattern, replacement)
    chunks_df = (
        lines_df.unionByName(headers_df)
        .repartition(num_partitions, "file_path", "piece")
        .withColumn("delivery", encoded_name)
        .sortWithinPartitions("delivery", "piece", "line_no")
        .select("delivery", "piece", "line_text")
    )
    return _export_to_staging(
        chunks_df.write.format("text").partitionBy("delivery", "piece"), drop_folder
    )


def _export_to_staging(
    writer: DataFrameWriter, drop_folder: DropFolder
) -> list[Delivery]:
    """Stage output next to the drop folder, so a delivery of any size takes a single rename."""
    staging_dir = f"{drop_folder.files.make_temporary_folder(drop_folder.path, 'export')}/deliveries"
    writer.save(staging_dir)
    return [
        Delivery(
            drop_folder.files.only_entry(f"{staging_dir}/{entry}")
            or f"{staging_dir}/{entry}",
            unquote(entry.removeprefix("delivery=")),
        )
        for entry in drop_folder.files.names(staging_dir)
    ]


def deliver(deliveries: list[Delivery], drop_folder: DropFolder) -> None:
    """Move exported deliveries into their drop folder."""
    drop_folder.files.make_folder(drop_folder.incoming)
    for delivery in deliveries:
        drop_folder.files.move(delivery.path, f"{drop_folder.incoming}/{delivery.name}")


def replay_files(
    deliveries: list[Delivery],
    drop_folder: DropFolder,
    run_job: Callable[[], DataFrame],
    instalments: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Deliver files in batches, run the job after each batch, and return its last result."""
    boundaries = [len(deliveries) * n // instalments for n in range(instalments + 1)]
    for start, stop in pairwise(boundaries):
        deliver(deliveries[start:stop], drop_folder)
        result_df = run_job()
    return result_df


def replay_feed(
    data_dir: str,
    drop_folder: DropFolder,
    run_job: Callable[[], DataFrame],
    instalments: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Run `replay_files` on all archived deliveries of the drop folder's feed."""
    return replay_files(
        export_feed(data_dir, drop_folder), drop_folder, run_job, instalments
    )


def replay_in_batches(
    df: DataFrame,
    arrival_time: Column,
    spool: str,
    boundaries: Sequence[int] | None = None,
) -> Iterator[DataFrame]:
    """Append rows to the `spool` folder in batches, yielding a stream over it after each batch.

    `boundaries` are ascending, exclusive upper bounds on the integer `arrival_time` and default
    to its approximate median. Rows with the same arrival time stay in the same batch.
    """
    if boundaries is None:
        percentiles = [
            n / DEFAULT_REPLAY_BATCHES for n in range(1, DEFAULT_REPLAY_BATCHES)
        ]
        boundaries = (
            df.select(F.percentile_approx(arrival_time, percentiles, 100)).first()[0]
            or []
        )
    for start, stop in pairwise([None, *boundaries, None]):
        batch_df = df if start is None else df.filter(arrival_time >= start)
        batch_df = batch_df if stop is None else batch_df.filter(arrival_time < stop)
        batch_df.write.mode("append").parquet(spool)
        yield stream_reader(df.sparkSession).schema(df.schema).parquet(spool)


def replay_topic(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Replay an extract's topic records as a stream, in batches ordered by broker time."""
    records_df = read_dataset(spark, data_dir, "message_topic")
    arrival_time = F.unix_seconds("broker_time")
    return replay_in_batches(
        records_df, arrival_time, create_scratch_folder(spark, "spool")
    )


def replay_deliveries(
    spark: SparkSession, data_dir: str, feed: Feed
) -> Iterator[DataFrame]:
    """Replay an extract's feed as a stream, in batches of complete deliveries."""
    df = read_dataset(spark, data_dir, feed.dataset)
    return replay_in_batches(
        df, F.unix_date("file_date"), create_scratch_folder(spark, "spool")
    )
