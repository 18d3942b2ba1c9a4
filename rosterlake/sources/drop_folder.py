"""Exactly-once ingestion of a feed's CSV files from a drop folder.

Files move from `incoming/` to `processing/<batch>/` to `archive/<batch>/`. The processing step
fixes which files belong to a batch. After a crash, the batch is retried under the same name,
which makes table writes idempotent. A batch is archived only after it loads successfully.
"""

import re
from collections.abc import Callable
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.sources.csv_files import read_deliveries
from rosterlake.sources.feeds import Feed
from rosterlake.sources.files import FileStore
from rosterlake.sources.table import Batch, Table

BatchLoader = Callable[[DataFrame, Batch], None]

QUARANTINE_SCHEMA = "file_path string, fault string, raw_text string"

_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


class DropFolder:
    """The drop folder for a single feed under `root`.

    A delivery is a file or a folder of files, each starting with the header. Its date is the
    yyyy-MM-dd in its name, falling back to the ingestion date. Names starting with `.` or `_`
    are ignored, so uploads can use a temporary name until they are complete.
    """

    def __init__(
        self, spark: SparkSession, root: str, feed: Feed, multiline: bool = False
    ):
        self.spark = spark
        self.feed = feed
        self.files = FileStore(spark, root)
        self.path = f"{root}/{feed.name}"
        self.incoming = f"{self.path}/incoming"
        self.processing = f"{self.path}/processing"
        self.archive = f"{self.path}/archive"
        self.quarantine = Table(spark, f"{self.path}/quarantine", QUARANTINE_SCHEMA)
        self._multiline = multiline

    def waiting_days(self) -> list[date]:
        """Return the distinct dates of pending deliveries in ascending order."""
        return sorted(set(map(_parse_delivery_date, self.files.names(self.incoming))))

    def drain(self, load_batch: BatchLoader, cutoff_date: date | None = None) -> None:
        """Pass the valid rows of all pending files to `load_batch` and quarantine invalid rows.

        The rows have the feed's columns, `file_path` and `file_date`. `load_batch` must pass the
        batch to every table it writes. It is not called if no files are pending. If `cutoff_date`
        is set, deliveries dated after it remain pending.
        """
        for unfinished_batch in self.files.names(self.processing):
            self._finish(unfinished_batch, load_batch)
        names = self.files.names(self.incoming)
        if pending := [
            name
            for name in names
            if cutoff_date is None or _parse_delivery_date(name) <= cutoff_date
        ]:
            self._finish(self._claim(pending), load_batch)

    def _claim(self, delivery_names: list[str]) -> str:
        batch_name = f"{datetime.now(UTC):%Y-%m-%dT%H%M%S}-{uuid4().hex[:12]}"
        self.files.make_folder(f"{self.processing}/{batch_name}")
        for name in delivery_names:
            self.files.move(
                f"{self.incoming}/{name}", f"{self.processing}/{batch_name}/{name}"
            )
        return batch_name

    def _finish(self, batch_name: str, load_batch: BatchLoader) -> None:
        folder = f"{self.processing}/{batch_name}"
        # A crash while claiming files can leave an empty batch.
        if not self.files.is_empty(folder):
            self._load(folder, batch_name, load_batch)
        self.files.make_folder(self.archive)
        self.files.move(folder, f"{self.archive}/{batch_name}")

    def _load(self, folder: str, batch_name: str, load_batch: BatchLoader) -> None:
        batch = Batch(f"{self.feed.name} drop folder", batch_name)
        date_from_name = F.regexp_extract("delivery", _DAY, 0)
        ingestion_date = date.fromisoformat(batch_name.partition("T")[0])
        metadata_cols = {
            "file_path": F.concat(F.lit(f"{self.feed.name}/"), "delivery"),
            "file_date": F.coalesce(
                date_from_name.try_cast("date"), F.lit(ingestion_date)
            ),
        }
        with read_deliveries(
            self.spark, folder, self.feed, self._multiline
        ) as parsed_df:
            records_df = parsed_df.withColumns(metadata_cols)
            self.quarantine.append(records_df.filter("fault IS NOT NULL"), batch)
            load_batch(
                records_df.filter("fault IS NULL").select(
                    *self.feed.columns, *metadata_cols
                ),
                batch,
            )


def _parse_delivery_date(delivery: str) -> date:
    date_match = re.search(_DAY, delivery)
    try:
        return date.fromisoformat(date_match[0] if date_match else "")
    except ValueError:
        return datetime.now(UTC).date()
