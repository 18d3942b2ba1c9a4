"""Read WARC archives in parallel splits without mistaking payload content for a record.

A task that starts mid-file cannot distinguish a real record from a false match inside a payload,
such as a nested archive. It therefore only reports candidate offsets and their successors. The
real records are those reachable by following the successor chain from the start of the file.
Pointer jumping finds them, first within each split and then across splits, in a number of steps
that is logarithmic in the length of the chain.
"""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlake.llm.warc_format import (
    Record,
    magic_bytes,
    parse_record,
    sha1_base32,
    split_http,
)
from rosterlake.llm.workers import Batches, locate, map_batches
from rosterlake.sources.scratch import materialize, materialize_with_metric, short_lived

RECORD_SCHEMA = (
    "path string, offset bigint, record_type string, url string, fields map<string, string>, "
    "payload binary, payload_bytes bigint, payload_digest string"
)
DAMAGED = "damaged"

_SPLITS_PER_TASK = 16
_READ_AHEAD = 1 << 16


def read_warc(spark: SparkSession, path: str, split_bytes: int = 1 << 23) -> DataFrame:
    """Read records from the `.warc` and `.warc.gz` files at a file path, folder or glob.

    `fields` holds the headers keyed by lowercase name. `payload` is the body for HTTP records and
    the whole block otherwise. `payload_bytes` and `payload_digest` (Base32 SHA-1) are computed
    from the payload, except for revisit records, which have none and report their declared values.

    If a record chain breaks before the end of its file, a `damaged` row gives the offset; nothing
    after it can be trusted. Empty files and folders yield no records. Compressed archives must
    use one gzip member per record, as the standard recommends.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    files = listing.where("length > 0").select("path", "length")
    with short_lived():
        num_splits = F.ceil(F.col("length") / split_bytes)
        metrics = F.struct(
            F.sum(num_splits).alias("total"), F.max(num_splits).alias("most")
        )
        files, (total_splits, max_splits) = materialize_with_metric(files, metrics)
        num_tasks = max(
            spark.sparkContext.defaultParallelism,
            (total_splits or 0) // _SPLITS_PER_TASK,
        )
        starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
        all_splits = files.withColumn("offset", F.explode(starts)).repartition(
            num_tasks
        )
        find = partial(_find_candidates, split_bytes=split_bytes)
        schema = "path string, offset bigint, successor bigint"
        candidates = materialize(map_batches(all_splits, find, schema))
        split_offsets = materialize(
            _resolve_split_offsets(files, candidates, max_splits or 1), lasting=True
        )
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    read = partial(_read_splits, split_bytes=split_bytes, schema=arrow_schema)
    return map_batches(split_offsets.repartition(num_tasks), read, RECORD_SCHEMA)


def _resolve_split_offsets(
    files: DataFrame, candidates: DataFrame, max_splits: int
) -> DataFrame:
    """Return the first `offset` in each split that is reachable from the start of its file.

    A candidate's `successor` is the first one past its split, or null if its chain breaks earlier.
    Each iteration follows the successors of all offsets reached so far and doubles the jump length.
    """
    join_keys = ["path", "offset"]
    reached = files.withColumn("offset", F.lit(0).cast("bigint"))
    entry_points = (
        candidates.select("path", "successor")
        .union(reached.select(join_keys))
        .distinct()
    )
    jumps = candidates.join(entry_points.toDF(*join_keys), join_keys, "left_semi")
    for _ in range((max_splits - 1).bit_length()):
        jumps = materialize(jumps)
        successors = reached.join(jumps, join_keys).selectExpr(
            "path", "length", "successor AS offset"
        )
        reached = materialize(reached.unionByName(successors.where("offset < length")))
        next_jumps = jumps.selectExpr(
            "path", "offset AS successor", "successor AS beyond"
        )
        jumps = jumps.join(next_jumps, ["path", "successor"]).selectExpr(
            *join_keys, "beyond AS successor"
        )
    return reached


class _Split:
    """The byte range of an archive from an offset to the next multiple of `split_bytes`."""

    def __init__(self, path: str, length: int, offset: int, split_bytes: int):
        self.path, self.start = path, offset
        self.end = min((offset // split_bytes + 1) * split_bytes, length)
        self._length = length
        self._compressed = path.endswith(".gz")

    @contextmanager
    def _opened(self) -> Iterator[BinaryIO]:
        """Open the archive with a buffer large enough to fetch the split in one request."""
        fs, path = locate(self.path)
        buffer_size = self.end - self.start + _READ_AHEAD
        with io.BufferedReader(fs.open_input_file(path), buffer_size) as file:
            file.seek(self.start)
            yield file

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each candidate record that starts in this split."""
        with self._opened() as file:
            for match in re.finditer(
                re.escape(magic_bytes(self._compressed)), file.peek()
            ):
                if (offset := self.start + match.start()) >= self.end:
                    return
                if record := parse_record(
                    file, offset, self._length, self._compressed, False
                ):
                    yield offset, record.end

    def records(self) -> Iterator[tuple[int, Record | None]]:
        """Yield (offset, record) pairs from `start`, ending with a None record on parse failure."""
        with self._opened() as file:
            offset = self.start
            while offset < self.end:
                yield offset, (
                    record := parse_record(file, offset, self._length, self._compressed)
                )
                offset = record.end if record else self.end


def _iter_splits(batches: Batches, split_bytes: int) -> Iterator[_Split]:
    for batch in batches:
        yield from (_Split(**row, split_bytes=split_bytes) for row in batch.to_pylist())


def _find_candidates(batches: Batches, split_bytes: int) -> Batches:
    for split in _iter_splits(batches, split_bytes):
        if candidates := list(split.candidates()):
            offsets, successors = np.array(candidates).T
            end_offsets = successors[_chain_ends(offsets, successors)]
            yield pa.record_batch(
                {
                    "path": pa.repeat(split.path, len(candidates)),
                    "offset": offsets,
                    "successor": pa.array(end_offsets, mask=end_offsets < split.end),
                }
            )


def _chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """For each candidate, return the index of the last candidate in its chain within the split."""
    pointers = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    pointers = np.where(
        offsets[pointers] == successors, pointers, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    return pointers


def _read_splits(batches: Batches, split_bytes: int, schema: pa.Schema) -> Batches:
    for split in _iter_splits(batches, split_bytes):
        rows, buffered_bytes = [], 0
        for offset, record in split.records():
            rows.append({"path": split.path, "offset": offset} | _record_to_row(record))
            buffered_bytes += len(record.block) if record else 0
            if buffered_bytes > split_bytes:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(record: Record | None) -> dict:
    if record is None:
        return {"record_type": DAMAGED}
    fields = record.fields
    record_type = record.fields.get("warc-type")
    is_http = fields.get("content-type", "").startswith("application/http")
    size, payload = split_http(record.block) if is_http else (None, record.block)
    if record_type == "revisit":
        payload = None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size, digest = len(payload), sha1_base32(payload)
    return {
        "record_type": record_type,
        "url": fields.get("warc-target-uri"),
        "fields": list(fields.items()),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }
