"""Run this package's NumPy code in Spark's Python workers, in batches of bounded size."""

import io
import posixpath
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.session import shuffle_partitions
from rosterlake.sources.files import FileStore
from rosterlake.sources.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_LIBRARY_DIR = Path(__file__).resolve().parents[1]
_shipped_to: WeakSet[SparkContext] = WeakSet()


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors, and lower the Arrow batch size unless already configured.

    An executor holds several off-heap copies of each running task's batch.
    """
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 1 << 23)


def _release_memory() -> None:
    """Release unused Arrow memory, since reused workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _ship_library(spark: SparkSession) -> None:
    """Distribute this library to executors, unless it runs from an archive they already have."""
    if spark.sparkContext in _shipped_to or not _LIBRARY_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _LIBRARY_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_LIBRARY_DIR.parent).as_posix(), module.read_bytes()
            )
    folder = create_scratch_folder(spark, _LIBRARY_DIR.name, lasting=True)
    path = f"{folder}/{Path(folder).name}.zip"
    FileStore(spark, folder).publish_bytes(buffer.getvalue(), path)
    spark.sparkContext.addPyFile(path)
    _shipped_to.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run a function from this package with `mapInArrow`."""

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    _prepare_session(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply a function to each group of rows. The caller must ensure group sizes are bounded.

    Unlike `applyInArrow`, this transfers many small groups in one batch, and preserves parallelism
    when the input is small but expensive to process.
    """

    def apply(batches: Batches) -> Batches:
        return _joined(map(func, _group_batches_by_key(batches, key)))

    partitioned = df.repartition(shuffle_partitions(df.sparkSession), key)
    return map_batches(partitioned.sortWithinPartitions(key), apply, schema)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    slice_bytes: int = 1 << 20,
) -> Column:
    """Apply a function as an Arrow UDF to arrays of whole texts, about `slice_bytes` per array."""

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[row_slice]) for row_slice in slices_by_bytes(texts, slice_bytes)
        ]
        _release_memory()
        return pa.concat_arrays(results)

    _prepare_session(SparkSession.active())
    return F.arrow_udf(apply, return_type)(text.cast("string"))


def slices_by_bytes(texts: pa.Array, target_bytes: int = 1 << 20) -> list[slice]:
    """Return consecutive row slices, each at most `target_bytes` excluding its last row."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return _equal_value_slices((np.cumsum(lengths) - lengths) // target_bytes)


def split_batches(batches: Batches, target_bytes: int = 1 << 20) -> Batches:
    """Split batches so that each has about `target_bytes` in its `text` column."""
    for batch in batches:
        if batch.num_rows:
            yield from (
                batch[row_slice]
                for row_slice in slices_by_bytes(batch["text"], target_bytes)
            )


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped Hadoop-style path to an Arrow file system and a path within it."""
    scheme, separator, rest = path.partition(":/")
    if not separator:
        return LocalFileSystem(), str(Path(path).absolute())
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(quote(path, safe=":/@"))


@contextmanager
def writing(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so task retries never expose partial output."""
    fs, target = locate(path)
    temp_path = posixpath.join(posixpath.dirname(target), f"_draft-{uuid4().hex}")
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        yield file
    fs.move(temp_path, target)


def _equal_value_slices(values: np.ndarray) -> list[slice]:
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
    ]


def _group_batches_by_key(batches: Batches, key: str) -> Batches:
    """Yield one batch for each run of consecutive rows with the same key."""
    buffer, current_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy(zero_copy_only=False)
        for row_slice in _equal_value_slices(keys):
            if buffer and keys[row_slice.start] != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            current_key = keys[row_slice.start]
            buffer.append(batch[row_slice])
    if buffer:
        yield pa.concat_batches(buffer)


def _joined(batches: Iterable[pa.RecordBatch], min_bytes: int = 1 << 16) -> Batches:
    """Coalesce small batches so that all but the last have at least `min_bytes`."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
