"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rosterlake.session import is_local
from rosterlake.sources.files import FileStore

_scratch_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "short_lived", default=None
)


def create_scratch_folder(
    spark: SparkSession, prefix: str, lasting: bool = False
) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts as long as the application.

    Inside a `short_lived` block it goes with the block, unless it is to be `lasting`. Only a
    local session may leave the setting out, as only there do all tasks share a disk.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    if lasting or (stack := _scratch_cleanup_stack.get()) is None:
        return FileStore(spark, root).make_temporary_folder(root, prefix)
    return stack.enter_context(FileStore(spark, root).temporary_folder(root, prefix))


@contextmanager
def short_lived() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the context."""
    with ExitStack() as stack:
        stack.callback(_scratch_cleanup_stack.reset, _scratch_cleanup_stack.set(stack))
        yield


def materialize(rows: DataFrame, lasting: bool = False) -> DataFrame:
    """Write a DataFrame to a scratch folder to compute it once and truncate its lineage.

    Unlike a checkpoint, the result has size statistics and supports column pruning.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'rows', lasting)}/data"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Return the materialized DataFrame and an aggregate metric computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]


def with_row_ids(rows: DataFrame) -> DataFrame:
    """Add a unique `row_id`, materialized so that ids stay stable across task retries."""
    return materialize(rows.withColumn("row_id", F.monotonically_increasing_id()))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions, and unpersist it when the context exits."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
