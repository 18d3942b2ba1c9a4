"""Distributed prefix sums over a whole table, without moving it to a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import ColumnOrName
from rosterlake.sources.scratch import materialize


def with_offsets(
    df: DataFrame, output_col: str, length: Column, sort_keys: Sequence[ColumnOrName]
) -> tuple[DataFrame, int]:
    """Add each row's start offset (exclusive prefix sum of `length`) and also return the total.

    `sort_keys` must define a total order. Rows are range-partitioned and materialized, and only
    one sum per partition is collected to the driver. `df` is read twice, so it should be cheap
    to compute.
    """
    partitioned = df.repartitionByRange(*sort_keys).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    partition_sums = dict(partitioned.groupBy("_range").agg(F.sum(length)).collect())
    n_partitions = max(partition_sums, default=0) + 1
    offsets = [0, *accumulate(partition_sums.get(i, 0) for i in range(n_partitions))]
    base_offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[
        F.col("_range")
    ]
    window = (
        Window.partitionBy("_range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result = partitioned.repartitionById(n_partitions, "_range")
    result = result.withColumn(
        output_col, base_offset + F.sum(length).over(window) - length
    )
    return result.drop("_range"), offsets[-1]
