"""Small DataFrames built from literal values, such as a run summary or model weights."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a DataFrame from plan literals. Unlike `createDataFrame`, needs no Python worker."""
    row_type = StructType.fromDDL(schema)
    structs = [F.struct(*map(F.lit, row)).cast(row_type) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.array(*structs).cast(ArrayType(row_type)))
    )
