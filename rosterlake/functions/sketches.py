"""Approximate distinct counts using HyperLogLog sketches that can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.functions.columns import ColumnOrName

# 2^14 registers: at most 16 KB per sketch, for a standard error of about 0.8%.
_LOG2_REGISTERS = 14


def distinct_sketch(values: ColumnOrName) -> Column:
    """Aggregate a group's non-null values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(values, _LOG2_REGISTERS)


def merged_estimate(sketches: ColumnOrName) -> Column:
    """Merge a group's sketches and return the approximate distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches, True))
