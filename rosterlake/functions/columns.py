"""Small helpers for writing column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule a row fails, or null if all rules pass.

    A rule that evaluates to null fails, so no separate null check is needed.
    """
    failures = [F.when(~rule.eqNullSafe(True), name) for name, rule in rules.items()]
    return F.coalesce(*failures, F.lit(None).cast("string"))


def prevent_pushdown(column: Column) -> Column:
    """Prevent predicate pushdown from duplicating an expensive expression.

    Catalyst pushes a filter below a projection by inlining the expression into every predicate
    that references it. Wrapping the expression in a single-row generator blocks this.
    """
    return F.explode(F.array(column))
