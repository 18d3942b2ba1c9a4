"""String helpers for id parsing, tokenization and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.functions.columns import ColumnOrName, as_column


def parse_id(text: ColumnOrName) -> Column:
    """Parse an employee id of 1 to 18 ASCII digits, optionally space-padded, or return null."""
    text = as_column(text)
    return F.when(text.rlike(r"\A *[0-9]{1,18} *\z"), text.try_cast("bigint"))


def tokens(text: ColumnOrName) -> Column:
    """Tokenize lowercased text into maximal runs of Unicode letters and digits, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is empty or contains only spaces."""
    return F.trim(text) == ""


def format_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Format a ratio as a percentage with one or two decimals, e.g. 80.0 or 83.33.

    `denominator` must be positive. Rounds half up using integer arithmetic, because
    floating-point error could cause a tie to round down.
    """
    numerator = as_column(numerator).cast("bigint")
    denominator = as_column(denominator).cast("bigint")
    basis_points = F.call_function(
        "div", numerator * 20_000 + denominator, denominator * 2
    )
    formatted = F.format_string(
        "%d.%02d", F.floor(basis_points / 100), basis_points % 100
    )
    return F.regexp_replace(formatted, "0$", "")
