"""Read CSV deliveries with strict header and schema validation.

Spark applies a declared schema by position and converts unparseable values to null, so a file
with swapped columns would load silently. This module validates each file's header and each
line's fields against the feed, and reports failures with their raw text.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.text import is_blank
from rosterlake.operators.joins import Lookup
from rosterlake.sources.feeds import Feed
from rosterlake.sources.files import FileStore
from rosterlake.sources.scratch import cached

# CSV dialect for all feeds: inner quotes are doubled, whitespace is kept, dates may be unpadded.
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-M-d",
}
_PARSE_OPTIONS = DIALECT | {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "raw_text",
}


def is_header(line: Column, feed: Feed) -> Column:
    """Check whether a line matches the feed's header, ignoring case."""
    return F.lower(line) == feed.header


def matches_schema(line: Column, feed: Feed) -> Column:
    """Check whether a line has the expected number of fields, each empty or of the declared type."""
    return F.from_csv(line, f"{feed.schema}, raw_text string", _PARSE_OPTIONS)[
        "raw_text"
    ].isNull()


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's raw lines recursively as `file_path`, a sortable `line_no` and `line_text`."""
    return spark.read.text(folder, recursiveFileLookup=True).select(
        _decode_uri(_relative_file_path(spark, folder)).alias("file_path"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "line_no"
        ),
        F.col("value").alias("line_text"),
    )


@contextmanager
def read_deliveries(
    spark: SparkSession, folder: str, feed: Feed, multiline: bool = False
) -> Iterator[DataFrame]:
    """Yield all records under a folder, with the feed's columns, `delivery`, `fault` and `raw_text`.

    `delivery` is the top-level file or subfolder containing the record. `fault` is "bad_header"
    for every line of a file with an invalid header, "malformed" for a line that does not match
    the schema, otherwise the first failed validation rule, or null for a valid row.

    Files are read once, including headers, and cached until the context exits. `multiline`
    allows line breaks in quoted fields but makes the files non-splittable.
    """
    reader = spark.read.schema(f"{feed.schema}, raw_text string").options(
        **_PARSE_OPTIONS
    )
    parsed_df = reader.csv(
        folder, multiLine=multiline, recursiveFileLookup=True
    ).select(
        "*",
        _relative_file_path(spark, folder).alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "line"
        ),
    )
    rejection_reason = (
        F.when(~F.col("has_header"), "bad_header")
        .when(F.col("raw_text").isNotNull(), "malformed")
        .otherwise(feed.fault())
    )
    rejected_row_csv = F.when(
        F.col("fault").isNotNull(), F.to_csv(F.struct(*feed.columns), DIALECT)
    )
    with cached(parsed_df):
        records_df = parsed_df.filter(~is_blank("raw_text").eqNullSafe(True))
        yield (
            Lookup(_get_first_lines(records_df, feed), ["file"])
            .join(records_df)
            .filter("NOT has_header OR line != first_line")
            .select(
                *feed.columns, "raw_text", "delivery", rejection_reason.alias("fault")
            )
            .withColumn("raw_text", F.coalesce("raw_text", rejected_row_csv))
        )


def _get_first_lines(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the `delivery` and `first_line` of each `file`, and whether that line is the header.

    A header never parses under its feed's schema, so its text is always available in `raw_text`.
    """
    line_text = F.btrim("raw_text", F.lit("\ufeff\r\n"))
    first_line = F.min(
        F.struct(
            "line", is_header(line_text, feed).eqNullSafe(True).alias("has_header")
        )
    )
    delivery = _decode_uri(F.substring_index("file", "/", 1)).alias("delivery")
    files_df = records_df.groupBy("file").agg(first_line.alias("first"))
    return files_df.select(
        "file", delivery, "first.has_header", F.expr("first.line AS first_line")
    )


def _relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return the URI of each row's source file, relative to `folder`."""
    depth = FileStore(spark, folder).qualified(folder).count("/") + 1
    uri = F.col("_metadata.file_path")
    return F.substr(uri, F.length(F.substring_index(uri, "/", depth)) + 2)


def _decode_uri(uri_part: Column) -> Column:
    return F.url_decode(F.replace(uri_part, F.lit("+"), F.lit("%2B")))
