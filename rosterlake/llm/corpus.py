"""Corpus schemas, reader and row keys. A corpus is a directory of Parquet datasets, one per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.sources.extract import dataset_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema, ignoring any extra columns."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(corpus_dir, name))


def row_key(docs_df: DataFrame) -> Column:
    """Build a key from `doc_id` and a hash of all columns, for joining results back to their rows.

    Unlike `doc_id` alone, the key is never null and distinguishes different rows that share an id.
    """
    values = [
        docs_df[f"`{name.replace('`', '``')}`"].cast("string")
        for name in docs_df.columns
    ]
    row_hash = F.xxhash64(*values, *(value.isNull() for value in values))
    return F.struct(
        docs_df["doc_id"].cast("bigint").alias("doc_id"), row_hash.alias("content")
    )


def with_row_key(docs_df: DataFrame) -> DataFrame:
    """Return `row_key` and the original columns, nested in a `row` struct to avoid name clashes."""
    return docs_df.select(row_key(docs_df).alias("row_key"), F.struct("*").alias("row"))
