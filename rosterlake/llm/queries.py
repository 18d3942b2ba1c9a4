"""Queries that run each operator over a full corpus table with production settings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.llm.byte_network import ByteNetwork
from rosterlake.llm.corpus import read_table
from rosterlake.llm.decontamination import find_leaks
from rosterlake.llm.fingerprints import OrderMinHash
from rosterlake.llm.main_text import fit_weights, main_text
from rosterlake.llm.mixing import plan_mix
from rosterlake.llm.near_duplicates import find_near_duplicates
from rosterlake.llm.quality import (
    QUALITY_THRESHOLD,
    fit_quality_model,
    is_held_out,
    quality_score,
)
from rosterlake.llm.token_counts import count_tokens
from rosterlake.llm.token_shards import write_token_shards
from rosterlake.llm.vocabulary import Vocabulary
from rosterlake.llm.warc_reader import read_warc
from rosterlake.llm.warc_writer import PAGE_ID, REFERS_TO_PAGE_ID, write_warc
from rosterlake.sources.scratch import create_scratch_folder

CONTEXT_TOKENS = 2048
MIX_BLOCK_WORDS = 16
TRAINING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "word_bpe_49k.json"


def training_shards(
    spark: SparkSession, corpus_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents as token shards (temporary by default) and list the sequences."""
    return shard_for_training(read_table(spark, corpus_dir, "documents"), folder)


def shard_for_training(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Run `write_token_shards` with the training vocabulary and context length."""
    folder = folder or create_scratch_folder(docs.sparkSession, "shards")
    return write_token_shards(
        docs, folder, Vocabulary(TRAINING_VOCABULARY), CONTEXT_TOKENS
    )


def archived_pages(
    spark: SparkSession, corpus_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages as WARC files (temporary by default) and read the records back."""
    folder = folder or create_scratch_folder(spark, "archives")
    write_warc(read_table(spark, corpus_dir, "pages"), folder)
    fields = F.col("fields")
    return read_warc(spark, folder).select(
        fields[PAGE_ID.lower()].cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        fields[REFERS_TO_PAGE_ID.lower()].cast("bigint").alias("refers_to"),
    )


def document_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    docs = read_table(spark, corpus_dir, "documents")
    return count_tokens(docs, Vocabulary(COUNTING_VOCABULARY)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_fingerprints(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's Order MinHash fingerprint."""
    docs = read_table(spark, corpus_dir, "documents")
    return docs.select(
        "doc_id", OrderMinHash().fingerprint("text").alias("fingerprint")
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return find_near_duplicates(read_table(spark, corpus_dir, "documents"))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words each document contributes to shards mixed by `round_robin_weights`."""
    docs = read_table(spark, corpus_dir, "documents")
    return plan_mix(
        docs, round_robin_weights(docs), block_tokens=MIX_BLOCK_WORDS
    ).taken()


def round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources, ordered by name with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return docs.select("source").distinct().withColumn("weight", source_index % 3 + 1)


def page_main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each page's main text, with boilerplate removed."""
    pages = read_table(spark, corpus_dir, "pages")
    texts = pages.select(
        "page_id", "url", main_text("html", fit_weights(pages)).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find documents that contain benchmark items, with one row per document and item."""
    docs = read_table(spark, corpus_dir, "documents")
    return find_leaks(docs, read_table(spark, corpus_dir, "benchmark"))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document with `quality_model` and flag whether its label was held out."""
    scored = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        quality_score("text", quality_model(spark, corpus_dir)).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def quality_model(spark: SparkSession, corpus_dir: str) -> ByteNetwork:
    """Train a quality model on the corpus labels, excluding the held-out set."""
    labels = read_table(spark, corpus_dir, "labels").filter(~is_held_out("doc_id"))
    return fit_quality_model(read_table(spark, corpus_dir, "documents"), labels)


QUERIES = {
    query.__name__: query
    for query in (
        archived_pages,
        page_main_texts,
        quality_scores,
        document_fingerprints,
        near_duplicate_groups,
        benchmark_leaks,
        document_token_counts,
        source_mix,
        training_shards,
    )
}
