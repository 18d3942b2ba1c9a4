"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the previous stage's output and the corpus directory, which holds the labels and
benchmark. All stages but the last return rows from their input with the schema unchanged. Each
handles nulls, duplicate rows and empty input as documented by its operator.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterlake.llm.corpus import read_table
from rosterlake.llm.decontamination import drop_leaks
from rosterlake.llm.mixing import plan_mix
from rosterlake.llm.near_duplicates import drop_near_duplicates
from rosterlake.llm.quality import drop_low_quality
from rosterlake.llm.queries import (
    quality_model,
    round_robin_weights,
    shard_for_training,
)
from rosterlake.llm.token_shards import is_finished, read_index
from rosterlake.session import build_session
from rosterlake.sources.files import FileStore
from rosterlake.sources.scratch import create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the corpus labels."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Blank documents pass through."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus benchmark."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to each source's target share, dropping blanks."""
    return plan_mix(docs, round_robin_weights(docs)).documents(docs)


def write_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token shards in training order, unless already complete, and return their index."""
    if folder and is_finished(spark, folder):
        return read_index(spark, folder)
    return shard_for_training(docs, folder)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_shards", write_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents and return the shard index.

    Each stage's result is written to `<output>/<stage name>`, and the shards to `<output>/shards`.
    Passing the directory of an interrupted run resumes it after the last completed stage. Without
    `output`, everything is written to a temporary directory.
    """
    output = output or create_scratch_folder(spark, "corpus")
    file_store = FileStore(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_path = f"{output}/{name}"
        if not file_store.exists(result_path):
            if stage is write_shards:
                stage = partial(write_shards, folder=f"{output}/shards")
            with file_store.temporary_folder(output, "_draft") as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
                file_store.move(f"{staging_dir}/{name}", result_path)
        docs = spark.read.parquet(result_path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="a folder with the datasets documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder, or that of an interrupted run")
    options = parser.parse_args()
    sequences = run(build_session(), options.corpus, options.output).count()
    print(f"{sequences} sequences are in {options.output}/shards")
