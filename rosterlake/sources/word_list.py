"""Read and write the reserved word list as JSON files, each containing one array of words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.operators.words import WordMatcher
from rosterlake.sources.extract import read_dataset

WORDS_PER_FILE = 100_000


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read words from a file or folder. Fail on malformed files to avoid under-flagging."""
    words = F.from_json("value", "array<string>", {"mode": "FAILFAST"})
    return spark.read.text(path, wholetext=True).select(F.explode(words).alias("word"))


def write_word_list(df: DataFrame, folder: str) -> None:
    """Write the distinct words to a new folder, splitting large lists across multiple files."""
    bucket = F.pmod(F.hash("word"), F.lit(df.count() // WORDS_PER_FILE + 1))
    arrays_df = df.groupBy(bucket).agg(
        F.sort_array(F.collect_set("word")).alias("words")
    )
    arrays_df.select(F.to_json("words")).write.option("maxRecordsPerFile", 1).text(
        folder
    )


def reserved_words(spark: SparkSession, data_dir: str) -> WordMatcher:
    """Return a matcher for the reserved words in an extract."""
    return WordMatcher(read_dataset(spark, data_dir, "reserved_words"))
