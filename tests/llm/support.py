"""Synthetic texts and documents for testing the corpus operators."""

import random
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from operator import call
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.llm.corpus import SCHEMAS
from rosterlake.sources.extract import dataset_path
from tests.support import arrow_table, frame

# Synthetic edge cases: whitespace variants, combining marks, non-Latin scripts and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "It's 3.14, isn't it?!  Two  blanks\n\n\nand\ttabs ",
    "é \u0301 É İstanbul ΟΔΟΣ ß ſ K ≠",
    "no break  em \u3000wide \u0085next \x1c\x1d sep \x00nul",
    "漢字とかな、そして😀 👩\u200d👩\u200d👧 emoji",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> </s> &#60; [INST]",
    "w" * 70_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_key key size start offset rank value label first count weight target content frame "
    "position score step part number times payload identity _range _lane _position"
).split()


def random_words(seed: int, num_words: int) -> list[str]:
    """Generate synthetic words; different seeds rarely share a bigram."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu ze".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def random_text(seed: int, num_words: int) -> str:
    return " ".join(random_words(seed, num_words))


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of `words` with `num_edits` random replacements, insertions or deletions."""
    rng, words = random.Random(seed), list(words)
    for edit in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"new{seed}x{edit}"
        words[index : index + 1] = rng.choice(
            [[new_word], [new_word, words[index]], []]
        )
    return words


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` tuples."""
    return frame(spark, "doc_id bigint, text string", rows)


def with_clashes(rows: DataFrame) -> DataFrame:
    """Add columns whose names collide with internal columns or need quoting."""
    return rows.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    )


def run_concurrently(**jobs: Callable[[], Any]) -> dict[str, Any]:
    """Run jobs concurrently and return results by name; one small job leaves most cores idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return dict(zip(jobs, pool.map(call, jobs.values()), strict=True))


def read_table_rows(corpus_dir: str, name: str) -> list[dict]:
    return pq.read_table(dataset_path(corpus_dir, name)).to_pylist()


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write a corpus with the given tables, leaving the others empty, and return its path."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, ()), schema), dataset_path(str(folder), name)
        )
    return str(folder)


def run_corpus_sql(corpus_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(dataset_path(corpus_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()
