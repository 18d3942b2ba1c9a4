from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rosterlake.llm import queries
from rosterlake.llm.corpus import SCHEMAS
from rosterlake.llm.token_shards import read_sequences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_table_rows,
    random_text,
    with_clashes,
    write_corpus,
)
from tests.support import frame, collect_sorted_rows


@pytest.fixture(scope="module")
def output(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("prepared")
    corpus_pipeline.run(spark, sample_dir, str(output_dir))
    return output_dir


def test_each_stage_consumes_previous_stage_output(sample_dir, output):
    docs = read_table_rows(sample_dir, "documents")
    filtered, deduplicated, decontaminated, mixed, shard_index = (
        pq.read_table(output / name).to_pylist() for name, _ in corpus_pipeline.STAGES
    )
    row_sets = [
        {tuple(doc.items()) for doc in rows}
        for rows in (docs, filtered, deduplicated, decontaminated, mixed)
    ]
    assert row_sets[0] > row_sets[1] > row_sets[2] > row_sets[3] > row_sets[4]

    passed_ids = {doc["doc_id"] for doc in filtered}
    labels = read_table_rows(sample_dir, "labels")
    assert (
        sum((row["doc_id"] in passed_ids) != row["quality"] for row in labels)
        <= len(labels) / 100
    )
    assert len({doc["text"] for doc in deduplicated}) == len(deduplicated)
    items = [
        " ".join(item["text"].split())
        for item in read_table_rows(sample_dir, "benchmark")
    ]
    assert not any(
        item in " ".join(doc["text"].split())
        for doc in decontaminated
        for item in items
    )
    assert 1 < max(Counter(doc["doc_id"] for doc in mixed).values()) <= 3
    assert {doc_id for row in shard_index for doc_id in row["doc_ids"]} == {
        doc["doc_id"] for doc in mixed
    }
    assert len(list(read_sequences(str(output / "shards")))) == len(shard_index)


def test_stage_rerun_preserves_completed_shards(spark, sample_dir, output):
    empty_df = frame(spark, SCHEMAS["documents"])
    index_df = corpus_pipeline.write_shards(
        spark, empty_df, sample_dir, str(output / "shards")
    )
    assert collect_sorted_rows(index_df) == collect_sorted_rows(
        pq.read_table(output / "token_shards")
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path
):
    input_counts = []

    def flaky_stage(spark, docs_df, sf_dir):
        input_counts.append(docs_df.count())
        return docs_df.filter(
            "doc_id > 0" if len(input_counts) != 2 else "raise_error('made up') IS NULL"
        )

    with patch.object(
        corpus_pipeline, "STAGES", [("one", flaky_stage), ("two", flaky_stage)]
    ):
        with pytest.raises(Exception, match="made up"):
            corpus_pipeline.run(spark, sample_dir, str(tmp_path))
        assert (
            corpus_pipeline.run(spark, sample_dir, str(tmp_path)).count()
            == input_counts[0] - 1
        )
    assert input_counts == [input_counts[0], input_counts[0] - 1, input_counts[0] - 1]


def test_all_stages_handle_edge_case_rows_and_extra_columns(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 100_000)]
    rows = [
        (doc_id or None, text, None, None, None) for doc_id, text in enumerate(texts)
    ] * 2
    docs_df = with_clashes(frame(spark, SCHEMAS["documents"], rows))
    corpus_dir = write_corpus(tmp_path)
    with ThreadPoolExecutor() as pool:
        filtered, deduplicated, decontaminated, mixed, shard_index = pool.map(
            lambda stage: collect_sorted_rows(stage[1](spark, docs_df, corpus_dir)),
            corpus_pipeline.STAGES,
        )
    assert filtered == decontaminated == collect_sorted_rows(docs_df)
    assert deduplicated == collect_sorted_rows(docs_df)[::2]
    assert mixed == [
        row for row in collect_sorted_rows(docs_df) if (row[1] or "").strip()
    ]
    assert {doc_id for row in shard_index for doc_id in row[4]} == {
        row[0] for row in rows
    }


def test_empty_corpus_returns_empty_results(spark, tmp_path):
    jobs = [corpus_pipeline.run, *queries.QUERIES.values()]
    corpus_dir = write_corpus(tmp_path)
    with ThreadPoolExecutor(4) as pool:
        assert not any(pool.map(lambda job: job(spark, corpus_dir).collect(), jobs))
