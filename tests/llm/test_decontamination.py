import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rosterlake.llm.alignment import align
from rosterlake.llm.decontamination import (
    LeakRule,
    _BenchmarkIndex,
    _search_leaks,
    _TokenizedTexts,
    drop_leaks,
    find_leaks,
)
from rosterlake.llm.queries import benchmark_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    read_table_rows,
    random_text,
    with_clashes,
)
from tests.support import (
    assert_results_equal,
    frame,
    physical_plan,
    collect_sorted_rows,
)

ITEM_SCHEMA = "item_id bigint, text string"
ITEM_WORDS = random_words(1, 40)
SYMBOLS = st.lists(st.integers(0, 3), max_size=14)


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, item_word in enumerate(item, 1):
        for column, passage_word in enumerate(passage, 1):
            diagonal = scores[row - 1, column - 1] + (
                2 if item_word == passage_word else -1
            )
            gap = max(scores[row - 1, column], scores[row, column - 1]) - 1
            scores[row, column] = max(0, diagonal, gap)
    return scores.max()


def inside(words, seed=50):
    return " ".join([*random_words(seed, 30), *words, *random_words(seed + 1, 30)])


@given(SYMBOLS, SYMBOLS)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_edited_copy_detection_matches_all_pairs_alignment(spark):
    items = [random_words(seed, 15 + 5 * seed) for seed in range(6)]
    texts = [
        inside(apply_random_edits(items[n % 6], n // 6, n), 100 + 2 * n)
        for n in range(84)
    ]
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_alignment_score(item, text.split()))
        >= LeakRule().least_score(len(item))
    ]
    assert 50 < len(expected) < len(texts)
    items_df = frame(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    leaks_df = find_leaks(documents(spark, enumerate(texts)), items_df, block_bytes=500)
    assert (
        collect_sorted_rows(leaks_df.select("doc_id", "item_id", "score")) == expected
    )


def test_detects_obfuscated_and_partial_copies_but_not_incidental_overlaps(spark):
    chinese_text = "下列哪一个城市是人口最多的首都"
    contaminated = [
        "Ünï — " + ",\n".join(f"“{word.upper()}”" for word in ITEM_WORDS),
        inside(ITEM_WORDS[20:33]),
        inside(word if i % 4 else "other" for i, word in enumerate(ITEM_WORDS)),
        f"{random_text(7, 200_000)} {' '.join(ITEM_WORDS)}",
        f"问题：{chinese_text}？答案",
        inside(["a", "tiny", "item"]),
    ]
    clean = [
        inside(ITEM_WORDS[:7]),
        inside(ITEM_WORDS[::-1]),
        " ".join(ITEM_WORDS[:10]),
        " ".join(ITEM_WORDS[10:20]),
    ]
    items = [
        (1, " ".join(ITEM_WORDS)),
        (2, chinese_text),
        (3, "A tiny item."),
        (4, "x"),
        (5, None),
        (6, ""),
    ]
    docs_df = documents(spark, enumerate([*contaminated, *clean, *EDGE_CASE_TEXTS]))
    leaks = sorted(find_leaks(docs_df, frame(spark, ITEM_SCHEMA, items)).collect())
    assert [row[:2] for row in leaks] == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 3),
    ]
    passages = [
        contaminated[row.doc_id][row.start_char : row.end_char] for row in leaks
    ]
    assert passages[:2] == [contaminated[0][7:-1], " ".join(ITEM_WORDS[20:33])]
    assert passages[3:] == [" ".join(ITEM_WORDS), chinese_text, "a tiny item"]


def test_detects_copy_with_no_intact_trigrams(spark):
    copies = [
        inside(
            "other" if i % 3 == offset else word for i, word in enumerate(ITEM_WORDS)
        )
        for offset in range(3)
    ]
    items_df = frame(spark, ITEM_SCHEMA, [(1, " ".join(ITEM_WORDS))])
    leaks_df = find_leaks(documents(spark, enumerate(copies)), items_df)
    scores = [
        (doc_id, reference_alignment_score(ITEM_WORDS, text.split()))
        for doc_id, text in enumerate(copies)
    ]
    assert collect_sorted_rows(leaks_df.select("doc_id", "score")) == scores


def test_ngrams_and_skip_grams_do_not_cross_text_boundaries():
    tokenized = _TokenizedTexts(pa.array(["a b c d", "", "e f g"]), 3)
    positions, text_indices, in_bounds = tokenized.locate(
        np.arange(len(tokenized.grams))
    )
    assert positions[in_bounds].tolist() == [0, 1, 4, 0]
    assert text_indices[in_bounds].tolist() == [0, 0, 2, 0]


def test_widely_leaked_item_fragment_retains_seeds(spark):
    docs_df = documents(
        spark,
        [(doc_id, inside(ITEM_WORDS[:20], 100 + doc_id)) for doc_id in range(500)],
    )
    assert (
        find_leaks(
            docs_df, frame(spark, ITEM_SCHEMA, [(1, " ".join(ITEM_WORDS))])
        ).count()
        == 500
    )


@pytest.mark.parametrize("step", [3, 4, 5])
def test_detects_edited_copy_regardless_of_document_frequency(spark, step):
    # The edits are synthetic.
    edited_words = [word if i % step else "other" for i, word in enumerate(ITEM_WORDS)]
    contaminated = [
        (doc_id, inside(edited_words, 100 + doc_id)) for doc_id in range(500)
    ]
    docs_df = documents(spark, [*contaminated, (500, inside(edited_words[:10]))])
    items_df = frame(spark, ITEM_SCHEMA, [(1, " ".join(ITEM_WORDS))])
    scores = [
        (doc_id, reference_alignment_score(ITEM_WORDS, text.split()))
        for doc_id, text in contaminated
    ]
    assert (
        collect_sorted_rows(find_leaks(docs_df, items_df).select("doc_id", "score"))
        == scores
    )
    assert collect_sorted_rows(drop_leaks(docs_df, items_df).select("doc_id")) == [
        (500,)
    ]


@pytest.mark.parametrize("hits_at_once", [50, 1 << 20])
def test_leak_detection_is_independent_of_ngram_frequency(monkeypatch, hits_at_once):
    monkeypatch.setattr("rosterlake.llm.decontamination._HITS_AT_ONCE", hits_at_once)
    # Synthetic data: items with a common prefix, and copies with increasing edit counts.
    items = [[*ITEM_WORDS[:5], *random_words(seed, 5 * seed)] for seed in range(2, 8)]
    texts = [
        inside(apply_random_edits(items[n % 6], n // 6, n), 100 + 2 * n)
        for n in range(84)
    ]
    table = pa.table({"item_id": range(6), "text": list(map(" ".join, items))})

    def run_search(frequencies):
        index = _BenchmarkIndex(table, LeakRule())
        counts = np.random.default_rng(0).choice(frequencies, len(index.all_grams))
        index.choose_seeds(counts, total=10**6)
        return _search_leaks(pa.array(texts), SimpleNamespace(value=index)).to_pylist()

    assert sum(map(len, run_search([1]))) > 50
    assert run_search([1]) == run_search([1, 1000]) == run_search([1, 1000, 10**5])


def test_common_phrase_is_excluded_from_seeds():
    item = [*ITEM_WORDS[:10], "one", "of", "the", "most", *ITEM_WORDS[10:]]
    tokenized = _TokenizedTexts(pa.array(["one of the most"]), 3)
    for frequency, expected_count in [(1, 1), (1000, 0)]:
        index = _BenchmarkIndex(
            pa.table({"item_id": [1], "text": [" ".join(item)]}), LeakRule()
        )
        index.choose_seeds(
            frequency * np.isin(index.all_grams, tokenized.grams), total=10**6
        )
        assert len(list(index.passages(tokenized))) == expected_count


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(spark):
    clean = [(1, "clean"), (1, "clean"), (None, "clean"), (2, None)]
    docs_df = with_clashes(
        documents(
            spark, [*clean, (1, inside(ITEM_WORDS)), *[(None, inside(ITEM_WORDS))] * 2]
        )
    )
    items_df = with_clashes(
        frame(spark, ITEM_SCHEMA, [(None, " ".join(ITEM_WORDS))] * 2)
    )
    filtered_df = drop_leaks(docs_df, items_df, block_bytes=200)
    assert_results_equal(filtered_df, with_clashes(documents(spark, clean)).toArrow())
    for result_df in (drop_leaks(docs_df, items_df), find_leaks(docs_df, items_df)):
        operators = re.findall(
            r"^\(\d+\) (\w+)", physical_plan(result_df), re.MULTILINE
        )
        assert "Exchange" not in operators and operators.count("ArrowEvalPython") == 1
    leaks_df = find_leaks(docs_df, items_df).select("doc_id", "item_id", "similarity")
    assert (
        collect_sorted_rows(leaks_df) == [(None, None, 1.0)] * 4 + [(1, None, 1.0)] * 2
    )


@pytest.mark.parametrize("items", [[], [(1, "?!")]])
def test_benchmark_without_tokens_drops_no_rows(spark, items):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    assert drop_leaks(docs_df, frame(spark, ITEM_SCHEMA, items)).count() == len(
        EDGE_CASE_TEXTS
    )


def test_sample_leaks_match_normalized_substring_search(spark, sample_dir):
    def read_normalized(table, id_column):
        rows = read_table_rows(sample_dir, table)
        return [
            (row[id_column], re.sub(r"\W+", " ", f" {row['text']} ".lower()))
            for row in rows
        ]

    docs = read_normalized("documents", "doc_id")
    items = read_normalized("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    ]
    leaks_df = benchmark_leaks(spark, sample_dir).select("doc_id", "item_id")
    assert collect_sorted_rows(leaks_df) == sorted(expected) != []
