import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from rosterlake.llm import near_duplicates
from rosterlake.llm.bottom_k import Similarity
from rosterlake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from rosterlake.llm.queries import near_duplicate_groups
from rosterlake.llm.reference_sql import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    run_corpus_sql,
    run_concurrently,
    random_text,
    with_clashes,
)
from tests.support import assert_results_equal, collect_sorted_rows

DUPLICATE_ROWS = [
    (5, "same"),
    (5, "same"),
    (None, "Same"),
    (5, "other"),
    (None, "alone"),
]
DUPLICATE_ROWS += [(8, ""), (9, "")]


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def cluster_by_brute_force(texts):
    shingle_sets, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]


def make_adversarial_texts():
    base = random_words(1, 150)
    chain = random_words(2, 400)
    boilerplate = random_text(3, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO\n",
        "one two three",
        "É a",
        "é a",
    ]
    # Most of these pairs are near the similarity threshold; some variants match only the base text.
    texts += [
        " ".join(apply_random_edits(base, seed % 6, seed))
        for seed in range(1, 150)
        if seed % 6 > 1
    ]
    texts += [
        " ".join(base),
        *(" ".join(chain[i : i + 100]) for i in range(0, 300, 12)),
    ]
    texts += [f"{boilerplate} {random_text(100 + i, i % 25)}" for i in range(80)]
    for seed, size in [(4, 8), (5, 400), (6, 20_000)]:
        texts += [random_text(seed, size + 4), random_text(seed, size * 3 // 4 + 4)]
        texts += [
            random_text(seed + 10, size + 4),
            random_text(seed + 10, size * 3 // 4 + 3),
        ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def found(spark, sample_dir):
    """Run the shared near-duplicate searches, disabling auto-broadcast joins for adversarial texts."""
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    adversarial_df = documents(no_broadcast_spark, enumerate(make_adversarial_texts()))
    duplicates_df = with_clashes(documents(spark, DUPLICATE_ROWS))
    return run_concurrently(
        tiny_blocks=lambda: find_near_duplicates(adversarial_df, block_size=4),
        usual_blocks=lambda: find_near_duplicates(adversarial_df),
        sample=lambda: near_duplicate_groups(spark, sample_dir),
        repeats=lambda: find_near_duplicates(duplicates_df),
        without_repeats=lambda: drop_near_duplicates(duplicates_df),
    )


@pytest.mark.parametrize("search", ["tiny_blocks", "usual_blocks"])
def test_clusters_match_brute_force(found, search):
    assert collect_sorted_rows(found[search]) == cluster_by_brute_force(
        make_adversarial_texts()
    )


def test_sample_clusters_match_reference_sql(found, sample_dir):
    assert_results_equal(
        found["sample"], run_corpus_sql(sample_dir, NEAR_DUPLICATE_GROUPS_SQL)
    )


def test_large_cluster_has_bounded_tile_size_and_replication(spark):
    base, tile_sizes = random_words(1, 200), []
    docs_df = documents(
        spark, [(n, " ".join(apply_random_edits(base, 1, n))) for n in range(3000)]
    )
    original_links = near_duplicates._SimilaritySearch._links

    def record_tile_sizes(search, tiles_df, shingle_sets):
        tile_sizes.extend(
            size for (size,) in tiles_df.selectExpr("size(members)").collect()
        )
        return original_links(search, tiles_df, shingle_sets)

    with patch.object(near_duplicates._SimilaritySearch, "_links", record_tile_sizes):
        clusters_df = find_near_duplicates(docs_df, block_size=32)
    assert collect_sorted_rows(clusters_df.select("component_id").distinct()) == [(0,)]
    assert sum(tile_sizes) <= 2 * 3000 and max(tile_sizes) <= 2 * 32


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(found):
    assert Counter(collect_sorted_rows(found["repeats"])) == {
        (5, 1, 5, True): 3,
        (None, 1, 5, False): 1,
        (None, 1, None, True): 1,
        (8, 0, 8, True): 1,
        (9, 0, 9, True): 1,
    }


def test_deduplication_keeps_one_row_per_cluster(spark, found):
    expected = [(5, "same"), (5, "other"), (None, "alone"), (8, ""), (9, "")]
    assert_results_equal(
        found["without_repeats"], with_clashes(documents(spark, expected)).toArrow()
    )


def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    similarity, candidate_flags = Similarity(), []
    for seed in range(300):
        words = random_words(seed, 1400)
        texts = [" ".join(words[offset : offset + 704]) for offset in (0, 100, 500)]
        sketches = similarity.sketch(pa.array(texts))
        shingle_counts = sketches.field("n_shingles").to_numpy()
        candidate_flags.append(
            similarity.may_link(sketches.field("sketch"), shingle_counts)[0, 1:]
        )
    assert np.sum(candidate_flags, axis=0).tolist() == [300, 0]
