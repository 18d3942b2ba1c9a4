import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterlake.llm.offsets import with_offsets
from rosterlake.llm.permutation import permute
from rosterlake.llm.spans import Spans, text_bytes
from rosterlake.llm.workers import locate, slices_by_bytes
from tests.support import collect_sorted_rows, settings


@given(st.lists(st.none() | st.text("ab é", max_size=40), min_size=1))
def test_spans_match_words_and_hash_without_collisions(texts):
    data, bounds = text_bytes(pa.array(["skipped", *texts], pa.string())[1:])
    spans = Spans.runs(data, bounds, data != ord(" "))
    words = spans.values().to_pylist()
    for index, text in enumerate(texts):
        start, end = spans.bounds[index : index + 2]
        assert words[start:end] == (text or "").encode().split()
    hashes = spans.hashes().tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_slices_respect_byte_limit_without_splitting_texts():
    texts = pa.array(["aaaa", None, "bbbb", "c" * 50, "d"])
    assert slices_by_bytes(texts, 8) == [slice(0, 3), slice(3, 4), slice(4, 5)]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 64, 65, 1000, 4097])
def test_permute_returns_each_index_once(size):
    assert sorted(permute(np.arange(size), size, seed=-3)) == list(range(size))


def test_permute_is_uncorrelated_and_deterministic_per_seed():
    indices = np.arange(20_000)
    perm_a, perm_b = (permute(indices, len(indices), seed) for seed in (1, 2))
    for left, right in [(indices, perm_a), (perm_a, perm_b), (perm_a[1:], perm_a[:-1])]:
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.03
    assert np.array_equal(permute(indices[7::9], len(indices), 1), perm_a[7::9])


def test_permute_supports_very_large_ranges():
    size = 10**15 + 7
    permuted = permute(np.arange(size - 1000, size), size, 0)
    assert len(set(permuted)) == 1000 and 0 <= permuted.min() and permuted.max() < size


def test_offsets_accumulate_across_range_partitions(spark):
    df = spark.range(500).selectExpr("id", "id % 7 AS size")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result, total = with_offsets(df, "start", F.col("size"), [F.desc("id")])
        assert result.rdd.getNumPartitions() == 8
    expected = [(n, n % 7, sum(i % 7 for i in range(n + 1, 500))) for n in range(500)]
    assert collect_sorted_rows(result) == expected
    assert total == sum(n % 7 for n in range(500))


@pytest.mark.parametrize("path", ["/a b/c%20d", "file:/a b/c%20d", "file:///a b/c%20d"])
def test_local_paths_are_not_url_decoded(path):
    assert locate(path)[1] == "/a b/c%20d"
