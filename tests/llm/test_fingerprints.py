from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rosterlake.llm.fingerprints import OrderMinHash
from rosterlake.llm.spans import mix64
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    random_text,
    with_clashes,
)
from tests.support import frame, collect_sorted_rows

WIDE_SKETCHER = OrderMinHash(tuples=1024)


def likeness(left_text, right_text, sketcher=WIDE_SKETCHER):
    left_sketch, right_sketch = (
        np.frombuffer(bytes.fromhex(hex_digest), np.uint32)
        for hex_digest in sketcher.of_texts(
            pa.array([left_text, right_text])
        ).to_pylist()
    )
    return (left_sketch == right_sketch).mean()


def reference_fingerprint(text, sketcher):
    padding = b"\xff" * max(sketcher.kmer_bytes - 1, sketcher.tuple_size)
    padded = padding + (text or "").encode() + padding
    kmer_counts = Counter()
    indexed_kmers = []
    for offset in range(len(padded) - sketcher.kmer_bytes + 1):
        kmer = int.from_bytes(padded[offset : offset + sketcher.kmer_bytes], "little")
        indexed_kmers.append((kmer, kmer_counts[kmer]))
        kmer_counts[kmer] += 1
    kmers, occurrence_indices = np.array(indexed_kmers, np.uint64).T
    hashes = mix64(mix64(kmers) + occurrence_indices)
    hex_digest = ""
    for multiplier in sketcher._multipliers.ravel().tolist():
        ranks = [value * multiplier % 2**32 for value in hashes.tolist()]
        min_positions = sorted(range(len(ranks)), key=ranks.__getitem__)[
            : sketcher.tuple_size
        ]
        tuple_hash = np.zeros(1, np.uint64)
        for position in sorted(min_positions):
            tuple_hash = mix64(tuple_hash ^ hashes[position])
        hex_digest += f"{int(tuple_hash[0]) % 2**32:08x}"
    return hex_digest


@pytest.mark.parametrize(
    "sketcher", [OrderMinHash(tuples=8), OrderMinHash(3, 4, 5, seed=9)]
)
def test_fingerprints_match_reference_implementation(spark, sketcher):
    texts = [*EDGE_CASE_TEXTS, "ab" * 50, random_text(1, 3000), random_text(1, 3000)]
    docs_df = with_clashes(documents(spark, enumerate(texts))).repartition(2)
    expected = [
        (doc_id, reference_fingerprint(text, sketcher))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(docs_df.select("doc_id", sketcher.fingerprint("text")))
        == expected
    )
    assert expected[0][1] == expected[1][1]


def test_similarity_decreases_with_edit_count():
    words = random_words(1, 600)
    scores = [
        likeness(" ".join(words), " ".join(apply_random_edits(words, n, n)))
        for n in (0, 5, 40, 200)
    ]
    assert scores[0] == 1 and scores == sorted(set(scores), reverse=True)
    assert likeness(random_text(1, 600), random_text(2, 600)) < 0.01


def test_similarity_is_sensitive_to_order_and_repetition():
    first = random_text(1, 300)
    second = random_text(2, 300)
    swapped = (f"{first} {second}", f"{second} {first}")
    assert likeness(*swapped, OrderMinHash(tuple_size=1, tuples=1024)) > 0.95
    assert likeness(*swapped) == pytest.approx(0.5, abs=0.06)
    assert likeness(first, f"{first} {first}") == pytest.approx(0.25, abs=0.06)


def test_long_text_is_not_truncated():
    prefix = random_text(1, 200_000)
    assert (
        0.2
        < likeness(prefix, f"{prefix} {random_text(2, 50_000)}", OrderMinHash())
        < 0.9
    )


def test_similarity_is_fraction_of_matching_tuples(spark):
    pairs = [
        ("a" * 32, "a" * 32),
        ("a" * 32, "a" * 15 + "bb" + "a" * 15),
        ("a" * 32, None),
    ]
    pairs_df = frame(spark, "one string, other string", pairs)
    similarity_df = pairs_df.select(OrderMinHash(tuples=4).likeness("one", "other"))
    assert collect_sorted_rows(similarity_df) == [(None,), (0.5,), (1.0,)]


def test_empty_input_returns_no_fingerprints(spark):
    assert (
        collect_sorted_rows(
            documents(spark, []).select(WIDE_SKETCHER.fingerprint("text"))
        )
        == []
    )
