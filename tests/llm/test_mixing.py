import heapq
import random
import re
from collections import Counter, defaultdict
from dataclasses import replace
from unittest.mock import patch

import pytest

from rosterlake.llm.mixing import Mix, plan_mix
from rosterlake.llm.queries import round_robin_weights, source_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_concurrently,
    read_table_rows,
    random_text,
    with_clashes,
)
from tests.support import frame, physical_plan, collect_sorted_rows

DOC_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {"hot": 1.0, "mid": 2.5, "small": 3.0, None: 1.0, "off": 0.0, "absent": 9.0}


def make_synthetic_rows():
    rng = random.Random(0)
    sources = (
        ["hot"] * 120 + ["mid"] * 50 + ["small"] * 4 + [None] * 20 + ["off", "unlisted"]
    )
    rows = [
        (n, random_text(n, rng.randint(1, 90)), source)
        for n, source in enumerate(sources)
    ]
    rows += [(500 + n, text, "mid") for n, text in enumerate(EDGE_CASE_TEXTS)]
    return rows + [(900, random_text(9, 5000), "hot"), *[(None, "a b c", "small")] * 3]


def count_tokens(text):
    return len((text or "").encode().split())


def reference_token_targets(sizes, weights, budget):
    targets = dict.fromkeys(sizes, 0.0)
    uncapped = {source for source in sizes if weights.get(source, 0) > 0}
    while uncapped:
        scale = budget / sum(weights[source] for source in uncapped)
        targets |= {
            source: min(scale * weights[source], 3 * sizes[source])
            for source in uncapped
        }
        capped = {
            source for source in uncapped if targets[source] < scale * weights[source]
        }
        if not capped:
            break
        uncapped, budget = uncapped - capped, budget - sum(
            targets[source] for source in capped
        )
    return targets


def build_docs_and_mix(spark, rows, **options):
    weights_df = frame(spark, "source string, weight double", WEIGHTS.items())
    docs_df = with_clashes(frame(spark, DOC_SCHEMA, rows))
    return docs_df, plan_mix(
        docs_df, weights_df, **{"block_tokens": 50, "blocks_per_shard": 16} | options
    )


@pytest.fixture(scope="module")
def plans(spark):
    rows = make_synthetic_rows()
    minimal_rows = [(1, "a b", "hot"), (2, "c", "mid"), (3, None, "mid")]
    return run_concurrently(
        usual=lambda: build_docs_and_mix(spark, rows),
        reversed=lambda: build_docs_and_mix(spark, rows[::-1]),
        other_seed=lambda: build_docs_and_mix(spark, rows, seed=1),
        greedy=lambda: build_docs_and_mix(spark, minimal_rows, share=9, block_tokens=1),
        blank=lambda: build_docs_and_mix(spark, [(1, " ", "hot"), (2, None, None)]),
    )


@pytest.fixture(scope="module")
def planned(plans):
    return plans["usual"]


def collect_sampled_rows(docs_and_mix):
    return collect_sorted_rows(docs_and_mix[1].taken())


@pytest.fixture(scope="module")
def targets():
    sizes = Counter()
    for _, text, source in make_synthetic_rows():
        sizes[source] += count_tokens(text)
    return reference_token_targets(sizes, WEIGHTS, sizes.total())


def test_excess_budget_is_redistributed_by_weight(planned, targets):
    assert dict(
        planned[1].targets.select("source", "target").collect()
    ) == pytest.approx(targets)


def test_shard_quotas_match_sequential_sainte_lague_allocation(planned):
    targets = dict(planned[1].targets.select("source", "target").collect())
    quotient_heap = [
        (-target, source or "", source, 0) for source, target in targets.items()
    ]
    heapq.heapify(quotient_heap)
    expected = Counter()
    for block_index in range(int(sum(targets.values()) / 50 + 0.5)):
        _, name, source, allocated = heapq.heappop(quotient_heap)
        expected[block_index // 16, source] += 1
        heapq.heappush(
            quotient_heap,
            (-targets[source] / (2 * allocated + 3), name, source, allocated + 1),
        )
    assert {
        row[:2]: row[2] for row in collect_sorted_rows(planned[1].quotas())
    } == expected


def test_blocks_are_full_and_sample_source_tokens_evenly(planned, targets):
    block_sizes = Counter()
    read_counts = defaultdict(Counter)
    for segment in planned[1].pieces().collect():
        block_sizes[segment.source, segment.seat] += segment.tokens
        token_indices = range(segment.first_token, segment.first_token + segment.tokens)
        read_counts[segment.source].update((segment.row_id, i) for i in token_indices)
    partial_blocks = Counter(
        source for (source, _), size in block_sizes.items() if size != 50
    )
    exhausted_sources = planned[1].targets.where("target = 3 * source_size").collect()
    assert partial_blocks <= Counter(row.source for row in exhausted_sources)
    for source, target in targets.items():
        counts = read_counts[source].values()
        assert abs(sum(counts) - target) <= 50
        assert not counts or max(counts) <= min(3, min(counts) + 1)


def test_document_repeat_counts_match_sampled_tokens(planned):
    docs_df, mix = planned
    sampled_rows = mix.taken().collect()
    expected = Counter()
    sizes = Counter(
        (doc_id, count_tokens(text)) for doc_id, text, _ in make_synthetic_rows()
    )
    assert Counter(row[:2] for row in sampled_rows) == sizes
    for row in sampled_rows:
        expected[row.doc_id] += int(row.taken / max(row.size, 1) + 0.5)
    mixed_df = mix.documents(docs_df)
    assert mixed_df.schema.simpleString() == docs_df.schema.simpleString()
    assert Counter(row[0] for row in collect_sorted_rows(mixed_df)) == +expected
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(mix.taken())
    )


def test_mix_depends_on_seed_but_not_row_order(plans):
    assert (
        collect_sampled_rows(plans["reversed"])
        == collect_sampled_rows(plans["usual"])
        != collect_sampled_rows(plans["other_seed"])
    )


@pytest.mark.parametrize("huge", [80_000_000, 5_000_000_000])
def test_rare_source_meets_target_under_extreme_skew(spark, huge):
    rows = [(1, huge, "hot"), (2, 40, "mid"), (3, 1, "small")]
    docs_df = frame(spark, "doc_id bigint, tokens bigint, source string", rows)
    mix = plan_mix(docs_df, round_robin_weights(docs_df), size=docs_df["tokens"])
    assert collect_sorted_rows(mix.taken().select("doc_id", "taken")) == [
        (1, huge - 82),
        (2, 120),
        (3, 3),
    ]
    assert Counter(row.doc_id for row in mix.documents(docs_df).collect()) == {
        1: 1,
        2: 3,
        3: 3,
    }


@pytest.mark.parametrize("name", ["usual", "other_seed", "greedy"])
def test_sampled_tokens_per_document_equal_segment_totals(plans, name):
    mix = plans[name][1]
    sampled_df = mix.taken().where("taken > 0").groupBy("doc_id").sum("taken")
    assert collect_sorted_rows(sampled_df) == collect_sorted_rows(
        mix.pieces().groupBy("doc_id").sum("tokens")
    )


@pytest.mark.parametrize("small", [1.4, 1.6])
def test_allocates_by_quotient_when_many_sources_round_in_same_direction(spark, small):
    weights = [
        ("big", 6100 - 60 * small),
        *((f"small{n:02}", small) for n in range(60)),
    ]
    rows = [
        (n, random_text(n, 5 if n else 5800), source)
        for n, (source, _) in enumerate(weights)
    ]
    mix = plan_mix(
        frame(spark, DOC_SCHEMA, rows),
        frame(spark, "source string, weight double", weights),
    )
    sampled_rows = mix.taken().collect()
    quotients = [
        (-row.target / (2 * i + 1), row.doc_id)
        for row in sampled_rows
        for i in range(6100)
    ]
    expected = Counter(doc_id for _, doc_id in heapq.nsmallest(6100, quotients))
    assert {row.doc_id: row.taken for row in sampled_rows} == expected


def test_sampling_stops_when_all_sources_are_exhausted(plans):
    assert collect_sampled_rows(plans["greedy"]) == [
        (1, 2, 2, 6.0, 6),
        (2, 1, 1, 3.0, 3),
        (3, 0, 1, 3.0, 0),
    ]


def test_empty_texts_contribute_no_tokens(plans):
    assert collect_sampled_rows(plans["blank"]) == [
        (1, 0, 0, 0.0, 0),
        (2, 0, 0, 0.0, 0),
    ]


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark):
    docs_df = frame(
        spark, "source string", [("é",), (None,), ("a",), ("B",), ("a",), ("",)]
    )
    assert dict(round_robin_weights(docs_df).collect()) == {
        "": 1,
        "B": 2,
        "a": 3,
        "é": 1,
        None: 2,
    }


def test_each_sample_source_meets_token_target(spark, sample_dir):
    source_by_doc_id = {}
    sizes = Counter()
    sampled_tokens = Counter()
    for doc in read_table_rows(sample_dir, "documents"):
        source_by_doc_id[doc["doc_id"]] = doc["source"]
        sizes[doc["source"]] += count_tokens(doc["text"])
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(sizes))}
    targets = reference_token_targets(sizes, weights, sizes.total())
    for row in source_mix(spark, sample_dir).collect():
        source = source_by_doc_id.pop(row.doc_id)
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_tokens[source] += row.taken
    assert not source_by_doc_id and sampled_tokens == pytest.approx(targets, abs=10)


def test_source_mix_token_counts_match_shard_quotas(spark, tmp_path):
    rows = [(n, random_text(n, 1001), "abc"[n % 3]) for n in range(90)]
    frame(spark, DOC_SCHEMA, rows).write.parquet(str(tmp_path / "documents.parquet"))
    with patch.object(
        Mix, "pieces", autospec=True, side_effect=Mix.pieces
    ) as pieces_spy:
        result = source_mix(spark, str(tmp_path)).collect()
    sampled_tokens = [
        sum(row.taken for row in result if row.doc_id % 3 == n) for n in range(3)
    ]
    # Sources a and c tie for the last of the 5,631 blocks.
    assert sampled_tokens == [939 * 16, 1877 * 16, 2815 * 16]

    mix = pieces_spy.call_args.args[0]
    assert collect_sorted_rows(mix.quotas()) == [
        *[(0, "a", 683), (0, "b", 1365), (0, "c", 2048)],
        *[(1, "a", 256), (1, "b", 512), (1, "c", 767)],
    ]
    first_shard = replace(mix, shards=mix.shards.where("shard = 0"))
    assert sum(row.taken for row in first_shard.taken().collect()) == 4096 * 16


def test_only_last_block_per_source_is_partial_by_default(spark):
    docs_df = frame(
        spark, DOC_SCHEMA, [(1, random_text(1, 5000), "hot"), (2, "a", "small")]
    )
    segments_df = plan_mix(
        docs_df, round_robin_weights(docs_df), blocks_per_shard=2
    ).pieces()
    blocks = collect_sorted_rows(
        segments_df.groupBy("shard", "source", "seat").sum("tokens").drop("seat")
    )
    assert blocks == [
        (0, "hot", 2048),
        (0, "hot", 2048),
        (1, "hot", 902),
        (1, "small", 3),
    ]
