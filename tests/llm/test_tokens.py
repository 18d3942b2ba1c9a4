"""Check token counts and shards against reference tokenizers applied to full texts."""

import base64
import json
import os
import pickle
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterlake.llm.permutation import permute
from rosterlake.llm.queries import (
    COUNTING_VOCABULARY,
    TRAINING_VOCABULARY,
    document_token_counts,
)
from rosterlake.llm.token_counts import LengthTable, count_tokens, frequent_pre_tokens
from rosterlake.llm.token_shards import (
    Manifest,
    read_sequences,
    shard_path,
    write_token_shards,
)
from rosterlake.llm.vocabulary import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    random_text,
    with_clashes,
)
from tests.support import physical_plan, collect_sorted_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *" \n\t\r.,!'sa1Σ<|\u0301  \u3000\u0085\x1c",
    "'ll",
    "<|endoftext|>",
    "  ",
]

cached_vocabulary = cache(Vocabulary)


@cache
def library(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    if path.suffix == ".json":
        tokenizer = Tokenizer.from_file(str(path))
        return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize(
    "name", [COUNTING_VOCABULARY, TRAINING_VOCABULARY, "byte_bpe_50k.json"]
)
@settings(max_examples=400)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_pre_token_encoding_matches_reference_tokenizer(name, texts):
    ids, offsets = cached_vocabulary(name).encode(pa.array(texts))
    expected = [
        [*library(name)(text), cached_vocabulary(name).end_of_text] for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_next_text_does_not_split_trailing_whitespace():
    name = "byte_bpe_50k.json"
    texts = ["", "\n\n", "0", "a\n\n", None, "b", ""]
    ids, offsets = cached_vocabulary(name).encode(pa.array(texts))
    expected = [
        [*library(name)(text), cached_vocabulary(name).end_of_text] for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_encodes_very_long_whitespace_run():
    ids, _ = cached_vocabulary(TRAINING_VOCABULARY).encode(
        pa.array([" " * 2_000_000 + "x"])
    )
    assert len(ids) > 1000


def test_pickled_vocabulary_excludes_cache():
    vocabulary = cached_vocabulary(COUNTING_VOCABULARY)
    initial_size = len(pickle.dumps(vocabulary))
    vocabulary.encode(pa.array([random_text(0, 5000)]))
    assert len(pickle.dumps(vocabulary)) == initial_size


def test_rejects_context_dependent_tokenizer(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="each word on its own"):
        Vocabulary("prefixed.json", str(tmp_path))


def test_length_table_matches_exact_keys_only():
    known = [b"a", b"a\x00", b"fifteen letters", *(b"%d" % i for i in range(500))]
    table = LengthTable(pa.array(known), np.arange(len(known)))
    unknown = [b"b", b"a\x00\x00", b"fifteen letters!", b"fifteen letterz", b"500"]
    assert table.lookup(pa.array(known + unknown)).tolist() == [
        *range(len(known)),
        *[-1] * 5,
    ]


def test_frequent_pre_tokens_are_merged_over_multiple_levels(spark):
    rows = [
        (doc_id, f"{random_text(doc_id, 5)}{' often' * 3} twice twice")
        for doc_id in range(40)
    ]
    pre_tokens = frequent_pre_tokens(documents(spark, rows).repartition(40), entries=2)
    assert pre_tokens.to_pylist() == [b" often", b" twice"]


@pytest.mark.parametrize("entries", [0, 50])
def test_edge_case_token_counts_are_independent_of_lookup_table_size(spark, entries):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 30_000)]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs_df = with_clashes(documents(spark, rows)).withColumnRenamed(
        "score", "n_tokens"
    )
    counts_df = count_tokens(docs_df, cached_vocabulary(COUNTING_VOCABULARY), entries)
    assert counts_df.columns == docs_df.columns
    expected = [
        (doc_id, len(library(COUNTING_VOCABULARY)(text))) for doc_id, text in rows
    ]
    assert Counter(
        collect_sorted_rows(counts_df.select("doc_id", "n_tokens"))
    ) == Counter(expected)


def test_counts_sample_tokens_without_shuffle(spark, sample_dir):
    counts_df = document_token_counts(spark, sample_dir)
    assert "Exchange" not in physical_plan(counts_df)
    expected = []
    for doc in read_table_rows(sample_dir, "documents"):
        n_tokens = len(library(COUNTING_VOCABULARY)(doc["text"]))
        expected.append(
            (doc["doc_id"], len(doc["text"].encode()), n_tokens, n_tokens > 2048)
        )
    assert collect_sorted_rows(counts_df) == sorted(expected)


ROWS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, *(random_text(seed, 3 * seed) for seed in range(60))]
    ),
    *[(7, "a repeated row")] * 30,
    (None, "no id"),
]


def write(docs_df, folder, seed=0):
    vocab = cached_vocabulary(TRAINING_VOCABULARY)
    return write_token_shards(
        docs_df, str(folder), vocab, 64, sequences_per_shard=200, seed=seed
    )


@pytest.fixture(scope="module")
def shards(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("token shards")
    index_df = write(with_clashes(documents(spark, ROWS)).repartition(3), folder)
    return str(folder), sorted(index_df.collect())


def test_shards_contain_each_document_exactly_once(shards):
    folder, index = shards
    manifest = Manifest.of(folder)
    sequences = np.array(list(read_sequences(folder)))
    slots = permute(np.arange(manifest.sequences), manifest.sequences, manifest.seed)
    tokens, doc_ids = [], []
    for slot in slots:
        tokens += sequences[slot][: index[slot].n_tokens].tolist()
        lengths = np.diff([*index[slot].doc_starts, index[slot].n_tokens])
        doc_ids += np.repeat(index[slot].doc_ids, lengths).tolist()
    ends = np.flatnonzero(np.array(tokens) == manifest.end_of_text)
    actual = [
        (doc_ids[a + 1], *tokens[a + 1 : b])
        for a, b in zip([-1, *ends], ends, strict=False)
    ]
    expected = [(doc_id, *library(TRAINING_VOCABULARY)(text)) for doc_id, text in ROWS]
    assert Counter(actual) == Counter(expected)
    duplicate_positions = [
        i for i, document in enumerate(actual) if document == expected[-2]
    ]
    assert duplicate_positions[-1] - duplicate_positions[0] > 60


def test_index_offsets_and_checksums_match_shards(shards):
    folder, index = shards
    assert [row.slot for row in index] == list(range(Manifest.of(folder).sequences))
    assert Manifest.of(folder).shards > 2
    for row in index:
        content = Path(shard_path(folder, row.shard)).read_bytes()
        assert zlib.crc32(content[row.byte_offset : row.byte_offset + 128]) == row.crc32


@pytest.mark.parametrize("slot", [1, 199, 200, 333, 10**6])
def test_reading_resumes_at_any_slot(shards, slot):
    sequences = [sequence.tolist() for sequence in read_sequences(shards[0])]
    assert [
        sequence.tolist() for sequence in read_sequences(shards[0], slot)
    ] == sequences[slot:]


@pytest.mark.parametrize("seed, same", [(0, True), (1, False)])
def test_sequence_order_depends_on_seed_not_partitioning(
    spark, shards, tmp_path, seed, same
):
    index_df = write(documents(spark, ROWS[::-1]).repartition(5), tmp_path, seed)
    assert (sorted(index_df.collect()) == shards[1]) == same


def test_completed_shards_are_not_overwritten(spark, shards):
    with pytest.raises(FileExistsError):
        write(documents(spark, ROWS), shards[0])


def test_empty_input_produces_readable_empty_output(spark, tmp_path):
    assert write(documents(spark, []), tmp_path).count() == 0
    assert list(read_sequences(str(tmp_path))) == []
