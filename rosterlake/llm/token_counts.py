"""Exact token counts using a two-tier map-side lookup.

A broadcast hash table stores token counts for the corpus's frequent pre-tokens. Only misses go
to the tokenizer, through a per-worker cache. Pre-tokens are never shuffled.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.spans import PACKED_BYTES, Spans, lengths_to_bounds, mix64
from rosterlake.llm.vocabulary import Vocabulary, pre_tokens
from rosterlake.llm.workers import Batches, map_batches, map_texts, split_batches
from rosterlake.sources.scratch import materialize_with_metric, short_lived

_COUNTS_SCHEMA = pa.schema([("pre_token", pa.binary()), ("uses", pa.int64())])
_COUNTS_DDL = "pre_token binary, uses bigint"
_BATCHES_PER_MERGE = 16
_UNKNOWN = -1


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, table_entries: int = 1 << 16
) -> DataFrame:
    """Add `n_tokens`, the token count of the full `text`, excluding added special tokens.

    Null or empty texts have zero tokens. Each row is counted independently, including duplicates.
    Other columns pass through, but an existing `n_tokens` is replaced. `table_entries` caps the
    size of the broadcast table (under 80 bytes per entry) and does not affect the counts.
    """
    frequent = frequent_pre_tokens(docs, table_entries)
    table = LengthTable(frequent, _encoded_lengths(vocabulary, frequent))
    broadcast = docs.sparkSession.sparkContext.broadcast((table, vocabulary))

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_count_tokens_per_text(texts, *broadcast.value))

    return docs.withColumn(
        "n_tokens", map_texts(count_batch, docs["text"], "bigint", 1 << 22)
    )


class LengthTable:
    """Token counts of short pre-tokens, in an open-addressing hash table of three flat arrays.

    Keys are the pre-tokens' raw bytes, so hash collisions cannot cause false hits.
    """

    def __init__(self, pieces: pa.Array, lengths: np.ndarray):
        capacity = 2 << max(len(pieces) - 1, 0).bit_length()
        self._low, self._high = np.zeros((2, capacity), np.uint64)
        self._lengths = np.full(capacity, _UNKNOWN, np.int16)
        low, high = Spans.each_of(pieces).packed()
        for entry, slot in enumerate(self._first_slots(low, high).tolist()):
            while self._lengths[slot] != _UNKNOWN:
                slot = (slot + 1) % capacity
            self._low[slot], self._high[slot] = low[entry], high[entry]
            self._lengths[slot] = lengths[entry]

    def lookup(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or -1 if it is not in the table."""
        low, high = Spans.each_of(pieces).packed()
        lengths = np.full(len(pieces), _UNKNOWN, np.int64)
        pending = np.arange(len(pieces))
        slots = self._first_slots(low, high)
        while len(pending):
            hit = (self._low[slots] == low[pending]) & (
                self._high[slots] == high[pending]
            )
            lengths[pending[hit]] = self._lengths[slots[hit]]
            collided = ~hit & (self._lengths[slots] != _UNKNOWN)
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._lengths)
        return lengths

    def _first_slots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return (mix64(mix64(low) ^ high) % len(self._lengths)).astype(np.int64)


def frequent_pre_tokens(docs: DataFrame, entries: int) -> pa.Array:
    """Return the approximate top `entries` short pre-tokens by frequency across all texts.

    Each task counts pre-tokens in bounded memory and materializes its top counts. A tree
    reduction then merges these partial counts into one result.
    """
    count_partition = partial(_count_pre_tokens, entries=entries)
    counts = map_batches(
        docs.select(docs["text"].cast("string")), count_partition, _COUNTS_DDL
    )
    with short_lived():
        while True:
            counts, n_rows = materialize_with_metric(counts, F.count("*"))
            n_partitions = math.ceil(n_rows / max(entries * _BATCHES_PER_MERGE, 1))
            merge = partial(_merge_counts, entries=entries)
            counts = map_batches(
                counts.coalesce(max(n_partitions, 1)), merge, _COUNTS_DDL
            )
            if n_partitions <= 1:
                return counts.toArrow()["pre_token"].combine_chunks()


def _count_pre_tokens(batches: Batches, entries: int) -> Batches:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        pieces, _ = pre_tokens(batch["text"])
        columns = [
            pieces.dictionary.cast(pa.binary()),
            np.bincount(pieces.indices.to_numpy()),
        ]
        is_short = pc.less_equal(pc.binary_length(pieces.dictionary), PACKED_BYTES)
        return pa.record_batch(columns, _COUNTS_SCHEMA).filter(is_short)

    return _merge_counts(map(count_batch, split_batches(batches, 1 << 22)), entries)


def _merge_counts(tallies: Batches, entries: int) -> Batches:
    def merge_top_k(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(batches, _COUNTS_SCHEMA).group_by(
            "pre_token", use_threads=False
        )
        totals = grouped.aggregate([("uses", "sum")]).rename_columns(
            _COUNTS_SCHEMA.names
        )
        return totals.take(
            np.argsort(-totals["uses"].to_numpy())[:entries]
        ).to_batches()

    buffer = []
    for batch in tallies:
        buffer.append(batch)
        if sum(map(len, buffer)) > 8 * entries:
            buffer = merge_top_k(buffer)
    yield from merge_top_k(buffer)


def _encoded_lengths(vocabulary: Vocabulary, pieces: pa.Array) -> np.ndarray:
    byte_lengths = pc.binary_length(vocabulary.encode_pre_tokens(pieces)).to_numpy()
    return byte_lengths // vocabulary.id_type.itemsize


def _count_tokens_per_text(
    texts: pa.Array, table: LengthTable, vocabulary: Vocabulary
) -> np.ndarray:
    pieces, bounds = pre_tokens(texts)
    lengths = table.lookup(pieces.dictionary)
    misses = np.flatnonzero(lengths == _UNKNOWN)
    lengths[misses] = _encoded_lengths(vocabulary, pieces.dictionary.take(misses))
    return np.diff(lengths_to_bounds(lengths[pieces.indices.to_numpy()])[bounds])
