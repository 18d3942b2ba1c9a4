"""Detect benchmark contamination in training documents, including edited or reworded items.

The first pass counts each benchmark n-gram in the corpus and selects the rare ones as seeds. The
second pass does a map-side join of document n-grams to benchmark n-grams, then aligns the passage
around each cluster of hits with its item. A cluster without enough seeds is pruned only if its
words cannot reach the score threshold, so a document's results are independent of the other
documents. Documents are never shuffled.

Each word starts a contiguous (*solid*) n-gram and a *gapped* n-gram, which skips a word before its
last (Ma, Tromp and Li, "PatternHunter", 2002). Gapped n-grams can still match after edits that
leave no n consecutive words unchanged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rosterlake.llm.alignment import GAP, MATCH, MISMATCH, align
from rosterlake.llm.offsets import with_offsets
from rosterlake.llm.spans import (
    Spans,
    lengths_to_bounds,
    mix64,
    concat_ranges,
    text_bytes,
    window_hashes,
)
from rosterlake.llm.workers import Batches, map_batches, map_texts, split_batches
from rosterlake.sources.scratch import materialize

_LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.int64(),
        "similarity": pa.float64(),
        "start_char": pa.int64(),
        "end_char": pa.int64(),
    }
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pN\pM]"
_WORD_BYTES = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))
# UTF-8 lead bytes of kana and Chinese characters. Each such character is tokenized as one word.
_UNSPACED_FIRST, _UNSPACED_LAST = 0xE3, 0xE9

# An n-gram is rare if its count or its relative frequency is at or below these thresholds.
_RARE_COUNT, _RARE_SHARE = 10, 1e-6
# In each sliding window, n-grams with a count within this factor of the minimum are also seeds.
_SEED_WINDOW, _SEED_FACTOR = 3, 4
# Maximum hits per batch of items, excluding the hits of the batch's last item.
_HITS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a passage as a leak of an item, ignoring case and punctuation.

    A matching word scores 2; a substitution, insertion or deletion scores -1. A passage is a leak
    if it reaches `similarity` times the item's maximum score, so 0.5 allows a third of the words
    to be substituted. The threshold is clamped between the scores of `fewest_words` and
    `plenty_words` matches. Items shorter than `fewest_words` must match exactly, and items shorter
    than `seed_words` are ignored.
    """

    seed_words: int = 3
    similarity: float = 0.5
    fewest_words: int = 8
    plenty_words: int = 13

    def least_score(self, num_words: int) -> float:
        """Return the minimum score that counts as a leak for an item of `num_words` words."""
        min_matches = max(
            self.similarity * num_words, min(num_words, self.fewest_words)
        )
        return MATCH * min(min_matches, self.plenty_words)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = 1 << 23,
) -> DataFrame:
    """Return one row for each matching pair of document and benchmark item.

    The output has only `doc_id`, `item_id` and the best passage's `score`, `similarity` (the score
    normalized from 0 to 1) and code point range [`start_char`, `end_char`). Ties go to the first
    passage. Texts are searched in full. Null and empty texts never match, null IDs are preserved,
    and duplicate documents or items produce duplicate rows.

    Items are broadcast in blocks of `block_bytes`, and the corpus is scanned twice per block.
    """
    leak_cols = _leak_columns(docs, items, rule, block_bytes)
    return reduce(
        DataFrame.union, (docs.select("doc_id", F.inline(leaks)) for leaks in leak_cols)
    )


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = 1 << 23,
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving other rows and all columns intact."""
    clean_df = docs
    for i, leaks in enumerate(_leak_columns(docs, items, rule, block_bytes)):
        # Materialize between blocks so that a task does not need every broadcast at once.
        clean_df = (materialize(clean_df) if i else clean_df).where(F.size(leaks) == 0)
    return clean_df


def _leak_columns(
    docs: DataFrame, items: DataFrame, rule: LeakRule, block_bytes: int
) -> Iterator[Column]:
    """Yield one array column per block of items, holding the leaks found in `text`."""
    return_type = from_arrow_type(pa.list_(_LEAK_TYPE)).simpleString()
    for block in _split_into_blocks(items, block_bytes):
        index = _BenchmarkIndex(block, rule)
        index.choose_seeds(*_count_corpus_ngrams(docs, index.all_grams, rule))
        index_bc = docs.sparkSession.sparkContext.broadcast(index)
        yield map_texts(
            partial(_search_leaks, benchmark=index_bc), F.col("text"), return_type
        )


def _split_into_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield one or more blocks of items, each exceeding `block_bytes` by at most one item."""
    items = items.select(items["item_id"].cast("bigint"), items["text"].cast("string"))
    size = F.octet_length("text")
    sort_keys = ["item_id", "text"]
    offsets_df, total_bytes = with_offsets(
        items.where("text != ''"), "offset", size, sort_keys
    )
    offsets_df = materialize(offsets_df)
    for start in range(0, max(total_bytes, 1), block_bytes):
        yield offsets_df.where(
            F.col("offset").between(start, start + block_bytes - 1)
        ).toArrow()


class _TokenizedTexts:
    """Normalized words of a batch of texts. `grams` holds contiguous, then gapped n-gram hashes."""

    def __init__(self, texts: pa.Array, n: int):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
        )
        data, self._text_starts = text_bytes(normalized)
        is_word_byte = np.frombuffer(data.tobytes().translate(_WORD_BYTES), bool)
        cjk_starts = np.flatnonzero(
            (data >= _UNSPACED_FIRST) & (data <= _UNSPACED_LAST)
        )
        self._spans = Spans.runs(
            data, self._text_starts, is_word_byte, cjk_starts, cjk_starts + 3
        )
        self.bounds, self.hashes = self._spans.bounds, self._spans.hashes()
        contiguous = window_hashes(self.hashes, n)
        last_words = self.hashes[n:]
        gapped = (
            mix64(window_hashes(self.hashes, max(n - 1, 1))[: len(last_words)])
            ^ last_words
        )
        self.grams = np.concatenate([contiguous, gapped])
        self.solid_grams = len(contiguous)
        self._width = n

    def locate(
        self, gram_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's first word position, text index and whether it ends in that text."""
        is_gapped = gram_indices >= self.solid_grams
        positions = gram_indices - is_gapped * self.solid_grams
        text_ids = np.searchsorted(self.bounds, positions, "right") - 1
        return (
            positions,
            text_ids,
            positions + self._width + is_gapped <= self.bounds[text_ids + 1],
        )

    def code_points(self, text_id: int, start: int, end: int) -> tuple[int, int]:
        """Convert the word range [`start`, `end`) to code point offsets within its text."""
        data = self._spans.data[self._text_starts[text_id] : self._spans.ends[end - 1]]
        is_lead_byte = (data & 0xC0) != 0x80
        start_byte = self._spans.starts[start] - self._text_starts[text_id]
        return np.count_nonzero(is_lead_byte[:start_byte]), np.count_nonzero(
            is_lead_byte
        )


class _NgramSet:
    """Sorted n-gram hashes with a bitmap prefilter that quickly rejects most non-members."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        bits = len(self.hashes).bit_length() + 4
        self._shift = 64 - bits
        self._marked = np.zeros(1 << bits, bool)
        self._marked[self.hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions of the matching hashes and their indices in the set."""
        positions = np.flatnonzero(self._marked[(hashes >> self._shift).view(np.int64)])
        gram_ids = np.searchsorted(self.hashes, hashes[positions], "right") - 1
        found = self.hashes[gram_ids] == hashes[positions]
        return positions[found], gram_ids[found]


class _BenchmarkIndex:
    """Word hashes and an inverted n-gram index for one block of benchmark items."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        tokens = _TokenizedTexts(items["text"].combine_chunks(), rule.seed_words)
        _, item_indices, in_bounds = tokens.locate(np.arange(len(tokens.grams)))
        self.rule = rule
        self.ids = items["item_id"].to_pylist()
        self.words = tokens.hashes
        self.bounds = tokens.bounds
        self.all_grams = tokens.grams[in_bounds]
        self._owners = item_indices[in_bounds]
        self._is_gapped = np.flatnonzero(in_bounds) >= tokens.solid_grams

    def choose_seeds(self, counts: np.ndarray, total: int) -> None:
        """Index all n-grams, marking as seeds those whose corpus count is low or near a local minimum.

        The local rule keeps seeds for items that leaked so often that none of their n-grams is rare.
        """
        # Zero-pad between (item, n-gram type) groups so one cannot raise another's threshold.
        groups = self._owners + self._is_gapped * len(self.ids)
        slots = np.arange(len(counts)) + (groups + 1) * _SEED_WINDOW
        padded = np.zeros(
            len(counts) + 2 * (len(self.ids) + 1) * _SEED_WINDOW, np.int64
        )
        padded[slots] = counts
        minima = sliding_window_view(padded, _SEED_WINDOW).min(axis=1)
        local_min = sliding_window_view(minima, _SEED_WINDOW).max(axis=1)[
            slots - _SEED_WINDOW + 1
        ]
        is_short = np.bincount(groups)[groups] < _SEED_WINDOW
        threshold = np.maximum(
            _SEED_FACTOR * local_min, max(_RARE_COUNT, _RARE_SHARE * total)
        )
        is_seed = is_short | (counts <= threshold)
        self._grams = _NgramSet(self.all_grams)
        gram_items = np.stack([self._grams.find(self.all_grams)[1], self._owners])
        (gram_ids, self._items), postings = np.unique(
            gram_items, axis=1, return_inverse=True
        )
        self._is_seed = (
            np.bincount(postings.ravel()[is_seed], minlength=len(gram_ids)) > 0
        )
        self._lists = lengths_to_bounds(np.bincount(gram_ids))
        self._hits_needed = np.minimum(
            np.bincount(self._items, minlength=len(self.ids)), 2
        )
        del self.all_grams, self._owners, self._is_gapped

    def words_of(self, item: int) -> np.ndarray:
        """Return the word hashes of an item."""
        return self.words[self.bounds[item] : self.bounds[item + 1]]

    def passages(self, tokens: _TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, start word, end word) where two hits of an item are close.

        Clusters with fewer than two seeds are usually common phrases, and are pruned if they
        cannot reach the score threshold.
        """
        for items, gram_indices, is_seed in self._hits(tokens):
            positions, text_ids, _ = tokens.locate(gram_indices)
            order = np.lexsort((positions, items))
            items = items[order]
            positions = positions[order]
            text_ids = text_ids[order]
            radius = 2 * (self.bounds[items + 1] - self.bounds[items])
            is_cluster_start = np.ones(len(items), bool)
            is_cluster_start[1:] = (np.diff(items) != 0) | (np.diff(text_ids) != 0)
            is_cluster_start[1:] |= np.diff(positions) > radius[1:]
            starts = np.flatnonzero(is_cluster_start)
            hits = np.diff(starts, append=len(items))
            seed_cumsum = lengths_to_bounds(is_seed[order])
            eligible = hits >= self._hits_needed[items[starts]]
            for first, last in zip(
                starts[eligible], (starts + hits - 1)[eligible], strict=True
            ):
                text_id, item = text_ids[first], items[first]
                start = max(positions[first] - radius[first], tokens.bounds[text_id])
                end = min(positions[last] + radius[first], tokens.bounds[text_id + 1])
                is_seeded = (
                    seed_cumsum[last + 1] - seed_cumsum[first]
                    >= self._hits_needed[item]
                )
                if is_seeded or self._may_be_copy(item, tokens.hashes[start:end]):
                    yield text_id, item, start, end

    def _hits(
        self, tokens: _TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each hit's item, index in `tokens.grams` and seed flag, in batches of items.

        A phrase common to both the texts and the items has too many hits to hold in memory at once.
        """
        gram_indices, gram_ids = self._grams.find(tokens.grams)
        *_, in_bounds = tokens.locate(gram_indices)
        gram_indices = gram_indices[in_bounds][np.argsort(gram_ids[in_bounds])]
        gram_ids, counts = np.unique(gram_ids[in_bounds], return_counts=True)
        lengths = self._lists[gram_ids + 1] - self._lists[gram_ids]
        postings = concat_ranges(self._lists[gram_ids], lengths)
        items = self._items[postings]
        is_seed = self._is_seed[postings]
        starts = np.repeat(lengths_to_bounds(counts)[:-1], lengths)
        counts = np.repeat(counts, lengths)
        batch_ids = (
            lengths_to_bounds(np.bincount(items, counts).astype(np.int64))[items]
            // _HITS_AT_ONCE
        )
        for batch_id in np.unique(batch_ids):
            batch = np.flatnonzero(batch_ids == batch_id)
            hits = np.repeat(batch, counts[batch])
            yield items[hits], gram_indices[
                concat_ranges(starts[batch], counts[batch])
            ], is_seed[hits]

    def _may_be_copy(self, item: int, passage: np.ndarray) -> bool:
        """Check whether the passage reaches the threshold if every shared word counts as a match."""
        item_words = np.sort(self.words_of(item))
        is_shared = (
            item_words[np.searchsorted(item_words, passage, "right") - 1] == passage
        )
        scores = lengths_to_bounds(np.where(is_shared, MATCH, max(MISMATCH, GAP)))
        return (scores - np.minimum.accumulate(scores)).max() >= self.rule.least_score(
            len(item_words)
        )


def _count_corpus_ngrams(
    docs: DataFrame, grams: np.ndarray, rule: LeakRule
) -> tuple[np.ndarray, int]:
    """Return the corpus count of each n-gram and the total word count."""
    gram_set = _NgramSet(grams)
    gram_set_bc = docs.sparkSession.sparkContext.broadcast(gram_set)

    def count_partition(batches: Batches) -> Batches:
        # The extra counter at the end holds the total word count.
        counts = np.zeros(len(gram_set_bc.value.hashes) + 1, np.int64)
        for batch in split_batches(batches):
            tokens = _TokenizedTexts(batch["text"], rule.seed_words)
            gram_indices, gram_ids = gram_set_bc.value.find(tokens.grams)
            *_, in_bounds = tokens.locate(gram_indices)
            np.add.at(counts, gram_ids[in_bounds], 1)
            counts[-1] += len(tokens.hashes)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"number": seen_ids, "uses": counts[seen_ids]})

    texts = docs.select(docs["text"].cast("string"))
    partial_counts = map_batches(texts, count_partition, "number bigint, uses bigint")
    totals = partial_counts.groupBy("number").agg(F.sum("uses").alias("uses")).toArrow()
    gram_set_bc.destroy()
    counts = np.zeros(len(gram_set.hashes) + 1, np.int64)
    counts[totals["number"].to_numpy()] = totals["uses"].to_numpy()
    return counts[gram_set.find(grams)[1]], int(counts[-1])


def _search_leaks(texts: pa.Array, benchmark: Broadcast) -> pa.Array:
    index: _BenchmarkIndex = benchmark.value
    tokens = _TokenizedTexts(texts, index.rule.seed_words)
    best = {}
    for text_id, item, start, end in index.passages(tokens):
        item_words = index.words_of(item)
        score, match_start, match_end = align(item_words, tokens.hashes[start:end])
        if (
            score >= index.rule.least_score(len(item_words))
            and score > best.get((text_id, item), [0])[0]
        ):
            char_span = tokens.code_points(
                text_id, start + match_start, start + match_end
            )
            best[text_id, item] = score, score / (MATCH * len(item_words)), *char_span
    leaks = [[] for _ in range(len(texts))]
    for (text_id, item), passage in best.items():
        leaks[text_id].append((index.ids[item], *passage))
    return pa.array(leaks, pa.list_(_LEAK_TYPE))
