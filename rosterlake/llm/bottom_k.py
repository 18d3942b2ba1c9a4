"""Word shingling, bottom-k sketches and pairwise similarity for a bounded number of documents.

A sketch holds the k smallest values of a set under one hash function (Cohen and Kaplan,
"Summarizing data using bottom-k sketches", 2007). Up to the smaller of their two maximums, two
sketches form a uniform sample of the union of their sets. The fraction of that sample present in
both estimates the Jaccard similarity.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_128_digest

from rosterlake.llm.spans import (
    Spans,
    binary_array,
    lengths_to_bounds,
    list_array,
    concat_ranges,
    text_bytes,
    window_hashes,
)

_MATMUL_CHUNK_COLUMNS = 4096


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: Jaccard similarity of at least `percent` on `words`-word shingles.

    Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer than `words` words
    is a single shingle. `miss_rate` bounds the false negative rate of sketches of `sketch_size`
    values for a pair exactly at the threshold. The rate is much lower for more similar pairs, and
    small sets are compared exactly.
    """

    words: int = 5
    percent: int = 75
    sketch_size: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self):
        if min(self.words, self.sketch_size) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words and sketch_size must be positive, and percent from 1 to 100"
            )
        if (1 - self.percent / 100) ** self.sketch_size > self.miss_rate:
            raise ValueError("sketch_size is too small for this percent and miss_rate")

    @cached_property
    def least_estimate(self) -> float:
        """The minimum Jaccard estimate for a candidate pair.

        By the Chernoff bound, a true match falls below it with probability at most `miss_rate`.
        """
        threshold = self.percent / 100
        if threshold == 1:
            return 1.0
        estimates = np.linspace(threshold, 0, 1000, endpoint=False)
        kl_divergence = estimates * np.log(estimates / threshold)
        kl_divergence += (1 - estimates) * np.log((1 - estimates) / (1 - threshold))
        within_miss_rate = self.sketch_size * kl_divergence >= -math.log(self.miss_rate)
        return float(estimates[within_miss_rate].max(initial=estimates[-1]))

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's `n_shingles`, full shingle set `digest` and ascending `sketch`."""
        words = _words(texts)
        padded, starts, counts = self._windows(words.hashes(), words.bounds)
        shingles = window_hashes(padded, self.words).view(np.int64)
        shingle_sets = [
            _distinct(shingles[start : start + n])
            for start, n in zip(starts, counts, strict=True)
        ]
        sizes = np.array([len(values) for values in shingle_sets], np.int64)
        bottom_k = np.concatenate(
            [shingles[:0], *(values[: self.sketch_size] for values in shingle_sets)]
        )
        digests = pa.array(
            [xxh3_128_digest(values) for values in shingle_sets], pa.binary()
        )
        sketches = list_array(bottom_k, np.minimum(sizes, self.sketch_size))
        field_names = ["n_shingles", "digest", "sketch"]
        return pa.StructArray.from_arrays([sizes, digests, sketches], field_names)

    def may_link(self, sketches: pa.ListArray, sizes: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of candidate pairs that pass the set size and sketch filters."""
        values = sketches.flatten().to_numpy()
        lengths = sketches.value_lengths().to_numpy()
        bounds = lengths_to_bounds(lengths)
        overlaps = _pairwise_intersection_sizes(
            np.unique(values, return_inverse=True)[1], lengths
        )
        hash_cutoffs = np.where(
            lengths < sizes, values[bounds[1:] - 1], np.iinfo(np.int64).max
        )
        sample_sizes = np.array(
            [
                sketch.searchsorted(hash_cutoffs, "right")
                for sketch in np.split(values, bounds[1:-1])
            ]
        )
        passes_size_filter = 100 * sizes[:, None] >= self.percent * sizes
        passes_sketch_filter = overlaps >= self.least_estimate * (
            sample_sizes + sample_sizes.T - overlaps
        )
        return passes_sketch_filter & passes_size_filter & passes_size_filter.T

    def links(self, texts: pa.Array) -> np.ndarray:
        """Return the exact near-duplicate adjacency matrix, comparing words rather than hashes."""
        words = _words(texts)
        word_ids = words.values().dictionary_encode().indices.to_numpy() + 1
        padded, starts, counts = self._windows(word_ids, words.bounds)
        windows = sliding_window_view(padded, self.words)[concat_ranges(starts, counts)]
        offsets = np.arange(len(windows) + 1) * self.words * windows.itemsize
        shingles = binary_array(
            windows.ravel().view(np.uint8), offsets
        ).dictionary_encode()
        overlaps = _pairwise_intersection_sizes(shingles.indices.to_numpy(), counts)
        sizes = overlaps.diagonal()
        return (overlaps > 0) & (
            100 * overlaps >= self.percent * (sizes[:, None] + sizes - overlaps)
        )

    def _windows(
        self, values: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word values zero-padded after each text, and per-text window starts and counts."""
        padded = np.insert(values, np.repeat(bounds[1:], self.words), 0)
        lengths = np.diff(bounds)
        counts = np.maximum(lengths - self.words + 1, np.minimum(lengths, 1))
        return padded, bounds[:-1] + self.words * np.arange(len(lengths)), counts


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with its connected component's lowest index."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]


def _words(texts: pa.Array) -> Spans:
    data, bounds = text_bytes(pc.ascii_lower(texts))
    return Spans.runs(data, bounds, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def _distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` on integers."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _pairwise_intersection_sizes(
    elements: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Count the distinct elements shared by each pair of lists concatenated in `elements`.

    Multiplies the incidence matrix by its transpose, using only elements found in multiple lists.
    """
    n_lists = len(lengths)
    flat_indices = _distinct(
        elements.astype(np.int64) * n_lists + np.repeat(np.arange(n_lists), lengths)
    )
    elements, list_ids = np.divmod(flat_indices, n_lists)
    is_shared = np.bincount(elements) > 1
    rows = list_ids[is_shared[elements]]
    columns = (np.cumsum(is_shared) - 1)[elements[is_shared[elements]]]
    overlaps = np.zeros((n_lists, n_lists), np.int64)
    n_columns = int(is_shared.sum())
    for start in range(0, n_columns, _MATMUL_CHUNK_COLUMNS):
        low, high = np.searchsorted(columns, [start, start + _MATMUL_CHUNK_COLUMNS])
        incidence = np.zeros(
            (n_lists, min(n_columns - start, _MATMUL_CHUNK_COLUMNS)), np.float32
        )
        incidence[rows[low:high], columns[low:high] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlaps, np.bincount(list_ids, minlength=n_lists))
    return overlaps
