"""Order MinHash fingerprints, whose similarity reflects edit distance as well as shared content.

See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Standard MinHash
treats a text as a set, so it cannot detect reordered or repeated paragraphs. Order MinHash numbers
each occurrence of a k-mer and keeps the smallest few under each hash function in text order.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.functions.columns import ColumnOrName, as_column
from rosterlake.llm.spans import uint64_windows, mix64, text_bytes
from rosterlake.llm.workers import map_texts

_DIGITS_PER_TUPLE = 8
# Pads texts at both ends. UTF-8 never uses this byte.
_PADDING = 0xFF
# Number of k-mers ranked at once, small enough for their hashes to fit in the CPU cache.
_KMERS_PER_BLOCK = 2048


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprints with `tuples` hashes, each over `tuple_size` k-mers of `kmer_bytes` UTF-8 bytes."""

    kmer_bytes: int = 8
    tuple_size: int = 2
    tuples: int = 64
    seed: int = 0

    def __post_init__(self):
        if (
            not 1 <= self.kmer_bytes <= 8
            or not 1 <= self.tuple_size <= 16
            or self.tuples < 1
        ):
            raise ValueError(
                "take k-mers of 1 to 8 bytes, and 1 or more tuples of 1 to 16 k-mers"
            )

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the fingerprint of the full text as a fixed-length hex string.

        The result depends only on the text, so equal texts have equal fingerprints. Null is
        treated as empty. Texts are padded so that even an empty string has enough k-mers.
        """
        return map_texts(self.of_texts, as_column(text), "string")

    def likeness(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Return the fraction of matching tuples (0 to 1), or null if either fingerprint is null."""
        left, right = (as_column(col).cast("binary") for col in (left, right))
        matches = [
            (
                left.substr(i, _DIGITS_PER_TUPLE) == right.substr(i, _DIGITS_PER_TUPLE)
            ).cast("int")
            for i in range(1, self.tuples * _DIGITS_PER_TUPLE, _DIGITS_PER_TUPLE)
        ]
        return (
            F.aggregate(F.array(*matches), F.lit(0), lambda acc, x: acc + x)
            / self.tuples
        )

    def of_texts(self, texts: pa.Array) -> pa.Array:
        """Compute fingerprints for an in-memory Arrow array of texts."""
        data, bounds = text_bytes(texts)
        min_kmers = np.empty((len(texts), self.tuples, self.tuple_size), np.uint64)
        for row in range(len(texts)):
            kmers = self._numbered_kmers(data[bounds[row] : bounds[row + 1]])
            min_kmers[row] = kmers[
                np.sort(self._smallest(kmers.astype(np.uint32)), axis=1)
            ]
        hashes = np.zeros(min_kmers.shape[:2], np.uint64)
        for i in range(self.tuple_size):
            hashes = mix64(hashes ^ min_kmers[:, :, i])
        return pa.array(
            [row.tobytes().hex() for row in hashes.astype(">u4")], pa.string()
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One odd multiplier per tuple, used to permute the ranking of well-mixed hashes."""
        seeds = mix64(np.full(self.tuples, self.seed % 2**64, np.uint64))
        return (
            mix64(seeds + np.arange(self.tuples, dtype=np.uint64)).astype(np.uint32)[
                :, None
            ]
            | 1
        )

    def _numbered_kmers(self, text: np.ndarray) -> np.ndarray:
        """Hash the k-mer at each position together with its number of earlier occurrences."""
        padding = np.full(max(self.kmer_bytes - 1, self.tuple_size), _PADDING, np.uint8)
        padded = np.concatenate([padding, text, padding])
        count = len(padded) - self.kmer_bytes + 1
        kmers = mix64(
            uint64_windows(padded)[:count] & np.uint64((1 << 8 * self.kmer_bytes) - 1)
        )
        # With the position in the low bits, a plain sort is stable and much faster than argsort.
        bits = count.bit_length()
        positions = np.arange(count, dtype=np.uint64)
        keys = np.sort((kmers >> bits << bits) | positions)
        order = (keys & ((1 << bits) - 1)).view(np.int64)
        grouped = kmers[order]
        run_starts = positions.copy()
        run_starts[1:] *= grouped[1:] != grouped[:-1]
        kmers[order] = mix64(grouped + positions - np.maximum.accumulate(run_starts))
        return kmers

    def _smallest(self, kmers: np.ndarray) -> np.ndarray:
        """Return the positions of the `tuple_size` smallest k-mers under each hash function."""
        if len(kmers) < 2 * _KMERS_PER_BLOCK:
            return self._smallest_in_block(kmers)
        blocks = np.array_split(np.arange(len(kmers)), len(kmers) // _KMERS_PER_BLOCK)
        block_candidates = [
            block[self._smallest_in_block(kmers[block])] for block in blocks
        ]
        candidates = np.unique(np.concatenate(block_candidates))
        return candidates[self._smallest_in_block(kmers[candidates])]

    def _smallest_in_block(self, kmers: np.ndarray) -> np.ndarray:
        ranks = self._multipliers * kmers
        positions = np.empty((self.tuples, self.tuple_size), np.int64)
        for i in range(self.tuple_size):
            positions[:, i] = ranks.argmin(axis=1)
            ranks[np.arange(self.tuples), positions[:, i]] = np.iinfo(np.uint32).max
        return positions
