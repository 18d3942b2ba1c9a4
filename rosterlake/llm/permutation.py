"""A keyed permutation of any integer range, computed without a lookup table.

Uses a Feistel network over the next power of four, with cycle-walking to stay inside the range
(Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
"""

import numpy as np

from rosterlake.llm.spans import mix64

_FEISTEL_ROUNDS = 6


def permute(indices: np.ndarray, domain_size: int, seed: int) -> np.ndarray:
    """Map `indices` through the permutation of `range(domain_size)` determined by `seed`."""
    half_bits = max(((domain_size - 1).bit_length() + 1) // 2, 1)
    round_keys = mix64(
        mix64(np.full(_FEISTEL_ROUNDS, seed % 2**64, np.uint64))
        + np.arange(_FEISTEL_ROUNDS, dtype=np.uint64)
    )
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(permuted))
    while len(pending):
        permuted[pending] = _feistel(permuted[pending], half_bits, round_keys)
        pending = pending[permuted[pending] >= domain_size]
    return permuted.astype(np.int64)


def _feistel(values: np.ndarray, half_bits: int, round_keys: np.ndarray) -> np.ndarray:
    mask = (1 << half_bits) - 1
    left, right = values >> half_bits, values & mask
    for key in round_keys:
        left, right = right, left ^ (mix64(right ^ key) & mask)
    return (left << half_bits) | right
