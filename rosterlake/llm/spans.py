"""Words and other byte spans of text batches, stored as numpy arrays instead of Python strings."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# The longest span whose bytes and length fit into two 64-bit integers.
PACKED_BYTES = 15

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash for each sliding window of `width` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and offsets. Nulls are treated as empty."""
    _, offsets, data = (
        filled := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow array of the slices of `data` between consecutive bounds."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split `values` into consecutive Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(lengths_to_bounds(lengths).astype(np.int32), values)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, plus a few zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    return np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Spans:
    """Sorted byte ranges of `data`; spans `bounds[i]:bounds[i + 1]` belong to text `i`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def each_of(cls, values: pa.Array) -> "Spans":
        """Create one span per value."""
        data, bounds = text_bytes(values)
        return cls(data, bounds[:-1], bounds[1:], np.arange(len(bounds)))

    @classmethod
    def runs(
        cls, data: np.ndarray, bounds: np.ndarray, mask: np.ndarray, *breaks: np.ndarray
    ) -> "Spans":
        """Create spans from runs of true values in `mask`, split at text bounds and `breaks`."""
        continues_run = np.zeros(len(data) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        for positions in (bounds, *breaks):
            continues_run[positions] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, bounds))

    def values(self) -> pa.Array:
        """Return the bytes of each span."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return binary_array(self.data, offsets).take(np.arange(0, len(offsets) - 1, 2))

    def packed(self) -> tuple[np.ndarray, np.ndarray]:
        """Pack each span into two integers. Lossless for spans of up to `PACKED_BYTES` bytes."""
        lengths = np.minimum(self.ends - self.starts, PACKED_BYTES + 1)
        windows = uint64_windows(self.data)
        low = windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        high = windows[self.starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 7)]
        return low, high | (lengths.astype(np.uint64) << 56)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span's full contents."""
        low, high = self.packed()
        hashes = mix64(mix64(low) ^ high)
        long_spans = np.flatnonzero(self.ends - self.starts > PACKED_BYTES)
        data = memoryview(self.data)
        ranges = zip(
            self.starts[long_spans].tolist(),
            self.ends[long_spans].tolist(),
            strict=True,
        )
        hashes[long_spans] = np.fromiter(
            (xxh3_64_intdigest(data[start:end]) for start, end in ranges), np.uint64
        )
        return hashes
