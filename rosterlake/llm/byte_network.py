"""A small byte-level convolutional text classifier and its training loop, in NumPy.

Each text is split into overlapping chunks, and each chunk passes through a byte embedding, a 1D
convolution and max pooling. The mean and maximum activations over all chunks feed one logistic
unit, which captures both document-wide and local defects at any text length.

The filters are too narrow to detect repeated words, so each byte has two embeddings: one for
positions that repeat a recent byte sequence, and one for all other positions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from rosterlake.llm.spans import lengths_to_bounds, concat_ranges, text_bytes

_STRIDE, _OVERLAP = 256, 32
_FILTER_BYTES = 8
_EMBEDDING_SIZE = 8
_FILTERS = 32
# A byte is a repeat if the 4-gram starting at it also starts at most this many bytes earlier.
_REPEAT_LOOKBACK = 24
_ECHO, _PADDING, _SYMBOLS = 256, 512, 513
_CHUNKS_PER_MATMUL = 8
_CHUNKS_PER_BLOCK = 256
_LABEL_SMOOTHING = 0.02


@dataclass(frozen=True)
class Chunks:
    """One row of symbols per chunk. Text `i` has rows `bounds[i]:bounds[i + 1]`, at least one."""

    symbols: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Chunks":
        """Split texts into chunks. The last is right-aligned, so only short texts need padding."""
        data, offsets = text_bytes(texts)
        width = _STRIDE + _OVERLAP
        lengths = np.diff(offsets)
        max_starts = np.maximum(lengths - width, 0)
        counts = -(-max_starts // _STRIDE) + 1
        text_ids = np.repeat(np.arange(len(lengths)), counts)
        chunk_indices = concat_ranges(np.zeros_like(counts), counts)
        starts = offsets[text_ids] + np.minimum(
            chunk_indices * _STRIDE, max_starts[text_ids]
        )
        windows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)
        symbols = np.empty((len(starts), width), np.uint16)
        for block_start in range(0, len(starts), _CHUNKS_PER_BLOCK):
            block = slice(block_start, block_start + _CHUNKS_PER_BLOCK)
            symbols[block] = _encode_symbols(
                windows[starts[block]], lengths[text_ids[block]]
            )
        return cls(symbols, lengths_to_bounds(counts))

    def take(self, text_ids: np.ndarray) -> "Chunks":
        """Return the chunks of the texts at the given indices."""
        counts = np.diff(self.bounds)[text_ids]
        return Chunks(
            self.symbols[concat_ranges(self.bounds[text_ids], counts)],
            lengths_to_bounds(counts),
        )


@dataclass(frozen=True)
class ByteNetwork:
    """Network weights (about 25 kB). Also used for their gradients, which have the same shapes."""

    embeddings: np.ndarray
    filters: np.ndarray
    thresholds: np.ndarray
    head: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network with random filters that predicts 0.5 for every text."""
        embeddings = rng.normal(0, 0.3, (_SYMBOLS, _EMBEDDING_SIZE))
        # Repeat embeddings share one initial offset, so learning generalizes across byte values.
        embeddings[_ECHO:_PADDING] = embeddings[:_ECHO] + rng.normal(
            0, 0.6, _EMBEDDING_SIZE
        )
        filters = rng.normal(0, 0.15, (_FILTERS, _FILTER_BYTES * _EMBEDDING_SIZE))
        weights = (
            embeddings,
            filters,
            np.zeros(_FILTERS),
            np.zeros(2 * _FILTERS),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, chunks: Chunks) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        pooled = [responses.max(axis=2) for responses in self._responses(chunks)]
        return self._probabilities(
            self._features(self._activations(pooled), chunks.bounds)
        )

    def gradients(self, chunks: Chunks, labels: np.ndarray) -> "ByteNetwork":
        """Backpropagate the mean cross-entropy. Gradients flow only through each filter's argmax."""
        pooled, argmaxes = [], []
        for responses in self._responses(chunks):
            pooled.append(responses.max(axis=2))
            argmaxes.append(responses.argmax(axis=2))
        activations = self._activations(pooled)
        counts = np.diff(chunks.bounds)
        features = self._features(activations, chunks.bounds)
        logit_grads = (self._probabilities(features) - labels) / len(labels)
        text_ids = np.repeat(np.arange(len(counts)), counts)
        is_max = activations == features[text_ids, _FILTERS:]
        tie_counts = np.add.reduceat(is_max, chunks.bounds[:-1], dtype=np.int64)
        chunk_weights = self.head[:_FILTERS] / counts[text_ids, None]
        chunk_weights = (
            chunk_weights + self.head[_FILTERS:] * is_max / tie_counts[text_ids]
        )
        pooled_grads = logit_grads[text_ids, None] * chunk_weights * (activations > 0)
        # Sum the gradients by filter, position within the filter, and symbol.
        positions = np.concatenate(argmaxes)[:, :, None] + np.arange(_FILTER_BYTES)
        symbols = chunks.symbols[
            np.arange(len(text_ids))[:, None, None], positions
        ].reshape(len(text_ids), -1)
        bins = symbols + _SYMBOLS * np.arange(symbols.shape[1])
        position_grads = np.repeat(pooled_grads.ravel(), _FILTER_BYTES)
        symbol_grads = np.bincount(
            bins.ravel(), position_grads, symbols.shape[1] * _SYMBOLS
        ).reshape(-1, _SYMBOLS)
        return ByteNetwork(
            embeddings=symbol_grads.T @ self.filters.reshape(-1, _EMBEDDING_SIZE),
            filters=(symbol_grads @ self.embeddings).reshape(self.filters.shape),
            thresholds=-pooled_grads.sum(axis=0),
            head=logit_grads @ features,
            bias=logit_grads.sum(keepdims=True),
        )

    def _responses(self, chunks: Chunks) -> Iterator[np.ndarray]:
        """Yield the convolution output per filter and position, in small batches of chunks."""
        for start in range(0, len(chunks.symbols), _CHUNKS_PER_MATMUL):
            embedded = self.embeddings.take(
                chunks.symbols[start : start + _CHUNKS_PER_MATMUL], axis=0
            )
            flat = embedded.reshape(len(embedded), -1)
            windows = sliding_window_view(flat, self.filters.shape[1], 1)[
                :, ::_EMBEDDING_SIZE
            ]
            yield self.filters @ np.ascontiguousarray(windows).transpose(0, 2, 1)

    def _activations(self, pooled: list[np.ndarray]) -> np.ndarray:
        return np.maximum(np.concatenate(pooled) - self.thresholds, 0).astype(
            np.float64
        )

    def _features(self, activations: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        means = np.add.reduceat(activations, bounds[:-1]) / np.diff(bounds)[:, None]
        return np.hstack([means, np.maximum.reduceat(activations, bounds[:-1])])

    def _probabilities(self, features: np.ndarray) -> np.ndarray:
        return (1 + np.tanh(((features * self.head).sum(axis=1) + self.bias) / 2)) / 2


def train(
    texts: pa.Array,
    labels: np.ndarray,
    steps: int = 300,
    batch_size: int = 24,
    learning_rate: float = 0.005,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network on full texts with Adam. Empty input returns an untrained network.

    Uses class-balanced sampling and label smoothing. Without them, the network stops learning as
    soon as it fits the few minority-class examples.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    if len(labels) == 0:
        return network
    chunks, weights = Chunks.of(texts), list(vars(network).values())
    first_moments, second_moments = (
        [np.zeros(weight.shape) for weight in weights] for _ in range(2)
    )
    sample_weights = 1 / np.where(labels == 1, labels.sum(), len(labels) - labels.sum())
    targets = np.clip(labels, _LABEL_SMOOTHING, 1 - _LABEL_SMOOTHING)
    for step in range(1, steps + 1):
        batch = rng.choice(
            len(labels), batch_size, p=sample_weights / sample_weights.sum()
        )
        gradients = vars(network.gradients(chunks.take(batch), targets[batch])).values()
        step_size = learning_rate * min(1, 2 * (1 - (step - 1) / steps))
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            denominator = np.sqrt(v / (1 - 0.99**step)) + 1e-8
            weight -= step_size * m / (1 - 0.9**step) / denominator
    return network


def _encode_symbols(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode rows of bytes as symbols, marking repeats and padding positions past `lengths`."""
    is_padding = np.arange(rows.shape[1]) >= lengths[:, None]
    masked = np.where(is_padding, np.uint32(0), rows)
    four_grams = (
        masked[:, :-3]
        | masked[:, 1:-2] << 8
        | masked[:, 2:-1] << 16
        | masked[:, 3:] << 24
    )
    is_repeat = np.zeros(rows.shape, bool)
    for lag in range(1, _REPEAT_LOOKBACK + 1):
        is_repeat[:, lag:-3] |= four_grams[:, lag:] == four_grams[:, :-lag]
    return np.where(
        is_padding, np.uint16(_PADDING), rows + is_repeat * np.uint16(_ECHO)
    )
