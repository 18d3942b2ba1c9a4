"""Public BPE tokenizers, applied to one pre-token at a time so that results can be cached.

These tokenizers never merge across the start of a word, or between a word and trailing
punctuation. Text can therefore be split there into pre-tokens that are encoded independently.
"""

import base64
import os
import struct
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from rosterlake.llm.spans import binary_array, lengths_to_bounds, text_bytes
from rosterlake.llm.workers import locate

END_OF_TEXT = "<|endoftext|>"

# Pre-tokenization regex used with `.tiktoken` rank files.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Maximum characters per tiktoken call. A million whitespace characters overflow its stack.
_MAX_PIECE_LENGTH = 100_000
# Covers every kind of pre-token boundary, to check that a tokenizer allows splitting there.
_PROBE_TEXT = f"It's 42, café!?  Two\n\nlines; (a\tb) \u00a0c\n\n{END_OF_TEXT}. "

_CACHE_ENTRIES = 600_000
_MAX_CACHED_LENGTH = 64

_BLANK, _VISIBLE, _WORD, _MARK = 1, 2, 4, 8
# Leading bytes of special tokens and non-ASCII whitespace, never treated as the start of a word.
_NO_WORD_STARTS = b"<\xc2\xe1\xe2\xe3"
_BYTE_CLASSES = bytes(
    _BLANK * (byte in b" \t\n\r")
    + _VISIBLE * (byte > 0x20 and byte not in _NO_WORD_STARTS)
    + _WORD * bytes([byte]).isalnum()
    + _MARK * (byte in b'!"#$%&()*,.:;?')
    for byte in range(256)
)


def pre_tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the pre-tokens of all texts as a flat array, and each text's bounds within it."""
    data, bounds = text_bytes(texts)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    # In a byte pair that triggers a split, the second byte's class is one bit above the first's.
    pair_flags = classes[:-1] & (classes[1:] >> 1)
    # The first byte of a text must not trigger a split at the end of the previous text.
    pair_flags[bounds[(bounds > 0) & (bounds < len(data))] - 1] = 0
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(pair_flags)] = (pair_flags & _BLANK) != 0
    is_boundary[1 : len(pair_flags) + 1] |= (pair_flags & _WORD) != 0
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return binary_array(data, offsets).dictionary_encode(), np.searchsorted(
        offsets, bounds
    )


class _TokenizerFile:
    """A Hugging Face `tokenizers` `.json` file, which recognizes special tokens in the input."""

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_str(content.decode())
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        self.end_of_text = self._tokenizer.token_to_id(END_OF_TEXT)

    def encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class _RankFile:
    """A `.tiktoken` file, which has no special tokens."""

    def __init__(self, content: bytes):
        lines = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encode = tiktoken.Encoding(
            "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self.size = max(ranks.values()) + 1
        self.end_of_text = None

    def encode(self, text: str) -> list[int]:
        if len(text) <= _MAX_PIECE_LENGTH:
            return self._encode(text)
        chunks = (
            text[i : i + _MAX_PIECE_LENGTH]
            for i in range(0, len(text), _MAX_PIECE_LENGTH)
        )
        return [token for chunk in chunks for token in self._encode(chunk)]


_FORMATS = {".json": _TokenizerFile, ".tiktoken": _RankFile}


class Vocabulary:
    """A broadcastable tokenizer loaded from a file.

    `name` is a path, or a file in `folder`, which defaults to `$TOKENIZER_DIR`. Workers reuse
    broadcast values across tasks, so the cache of encoded pre-tokens is reused too.
    """

    def __init__(self, name: str, folder: str | None = None):
        fs, path = locate(
            os.path.join(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        )
        self.name = os.path.basename(path)
        self._format = _FORMATS.get(os.path.splitext(path)[1])
        if self._format is None:
            raise ValueError(f"{name} is in none of the formats {', '.join(_FORMATS)}")
        with fs.open_input_stream(path) as file:
            self._content = file.read()
        self._cache: dict[bytes, bytes] = {}
        model = self._model
        self.end_of_text = (
            model.size if model.end_of_text is None else model.end_of_text
        )
        self.id_type = np.dtype("<u2" if model.size < 1 << 16 else "<u4")
        pieces = pre_tokens(pa.array([_PROBE_TEXT]))[0].to_pylist()
        if sum((model.encode(piece.decode()) for piece in pieces), []) != model.encode(
            _PROBE_TEXT
        ):
            raise ValueError(f"{name} does not encode each word on its own")

    def __getstate__(self) -> dict:
        """Exclude the model and cache contents from pickling; each worker rebuilds them."""
        return {key: value for key, value in vars(self).items() if key != "_model"} | {
            "_cache": {}
        }

    @cached_property
    def _model(self) -> _TokenizerFile | _RankFile:
        return self._format(self._content)

    def encode_pre_tokens(self, pieces: pa.Array) -> pa.Array:
        """Encode each pre-token to ids packed as `id_type` bytes, using the cache if possible."""
        if len(self._cache) > _CACHE_ENTRIES:
            self._cache.clear()
        lookup = self._cache.get
        encode = self._encode_miss
        pieces = pieces.to_numpy(zero_copy_only=False).tolist()
        encoded = [
            encode(piece) if (ids := lookup(piece)) is None else ids for piece in pieces
        ]
        return pa.array(encoded, pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with `end_of_text` after each text, and text bounds."""
        pieces, bounds = pre_tokens(texts)
        data, offsets = text_bytes(
            self.encode_pre_tokens(pieces.dictionary).take(pieces.indices)
        )
        ends = offsets[bounds] // self.id_type.itemsize
        ids = np.insert(data.view(self.id_type), ends[1:], self.end_of_text)
        return ids, lengths_to_bounds(np.diff(ends) + 1)

    def _encode_miss(self, piece: bytes) -> bytes:
        ids = self._model.encode(piece.decode(errors="replace"))
        packed = struct.pack(f"<{len(ids)}{self.id_type.char}", *ids)
        if len(piece) <= _MAX_CACHED_LENGTH:
            self._cache[piece] = packed
        return packed
