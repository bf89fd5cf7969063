"""Tokenizer wrappers that encode Arrow arrays of text to token ids and decode the ids to bytes."""

import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from listing_lake.llm.words import SPACE, counts_to_offsets

Encoder = Callable[[list[str]], list[list[int]]]

RUNS_PER_CALL = 4096
# Byte-level vocabularies map these bytes to themselves, and the rest to consecutive code points from U+0100.
_VISIBLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_SENTENCEPIECE_SPACE = "▁"
_CROSS_WORD_PATTERN = re.compile(rb"[!-~] |[^ ] [!-~]")


def _to_binary_array(data: bytes | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_binary_runs(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the ``large_binary`` values between consecutive ``offsets`` without copying their data."""
    _, starts, data = parts.buffers()
    return _to_binary_array(
        data, np.frombuffer(starts, np.int64)[parts.offset + offsets]
    )


class SpacePrefixedTexts:
    """Space-prefixed texts, split into runs and deduplicated so that only ``distinct`` runs need encoding.

    With ``by_words``, a run is usually one word: it starts at a single space adjacent to a visible
    ASCII character. Otherwise each text is one run. Null and empty texts have no runs.
    """

    def __init__(self, texts: pa.Array, by_words: bool):
        prefixed = [
            b" " + text if text else b""
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        joined = b"".join(prefixed)
        starts = counts_to_offsets([len(text) for text in prefixed])
        is_boundary = np.zeros(len(joined) + 1, bool)
        if by_words:
            data = np.frombuffer(joined, np.uint8)
            is_visible = (data > SPACE) & (data < 0x7F)
            is_single_space = (
                (data[:-2] != SPACE) & (data[1:-1] == SPACE) & (data[2:] > SPACE)
            )
            is_boundary[1:-2] = is_single_space & (is_visible[:-2] | is_visible[2:])
        is_boundary[starts] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = _to_binary_array(joined, boundaries).dictionary_encode()
        self.whole = _to_binary_array(joined, starts)
        self.distinct = [
            run.decode(errors="replace") for run in runs.dictionary.to_pylist()
        ]
        self.runs = runs.indices
        self.offsets = np.searchsorted(boundaries, starts)


class Vocabulary:
    """An ``encoder`` for space-prefixed strings, with the byte sequence of each token id."""

    def __init__(self, encoder: Encoder, token_bytes: Sequence[bytes]):
        self._encoder = encoder
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self.lengths = np.array([len(token) for token in token_bytes])
        self.keeps_words_apart = not any(map(_CROSS_WORD_PATTERN.search, token_bytes))

    def encode(self, texts: SpacePrefixedTexts) -> pa.ListArray:
        """Return the token ids of each text."""
        batch_starts = range(0, max(len(texts.distinct), 1), RUNS_PER_CALL)
        encoded = (
            self._encoder(texts.distinct[start : start + RUNS_PER_CALL])
            for start in batch_starts
        )
        runs = pa.concat_arrays(
            [pa.array(ids, pa.list_(pa.int32())) for ids in encoded]
        ).take(texts.runs)
        return pa.ListArray.from_arrays(runs.offsets.take(texts.offsets), runs.values)

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to its concatenated bytes."""
        return concat_binary_runs(
            self._spellings.take(ids.values), ids.offsets.to_numpy()
        )


@lru_cache(maxsize=2)
def byte_level(definition: bytes) -> Vocabulary:
    """Load a byte-level tokenizer from its JSON definition. Special tokens are encoded as ordinary text."""
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    extra_code_points = count(0x100)
    code_point_to_byte = {
        value if value in _VISIBLE_BYTES else next(extra_code_points): value
        for value in range(256)
    }

    def encode(runs: list[str]) -> list[list[int]]:
        # Avoid the batch API, which would start one thread per CPU core in every task.
        return [tokenizer.encode(run, add_special_tokens=False).ids for run in runs]

    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    return Vocabulary(
        encode,
        [
            token.translate(code_point_to_byte).encode("latin-1", "replace")
            for token in tokens
        ],
    )


@lru_cache(maxsize=2)
def sentence_pieces(model: bytes) -> Vocabulary:
    """Load a SentencePiece tokenizer from a serialized model, which must add the leading space itself."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def encode(runs: list[str]) -> list[list[int]]:
        return (
            processor.encode([run[1:] for run in runs], num_threads=1) if runs else []
        )

    def decode_token(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if processor.is_byte(token_id)
            else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
        )

    return Vocabulary(
        encode,
        [decode_token(token_id) for token_id in range(processor.get_piece_size())],
    )
