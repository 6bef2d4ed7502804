"""Turn texts into token ids inside a task, with a ready-made ``tokenizers`` model."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wordsway.llm.arrays import concat_ranges, split_batches

TOKEN_ID_DTYPE = np.dtype("<u4")
CHUNK_COLUMNS = "doc_id long, piece int, start long, length long, ids binary"

_SLICE_BYTES = 2 * 1024**2
_CACHE_BYTES = 160 * 1024**2
_BYTES_PER_CACHE_ENTRY = 120
# The letters of Latin-1 are never combined with their neighbours by normalisation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([!#$%&)*,.:;?]*)")
# Shows whether a tokenizer allows the short cuts of the encoder.
_PROBE_TEXT = f" It's  two\twOrds,\n\nor 30 (é) ?\r\nÉté. {_LETTERS}!#$%&)*,.:;? "


class TokenEncoder(dict):
    """Encodes UTF-8 text as little-endian 32-bit ids, without adding special tokens.

    If the tokenizer drops white space, a text's ids are those of its words, end to end. The encoder
    is then a bounded cache of words, and hands a word of plain letters straight to the tokenizer's
    model. That is several times faster. Any other tokenizer gets every text whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._cached_bytes = 0
        self._spelling = {ord(letter): self._model_input(letter) for letter in _LETTERS}
        self._by_word = True
        self._by_word = self(_PROBE_TEXT.encode()) == self._whole(_PROBE_TEXT)

    def __call__(self, text: bytes) -> bytes:
        if not self._by_word:
            return self._whole(text.decode())
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        if plain := _PLAIN_WORD.fullmatch(word.decode()):
            ids = [
                token.id
                for token in self._model.tokenize(plain[1].translate(self._spelling))
            ]
            encoded = struct.pack(f"<{len(ids)}I", *ids) + self[plain[2].encode()]
        else:
            encoded = self._whole(word.decode())
        if self._cached_bytes > _CACHE_BYTES:
            self.clear()
            self._cached_bytes = 0
        self._cached_bytes += len(word) + len(encoded) + _BYTES_PER_CACHE_ENTRY
        self[word] = encoded
        return encoded

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, TOKEN_ID_DTYPE).tobytes()

    def _model_input(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer is not None else letter
        parts = (
            splitter.pre_tokenize_str(letter)
            if splitter is not None
            else [(letter, None)]
        )
        return "".join(part for part, _ in parts)


def tokenize_and_chunk(
    batches: Iterable[pa.RecordBatch],
    encode: TokenEncoder,
    max_length: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """``PIECE_COLUMNS`` for batches of ``doc_id`` and binary ``text``.

    A document is its ids and then ``end_id``. Only one longer than ``max_length`` is cut.
    """
    width = TOKEN_ID_DTYPE.itemsize
    end = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        encoded = [encode(text) + end for text in batch["text"].to_pylist()]
        lengths = np.array([len(ids) // width for ids in encoded])
        counts = -(-lengths // max_length)
        rows = np.repeat(np.arange(len(encoded)), counts)
        pieces = concat_ranges(np.zeros_like(counts), counts)
        starts = pieces * max_length
        ids = [
            encoded[row][start * width : (start + max_length) * width]
            for row, start in zip(rows.tolist(), starts.tolist())
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "piece": pieces.astype(np.int32),
                "start": starts,
                "length": np.minimum(lengths[rows] - starts, max_length),
                "ids": pa.array(ids, pa.binary()),
            }
        )
