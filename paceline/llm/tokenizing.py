"""Convert text to token ids using a Hugging Face ``tokenizers`` definition file.

Worker memory is bounded in bytes: each worker reads texts in small batches, tokenizes long texts
one window at a time, and releases the tokenizer when its task ends.
"""

from __future__ import annotations

import re
import string
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from hashlib import sha256
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Encoding, Tokenizer
from tokenizers.models import BPE

from paceline.llm.words import END_TOKEN, TokenizedTexts
from paceline.llm.workers import (
    Batches,
    build_binary_array,
    split_batches_by_size,
    get_bytes_and_offsets,
    map_batches,
)

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 2**20
_CACHE_BYTES = 12 * 2**20
_MAX_CACHED_WORD_LENGTH = 32
# Consecutive windows overlap by at least _MARGIN_CHARS and must agree on _OVERLAP_MATCH_IDS ids.
_WINDOW_CHARS = 2**14
_MARGIN_CHARS = 2**10
_OVERLAP_MATCH_IDS = 4
_RESUME_ATTEMPTS = 8

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f"[{_LETTERS}]{{1,{_WINDOW_CHARS}}}")
_PROBE_TEXT = " ".join(
    [_LETTERS, *_LETTERS, *(f"Word{mark}{mark}" for mark in string.punctuation)]
)


@dataclass(frozen=True)
class TokenizerConfig:
    """Tokenization settings. No special tokens are added except ``end_id`` after each text.

    Attributes:
        path: Path to the tokenizer's JSON file. Only the driver needs access to it.
        word_wise: Encode each distinct word once and reuse its ids, which is several times
            faster. Requires a tokenizer that drops whitespace and splits between letters and
            punctuation; other tokenizers are rejected.
    """

    path: str
    end_id: int
    word_wise: bool = False


def tokenize(docs: DataFrame, config: TokenizerConfig) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers).

    Null text is treated as empty and produces only the end id. Texts of any length are encoded
    without truncation, including those with no whitespace.
    """
    tokenizer_json = Path(config.path).read_bytes()
    tokenizer_hash = sha256(tokenizer_json).hexdigest()
    end = _pack([config.end_id])

    def tokenize_partition(batches: Batches) -> Batches:
        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = partial(_encode_each_text, tokenizer, end)
        if config.word_wise:
            encode = _WordEncoder(tokenizer, end, _remembered(tokenizer_hash))
        for batch in split_batches_by_size(batches, "text", _SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encode(batch["text"])}
            )
        pa.default_memory_pool().release_unused()

    texts = docs.selectExpr("CAST(doc_id AS LONG)", "text")
    return map_batches(texts, tokenize_partition, "doc_id long, ids binary")


def encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    """Return the packed token ids for the full text.

    The library uses about 400 bytes per input character, so the text is encoded in overlapping
    windows. Each window starts at a token of the previous one and is accepted only if its leading
    ids match the overlap. If no resume point is found, the window size is doubled.
    """

    def encode_window(start: int, size: int = _WINDOW_CHARS) -> Encoding:
        return tokenizer.encode(text[start : start + size], add_special_tokens=False)

    start, size, chunks, window = 0, _WINDOW_CHARS, [], encode_window(0)
    while start + size < len(text):
        ids = window.ids
        resume_points = _iter_resume_points(
            window, size, isinstance(tokenizer.model, BPE)
        )
        for token_idx, offset in islice(resume_points, _RESUME_ATTEMPTS):
            next_window = encode_window(start + offset)
            if (
                next_window.ids[:_OVERLAP_MATCH_IDS]
                == ids[token_idx : token_idx + _OVERLAP_MATCH_IDS]
            ):
                chunks.append(_pack(ids[:token_idx]))
                start, size, window = start + offset, _WINDOW_CHARS, next_window
                break
        else:
            size *= 2
            window = encode_window(start, size)
    return b"".join([*chunks, _pack(window.ids)])


def _iter_resume_points(
    window: Encoding, size: int, allow_mid_word: bool
) -> Iterator[tuple[int, int]]:
    """Yield the token index and character offset of each candidate resume point, last to first.

    Resume points are pre-tokenizer boundaries. Byte-pair encoding can also resume mid-word, since a
    token sequence is a word's encoding if every adjacent pair is the encoding of its own text.
    """
    spans, word_ids = window.offsets, window.word_ids
    for token_idx in range(len(spans) - _OVERLAP_MATCH_IDS - 1, 0, -1):
        is_boundary = allow_mid_word or word_ids[token_idx] != word_ids[token_idx - 1]
        if (
            is_boundary
            and max(spans[token_idx - 1][1], 1)
            <= spans[token_idx][0]
            <= size - _MARGIN_CHARS
        ):
            yield token_idx, spans[token_idx][0]


class _TokenCache:
    """Size-bounded cache of packed token ids for short words, stored in two flat arrays."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def ids_of(self, words: pa.Array, encode: Callable[[str], bytes]) -> pa.Array:
        """Return the packed ids of the given distinct words, encoding only cache misses."""
        match_indices = pc.index_in(self._words, words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = pa.array(
            map(encode, new_words.to_numpy(zero_copy_only=False)), pa.binary()
        )
        ids = pa.concat_arrays([self._ids.filter(match_indices.is_valid()), new_ids])
        if self._words.nbytes + self._ids.nbytes < _CACHE_BYTES:
            is_short = pc.less_equal(
                pc.binary_length(new_words), _MAX_CACHED_WORD_LENGTH
            )
            self._words = pa.concat_arrays([self._words, new_words.filter(is_short)])
            self._ids = pa.concat_arrays([self._ids, new_ids.filter(is_short)])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))


@lru_cache(maxsize=1)
def _remembered(tokenizer_identity: str) -> _TokenCache:
    return _TokenCache()


class _WordEncoder:
    """Encodes texts by tokenizing each distinct word once.

    Most words differ from a cached word only in case or trailing punctuation, and are assembled
    from cached pieces. An uncached word of plain letters is normalized per character, as the
    tokenizer would do, and passed directly to its model. All others use the full pipeline.
    """

    def __init__(self, tokenizer: Tokenizer, end: bytes, cache: _TokenCache) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._end, self._remembered = end, cache
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._folds_case = normalize(_LETTERS) == _LETTERS.lower()
        self._spelled = {
            ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in _LETTERS
        }
        if (
            self(pa.array([_PROBE_TEXT]))[0].as_py()
            != encode_text(tokenizer, _PROBE_TEXT) + end
        ):
            raise ValueError("this tokenizer cannot be applied word by word")

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts.cast(pa.string()))
        pieces = pa.concat_arrays(self._split(words.distinct)).dictionary_encode()
        ids = self._remembered.ids_of(pieces.dictionary, self._encode).take(
            pieces.indices
        )
        base_and_suffix_ids = ids[: len(words.distinct)], ids[len(words.distinct) :]
        encoded_words = pc.binary_join_element_wise(*base_and_suffix_ids, b"")
        encoded_words = pc.if_else(
            pc.equal(words.distinct, END_TOKEN), self._end, encoded_words
        )
        content, byte_offsets = get_bytes_and_offsets(encoded_words.take(words.codes))
        return build_binary_array(content, byte_offsets[words.bounds])

    def _split(self, words: pa.Array) -> list[pa.Array]:
        """Split each word into plain letters and trailing punctuation, or else ``(word, "")``."""
        letters = pc.ascii_rtrim(words, string.punctuation)
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        combined_length = pc.add(pc.binary_length(letters), pc.binary_length(suffixes))
        is_plain = pc.equal(combined_length, pc.binary_length(words))
        letters = pc.utf8_lower(letters) if self._folds_case else letters
        return [
            pc.if_else(is_plain, letters, words),
            pc.if_else(is_plain, suffixes, ""),
        ]

    def _encode(self, word: str) -> bytes:
        if not _PLAIN_WORD.fullmatch(word):
            return encode_text(self._tokenizer, word)
        return _pack(
            [token.id for token in self._model.tokenize(word.translate(self._spelled))]
        )


def _encode_each_text(tokenizer: Tokenizer, end: bytes, texts: pa.Array) -> pa.Array:
    return pa.array(
        [encode_text(tokenizer, text or "") + end for text in texts.to_pylist()]
    )


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
