"""Tokenizes and dictionary-encodes a batch of texts so each distinct word is processed once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paceline.llm.workers import offsets

# End-of-text sentinel. Words are never empty, so it cannot collide with one.
END_TOKEN = ""


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts, split on ASCII whitespace and each terminated by ``END_TOKEN``.

    Attributes:
        distinct: The vocabulary, with ``END_TOKEN`` at index 0.
        codes: The concatenated tokens of all texts, as indices into ``distinct``.
        bounds: The start offset of each text in ``codes``, followed by the final end offset.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize ``texts``, treating nulls as empty strings."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        end_token = pa.array([END_TOKEN], texts.type)
        encoded = pa.concat_arrays([end_token, tokens.flatten()]).dictionary_encode()
        codes = encoded.indices.to_numpy()[1:]
        # Drop the empty tokens produced by leading or trailing whitespace.
        is_word = codes != 0
        bounds = offsets(is_word)[tokens.offsets.to_numpy()]
        terminated_codes = np.insert(codes[is_word], bounds[1:], 0)
        return cls(
            encoded.dictionary, terminated_codes, bounds + np.arange(len(bounds))
        )

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one value per vocabulary entry) over the tokens of each text."""
        return np.add.reduceat(word_values[self.codes], self.bounds[:-1])
