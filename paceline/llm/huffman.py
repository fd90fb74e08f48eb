"""Canonical, length-limited Huffman coding of token ids, with vectorised encoding and decoding."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from paceline.llm.workers import offsets

# A codeword plus its offset within the first byte (up to seven bits) must fit in 32 bits.
MAX_CODE_BITS = 24


@dataclass(frozen=True)
class EncodedSequences:
    """Encoded token sequences, each byte-aligned and split into blocks of a fixed token count.

    Attributes:
        n_tokens: Number of tokens in each sequence.
        n_bytes: Encoded size of each sequence in bytes.
        checkpoints: Bit offset of each block, relative to the start of its sequence.
        content: Concatenated bytes of all sequences, most significant bit first.
    """

    n_tokens: np.ndarray
    n_bytes: np.ndarray
    checkpoints: np.ndarray
    content: np.ndarray


@dataclass(frozen=True)
class HuffmanCode:
    """A Huffman code defined by ``lengths``: the bit length per token id, or 0 for unused ids."""

    lengths: np.ndarray
    block_tokens: int = 256

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, max_bits: int, block_tokens: int = 256
    ) -> HuffmanCode:
        """Build the optimal code within ``max_bits`` by package-merge (Larmore and Hirschberg)."""
        used_ids = np.flatnonzero(counts)
        if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
            raise ValueError(
                f"cannot code {len(used_ids)} ids in at most {max_bits} bits"
            )
        used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
        levels, packages = [], counts[:0]
        for _ in range(max_bits):
            weights = np.concatenate([counts[used_ids], packages])
            order = np.argsort(weights, kind="stable")
            levels.append(order < len(used_ids))
            packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
        lengths = np.zeros(len(counts), np.uint8)
        n_selected = max(2 * len(used_ids) - 2, len(used_ids))
        for is_leaf in reversed(levels):
            n_leaves = is_leaf[:n_selected].sum()
            lengths[used_ids[:n_leaves]] += 1
            n_selected = 2 * (n_selected - n_leaves)
        return cls(lengths, block_tokens)

    def blocks(self, n_tokens: np.ndarray) -> np.ndarray:
        """Return the number of blocks for each sequence length."""
        return -(-n_tokens.astype(np.int64) // self.block_tokens)

    def encode(self, ids: np.ndarray, n_tokens: np.ndarray) -> EncodedSequences:
        """Encode the sequences concatenated in ``ids``. Every sequence must be non-empty."""
        ids = ids.astype(np.intp)
        bit_widths = self.lengths[ids]
        if not bit_widths.all():
            raise ValueError("an id has no code")
        bounds = offsets(n_tokens)
        n_bits = np.add.reduceat(bit_widths, bounds[:-1], dtype=np.int64)
        if n_bits.max() >= 2**32:
            raise ValueError("a sequence takes over 512 MiB in code")
        bit_widths[bounds[1:] - 1] += (-n_bits % 8).astype(np.uint8)
        bit_offsets = offsets(bit_widths)
        start_bits = bit_offsets[:-1].view(np.uint64)

        # Codewords starting in the same 32-bit word are summed in 64 bits; the low half of the
        # sum holds the bits that overflow into the next word.
        word_indices = start_bits >> 5
        word_starts = np.flatnonzero(
            np.concatenate([[True], word_indices[1:] != word_indices[:-1]])
        )
        sums = np.add.reduceat(self._codes[ids] >> (start_bits & 31), word_starts)
        packed = np.append(sums >> 32, np.uint64(0)) | np.append(
            np.uint64(0), sums & 0xFFFFFFFF
        )
        content = packed.astype(">u4").view(np.uint8)[: bit_offsets[-1] // 8]

        seq_index, token_offset = self._block_layout(n_tokens)
        checkpoints = (
            bit_offsets[bounds[seq_index] + token_offset]
            - bit_offsets[bounds[seq_index]]
        )
        return EncodedSequences(
            n_tokens, (n_bits + 7) // 8, checkpoints.astype("<u4"), content
        )

    def decode(self, encoded: EncodedSequences) -> np.ndarray:
        """Decode all sequences into one concatenated array of token ids."""
        seq_index, token_offset = self._block_layout(encoded.n_tokens)
        start_bits = 8 * offsets(encoded.n_bytes)[seq_index] + encoded.checkpoints
        block_sizes = np.minimum(
            encoded.n_tokens[seq_index] - token_offset, self.block_tokens
        )
        return self.decode_blocks(encoded.content, start_bits, block_sizes)

    def decode_blocks(
        self, content: np.ndarray, start_bits: np.ndarray, block_sizes: np.ndarray
    ) -> np.ndarray:
        """Decode arbitrary blocks, given their starting bit offsets and token counts.

        Blocks are independent, so they are decoded in lockstep, with one table lookup per step.
        """
        padded = np.append(content, np.zeros(3, np.uint8))
        windows = np.ndarray(len(content), ">u4", padded, strides=1).astype(np.uint32)
        bit_offsets = start_bits.astype(np.int64)
        steps = np.arange(block_sizes.max(initial=0))
        ids = np.empty((len(steps), len(start_bits)), "<u4")
        for step in steps:
            lookahead = windows.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            ids[step] = self._table.take(lookahead >> 32 - self._longest)
            bit_offsets += self.lengths.take(ids[step])
        return ids.T[steps < block_sizes[:, None]]

    def _block_layout(self, n_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's sequence index and its token offset within that sequence."""
        n_blocks = self.blocks(n_tokens)
        seq_index = np.repeat(np.arange(len(n_blocks)), n_blocks)
        return (
            seq_index,
            (np.arange(len(seq_index)) - offsets(n_blocks)[seq_index])
            * self.block_tokens,
        )

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _canonical(self) -> tuple[np.ndarray, np.ndarray]:
        """Used ids sorted by code length then id, and the number of table entries for each."""
        order = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]
        return order, 1 << self._longest - self.lengths[order].astype(np.int64)

    @cached_property
    def _codes(self) -> np.ndarray:
        """The codeword for each id, left-aligned in a 64-bit integer."""
        order, n_entries = self._canonical
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[order] = offsets(n_entries)[:-1].astype(np.uint64) << 64 - self._longest
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table mapping each ``_longest``-bit pattern to the id of its first codeword."""
        return np.repeat(*self._canonical).astype("<u4")
