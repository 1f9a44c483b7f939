"""Encode a block of texts as a single stream of word IDs and hash its n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from forecourt.llm.kernels.buffers import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix_hashes,
)


def encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word count per text, the dictionary ID of each lowercased word, and a 64-bit word hash per ID."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    n_words = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(), minlength=len(texts)
    )
    encoded = (
        tokens.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    return (
        n_words.astype(np.uint32),
        encoded.indices.to_numpy().astype(np.uint32),
        hashes,
    )


class WordStream:
    """Concatenated word IDs of consecutive texts, with each text delimited by start and end symbols."""

    def __init__(
        self, n_words: np.ndarray, words: np.ndarray, hashes: np.ndarray
    ) -> None:
        self.n_words = n_words.astype(np.int64)
        offsets = lengths_to_offsets(self.n_words + 2)
        self.starts, ends = offsets[:-1], offsets[1:] - 1
        self.start_symbol = len(hashes)
        self.n_symbols = len(hashes) + 2
        self.symbols = np.full(offsets[-1], -1)
        self.symbols[self.starts], self.symbols[ends] = (
            self.start_symbol,
            self.start_symbol + 1,
        )
        self.symbols[self.symbols < 0] = words
        self._hashes = np.append(hashes, mix_hashes(np.array([1, 2], np.uint64)))[
            self.symbols
        ]

    def gram_hashes(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position, truncated at the start of its text."""
        ngram_hashes = self._hashes
        for _ in range(n - 1):
            ngram_hashes = mix_hashes(
                np.roll(ngram_hashes, 1) * GOLDEN_RATIO_64 + self._hashes
            )
            ngram_hashes[self.starts] = self._hashes[0]
        return ngram_hashes

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-position values for each text, including its end symbol but not its start symbol."""
        return np.add.reduceat(
            np.where(self.symbols == self.start_symbol, 0, values), self.starts
        )
