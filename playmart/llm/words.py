"""Vectorized tokenization of texts into lowercase words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from playmart.llm.tasks import binary_array, flatten_binary_array

# Word separators. Non-ASCII characters are never treated as separators.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SPACE = ord(" ")


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively across the batch.

    Attributes:
        joined: All words concatenated, with A-Z lowercased and one space after each word.
        starts: The start offset of each word in ``joined``, followed by the end offset.
        first: The index of each text's first word, followed by the total word count.
        origins: The byte offset of each word within its source text.
    """

    joined: bytes
    starts: np.ndarray
    first: np.ndarray
    origins: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def phrases(self, start: np.ndarray, stop: np.ndarray) -> list[bytes]:
        """Return the words in each index range ``[start, stop)``, joined by spaces."""
        joined, ends = self.joined, self.starts[stop] - 1
        return [
            joined[lo:hi] for lo, hi in zip(self.starts[start].tolist(), ends.tolist())
        ]


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    data, offsets = flatten_binary_array(texts)
    # Append a space to each text so that words do not merge across text boundaries.
    data = np.insert(data, offsets[1:], _SPACE)
    offsets = offsets + np.arange(len(offsets))
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)

    in_word = data != _SPACE
    prev_in_word = np.roll(in_word, 1)
    word_offsets = np.flatnonzero(in_word & ~prev_in_word)
    first_indices = np.searchsorted(word_offsets, offsets)
    joined = data[in_word | prev_in_word]
    starts = np.concatenate([[0], np.flatnonzero(joined == _SPACE) + 1])
    return TokenizedTexts(
        joined.tobytes(),
        starts,
        first_indices,
        word_offsets - np.repeat(offsets[:-1], np.diff(first_indices)),
    )


def hash_words(words: TokenizedTexts) -> np.ndarray:
    encoded = binary_array(
        np.frombuffer(words.joined, np.uint8), words.starts
    ).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, distinct_words), np.uint64)[
        encoded.indices.to_numpy()
    ]
