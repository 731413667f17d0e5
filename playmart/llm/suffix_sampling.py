"""Sample the suffixes that a sparse suffix array needs to detect every long repeated substring.

In each window of ``min_length`` bytes, the suffix whose leading bytes have the lowest hash is
selected from those whose *head* (fixed-length prefix) fits in the window (winnowing; Schleimer et
al., 2003). Selection depends only on the window's content, so equal windows select suffixes with
equal heads and no repeat is missed. Adjacent windows usually select the same suffix: with 400-byte
windows, about one suffix in 175 is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from playmart.llm.tasks import (
    binary_array,
    flatten_binary_array,
    list_array,
    struct_array,
)

SUFFIXES_TYPE = "array<struct<head: binary, at: int, echo: int>>"

_HASHED_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)
_STRING_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SuffixSampling:
    """Selects the suffixes to index for detecting repeats of at least ``min_length`` bytes."""

    min_length: int

    def __post_init__(self) -> None:
        if self.min_length < _HASHED_BYTES:
            raise ValueError(f"repeats must have at least {_HASHED_BYTES} bytes")

    @property
    def head(self) -> int:
        """Length in bytes of the prefix that suffixes are sorted by."""
        return max(self.min_length // 8, _HASHED_BYTES)

    @property
    def flank(self) -> int:
        """Maximum number of bytes a ``min_length`` window can extend beyond a head it contains."""
        return self.min_length - self.head

    def suffixes(self, texts: pa.Array) -> pa.Array:
        """Return each text's sampled suffixes, with their prefix ``head`` and byte offset ``at``.

        Periodic text would yield one suffix per period, so a run of suffixes with identical context
        is collapsed to its first and last. The last one's ``echo`` is the distance between the two,
        all of which is repeated text. ``echo`` is 0 for all other suffixes.
        """
        data, offsets = flatten_binary_array(texts)
        positions = self._choose(data, offsets)
        text_indices = np.searchsorted(offsets, positions, side="right") - 1
        is_repeat = self._equals_previous(
            data, positions, offsets[text_indices], offsets[text_indices + 1]
        )
        keep_mask = ~(is_repeat & np.roll(is_repeat, -1))
        positions = positions[keep_mask]
        text_indices = text_indices[keep_mask]
        is_repeat = is_repeat[keep_mask]

        heads = _sliding_byte_windows(data, self.head)[positions].view(np.uint8)
        suffixes = struct_array(
            head=binary_array(heads, np.arange(len(positions) + 1) * self.head),
            at=(positions - offsets[text_indices]).astype(np.int32),
            echo=(np.diff(positions, prepend=0) * is_repeat).astype(np.int32),
        )
        return list_array(suffixes, np.searchsorted(positions, offsets))

    def _choose(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        lengths = np.diff(offsets)
        window_counts = np.maximum(lengths - self.min_length + 1, 0)
        run_lengths = np.column_stack([window_counts, lengths - window_counts]).ravel()
        is_window_start = np.repeat(np.tile([True, False], len(lengths)), run_lengths)
        ngrams = _sliding_byte_windows(data, _HASHED_BYTES).view("<u8")
        local_positions = np.arange(_STRING_BATCH_SIZE + self.flank, dtype=np.uint64)

        selected = [np.empty(0, np.int64)]
        for start in range(0, len(data) - self.min_length + 1, _STRING_BATCH_SIZE):
            # Pack the position into the low bits, so the minimum identifies its suffix and ties
            # resolve to the leftmost position.
            keys = (
                ngrams[start : start + len(local_positions)] * _HASH_MULTIPLIER
            ) & ~_POSITION_MASK
            keys = sliding_minimum(keys | local_positions[: len(keys)], self.flank + 1)
            keys = keys[is_window_start[start : start + len(keys)]]
            distinct_keys = np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])
            selected.append(start + (distinct_keys & _POSITION_MASK).astype(np.int64))
        return np.unique(np.concatenate(selected))

    def _equals_previous(
        self,
        data: np.ndarray,
        positions: np.ndarray,
        text_starts: np.ndarray,
        text_ends: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of suffixes with the same full context as the previous one in the text."""
        prev_positions = np.roll(positions, 1)
        ngrams = _sliding_byte_windows(data, _HASHED_BYTES).view("<u8")
        is_equal = (prev_positions < positions) & (
            positions - prev_positions <= self.min_length
        )
        is_equal &= (prev_positions - self.flank >= text_starts) & (
            positions + self.min_length <= text_ends
        )
        is_equal &= ngrams[positions] == ngrams[prev_positions]
        contexts = _sliding_byte_windows(data, self.flank + self.min_length)
        candidates = np.flatnonzero(is_equal)
        for chunk in np.array_split(candidates, len(candidates) // 4096 + 1):
            starts = positions[chunk] - self.flank
            prev_starts = prev_positions[chunk] - self.flank
            is_equal[chunk] = contexts[starts] == contexts[prev_starts]
        return is_equal


def _sliding_byte_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Return a view of the ``length``-byte window starting at each position."""
    return np.ndarray(max(len(data) - length + 1, 0), f"V{length}", data, strides=(1,))


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
