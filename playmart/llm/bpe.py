"""Byte-level byte pair encoding (BPE) tokenizer."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.pretokenize import piece_offsets
from playmart.llm.tasks import (
    binary_array,
    flatten_binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    flatten_list_array,
)

_NO_MERGE = np.iinfo(np.int32).max
_POSITION_BITS = 32
# Pieces up to this many bytes use the vectorized merge, which is quadratic in piece length.
_SHORT_PIECE_THRESHOLD = 48


class Tokenizer:
    """Encodes and decodes arrays of texts. A token's id is also its merge rank.

    Args:
        tokens: The bytes of each token, indexed by id. Must include all 256 single bytes.
        cache_size: Number of most frequently used pieces whose ids each worker process caches.
    """

    def __init__(self, tokens: Sequence[bytes], cache_size: int = 2**17):
        if len({token for token in tokens if len(token) == 1}) < 256:
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._tokens = pa.array(tokens, pa.binary())
        self._cache_size = cache_size
        self._cached_pieces = pa.array([], pa.binary())
        self._cached_ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0)

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(
            [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)]
        )

    def __len__(self) -> int:
        return len(self._tokens)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, text_offsets = flatten_binary_array(texts)
        offsets = piece_offsets(data, text_offsets)
        ids, id_offsets = flatten_list_array(
            self._cached_merge(binary_array(data, offsets))
        )
        return list_array(ids, id_offsets[np.searchsorted(offsets, text_offsets)])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids, id_offsets = flatten_list_array(id_lists)
        data, token_offsets = flatten_binary_array(self._tokens.take(ids))
        return binary_array(data, token_offsets[id_offsets])

    def offsets(self, id_lists: pa.Array) -> pa.Array:
        """Return the starting byte offset of each token within its text, for each list of ids."""
        ids, id_offsets = flatten_list_array(id_lists)
        starts = lengths_to_offsets(np.diff(flatten_binary_array(self._tokens)[1])[ids])
        relative_starts = starts[:-1] - np.repeat(
            starts[id_offsets[:-1]], np.diff(id_offsets)
        )
        return list_array(relative_starts.astype(np.int32), id_offsets)

    def _cached_merge(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's ids, merging only distinct cache misses, and update the LFU cache."""
        num_cached = len(self._cached_pieces)
        # Cached pieces come first, so they keep their dictionary indices and new pieces follow.
        dict_encoded = pa.concat_arrays(
            [self._cached_pieces, pieces]
        ).dictionary_encode()
        distinct = dict_encoded.dictionary
        indices = dict_encoded.indices[num_cached:]
        ids = pa.concat_arrays([self._cached_ids, self._merge(distinct[num_cached:])])

        use_counts = np.bincount(indices, minlength=len(distinct)).astype(float)
        use_counts[:num_cached] += 0.99 * self._uses
        short_idx = np.flatnonzero(
            pc.binary_length(distinct).to_numpy() <= _SHORT_PIECE_THRESHOLD
        )
        cache_idx = short_idx[np.argsort(-use_counts[short_idx])[: self._cache_size]]
        self._cached_pieces, self._cached_ids = distinct.take(cache_idx), ids.take(
            cache_idx
        )
        self._uses = use_counts[cache_idx]
        return ids.take(indices)

    def _merge(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece. Pieces already in the vocabulary skip merging."""
        data, offsets = flatten_binary_array(pieces)
        byte_ids = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        # One slot per input byte. Each piece's ids fill a subset of its slots, in order.
        merged = np.full(len(data), -1, np.int32)

        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        merged[starts] = vocab_ids
        for piece_idx in np.flatnonzero(
            (vocab_ids < 0) & (lengths > _SHORT_PIECE_THRESHOLD)
        ):
            ids = self._merge_long(
                byte_ids[starts[piece_idx] : offsets[piece_idx + 1]].tolist()
            )
            merged[starts[piece_idx] : starts[piece_idx] + len(ids)] = ids
        short_mask = (vocab_ids < 0) & (lengths <= _SHORT_PIECE_THRESHOLD)
        positions = concat_ranges(starts[short_mask], lengths[short_mask])
        merged[positions] = self._merge_short(
            byte_ids[positions], lengths_to_offsets(lengths[short_mask])
        )
        is_token = merged >= 0
        return list_array(merged[is_token], lengths_to_offsets(is_token)[offsets])

    def _merge_short(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Merge a batch of pieces, storing each token at its first byte and -1 at its other bytes.

        Each iteration merges the leftmost lowest-ranked pair of every piece, and looks up only the
        two new pairs this creates. A pair's key packs its rank and then its position, so the
        minimum key identifies the next merge.
        """
        sentinel = len(ids)
        no_merge_key = _NO_MERGE << _POSITION_BITS
        prev_pos = np.arange(-1, sentinel)
        next_pos = np.arange(1, sentinel + 2)
        prev_pos[offsets], next_pos[offsets - 1] = sentinel, sentinel
        keys = np.full(sentinel + 1, no_merge_key)
        bounds = np.column_stack([offsets[:-1], offsets[1:]])
        changed = np.arange(sentinel)
        while len(bounds):
            left = changed[next_pos[changed] != sentinel]
            keys[left] = (
                self._ranks_of(ids[left], ids[next_pos[left]]) << _POSITION_BITS | left
            )
            min_keys = np.minimum.reduceat(keys, bounds.ravel())[::2]
            active = np.flatnonzero(min_keys < no_merge_key)
            bounds = bounds.take(active, axis=0)
            min_keys = min_keys[active]

            left = min_keys & (2**_POSITION_BITS - 1)
            right = next_pos[left]
            ids[left], ids[right] = min_keys >> _POSITION_BITS, -1
            keys[left] = keys[right] = no_merge_key
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed = np.concatenate([prev_pos[left], left])
        return ids

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, ranks = self._pair_table
        return ranks[pairs.get_indexer(left.astype(np.int64) * len(self) + right)]

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Merge one piece with a heap over a linked list, in O(n log n)."""
        length = len(ids)
        vocab_size = len(self)
        ranks = self._pair_ranks
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))

        def get_pair_rank(left: int) -> int | None:
            if left < 0 or ids[left] < 0 or next_pos[left] == length:
                return None
            return ranks.get(ids[left] * vocab_size + ids[next_pos[left]])

        heap = [
            rank * length + left
            for left in range(length)
            if (rank := get_pair_rank(left)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = divmod(heapq.heappop(heap), length)
            if get_pair_rank(left) != rank:
                continue
            right = next_pos[left]
            ids[left], ids[right] = rank, -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for changed in (prev_pos[left], left):
                if (rank := get_pair_rank(changed)) is not None:
                    heapq.heappush(heap, rank * length + changed)
        return [token_id for token_id in ids if token_id >= 0]

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return pc.index_in(
            [bytes([byte]) for byte in range(256)], self._tokens
        ).to_numpy()

    @cached_property
    def _pair_ranks(self) -> dict[int, int]:
        """The merged token id of each mergeable pair, keyed by ``left * len(self) + right``."""
        ids = {
            token: token_id for token_id, token in enumerate(self._tokens.to_pylist())
        }
        return {
            ids[token[:split]] * len(self) + ids[token[split:]]: token_id
            for token, token_id in ids.items()
            for split in range(1, len(token))
            if token[:split] in ids and token[split:] in ids
        }

    @cached_property
    def _pair_table(self) -> tuple[pd.Index, np.ndarray]:
        """The pair index and ranks, with a trailing ``_NO_MERGE`` rank for lookup misses."""
        pairs = pd.Index(np.fromiter(self._pair_ranks, np.int64))
        return pairs, np.array([*self._pair_ranks.values(), _NO_MERGE], np.int64)
