"""Pack tokenized documents into fixed-length training sequences using best-fit decreasing.

Only documents longer than a sequence are split, and no tokens are dropped; see Ding et al., "Fewer
Truncations Improve Language Modeling" (2024). Documents are hash-partitioned into *pools*, which
are packed independently. A pool holds thousands of documents, enough for a tight fit. The single
shuffle also mixes the sources and makes the result independent of the input partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.bpe import Tokenizer
from playmart.llm.columns import text_or_empty
from playmart.llm.tasks import (
    Batches,
    binary_array,
    flatten_binary_array,
    iter_chunks,
    list_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    flatten_list_array,
)
from playmart.operators.joins import find_hot_keys, salt_rows
from playmart.operators.sizing import repartition_for_compute

SEQUENCE_SCHEMA = (
    "pool bigint, sequence_no bigint, n_tokens int, id_bytes int, input_ids binary, "
    "position_ids binary, cu_seqlens array<int>, doc_ids array<bigint>, doc_offsets array<bigint>"
)


def write_packed(
    docs: DataFrame,
    tokenizer: Tokenizer,
    path: str,
    *,
    length: int = 2048,
    pool_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Write the result of ``pack`` to a new Parquet directory and return the written data."""
    sequences = pack(docs, tokenizer, length=length, pool_bytes=pool_bytes)
    sequences.write.option("parquet.block.size", 32 * 2**20).parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(path)


def pack(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    length: int = 2048,
    pool_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return one row per sequence of ``length`` tokens, keyed by ``pool`` and ``sequence_no``.

    * ``input_ids``, ``position_ids``: one matrix row each, as little-endian unsigned integers of
      ``id_bytes`` bytes; see ``as_matrix``. Positions restart at 0 for each segment.
    * ``cu_seqlens``: 0 followed by each segment's end offset. Padding starts at ``n_tokens``.
    * ``doc_ids``, ``doc_offsets``: each segment's document and its token offset in that document.

    Every document ends with an EOS token, ``len(tokenizer)``, which is also used for padding, so a
    null or empty text is one token. Duplicate rows are each packed, null ids stay null, and ties in
    length are broken by id and text. Other columns are ignored. Empty input gives no sequences.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    size = F.octet_length("text") + 1
    n_pools = (rows.agg(F.sum(size)).first()[0] or 0) // pool_bytes + 1
    salted = salt_rows(rows, ["doc_id"], find_hot_keys(rows, ["doc_id"]), "salt")
    pool = F.pmod(
        F.xxhash64("doc_id", "text", F.col("salt").cast("bigint")), F.lit(n_pools)
    )
    text = F.make_valid_utf8("text")
    pooled = salted.select(
        pool.alias("pool"), "doc_id", text.alias("text"), size.alias("size")
    )
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack_pools(batches: Batches) -> Batches:
        return _SequencePacker(broadcast_tokenizer.value, length, 2 * pool_bytes).pack(
            batches
        )

    sorted_docs = repartition_for_compute(pooled, "pool").sortWithinPartitions(
        "pool", "doc_id", "text"
    )
    return map_batches(sorted_docs, pack_pools, SEQUENCE_SCHEMA)


def as_matrix(
    sequences: pa.Table | pa.RecordBatch, column: str = "input_ids"
) -> np.ndarray:
    """Decode the ``input_ids`` or ``position_ids`` of one or more sequences, one row each."""
    data, _ = flatten_binary_array(pa.chunked_array(sequences[column]).combine_chunks())
    return data.view(f"<u{sequences['id_bytes'][0]}").reshape(len(sequences), -1)


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, placing items largest first in the fullest bin that fits them."""
    bin_ids = np.empty(len(sizes), np.int64)
    open_bins = _BinSegmentTree(capacity)
    n_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_space = open_bins.take_tightest(size) or (n_bins, capacity)
        bin_ids[item], n_bins = bin_id, max(n_bins, bin_id + 1)
        if free_space > size:
            open_bins.put(bin_id, free_space - size)
    return bin_ids


class _BinSegmentTree:
    """A segment tree of open bins, with one leaf per amount of free space.

    Each node stores the maximum free space in its subtree, so a search takes O(log capacity)
    regardless of the number of bins.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._bins: list[list[int]] = [[] for _ in range(capacity)]

    def put(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._update(free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the fullest bin that fits ``size``; return its id and free space, or None."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._most_room[2 * node] >= size else 2 * node + 1
        free_space = node - self._first_leaf
        bin_id = self._bins[free_space].pop()
        self._update(free_space)
        return bin_id, free_space

    def _update(self, free_space: int) -> None:
        tree = self._most_room
        node = self._first_leaf + free_space
        tree[node] = free_space if self._bins[free_space] else 0
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


@dataclass(frozen=True)
class _SequencePacker:
    tokenizer: Tokenizer
    length: int
    max_bytes: int

    def pack(self, batches: Batches) -> Batches:
        current_pool, sequence_no = None, 0
        for (pool, _), slices in groupby(self._portions(batches), key=itemgetter(0)):
            sequence_no = sequence_no if pool == current_pool else 0
            sequences = self._sequences(
                pa.concat_batches([rows for _, rows in slices]), sequence_no
            )
            current_pool = pool
            sequence_no = sequence_no + len(sequences)
            yield sequences

    def _portions(
        self, batches: Batches
    ) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        """Yield batch slices keyed by (pool, chunk); only oversized pools have multiple chunks."""
        current_pool, bytes_seen = None, 0
        for batch in batches:
            keys = []
            for pool, size in zip(batch["pool"].to_pylist(), batch["size"].to_pylist()):
                bytes_seen = bytes_seen if pool == current_pool else 0
                keys.append((pool, bytes_seen // self.max_bytes))
                current_pool, bytes_seen = pool, bytes_seen + size
            offset = 0
            for key, group in groupby(keys):
                n_rows = len(list(group))
                yield key, batch.slice(offset, n_rows)
                offset += n_rows

    def _sequences(
        self, docs: pa.RecordBatch, first_sequence_no: int
    ) -> pa.RecordBatch:
        length, eos_id = self.length, len(self.tokenizer)
        dtype = np.dtype("<u2" if max(eos_id, length - 1) < 2**16 else "<u4")
        encoded = pa.concat_arrays(
            [self.tokenizer.encode(chunk) for chunk in iter_chunks(docs["text"])]
        )
        token_ids, offsets = flatten_list_array(encoded)
        token_ids = np.insert(token_ids.astype(dtype), offsets[1:], eos_id)
        offsets += np.arange(len(offsets))

        segment_counts = -(-np.diff(offsets) // length)
        doc_indices = np.repeat(np.arange(len(docs)), segment_counts)
        doc_offsets = (
            concat_ranges(np.zeros_like(segment_counts), segment_counts) * length
        )
        sizes = np.minimum(np.diff(offsets)[doc_indices] - doc_offsets, length)
        bin_ids = best_fit_decreasing(sizes, length)

        order = np.lexsort((-sizes, bin_ids))
        doc_indices = doc_indices[order]
        doc_offsets = doc_offsets[order]
        sizes = sizes[order]
        bin_ids = bin_ids[order]
        bin_offsets = lengths_to_offsets(np.bincount(bin_ids))
        token_offsets = lengths_to_offsets(sizes)
        start_columns = token_offsets[:-1] - token_offsets[bin_offsets[bin_ids]]
        n_tokens = np.diff(token_offsets[bin_offsets])
        input_ids = np.full((len(n_tokens), length), eos_id, dtype)
        position_ids = np.zeros_like(input_ids)
        position_range = np.arange(length, dtype=dtype)
        for row, column, start, size in zip(
            bin_ids, start_columns, offsets[doc_indices] + doc_offsets, sizes
        ):
            input_ids[row, column : column + size] = token_ids[start : start + size]
            position_ids[row, column : column + size] = position_range[:size]

        row_indices = np.arange(len(bin_offsets))
        cu_seqlens = np.insert(start_columns, bin_offsets[1:], n_tokens).astype(
            np.int32
        )
        return pa.record_batch(
            {
                "pool": pa.repeat(docs["pool"][0], len(n_tokens)),
                "sequence_no": first_sequence_no + row_indices[:-1],
                "n_tokens": n_tokens.astype(np.int32),
                "id_bytes": np.full(len(n_tokens), dtype.itemsize, np.int32),
                "input_ids": binary_array(input_ids.ravel(), row_indices * length),
                "position_ids": binary_array(
                    position_ids.ravel(), row_indices * length
                ),
                "cu_seqlens": list_array(cu_seqlens, bin_offsets + row_indices),
                "doc_ids": list_array(docs["doc_id"].take(doc_indices), bin_offsets),
                "doc_offsets": list_array(doc_offsets, bin_offsets),
            }
        )
