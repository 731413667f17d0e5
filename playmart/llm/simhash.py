"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Fingerprints within Hamming distance r match on at least one of r + 1 bit blocks. The distinct
fingerprints are therefore sharded by the value of each block, a BK-tree is built per shard, and
each fingerprint searches only the trees of its own shards. No match is missed. An oversized shard
is split into several trees of bounded size. The trees are broadcast to the probe side if they fit
the session's broadcast threshold, and shuffled otherwise.

A null text, or one without words, has fingerprint zero and is matched like any other. Texts are
never truncated. Other columns do not affect grouping, and empty input produces no groups.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playmart.graphs.components import connected_components
from playmart.llm.bk_tree import build_trees, search_trees
from playmart.llm.columns import nest_row, document_key, text_or_empty, unnest_row
from playmart.llm.tasks import (
    Batches,
    list_array,
    map_batches,
    lengths_to_offsets,
    map_text_chunks,
    concat_ranges,
    flatten_list_array,
)
from playmart.llm.words import WHITE_SPACE, split_words
from playmart.operators.joins import join_lookup
from playmart.storage.scratch import materialize

_FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash fingerprinting and matching.

    Attributes:
        shingle_words: Words per shingle. A shorter text is a single shingle.
        max_distance: Maximum Hamming distance between linked fingerprints.
        seed: Seed for the XXH64 shingle hashes.
        tree_size: Approximate maximum number of fingerprints per tree. Does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    tree_size: int = 8192


def find_near_duplicate_groups(
    docs: DataFrame, rule: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. Duplicate rows are each returned and each count toward the size.
    """
    fingerprints = _compute_fingerprints(docs, rule)
    grouped = join_lookup(
        fingerprints, _group_fingerprints(fingerprints, rule), ["fingerprint"]
    )
    return grouped.select(
        "key.doc_id",
        "fingerprint",
        F.col("keeper.key.doc_id").alias("component_id"),
        F.col("rows").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per group, unchanged: the one with the smallest id, nulls last.

    Ties on id are broken by a hash of the text, then by a hash of the rest of the row.
    """
    fingerprints = _compute_fingerprints(docs, rule)
    group_roots = _group_fingerprints(fingerprints, rule).filter(
        F.col("fingerprint") == F.col("root")
    )
    canonical_keys = materialize(group_roots.select("keeper.key"))
    keyed_rows = nest_row(docs, key=document_key())
    canonical_rows = join_lookup(
        keyed_rows, canonical_keys, ["key"], "left_semi", skew_of=fingerprints
    )
    return unnest_row(
        canonical_rows.groupBy("key").agg(F.min_by("row", _row_hash(docs)).alias("row"))
    )


def _row_hash(docs: DataFrame) -> Column:
    """A hash of the other columns. It goes by their text form, since Spark does not hash maps."""
    return F.xxhash64(
        *[F.col("row")[name].cast("string") for name in docs.drop("text").columns]
    )


def _compute_fingerprints(docs: DataFrame, rule: SimHashConfig) -> DataFrame:
    fingerprint_fn = partial(_fingerprint_chunk, rule)
    fingerprint = map_text_chunks(
        docs.sparkSession, fingerprint_fn, "bigint", text_or_empty()
    )
    return materialize(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )


def _fingerprint_chunk(rule: SimHashConfig, texts: pa.Array) -> pa.Array:
    words = split_words(texts, WHITE_SPACE)
    widths = np.minimum(words.counts, rule.shingle_words)
    n_shingles = np.where(words.counts > 0, words.counts - widths + 1, 0)
    shingle_starts = concat_ranges(words.first[:-1], n_shingles)
    shingle_rows = np.repeat(np.arange(len(texts)), n_shingles)

    bit_counts = np.zeros((len(texts), _FINGERPRINT_BITS), np.int64)
    for offset in range(0, len(shingle_starts), _SHINGLE_BATCH_SIZE):
        starts, rows = (
            array[offset : offset + _SHINGLE_BATCH_SIZE]
            for array in (shingle_starts, shingle_rows)
        )
        shingles = words.phrases(starts, starts + widths[rows])
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(rule.seed)), "<u8")
        # Sum the bits in 16-bit lanes of 64-bit words; a batch is too small to overflow a lane.
        bits = (
            np.unpackbits(hashes.view(np.uint8))
            .astype(np.uint16)
            .reshape(-1, _FINGERPRINT_BITS)
        )
        unique_rows, shingles_per_row = np.unique(rows, return_counts=True)
        sums = np.add.reduceat(
            bits.view(np.uint64), lengths_to_offsets(shingles_per_row)[:-1]
        )
        bit_counts[unique_rows] += sums.view(np.uint16)
    return pa.array(np.packbits(2 * bit_counts > n_shingles[:, None]).view("<i8"))


def _group_fingerprints(fingerprints: DataFrame, rule: SimHashConfig) -> DataFrame:
    """Return each distinct ``fingerprint`` with its group's ``root``, ``keeper`` and ``rows``.

    ``keeper`` identifies the group's canonical document, and ``rows`` is the group's row count.
    """
    sort_key = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("keeper"), F.count("*").alias("rows")
        )
    )
    edges = link_near_duplicates(distinct_fingerprints.select("fingerprint"), rule)
    components = connected_components(edges).toDF("root", "fingerprint")
    with_roots = distinct_fingerprints.join(components, "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups = with_roots.groupBy("root").agg(
        F.min("keeper").alias("keeper"), F.sum("rows").alias("rows")
    )
    return join_lookup(with_roots.select("fingerprint", "root"), groups, ["root"])


def link_near_duplicates(fingerprints: DataFrame, rule: SimHashConfig) -> DataFrame:
    """Return edges ``low < high`` with the same connected components as all near-duplicate pairs."""
    trees = materialize(_build_bk_trees(fingerprints, rule))
    # Each tree's fingerprints probe that tree and all earlier trees in the same shard.
    probes = trees.select(
        "shard",
        F.explode(F.sequence(F.lit(0), "part")).alias("part"),
        F.col("nodes").alias("probes"),
    )
    probes_with_trees = join_lookup(
        probes.hint("rebalance"), trees, ["shard", "part"], skew_of=probes
    )
    return map_batches(
        probes_with_trees,
        partial(_search_tree_batches, rule.max_distance),
        "low bigint, high bigint",
    )


def _build_bk_trees(fingerprints: DataFrame, rule: SimHashConfig) -> DataFrame:
    n_blocks = rule.max_distance + 1
    boundaries = [
        _FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)
    ]
    shard_keys = [
        F.xxhash64(
            F.lit(low),
            F.shiftleft(
                F.shiftright("fingerprint", low), _FINGERPRINT_BITS - high + low
            ),
        )
        for low, high in zip(boundaries, boundaries[1:])
    ]
    sharded = fingerprints.select(
        "fingerprint", F.explode(F.array(*shard_keys)).alias("shard")
    )
    part_counts = sharded.groupBy("shard").agg(
        F.ceil(F.count("*") / rule.tree_size).alias("parts")
    )
    oversized_shards = materialize(part_counts.filter("parts > 1"))
    part = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1))).cast("int")
    tree_nodes = (
        join_lookup(sharded, oversized_shards, ["shard"], "left")
        .groupBy("shard", "parts", part.alias("part"))
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("nodes"))
        .filter("parts > 1 OR size(nodes) > 1")
        .drop("parts")
    )
    schema = "shard bigint, part int, nodes array<bigint>, edges array<int>"
    return map_batches(tree_nodes, _build_tree_batches, schema)


def _build_tree_batches(batches: Batches) -> Batches:
    for batch in batches:
        nodes, offsets = flatten_list_array(batch["nodes"])
        yield batch.append_column(
            "edges", list_array(build_trees(nodes, offsets), offsets)
        )


def _search_tree_batches(radius: int, batches: Batches) -> Batches:
    """Search each batch of trees and reduce its matches to at most one edge per fingerprint."""
    for batch in batches:
        nodes, offsets = flatten_list_array(batch["nodes"])
        probes, probe_offsets = flatten_list_array(batch["probes"])
        values, inverse = np.unique(
            np.concatenate([nodes, probes]), return_inverse=True
        )
        parents = np.arange(len(values))
        edges, _ = flatten_list_array(batch["edges"])
        for probe_idx, node_idx in search_trees(
            nodes, offsets, edges, probes, probe_offsets, radius
        ):
            _union_sets(parents, inverse[len(nodes) + probe_idx], inverse[node_idx])
        non_roots = np.flatnonzero(parents != np.arange(len(values)))
        yield pa.record_batch(
            {"low": values[_find_roots(parents, non_roots)], "high": values[non_roots]}
        )


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in a union-find forest whose roots are the smallest members."""
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        disjoint = left != right
        left, right = (
            np.minimum(left, right)[disjoint],
            np.maximum(left, right)[disjoint],
        )
        np.minimum.at(parents, right, left)


def _find_roots(parents: np.ndarray, members: np.ndarray) -> np.ndarray:
    roots = parents[members]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[members] = roots = ancestors
    return roots
