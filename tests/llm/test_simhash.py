import random

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import queries
from playmart.llm.bk_tree import build_trees, hamming_distance, search_trees
from playmart.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    link_near_duplicates,
)
from tests.comparison import assert_same_rows
from tests.llm.brute_force import find_near_duplicate_clusters, simhash
from tests.llm.corpora import read_texts


def generate_fingerprint_chain(count: int) -> list[int]:
    """Generate distinct signed fingerprints by flipping a few bits of earlier ones."""
    rng, fingerprints = random.Random(3), [0, -1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            ((rng.choice(fingerprints) ^ flip_mask) + 2**63) % 2**64 - 2**63
        )
    return list(dict.fromkeys(fingerprints))


def test_clusters_match_brute_force(spark, corpus):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in read_texts(corpus)]
    expected = []
    for cluster in find_near_duplicate_clusters(
        [fingerprint for _, fingerprint in fingerprints]
    ):
        members = [row for row in fingerprints if row[1] in cluster]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [
            (doc_id, f"{doc_hash:016x}", min_doc_id, len(members))
            for doc_id, doc_hash in members
        ]
    assert_same_rows(queries.simhash_groups(spark, corpus), expected)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_search_returns_exactly_the_nodes_within_radius(radius):
    nodes = np.array(generate_fingerprint_chain(1500))
    offsets = np.array([0, 1, 300, len(nodes)])
    tree_ids = np.repeat(np.arange(3), np.diff(offsets))
    is_neighbor = (hamming_distance(nodes[:, None], nodes) <= radius) & (
        tree_ids[:, None] == tree_ids
    )
    matches = search_trees(
        nodes, offsets, build_trees(nodes, offsets), nodes, offsets, radius
    )
    assert sorted(pair for batch in matches for pair in zip(*batch)) == list(
        zip(*np.nonzero(is_neighbor))
    )


@pytest.mark.parametrize("radius, tree_size", [(2, 8192), (2, 16), (3, 16)])
def test_splitting_oversized_shards_preserves_clusters(spark, radius, tree_size):
    fingerprints = generate_fingerprint_chain(600)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    clusters = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    config = SimHashConfig(max_distance=radius, tree_size=tree_size)
    for low, high in link_near_duplicates(fingerprints_df, config).collect():
        assert low < high
        merged = clusters[low] | clusters[high]
        clusters.update(dict.fromkeys(merged, merged))
    assert set(clusters.values()) == set(
        map(frozenset, find_near_duplicate_clusters(fingerprints, radius))
    )


def test_keeps_exactly_one_row_per_cluster(spark, odd_corpus):
    docs_df = queries.read_documents(spark, odd_corpus)
    rows = docs_df.collect()
    deduped_rows = drop_near_duplicates(docs_df).collect()
    assert set(deduped_rows) <= set(rows)
    fingerprints = {row: simhash(row.text or "") for row in rows}
    for cluster in find_near_duplicate_clusters(list(fingerprints.values())):
        ids = [
            row.doc_id
            for row in rows
            if fingerprints[row] in cluster and row.doc_id is not None
        ]
        assert [row.doc_id for row in deduped_rows if fingerprints[row] in cluster] == [
            min(ids, default=None)
        ]
