import itertools
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from playmart.llm import queries
from playmart.llm.resharding import ShardedCorpus, reshard
from playmart.llm.transfers import Placement, plan_min_cost_transfers
from tests.comparison import assert_same_rows
from tests.llm.corpora import read_texts

AMOUNTS = st.lists(st.integers(0, 3), min_size=1, max_size=4)


def test_assigns_every_document_a_slot_in_eight_balanced_shards(spark, corpus):
    rows = queries.reshard_by_bytes(spark, corpus).collect()
    texts = [(doc_id, text.encode()) for doc_id, text in read_texts(corpus)]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert {row.shard for row in rows} <= set(range(8))
    sizes = [row.size for row in rows]
    for shard in range(8):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - sum(sizes) / 8) <= max(
            sizes, default=0
        )


@settings(deadline=None, database=None)
@given(AMOUNTS, AMOUNTS, st.lists(st.sampled_from("ab"), min_size=4, max_size=4))
def test_transfer_plan_cost_matches_brute_force_minimum(sizes, capacities, zones):
    assume(sum(sizes) <= min(sum(capacities), 6))

    def transfer_cost(source: int, target: int) -> int:
        return 0 if source == target else 1 if zones[source] == zones[target] else 10

    sources = list(Counter(dict(enumerate(sizes))).elements())
    min_cost = min(
        sum(map(transfer_cost, sources, targets))
        for targets in itertools.product(range(len(capacities)), repeat=len(sources))
        if all(
            targets.count(shard) <= capacity
            for shard, capacity in enumerate(capacities)
        )
    )
    plan = plan_min_cost_transfers(
        dict(enumerate(sizes)), capacities, Placement(dict(enumerate(zones)))
    )
    assert sum(transfer_cost(t.source, t.target) * t.size for t in plan) == min_cost
    assert [
        sum(t.size for t in plan if t.source == n) for n in range(len(sizes))
    ] == sizes
    assert all(
        sum(t.size for t in plan if t.target == n) <= c
        for n, c in enumerate(capacities)
    )


def test_moves_only_excess_bytes_across_thousands_of_shards():
    sizes = {shard: 10**12 + shard * 10**8 for shard in range(5000)}
    capacity = sum(sizes.values()) // 5500 + 1
    plan = plan_min_cost_transfers(sizes, [capacity] * 5500)
    moved_bytes = sum(t.size for t in plan if t.source != t.target)
    assert moved_bytes == sum(max(size - capacity, 0) for size in sizes.values())


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError):
        plan_min_cost_transfers({0: 5}, [2, 2])


def test_rewrites_only_files_with_moved_rows(spark, tmp_path):
    (tmp_path / "old").mkdir()
    for name, ids in {
        "a [1]": range(10),
        "b 50%": range(10, 30),
        "c": range(30, 100),
    }.items():
        table = pa.table({"doc_id": ids, "text": ["123456789"] * len(ids)})
        pq.write_table(table, tmp_path / "old" / f"{name}.parquet")
    old_corpus = ShardedCorpus.of_files(spark, str(tmp_path / "old"))

    new_corpus = reshard(old_corpus, str(tmp_path / "new"), [2, 2, 3, 3])
    assert new_corpus.sizes() == {0: 200, 1: 200, 2: 300, 3: 300}
    assert set(new_corpus.files) & set(old_corpus.files) == set(old_corpus.files[:2])
    old_shard_by_id = {row.doc_id: row.shard for row in old_corpus.rows().collect()}
    new_rows = ShardedCorpus.open(spark, str(tmp_path / "new")).rows().collect()
    assert sorted(row.doc_id for row in new_rows) == list(range(100))
    assert sum(row.shard != old_shard_by_id[row.doc_id] for row in new_rows) == 40

    assert (
        reshard(new_corpus, str(tmp_path / "same"), [2, 2, 3, 3]).files
        == new_corpus.files
    )
    assert reshard(new_corpus, str(tmp_path / "fewer"), 2).sizes() == {0: 500, 1: 500}
    with pytest.raises(FileExistsError):
        reshard(old_corpus, str(tmp_path / "new"), 2)
