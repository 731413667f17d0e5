from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import queries
from playmart.llm.packing import as_matrix, best_fit_decreasing, pack
from tests.comparison import assert_same_rows
from tests.llm.brute_force import encoding
from tests.llm.corpora import documents, generate_text, read_texts

EOS_TOKEN_ID = 50256


def assert_lossless(sequences_df, texts, seq_length):
    """Assert that sequences are well formed and store each document in the fewest segments."""
    table = sequences_df.toArrow()
    segments = Counter()
    rows = table.to_pylist()
    assert len({(row["pool"], row["sequence_no"]) for row in rows}) == len(rows)
    matrices = (
        (as_matrix(table), as_matrix(table, "position_ids")) if rows else ((), ())
    )
    for row, ids, positions in zip(rows, *matrices):
        boundaries = row["cu_seqlens"]
        assert len(ids) == seq_length and (boundaries[0], boundaries[-1]) == (
            0,
            row["n_tokens"],
        )
        assert (
            set(ids[boundaries[-1] :]) <= {EOS_TOKEN_ID}
            and not positions[boundaries[-1] :].any()
        )
        segment_keys = zip(row["doc_ids"], row["doc_offsets"], strict=True)
        for segment_key, start, end in zip(
            segment_keys, boundaries[:-1], boundaries[1:], strict=True
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            segments[(*segment_key, *ids[start:end].tolist())] += 1
    encoded = [
        (doc_id, [*encoding().encode_ordinary(text), EOS_TOKEN_ID])
        for doc_id, text in texts
    ]
    assert segments == Counter(
        (doc_id, offset, *ids[offset : offset + seq_length])
        for doc_id, ids in encoded
        for offset in range(0, len(ids), seq_length)
    )


def test_written_sequences_contain_every_token_exactly_once(spark, corpus):
    assert_lossless(queries.packed_sequences(spark, corpus), read_texts(corpus), 2048)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=60), st.integers(16, 21))
def test_best_fit_decreasing_matches_linear_search(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        candidates = [load for load in loads if load + size <= capacity]
        if candidates:
            loads.remove(max(candidates))
        loads.append(max(candidates, default=0) + size)
    bins = best_fit_decreasing(np.array(sizes, np.int64), capacity)
    assert sorted(np.bincount(bins, sizes)) == sorted(loads)


def test_packing_is_dense_and_independent_of_partitioning(spark, tokenizer, configure):
    docs_df = documents(spark, [generate_text(n, 1 + n % 90) for n in range(600)])
    packed_rows = pack(
        docs_df.coalesce(1), tokenizer, length=256, pool_bytes=80_000
    ).collect()
    assert len({row.pool for row in packed_rows}) > 1
    assert sum(row.n_tokens for row in packed_rows) > 0.97 * 256 * len(packed_rows)
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    repacked_df = pack(docs_df.repartition(5), tokenizer, length=256, pool_bytes=80_000)
    assert_same_rows(repacked_df, map(tuple, packed_rows))


def test_pool_oversized_by_duplicate_rows_is_packed_in_chunks(spark, tokenizer):
    text = generate_text(1, 10)
    docs_df = documents(spark, [text] * 200).selectExpr("7 AS doc_id", "text")
    assert_lossless(
        pack(docs_df, tokenizer, length=128, pool_bytes=2000), [(7, text)] * 200, 128
    )


def test_matrix_dtype_widens_when_positions_exceed_16_bits(spark, tokenizer):
    texts = [generate_text(1, 20_000)]
    packed_df = pack(documents(spark, texts), tokenizer, length=70_000)
    assert_lossless(packed_df, enumerate(texts), 70_000)
