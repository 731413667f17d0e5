import pytest

import corpus_pipeline
from playmart.llm.queries import read_documents
from playmart.storage.scratch import materialize
from tests.llm.brute_force import (
    find_benchmark_hits,
    encoding,
    find_near_duplicate_clusters,
    simhash,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    sha256_hex,
    generate_text,
    read_texts,
    write_corpus,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    footer = generate_text(1, 12)
    quote = generate_text(2, 20)
    texts = [
        "too short",
        f"{generate_text(3, 40)}\n{footer}",
        f"{generate_text(4, 40)}\n{footer}",
        f"{generate_text(5, 40)} {quote}\n{footer}",
        generate_text(3, 40),
        generate_text(6, 40),
    ]
    corpus_dir = write_corpus(
        tmp_path, [(n, t, "site") for n, t in enumerate(texts)], [(0, quote)]
    )
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    expected = {
        1: generate_text(3, 40),
        2: generate_text(4, 40),
        5: generate_text(6, 40),
    }
    assert {row.doc_id: encoding().decode(row.token_ids) for row in rows} == expected
    assert all(row.decoded_sha256 == sha256_hex(expected[row.doc_id]) for row in rows)


def test_cleans_realistic_corpus_and_retains_most_documents(spark, sample):
    docs_df = original_df = read_documents(spark, sample)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, sample))
        assert docs_df.dtypes == original_df.dtypes
    rows = docs_df.collect()
    texts = [row.text for row in rows]
    assert len(rows) > 0.7 * original_df.count()
    assert all(row.n_chars == len(row.text) for row in rows)
    assert len(find_near_duplicate_clusters(list(map(simhash, texts)))) == len(rows)
    hits = find_benchmark_hits(texts, read_texts(sample, "benchmark"))
    assert all(20 * len(positions) < max(n_words, 1) for n_words, positions, _ in hits)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_extra_columns_with_conflicting_names(
    spark, odd_corpus, no_broadcast, stage
):
    docs_df = read_documents(spark, odd_corpus)
    result_df = stage(spark, docs_df, odd_corpus)
    assert result_df.dtypes == docs_df.dtypes
    assert {row[3:] for row in result_df.collect()} == {tuple(CONFLICTING_COLUMNS)}


def test_final_stage_encodes_every_edge_case_row(spark, odd_corpus):
    docs_df = read_documents(spark, odd_corpus)
    rows = corpus_pipeline.bpe_tokens(spark, docs_df, odd_corpus).collect()
    expected = sorted(sha256_hex(text) for _, text in read_texts(odd_corpus))
    assert sorted(row.decoded_sha256 for row in rows) == expected


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
