import random
from collections import Counter

import pytest

from playmart.llm import queries
from playmart.llm.decontamination import (
    OverlapRule,
    compute_benchmark_overlap,
    drop_contaminated,
)
from playmart.llm.set_join import ContainmentRule
from tests.comparison import assert_same_rows
from tests.llm.brute_force import find_benchmark_hits, windows
from tests.llm.corpora import sha256_hex, documents, generate_text, read_texts


def make_benchmark_df(spark, texts):
    return documents(spark, texts).selectExpr("doc_id AS item_id", "text")


def get_hit_positions(row) -> set[int]:
    return {pos for start, end in row.hit_spans for pos in range(start, end)}


def test_hits_match_brute_force(spark, corpus):
    docs, expected = read_texts(corpus), []
    hits = find_benchmark_hits(
        [text for _, text in docs], read_texts(corpus, "benchmark")
    )
    for (doc_id, _), (n_words, positions, item_ids) in zip(docs, hits):
        item_ids_hash = sha256_hex(",".join(sorted(map(str, item_ids))))
        contaminated = bool(positions) and 20 * len(positions) >= n_words
        expected.append(
            (
                doc_id,
                n_words,
                len(positions),
                len(item_ids),
                item_ids_hash,
                contaminated,
            )
        )
    assert_same_rows(queries.decontamination(spark, corpus), expected)


@pytest.mark.parametrize("share, screen_log2_bits", [(0.7, 26), (0.5, 6), (1.0, 26)])
def test_filters_do_not_miss_partially_contained_windows(
    spark, share, screen_log2_bits
):
    rng = random.Random(5)
    texts = [rng.choices("abcde", k=rng.randint(0, 40)) for _ in range(40)]
    items = [rng.choices("abcde", k=k) for k in (1, 4, 6, 8, 12, 15)] + [["a"] * 9]
    rule = OverlapRule(
        8, ContainmentRule(2, share), False, screen_log2_bits=screen_log2_bits
    )

    def contains(window: tuple, probe: tuple) -> bool:
        probe_bigrams = Counter(windows(probe, 2))
        n_shared = (probe_bigrams & Counter(windows(window, 2))).total()
        return len(window) == len(probe) and n_shared >= share * probe_bigrams.total()

    docs, benchmark = (list(map(" ".join, word_lists)) for word_lists in (texts, items))
    overlap_df = compute_benchmark_overlap(
        documents(spark, docs), make_benchmark_df(spark, benchmark), rule
    )
    for row in overlap_df.collect():
        matches = [
            (str(item_id), range(start, start + len(probe)))
            for item_id, item in enumerate(items)
            for probe in windows(item, 8)
            for start, window in enumerate(windows(texts[row.doc_id], len(probe)))
            if contains(window, probe)
        ]
        assert row.item_ids == sorted({item_id for item_id, _ in matches})
        assert get_hit_positions(row) == {
            pos for _, positions in matches for pos in positions
        }


def test_hit_spans_cover_long_quotes_and_respect_document_boundaries(spark):
    words = generate_text(1, 700).split()
    docs_df = documents(
        spark, [" ".join(part) for part in (["x", *words], words[:12], words[12:24])]
    )
    overlap_df = compute_benchmark_overlap(
        docs_df.coalesce(1), make_benchmark_df(spark, [" ".join(words)])
    )
    assert [row.hit_spans for row in overlap_df.orderBy("doc_id").collect()] == [
        [(1, 701)],
        [],
        [],
    ]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    quote = generate_text(1, 13)
    docs_df = documents(
        spark,
        [f"{quote} {generate_text(2, 247)}", f"{quote} {generate_text(2, 248)}", None],
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [quote]))
    assert_same_rows(clean_df, docs_df.filter("doc_id > 0"))


def test_empty_benchmark_drops_no_documents(spark):
    docs_df = documents(spark, [generate_text(1, 30), ""])
    assert_same_rows(drop_contaminated(docs_df, make_benchmark_df(spark, [])), docs_df)
