import random

import pytest

from playmart.llm import queries
from playmart.llm.substring_dedup import remove_repeated_spans, deduplicate_substrings
from playmart.llm.suffix_index import SuffixIndex
from tests.comparison import assert_same_rows
from tests.llm.brute_force import find_repeated_spans, find_shared_word_spans
from tests.llm.corpora import (
    sha256_hex,
    documents,
    generate_text,
    read_texts,
    write_corpus,
)


def without(text: str, spans: list[tuple[int, int]]) -> bytes:
    kept_bytes = bytearray(text.encode())
    for start, end in reversed(spans):
        del kept_bytes[start:end]
    return bytes(kept_bytes)


def assert_removed_spans_match(deduped_df, texts, min_length):
    texts_with_spans = zip(texts, find_repeated_spans(texts, min_length))
    expected = [(spans, without(text, spans)) for text, spans in texts_with_spans]
    rows = deduped_df.orderBy("doc_id").collect()
    assert [(row.removed_spans, row.kept_bytes) for row in rows] == expected


def test_removed_spans_match_brute_force(spark, corpus):
    docs, expected = read_texts(corpus), []
    texts = [text for _, text in docs]
    shared_counts = [
        sum(end - start for start, end in word_spans)
        for word_spans in find_shared_word_spans(texts, 50)
    ]
    for (doc_id, text), spans, n_shared in zip(
        docs, find_repeated_spans(texts, 400), shared_counts
    ):
        size = len(text.encode())
        kept_bytes = without(text, spans)
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                sha256_hex(kept_bytes),
                n_shared,
            )
        )
    assert_same_rows(queries.suffix_array_dedup(spark, corpus), expected)


def test_shared_passage_below_byte_threshold_is_reported_but_not_removed(
    spark, tmp_path
):
    passage = " ".join(f"w{n}" for n in range(51))
    texts = [
        f"{generate_text(1, 20)} {passage}",
        f"{passage} {generate_text(2, 20)}",
        generate_text(3, 80),
    ]
    corpus = write_corpus(tmp_path, [(n, text, "site") for n, text in enumerate(texts)])
    expected = [
        (n, len(text.encode()), 0, 0, sha256_hex(text), n_shared)
        for n, (text, n_shared) in enumerate(zip(texts, [51, 51, 0]))
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, corpus), expected)


def test_min_length_threshold_is_inclusive(spark):
    shared = generate_text(1, 90).encode("ascii", "ignore").decode()
    texts = [
        f"<{shared[:400]}>",
        f"[{shared[:400]}]",
        f"({shared[1:400]})",
        shared[:200],
    ]
    deduped_df = deduplicate_substrings(
        documents(spark, [*texts, shared[200:400]]).coalesce(1), batches=1
    )
    spans = [row.removed_spans for row in deduped_df.orderBy("doc_id").collect()]
    assert spans == [[(1, 401)], [(1, 401)], [], [], []]


@pytest.mark.parametrize("group_size", [1024, 2])
def test_overlapping_repeats_match_brute_force_regardless_of_group_size(
    spark, group_size
):
    rng = random.Random(11)
    parts = ["".join(rng.choices("ab\0éè", k=rng.randint(1, 30))) for _ in range(25)]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 8))) for _ in range(120)]
    texts += [f"x{part[:n] * rng.randint(1, 90)}y" for n, part in enumerate(parts)]
    deduped_df = deduplicate_substrings(
        documents(spark, texts), 24, batches=2, group_size=group_size
    )
    assert_removed_spans_match(deduped_df, texts, 24)


def test_removes_every_occurrence_of_frequent_passage(spark):
    passage = generate_text(7, 300)
    texts = [f"{generate_text(1000 + n, n % 9)} {n}{passage}{n}" for n in range(300)]
    assert_removed_spans_match(
        deduplicate_substrings(documents(spark, texts), batches=1), texts, 400
    )


def test_index_levels_merge_like_binary_counter_and_persist_across_instances(
    spark, tmp_path
):
    texts = [
        f"{generate_text(n, 20)} {generate_text(100 + n % 3, 12)} {generate_text(50 + n, 20)}"
        for n in range(5)
    ]
    docs_df, sizes = documents(spark, texts), []
    for n in [0, 1, 2, 2, 3, 4]:
        index = SuffixIndex(spark, str(tmp_path), min_length=64, buckets=2 + n)
        index.add(docs_df.filter(f"doc_id = {n}"), f"day {n}")
        sizes.append(index.level_sizes())
    assert sizes == [[1], [2], [2, 1], [2, 1], [4], [4, 1]]
    assert len(index.unused_folders()) == 3
    assert_removed_spans_match(remove_repeated_spans(docs_df, index), texts, 64)
    with pytest.raises(ValueError):
        SuffixIndex(spark, str(tmp_path), min_length=400)
