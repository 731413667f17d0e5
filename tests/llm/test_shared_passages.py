import random

import pytest

from playmart.llm.shared_passages import find_shared_passages
from playmart.llm.suffix_index import text_id
from tests.llm.brute_force import find_shared_word_spans
from tests.llm.corpora import documents, generate_text


def get_shared_spans(spark, texts, min_words):
    docs_df = documents(spark, texts).coalesce(2)
    passages_df = find_shared_passages(docs_df, min_words)
    joined_df = docs_df.withColumn("text_id", text_id()).join(
        passages_df, "text_id", "left"
    )
    return [row.spans or [] for row in joined_df.orderBy("doc_id").collect()]


def test_shared_passage_requires_min_words_and_second_document(spark):
    words = [f"w{n}" for n in range(50)]
    unshared_text = generate_text(1, 60)
    texts = [
        f"before {' '.join(words)} after",
        " \n".join(words).upper(),
        " ".join(words[:49]),
        words[49],
        f"{unshared_text} {unshared_text}",
        None,
    ]
    assert get_shared_spans(spark, texts, 50) == [[(1, 51)], [(0, 50)], [], [], [], []]
    with pytest.raises(ValueError):
        find_shared_passages(documents(spark, texts), 0)


def test_overlapping_passages_match_brute_force(spark, no_broadcast):
    rng = random.Random(5)
    parts = [" ".join(rng.choices("abAé", k=rng.randint(1, 14))) for _ in range(40)]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 8))) for _ in range(100)]
    texts += [*texts[:10], "x y " * 40, "z " + "x y " * 7]
    assert get_shared_spans(spark, texts, 12) == find_shared_word_spans(texts, 12)
