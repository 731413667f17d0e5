import itertools
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmart.llm import queries, tokens
from playmart.llm.bpe import Tokenizer
from playmart.llm.pretokenize import piece_offsets
from playmart.llm.tasks import binary_array, flatten_binary_array
from tests.comparison import assert_same_rows, get_query_plan
from tests.llm.brute_force import SPLIT_PATTERN, encoding
from tests.llm.corpora import sha256_hex, documents, generate_text, read_texts

SINGLE_BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def assert_encodes_like_tiktoken(tokenizer, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [encoding().encode_ordinary(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_document_encoding_matches_tiktoken_and_round_trips(spark, corpus):
    expected = []
    for doc_id, text in read_texts(corpus):
        ids = np.array(encoding().encode_ordinary(text), "<u4")
        expected.append((doc_id, len(ids), sha256_hex(ids.tobytes()), sha256_hex(text)))
    result_df = queries.bpe_round_trip(spark, corpus)
    assert "Exchange" not in get_query_plan(result_df)
    assert_same_rows(result_df, expected)


def test_pretokenizer_matches_split_regex_on_all_short_texts():
    texts = [
        "".join(t) for n in range(6) for t in itertools.product("' \nsrlex1!", repeat=n)
    ]
    data, offsets = flatten_binary_array(pa.array(texts))
    pieces = (
        binary_array(data, piece_offsets(data, offsets)).cast(pa.string()).to_pylist()
    )
    assert pieces == [
        piece for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


def test_code_point_splitting_matches_tiktoken(tokenizer):
    code_points = itertools.chain(
        range(0xD800), range(0xE000, 0x33500), [0xE0001, sys.maxunicode]
    )
    assert_encodes_like_tiktoken(
        tokenizer, ["".join(f"a{chr(c)}'s1{chr(c)}  " for c in code_points)]
    )


@settings(deadline=None, max_examples=40, database=None)
@given(st.lists(st.text(), max_size=20))
def test_arbitrary_text_encoding_matches_tiktoken(tokenizer, texts):
    assert_encodes_like_tiktoken(tokenizer, texts)


def test_bpe_merges_match_tiktoken_across_piece_lengths(tokenizer):
    rng = random.Random(1)
    lengths = [*range(1, 70), 1000, 20_000]
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for n in lengths
        for alphabet in ("a", " ", "etaoin", "日本é")
    ]
    assert_encodes_like_tiktoken(tokenizer, texts)


def test_cache_does_not_affect_output_and_exact_vocabulary_match_skips_merges():
    vocabulary = [*SINGLE_BYTE_TOKENS, b"ka", b"lo", b"kalo", b"xyz"]
    cached = Tokenizer(vocabulary, cache_size=3)
    uncached = Tokenizer(vocabulary, cache_size=0)
    for seed in range(5):
        texts = pa.array([generate_text(seed % 2, 50), "kalo kalo"])
        assert cached.encode(texts) == uncached.encode(texts)
    assert uncached.encode(pa.array(["xyz", "xyzka"])).to_pylist() == [
        [259],
        [120, 121, 122, 256],
    ]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError):
        Tokenizer(SINGLE_BYTE_TOKENS[1:])


def test_token_slice_decodes_to_bytes_between_offsets(spark, tokenizer):
    encoded_df = tokens.encode(
        documents(spark, [generate_text(1, 20), "😀 日本語 " * 9]), tokenizer
    )
    sliced_df = encoded_df.withColumn("token_ids", F.slice("token_ids", 4, 9))
    for row in tokens.decode(sliced_df, tokenizer).collect():
        assert (
            row.decoded
            == row.text.encode()[row.token_offsets[3] : row.token_offsets[12]]
        )


def test_null_token_ids_decode_to_empty_bytes(spark, tokenizer):
    encoded_df = spark.sql("SELECT CAST(NULL AS array<int>) AS token_ids")
    assert tokens.decode(encoded_df, tokenizer).first().decoded == b""
