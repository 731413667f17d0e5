"""Find long word sequences shared between documents, regardless of their byte length.

A word is shared if it lies in a *window* of ``min_words`` words that also appears in another
document. Words are split on whitespace, with A-Z lowercased. Fifty short words are well under the
400-byte threshold of ``substring_dedup``, so this also finds duplicates that it does not remove.

Windows are winnowed as in ``suffix_sampling``: a window's *minimizer* (the ``head`` field) is the
minimum hash of its word n-grams, so equal windows have equal minimizers, and adjacent windows
usually do. Only windows whose minimizer occurs in multiple texts are then compared, using 128-bit
fingerprints. This filter has no false negatives.

Null text is treated as empty. Documents are keyed by their text, so ids may be null or duplicated;
a duplicate row counts as a separate document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from playmart.llm.columns import merge_spans, span, text_or_empty
from playmart.llm.suffix_index import text_id
from playmart.llm.suffix_sampling import sliding_minimum
from playmart.llm.tasks import (
    Batches,
    list_array,
    map_batches,
    map_text_chunks,
    concat_ranges,
    struct_array,
)
from playmart.llm.words import WHITE_SPACE, hash_words, split_words
from playmart.operators.joins import join_lookup
from playmart.storage.scratch import IterationCheckpointer, materialize

# In each run, the windows starting at words ``start .. end - 1`` all have the minimizer ``head``.
_RUNS_TYPE = "array<struct<head: bigint, start: bigint, end: bigint>>"
_WINDOW_SCHEMA = (
    "text_id struct<high: bigint, low: bigint>, at bigint, high bigint, low bigint"
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_BATCH = 2**14


def find_shared_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return the ``text_id`` and shared ``spans`` of each distinct text that has shared words.

    Spans are maximal half-open ranges of 0-based word positions. Use ``suffix_index.text_id`` as
    the key to join the result back to the documents.
    """
    if min_words < 1:
        raise ValueError("passages must have at least one word")
    runs_col = map_text_chunks(
        docs.sparkSession, partial(_runs, min_words), _RUNS_TYPE, text_or_empty()
    )
    with IterationCheckpointer() as run_checkpointer, IterationCheckpointer() as window_checkpointer:
        runs = run_checkpointer.advance(
            docs.select(text_id().alias("text_id"), runs_col.alias("runs"))
        )
        windows = window_checkpointer.advance(
            _find_candidate_windows(docs, runs, min_words)
        )
        # Windows starting in the same block of ``min_words`` words overlap, so they form one span.
        matched = (
            _filter_shared_keys(windows, ["high", "low"])
            .groupBy("text_id", F.floor(F.col("at") / min_words).alias("block"))
            .agg(F.min("at").alias("start"), (F.max("at") + min_words).alias("end"))
            .drop("block")
        )
        return materialize(
            _merge_spans_by_text(
                matched.unionByName(_find_duplicate_texts(runs, min_words))
            )
        )


def _find_candidate_windows(
    docs: DataFrame, runs: DataFrame, min_words: int
) -> DataFrame:
    """Return the windows whose minimizer occurs in multiple texts, once per distinct text."""
    candidate_runs = _filter_shared_keys(
        runs.select("text_id", F.inline("runs")), ["head"]
    )
    texts = docs.groupBy(text_id().alias("text_id")).agg(
        F.first(text_or_empty()).alias("text")
    )
    texts_with_spans = texts.join(_merge_spans_by_text(candidate_runs), "text_id")
    return map_batches(
        texts_with_spans, partial(_fingerprint_windows, min_words), _WINDOW_SCHEMA
    )


def _find_duplicate_texts(runs: DataFrame, min_words: int) -> DataFrame:
    """Return a span covering all words of each duplicated text that has at least one window."""
    n_words = F.max(F.array_max("runs.end")) + min_words - 1
    texts = runs.groupBy("text_id").agg(
        F.count("*").alias("copies"), n_words.alias("end")
    )
    return (
        texts.filter("copies > 1").selectExpr("text_id", "0L AS start", "end").dropna()
    )


def _filter_shared_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    high = F.col("text_id.high")
    low = F.col("text_id.low")
    in_multiple_texts = (F.min(high) < F.max(high)) | (F.min(low) < F.max(low))
    shared_keys = (
        df.groupBy(*keys)
        .agg(in_multiple_texts.alias("several"))
        .filter("several")
        .select(*keys)
    )
    return join_lookup(df, materialize(shared_keys), keys, "left_semi")


def _merge_spans_by_text(df: DataFrame) -> DataFrame:
    spans = merge_spans(F.collect_set(span(F.col("start"), F.col("end"))))
    return df.groupBy("text_id").agg(spans.alias("spans"))


def _runs(min_words: int, texts: pa.Array) -> pa.Array:
    """Group each text's windows into runs of consecutive windows with the same minimizer."""
    words = split_words(texts, WHITE_SPACE)
    ngram_size = max(min_words // 3, 1)
    word_hashes = hash_words(words)
    ngram_hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes = (
            ngram_hashes ^ word_hashes[offset : offset + len(ngram_hashes)]
        ) * _HASH_MULTIPLIER
    n_windows = np.maximum(words.counts - min_words + 1, 0)
    global_pos = concat_ranges(words.first[:-1], n_windows)
    local_pos = concat_ranges(np.zeros_like(n_windows), n_windows)
    minimizers = sliding_minimum(ngram_hashes, min_words - ngram_size + 1)[global_pos]

    run_starts = np.flatnonzero(
        (local_pos == 0) | (minimizers != np.roll(minimizers, 1))
    )
    runs = struct_array(
        head=minimizers[run_starts].view(np.int64),
        start=local_pos[run_starts],
        end=local_pos[run_starts] + np.diff(run_starts, append=len(local_pos)),
    )
    return list_array(runs, np.searchsorted(global_pos[run_starts], words.first))


def _fingerprint_windows(min_words: int, batches: Batches) -> Batches:
    """Yield the fingerprint of each window that starts within its text's ``spans``."""
    for batch in batches:
        words, spans = split_words(batch["text"], WHITE_SPACE), batch["spans"].flatten()
        starts, ends = (spans.field(name).to_numpy() for name in ("start", "end"))
        span_rows = np.repeat(
            np.arange(len(batch)), batch["spans"].value_lengths().to_numpy()
        )
        window_rows, window_starts = np.repeat(span_rows, ends - starts), concat_ranges(
            starts, ends - starts
        )
        for offset in range(0, len(window_rows), _WINDOWS_PER_BATCH):
            rows, positions = (
                array[offset : offset + _WINDOWS_PER_BATCH]
                for array in (window_rows, window_starts)
            )
            phrases = words.phrases(
                words.first[rows] + positions, words.first[rows] + positions + min_words
            )
            hash_halves = np.frombuffer(b"".join(map(xxh3_128_digest, phrases)), "<i8")
            yield pa.record_batch(
                {
                    "text_id": batch["text_id"].take(rows),
                    "at": positions,
                    "high": hash_halves[::2],
                    "low": hash_halves[1::2],
                }
            )
