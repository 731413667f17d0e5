"""Remove long duplicate substrings from a corpus.

A byte is removed if it lies in a substring of ``min_length`` bytes that also occurs at another
position, in the same document or a different one. Every occurrence is removed, including the first.
Substrings are matched against the original input and never cross document boundaries; see Lee et
al., "Deduplicating Training Data Makes Language Models Better" (2022).

Null text is treated as empty, and texts are never truncated. Documents are keyed by their text, so
ids may be null or duplicated; a duplicate row counts as another occurrence. Other columns are
preserved unless an output column of the same name replaces them. Empty input produces no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.columns import (
    bind,
    nest_row,
    merge_spans,
    spans_or_empty,
    span,
    text_or_empty,
    unnest_row,
)
from playmart.llm.match_extension import SEGMENT_SCHEMA, combined, find_repeated_spans
from playmart.llm.suffix_index import SuffixIndex, text_id
from playmart.llm.suffix_sampling import SuffixSampling
from playmart.llm.tasks import (
    Batches,
    flatten_binary_array,
    map_batches,
    struct_array,
    flatten_list_array,
)
from playmart.operators.joins import join_lookup
from playmart.storage.scratch import materialize, create_owned_scratch_folder

GROUP_SIZE = 1024
_SEGMENTS_PER_BATCH = 4096


def deduplicate_substrings(
    docs: DataFrame,
    min_length: int = 400,
    *,
    batches: int = 3,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Index the corpus in scratch storage, batch by batch, then apply ``remove_repeated_spans``.

    Increasing ``batches`` reduces peak shuffle space and does not affect the result.
    """
    folder = create_owned_scratch_folder(docs.sparkSession, "suffixes")
    index = SuffixIndex(docs.sparkSession, folder.uri, min_length)
    for batch in range(batches):
        index.add(
            docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch),
            str(batch),
        )
    deduplicated = remove_repeated_spans(docs, index, group_size=group_size)
    folder.remove()
    return deduplicated


def remove_repeated_spans(
    docs: DataFrame, index: SuffixIndex, *, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Add ``removed_spans``, the maximal ranges of repeated bytes, and the remaining ``kept_bytes``.

    A span boundary may split a multi-byte character, so ``kept_bytes`` may not be valid UTF-8.

    Args:
        docs: The documents from all indexed batches, needed because the index does not store text.
        group_size: Maximum number of segments a task compares at once. Does not affect the result.
    """
    spans = materialize(_find_repeated_spans_by_text(docs, index, group_size))
    docs_with_spans = join_lookup(
        nest_row(docs, text_id=text_id()), spans, ["text_id"], "left"
    )
    text = text_or_empty("row.text").cast("binary")
    kept_bytes = F.when(F.isnull("spans"), text).otherwise(
        bind(text, _text_outside_spans)
    )
    return unnest_row(
        docs_with_spans, removed_spans=spans_or_empty("spans"), kept_bytes=kept_bytes
    )


def _find_repeated_spans_by_text(
    docs: DataFrame, index: SuffixIndex, group_size: int
) -> DataFrame:
    sampling, seeds = index.sampling, index.seeds()
    texts = docs.groupBy(text_id().alias("text_id")).agg(
        F.first(text_or_empty()).alias("text"), F.count("*").alias("copies")
    )
    texts_with_seeds = texts.join(
        seeds.groupBy("text_id").agg(F.collect_set("at").alias("at")), "text_id"
    )
    segments = map_batches(
        texts_with_seeds,
        lambda batches: combined(_extract_segments(sampling, batches)),
        SEGMENT_SCHEMA,
    )
    matched_spans = find_repeated_spans(
        segments, sampling.min_length, sampling.flank, group_size
    )
    periodic_spans = seeds.filter("echo > 0").select(
        F.col("text_id").alias("owner"),
        (F.col("at") - F.col("echo") - sampling.flank).alias("start"),
        (F.col("at") + sampling.min_length).alias("end"),
    )
    merged_spans = merge_spans(F.collect_set(span(F.col("start"), F.col("end"))))
    by_text = matched_spans.unionByName(periodic_spans).groupBy(
        F.col("owner").alias("text_id")
    )
    return by_text.agg(merged_spans.alias("spans"))


def _extract_segments(sampling: SuffixSampling, batches: Batches) -> Batches:
    """Yield the byte segment around each seed, once per distinct text, with the text's copy count."""
    for batch in batches:
        data, offsets = flatten_binary_array(batch["text"])
        seed_positions, seed_offsets = flatten_list_array(batch["at"])
        content, seed_rows = data.tobytes(), np.repeat(
            np.arange(len(batch)), np.diff(seed_offsets)
        )
        for chunk_start in range(0, len(seed_rows), _SEGMENTS_PER_BATCH):
            rows, positions = (
                array[chunk_start : chunk_start + _SEGMENTS_PER_BATCH]
                for array in (seed_rows, seed_positions)
            )
            starts = np.maximum(positions - sampling.flank, 0)
            buffer_ends = np.minimum(
                offsets[rows] + positions + sampling.min_length, offsets[rows + 1]
            )
            byte_ranges = zip((offsets[rows] + starts).tolist(), buffer_ends.tolist())
            yield pa.record_batch(
                {
                    "place": struct_array(
                        owner=batch["text_id"].take(rows), start=starts
                    ),
                    "copies": batch["copies"].take(rows),
                    "shift": np.zeros_like(positions),
                    "core_at": positions - starts,
                    "bytes": pa.array(
                        [content[start:end] for start, end in byte_ranges], pa.binary()
                    ),
                }
            )


def _text_outside_spans(text: Column) -> Column:
    starts = F.array_prepend(F.col("spans.end"), F.lit(0).cast("bigint"))
    ends = F.array_append(F.col("spans.start"), F.length(text).cast("bigint"))
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    # Spark can only concatenate array elements as strings; neither cast validates or alters the bytes.
    return F.concat_ws("", gaps.cast("array<string>")).cast("binary")
