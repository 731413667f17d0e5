"""Extend seed matches by exact byte comparison to find repeated substrings.

A *segment* is a ``core`` of bytes with up to ``flank`` more on either side, so that each of its
substrings of ``min_length`` bytes contains the core. Segments are grouped by core and compared.
To avoid skew, an oversized group is not sent to a single task: its segments are deduplicated into
*variants*, which are split into narrower segments with longer cores and therefore smaller groups.

Each row represents identical segments at a bounded number of occurrences (``places``), so a common
passage is stored, shuffled and joined once per batch of texts rather than once per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.hashing import row_fingerprint
from playmart.llm.tasks import (
    Batches,
    flatten_binary_array,
    list_array,
    map_batches,
    lengths_to_offsets,
)
from playmart.operators.joins import join_lookup
from playmart.operators.sizing import repartition_for_compute
from playmart.storage.scratch import IterationCheckpointer, materialize

_OCCURRENCES_FIELD = (
    "places array<struct<owner: struct<high: bigint, low: bigint>, start: int>>"
)
SEGMENT_SCHEMA = (
    f"{_OCCURRENCES_FIELD}, copies bigint, shift int, core_at int, bytes binary"
)
_VARIANT_KEY = ("shift", "core_at", "bytes")

_NUM_BANDS = 4
_SEGMENT_BATCH_SIZE = 1024
_STRING_BATCH_SIZE = 2**16


def combined(batches: Batches) -> Batches:
    """Merge identical single-``place`` segments within each batch into ``SEGMENT_SCHEMA`` rows."""
    for batch in batches:
        variants = np.unique_all(_get_variant_ids(batch))
        order = np.argsort(variants.inverse_indices, kind="stable")
        offsets = lengths_to_offsets(variants.counts)
        yield pa.record_batch(
            {
                "places": list_array(batch["place"].take(order), offsets),
                "copies": np.add.reduceat(
                    batch["copies"].to_numpy()[order], offsets[:-1]
                ),
                **{name: batch[name].take(variants.indices) for name in _VARIANT_KEY},
            }
        )


def find_repeated_spans(
    segments: DataFrame, min_length: int, flank: int, max_group_size: int
) -> DataFrame:
    """Return each segment's span of repeated substrings as ``owner``, ``start`` and ``end``.

    ``shift`` is how far a segment's core starts before the core of its original seed. Only segments
    with the same shift are compared, because segments from neighbouring seeds overlap and a
    substring could otherwise match itself.

    Args:
        segments: Rows with the segment ``bytes``, the core offset ``core_at``, the ``owner`` and
            ``start`` of each occurrence in ``places``, and the number of ``copies`` they represent.
        max_group_size: Maximum number of segments compared at once. Does not affect the result.
    """
    core_hash = F.xxhash64(
        "shift", F.substring("bytes", F.col("core_at") + 1, min_length - flank)
    )
    with IterationCheckpointer() as checkpointer:
        segments = checkpointer.advance(segments.withColumn("core", core_hash))
        group_sizes = segments.groupBy("core").count()
        hot_cores = materialize(
            group_sizes.filter(F.col("count") > max_group_size).select("core")
        )
        small_groups = repartition_for_compute(
            join_lookup(segments, hot_cores, ["core"], "left_anti"), "core"
        )
        compare = partial(_compare_segments, min_length, flank)
        schema = f"{_OCCURRENCES_FIELD}, first int, last int"
        spans = map_batches(small_groups.sortWithinPartitions("core"), compare, schema)
        if not hot_cores.isEmpty():
            large_groups = join_lookup(segments, hot_cores, ["core"], "left_semi")
            spans = spans.unionByName(
                _find_spans_in_large_groups(
                    large_groups, min_length, flank, max_group_size
                )
            )
        occurrences = spans.select(F.inline("places"), "first", "last")
        return materialize(
            occurrences.selectExpr(
                "owner", "start + first AS start", "start + last AS end"
            )
        )


def _find_spans_in_large_groups(
    segments: DataFrame, min_length: int, flank: int, max_group_size: int
) -> DataFrame:
    keyed_segments = materialize(
        segments.withColumn("kind", row_fingerprint(_VARIANT_KEY))
    )
    variants = materialize(
        keyed_segments.groupBy("kind", *_VARIANT_KEY).agg(
            F.sum("copies").alias("copies")
        )
    )
    spans = variants.filter("copies > 1").selectExpr(
        "kind AS owner", "0 AS start", "len(bytes) AS end"
    )
    if flank:
        band_flank = flank // _NUM_BANDS
        bands = map_batches(
            _split_into_bands(variants, min_length, band_flank),
            combined,
            SEGMENT_SCHEMA,
        )
        spans = spans.unionByName(
            find_repeated_spans(bands, min_length, band_flank, max_group_size)
        )
    # All substrings of a segment overlap at its core, so the repeated ones form a single range.
    merged_spans = spans.groupBy(F.col("owner").alias("kind")).agg(
        F.min("start").alias("first"), F.max("end").alias("last")
    )
    joined = join_lookup(
        keyed_segments.select("kind", "places"), materialize(merged_spans), ["kind"]
    )
    return joined.drop("kind")


def _split_into_bands(variants: DataFrame, min_length: int, flank: int) -> DataFrame:
    """Split each segment into segments with a narrower flank, banded by substring start offset."""
    core_offsets = F.array(
        *[F.col("core_at") - band * (flank + 1) for band in range(_NUM_BANDS)]
    )
    core_start = F.col("core")
    start = F.greatest(F.col("core") - flank, F.lit(0))
    return (
        variants.withColumn("core", F.explode(core_offsets))
        .select(
            F.struct(F.col("kind").alias("owner"), start.alias("start")).alias("place"),
            F.lit(1).cast("bigint").alias("copies"),
            (core_start - start).alias("core_at"),
            (F.col("shift") + F.col("core_at") - core_start).alias("shift"),
            F.substring("bytes", start + 1, core_start + min_length - start).alias(
                "bytes"
            ),
        )
        .filter(F.length("bytes") >= min_length)
    )


def _compare_segments(min_length: int, flank: int, batches: Batches) -> Batches:
    for batch in _rebatch_by_core(batches):
        variants = np.unique_all(_get_variant_ids(batch))
        distinct = batch.take(variants.indices)
        start, end = _find_repeated_range(distinct, min_length, flank)
        is_duplicate = (
            np.bincount(variants.inverse_indices, batch["copies"].to_numpy()) > 1
        )
        start[is_duplicate], end[is_duplicate] = (
            0,
            np.diff(flatten_binary_array(distinct["bytes"])[1])[is_duplicate],
        )

        first = start[variants.inverse_indices]
        last = end[variants.inverse_indices]
        spans = pa.record_batch(
            {"places": batch["places"], "first": first, "last": last}
        )
        yield spans.filter(first < last)


def _get_variant_ids(batch: pa.RecordBatch) -> np.ndarray:
    """Return an integer id per row, shared by identical segments."""
    variant_ids = np.zeros(len(batch), np.int64)
    for name in _VARIANT_KEY:
        encoded = batch[name].dictionary_encode()
        variant_ids = variant_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
    return variant_ids


def _find_repeated_range(
    batch: pa.RecordBatch, min_length: int, flank: int
) -> list[np.ndarray]:
    """Return the start and end of the substrings each segment shares with another, or 0 and 0.

    Two substrings that start d bytes before their cores are equal if the segments match for d bytes
    backwards from the core start and for the remaining ``min_length - d`` bytes forwards.
    """
    data, offsets = flatten_binary_array(batch["bytes"])
    core_at = batch["core_at"].to_numpy()
    shift = batch["shift"].to_numpy()
    core_starts = offsets[:-1] + core_at
    backward_index = _SortedSuffixes(
        data[::-1], len(data) - core_starts, core_at, flank
    )
    forward_index = _SortedSuffixes(
        data, core_starts, offsets[1:] - core_starts, min_length
    )

    is_repeated = np.empty((flank + 1, len(batch)), bool)
    for d in np.array_split(
        np.arange(flank + 1), is_repeated.size // _STRING_BATCH_SIZE + 1
    ):
        class_ids = backward_index.classes(d) * len(batch) + forward_index.classes(
            min_length - d
        )
        is_repeated[d] = _is_duplicate_in_row(class_ids * min_length + shift)
    start = core_at - flank + is_repeated[::-1].argmax(axis=0)
    end = core_at + min_length - is_repeated.argmax(axis=0)
    return [
        (bound * is_repeated.any(axis=0)).astype(np.int32) for bound in (start, end)
    ]


def _rebatch_by_core(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split rows sorted by core into small batches, keeping rows with the same core together."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > _SEGMENT_BATCH_SIZE:
            cores = buffer["core"].to_numpy()
            split_index = np.searchsorted(
                cores, cores[_SEGMENT_BATCH_SIZE], side="right"
            )
            if split_index == len(buffer):
                break
            yield buffer[:split_index]
            buffer = buffer[split_index:]
    if buffer:
        yield buffer


class _SortedSuffixes:
    """A sparse suffix array on the first ``depth`` bytes, with longest common prefixes (LCP)."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, depth: int
    ):
        width = depth + 1
        prefixes = sliding_window_view(np.pad(data, (0, width)), width)[starts]
        prefixes[np.arange(width) >= lengths[:, None]] = 0
        order = np.lexsort((lengths, prefixes.view(f"S{width}").ravel()))
        prefixes = prefixes[order]
        lengths = lengths[order]
        mismatches = prefixes[1:] != prefixes[:-1]
        mismatches[:, -1] = True
        lcp = np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
        )
        self._common_with_previous = np.append(0, lcp)
        self._ranks = np.argsort(order)

    def classes(self, depths: np.ndarray) -> np.ndarray:
        """Return a row of class ids per depth; suffixes that match to that depth share an id."""
        return np.cumsum(self._common_with_previous < depths[:, None], axis=1).take(
            self._ranks, 1
        )


def _is_duplicate_in_row(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose value occurs more than once in their row."""
    order = np.argsort(keys, axis=1)
    equals_previous = (
        np.diff(np.take_along_axis(keys, order, axis=1), axis=1, prepend=-1, append=-1)
        == 0
    )
    is_duplicate = np.empty(keys.shape, bool)
    np.put_along_axis(
        is_duplicate, order, equals_previous[:, 1:] | equals_previous[:, :-1], axis=1
    )
    return is_duplicate
