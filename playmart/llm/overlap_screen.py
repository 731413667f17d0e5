"""Prefilter a corpus in one pass to the passages that could contain a benchmark window (probe).

A document window can contain a probe only if enough of its shingles occur in probes of that width.
Probe shingles are hashed into a fixed-size bitmap, so the probes themselves are never broadcast.
A larger benchmark raises the false positive rate but never causes false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.set_join import ContainmentRule
from playmart.llm.tasks import (
    Batches,
    list_array,
    map_batches,
    lengths_to_offsets,
    map_text_chunks,
    concat_ranges,
    struct_array,
)
from playmart.llm.words import NON_ALPHANUMERIC, TokenizedTexts, hash_words, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Split longer runs of candidate windows into several passages to keep row size bounded.
_WINDOWS_PER_PASSAGE = 256
_RESULT_TYPE = "struct<n_words: bigint, passages: array<struct<start: bigint, width: bigint, words: string>>>"


def find_candidate_passages(
    text: Column, probes: DataFrame, rule: ContainmentRule, log2_bits: int
) -> Column:
    """Return a text's ``n_words`` and the ``passages`` covering all windows that may match a probe.

    Each passage has its lower-cased ``words``, the index of its ``start`` word in the text, and the
    ``width`` of the probes to compare its windows against.
    """
    spark = probes.sparkSession
    indexer = _BitmapIndexer(rule.shingle_words, log2_bits)
    # Collects at most one row per 64 bits of the bitmap.
    bitmap_cells = (
        map_batches(probes.select("window"), indexer.of_probes, "slot bigint")
        .groupBy(F.shiftright("slot", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(2**log2_bits // 64, "<i8")
    bitmap[bitmap_cells["cell"].to_numpy()] = bitmap_cells["bits"].to_numpy()
    widths = probes.select(F.size(F.split("window", " "))).distinct().collect()
    prefilter = _OverlapPrefilter(
        indexer, bitmap.view(np.uint8), sorted(width for (width,) in widths), rule
    )
    return map_text_chunks(
        spark,
        partial(_scan_texts, spark.sparkContext.broadcast(prefilter)),
        _RESULT_TYPE,
        text,
    )


def _scan_texts(screen, texts: pa.Array) -> pa.Array:
    return screen.value.scan(texts)


@dataclass(frozen=True)
class _BitmapIndexer:
    """Maps shingles to bitmap slots, seeding the hash with the probe width."""

    shingle_words: int
    log2_bits: int

    def shingles_per(self, width: int) -> int:
        return max(width - self.shingle_words + 1, 1)

    def at_each_word(self, word_hashes: np.ndarray, width: int) -> np.ndarray:
        shingle_length = min(width, self.shingle_words)
        hashes = np.full(
            max(len(word_hashes) - shingle_length + 1, 0), width, np.uint64
        )
        for offset in range(shingle_length):
            hashes = (
                hashes ^ word_hashes[offset : offset + len(hashes)]
            ) * _HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self.log2_bits)).view(np.int64)

    def of_probes(self, batches: Batches) -> Batches:
        for batch in batches:
            words = split_words(batch["window"], NON_ALPHANUMERIC)
            hashes = hash_words(words)
            for width in np.unique(words.counts).tolist():
                probe_starts = words.first[:-1][words.counts == width]
                shingle_starts = (
                    probe_starts[:, None] + np.arange(self.shingles_per(width))
                ).ravel()
                yield pa.record_batch(
                    {
                        "slot": np.unique(
                            self.at_each_word(hashes, width)[shingle_starts]
                        )
                    }
                )


@dataclass(frozen=True)
class _OverlapPrefilter:
    slots: _BitmapIndexer
    bitmap: np.ndarray
    widths: list[int]
    rule: ContainmentRule

    def scan(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, NON_ALPHANUMERIC)
        hashes = hash_words(words)
        runs = [self._runs(words, hashes, width) for width in self.widths]
        runs = np.concatenate([np.empty((0, 3), np.int64), *runs])
        start, stop, width = runs[np.argsort(runs[:, 0], kind="stable")].T
        offsets = np.searchsorted(start, words.first)
        passages = struct_array(
            start=start - np.repeat(words.first[:-1], np.diff(offsets)),
            width=width,
            words=pa.array(words.phrases(start, stop), pa.binary()).view(pa.string()),
        )
        return struct_array(
            n_words=words.counts, passages=list_array(passages, offsets)
        )

    def _runs(
        self, words: TokenizedTexts, hashes: np.ndarray, width: int
    ) -> np.ndarray:
        """Return (start, stop, width) for each run of windows that meet the overlap threshold."""
        slots = self.slots.at_each_word(hashes, width)
        n_shingles = self.slots.shingles_per(width)
        cumulative_hits = lengths_to_offsets(
            (self.bitmap[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1
        )
        starts = np.flatnonzero(
            cumulative_hits[n_shingles:] - cumulative_hits[:-n_shingles]
            >= self.rule.needed(n_shingles)
        )
        text_ends = words.first[np.searchsorted(words.first, starts, side="right")]
        in_bounds = starts + width <= text_ends
        starts = starts[in_bounds]
        text_ends = text_ends[in_bounds]

        is_run_start = (np.diff(starts, prepend=-2) > 1) | (
            np.diff(text_ends, prepend=-1) > 0
        )
        run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(starts))
        splits = np.flatnonzero(
            concat_ranges(np.zeros_like(run_lengths), run_lengths)
            % _WINDOWS_PER_PASSAGE
            == 0
        )
        stops = starts[splits] + np.diff(splits, append=len(starts)) + width - 1
        return np.column_stack([starts[splits], stops, np.full(len(splits), width)])
