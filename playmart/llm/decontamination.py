"""Benchmark decontamination: detect and drop documents that overlap a benchmark.

The corpus is scanned once for candidate passages. Passages are deduplicated across documents, split
into windows of the same length as the benchmark's, and matched to those with a prefix-filtered set
join. Neither side of that join has to be small.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A null or
empty text on either side has no words, and texts are never truncated. Each row is evaluated on its
own text, so null ids, duplicate ids and duplicate rows need no special handling. Benchmark items
with the same id count as one; an item with a null id produces hits but is not listed. Other columns
are ignored. An empty benchmark marks no documents as contaminated.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.hashing import row_fingerprint
from playmart.llm.columns import (
    nest_row,
    total_span_length,
    merge_spans,
    spans_or_empty,
    document_key,
    span,
    text_or_empty,
    unnest_row,
)
from playmart.llm.overlap_screen import find_candidate_passages
from playmart.llm.set_join import ContainmentRule, containment_join, word_windows
from playmart.operators.joins import join_lookup, join_many_to_many
from playmart.storage.scratch import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class OverlapRule:
    """Settings for detecting benchmark overlap.

    Attributes:
        window_words: Probe length in words. Each n-gram of this length in a benchmark item is a
            probe; a shorter item is a single probe.
        containment: The criteria for a document window to match a probe of the same length.
        verbatim: Whether a match must also have exactly the probe's words, in order. Turn this off
            and lower the containment threshold to detect edited quotes.
        min_hit_percent: Minimum percentage of matched words for a document to be contaminated.
        screen_log2_bits: Log2 of the broadcast bitmap's size in bits. Aim for at least 16 bits per
            benchmark word. Does not affect the result.
    """

    window_words: int = 13
    containment: ContainmentRule = ContainmentRule()
    verbatim: bool = True
    min_hit_percent: int = 5
    screen_log2_bits: int = 26


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Compute each document's overlap with a benchmark that has ``item_id`` and ``text`` columns.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_hit``, ``hit_spans`` (as word
    offsets), the matched ``item_ids`` (as sorted strings), and ``contaminated``.
    """
    scanned, hits = _scan_and_match(docs, benchmark, rule)
    with_hits = join_lookup(
        scanned.drop("passages"), hits.drop("n_words"), ["key"], "left"
    )
    return with_hits.withColumn("spans", spans_or_empty("spans")).select(
        "key.doc_id",
        "n_words",
        total_span_length(F.col("spans")).alias("n_hit"),
        F.col("spans").alias("hit_spans"),
        F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
        _is_contaminated(rule).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop contaminated rows and return the rest unchanged."""
    scanned, hits = _scan_and_match(docs, benchmark, rule)
    contaminated_keys = materialize(hits.filter(_is_contaminated(rule)).select("key"))
    rows = nest_row(docs, key=document_key())
    return unnest_row(
        join_lookup(rows, contaminated_keys, ["key"], "left_anti", skew_of=scanned)
    )


def _is_contaminated(rule: OverlapRule) -> Column:
    n_hit = total_span_length(F.col("spans"))
    return (n_hit > 0) & (100 * n_hit >= rule.min_hit_percent * F.col("n_words"))


def _scan_and_match(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, DataFrame]:
    """Return all scanned rows (``key``, ``n_words``) and their hits (``spans``, ``item_ids``)."""
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    windows = word_windows(
        F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0), rule.window_words
    )
    probes = materialize(
        benchmark.select(
            F.col("item_id").cast("string"), F.explode(windows).alias("window")
        )
    )
    candidates = find_candidate_passages(
        text_or_empty(), probes, rule.containment, rule.screen_log2_bits
    )
    scanned = materialize(
        docs.select(document_key().alias("key"), candidates.alias("found")).select(
            "key", "found.*"
        )
    )

    passages = scanned.select("key", "n_words", F.inline("passages"))
    passages = passages.withColumn("passage", row_fingerprint(["width", "words"]))
    matched = join_lookup(
        passages, _match_passages(passages, probes, rule), ["passage"]
    )
    offset = F.col("start")
    doc_spans = F.transform(
        "spans", lambda s: span(offset + s["start"], offset + s["end"])
    )
    hits = matched.groupBy("key", "n_words").agg(
        merge_spans(F.flatten(F.collect_set(doc_spans))).alias("spans"),
        _collect_item_ids(),
    )
    return scanned, materialize(hits)


def _match_passages(
    passages: DataFrame, probes: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the matched word ``spans`` and ``item_ids`` for each distinct passage with a match."""
    window_array = word_windows(F.split("words", " "), F.col("width").cast("int"))
    windows = materialize(
        passages.select("passage", "width", "words")
        .distinct()
        .select("passage", "width", F.posexplode(window_array).alias("at", "window"))
    )
    pairs = materialize(containment_join(windows, probes, rule.containment))
    if rule.verbatim:
        pairs = pairs.filter("window = probe")
    items_by_window = (
        join_many_to_many(pairs, probes.withColumnRenamed("window", "probe"), ["probe"])
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    window_span = span(F.col("at"), F.col("at") + F.col("width"))
    return materialize(
        join_lookup(windows, items_by_window, ["window"])
        .groupBy("passage")
        .agg(
            merge_spans(F.collect_list(window_span)).alias("spans"), _collect_item_ids()
        )
    )


def _collect_item_ids() -> Column:
    return F.array_distinct(F.flatten(F.collect_set(F.sort_array("item_ids")))).alias(
        "item_ids"
    )
