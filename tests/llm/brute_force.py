"""Brute-force reference implementations of the corpus operators, not intended to scale."""

from __future__ import annotations

import base64
import os
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
import xxhash

from playmart.llm.queries import VOCABULARY_FILE

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@cache
def encoding() -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def alphanumeric_words(text: str) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def windows(words: Sequence, width: int) -> list[tuple]:
    """Return all n-grams of ``width`` words. A shorter, non-empty input yields one n-gram."""
    count = max(len(words) - width + 1, min(len(words), 1))
    return [tuple(words[i : i + width]) for i in range(count)]


def simhash(text: str) -> int:
    shingles = windows(text.encode().lower().split(), 3)
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_clusters(
    fingerprints: Sequence[int], max_distance: int = 2
) -> list[set[int]]:
    """Return the connected components of distinct fingerprints, linked by Hamming distance."""
    unvisited, clusters = set(fingerprints), []
    while unvisited:
        cluster = [unvisited.pop()]
        for member in cluster:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            cluster += neighbors
        clusters.append(set(cluster))
    return clusters


def find_benchmark_hits(
    texts: Sequence[str], items: Sequence[tuple]
) -> list[tuple[int, set, set]]:
    """Return each text's word count, contaminated word positions and matched benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in windows(alphanumeric_words(text), 13):
            item_ids_by_ngram[ngram].add(item_id)
    results = []
    widths = set(map(len, item_ids_by_ngram))
    for words in map(alphanumeric_words, texts):
        positions, item_ids = set(), set()
        for width in widths:
            for i, ngram in enumerate(windows(words, width)):
                if ngram in item_ids_by_ngram:
                    positions.update(range(i, i + len(ngram)))
                    item_ids |= item_ids_by_ngram[ngram]
        results.append((len(words), positions, item_ids - {None}))
    return results


def find_repeated_spans(
    texts: Sequence[str], length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by duplicated ``length``-byte substrings."""
    views = [memoryview(text.encode()) for text in texts]
    hashes_by_doc = [
        [hash(v[i : i + length]) for i in range(len(v) - length + 1)] for v in views
    ]
    counts = Counter(h for doc_hashes in hashes_by_doc for h in doc_hashes)
    results = []
    for doc_hashes in hashes_by_doc:
        spans = []
        for i in (i for i, h in enumerate(doc_hashes) if counts[h] > 1):
            start = spans.pop()[0] if spans and spans[-1][1] >= i else i
            spans.append((start, i + length))
        results.append(spans)
    return results


def find_shared_word_spans(
    texts: Sequence[str], length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal word spans covered by n-grams that also occur in another text."""
    tokenized = [tuple(text.encode().lower().split()) for text in texts]
    hashes_by_doc = [
        [hash(w[i : i + length]) for i in range(len(w) - length + 1)] for w in tokenized
    ]
    doc_counts = Counter(h for doc_hashes in hashes_by_doc for h in set(doc_hashes))
    results = []
    for doc_hashes in hashes_by_doc:
        spans = []
        for i in (i for i, h in enumerate(doc_hashes) if doc_counts[h] > 1):
            start = spans.pop()[0] if spans and spans[-1][1] >= i else i
            spans.append((start, i + length))
        results.append(spans)
    return results
