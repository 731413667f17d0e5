"""License detection from SPDX tags and common license notice phrases.

A single Aho-Corasick automaton runs over the normalized words, so matching ignores case,
punctuation, line breaks and comment markers within a notice, and scan time does not grow with the
number of phrases.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm.columns import text_or_empty, with_struct_fields
from playmart.llm.license_expressions import (
    LicenseCategory,
    evaluate,
    extract_license_labels,
    parse,
)
from playmart.llm.tasks import map_text_chunks, struct_array
from playmart.llm.words import NON_ALPHANUMERIC, split_words

# Common license notice phrases, mapped to their license labels.
LICENSE_NOTICES = {
    "under the mit license": "mit",
    "under the mit licence": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this": "mit",
    "apache license version 2": "apache-2",
    "apache license 2 0": "apache-2",
    "apache org licenses license 2 0": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software": "isc",
    "free and unencumbered software released into the public domain": "unlicense",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu lesser general public license": "lgpl",
    "gnu general public license": "gpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc0 1 0": "cc0",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "creative commons attribution 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "all rights reserved": "all-rights-reserved",
}
MALFORMED_TAG = "malformed-tag"

_SPDX_TAG = "spdx license identifier"
_SPDX_VALUE_PATTERN = re.compile(
    rb"""identifier["']?[ \t]*:[ \t]*["']?([^\r\n]*)""", re.IGNORECASE
)
_RESULT_TYPE = (
    "struct<n_words: bigint, notices: array<struct<word: bigint, phrase: string, label: string>>, "
    "licenses: array<string>, terms: string, freedom: double>"
)
_NOTICE_TYPE = pa.struct(
    {"word": pa.int64(), "phrase": pa.string(), "label": pa.string()}
)


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = LICENSE_NOTICES
) -> DataFrame:
    """Add columns describing the licenses that each document declares.

    * ``n_words``: the word count.
    * ``notices``: each matched ``phrase`` with its ``label`` and the index of its first ``word``.
    * ``licenses``: the distinct labels of all notices and tags, sorted. A tag that cannot be parsed
      gives ``malformed-tag``, whose category is unknown.
    * ``terms``: the name of the effective ``LicenseCategory``, or null if no license is declared.
      The most restrictive tag or notice applies, but a notice is ignored if a tag covers its
      license, and "all rights reserved" is ignored if another license is present.
    * ``freedom``: that category as a score from 0 (no rights granted) to 1 (permissive).

    Each row is scanned in full and independently, with no shuffle, so duplicate rows and null ids
    are preserved. Null text is treated as empty. Existing columns with these names are replaced.
    """
    scan = _LicenseScanner(dict(notices)).scan
    return with_struct_fields(
        docs, map_text_chunks(docs.sparkSession, scan, _RESULT_TYPE, text_or_empty())
    )


@dataclass(frozen=True)
class _LicenseScanner:
    labels: dict[str, str]

    def scan(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, NON_ALPHANUMERIC)
        notices_by_row = defaultdict(list)
        tag_offsets = defaultdict(list)
        for match_end, (phrase, length) in self._automaton.iter(
            f" {words.joined.decode('latin-1')}"
        ):
            word_idx = np.searchsorted(words.starts, match_end) - length
            row = np.searchsorted(words.first, word_idx, side="right") - 1
            if word_idx + length > words.first[row + 1]:
                continue
            if phrase == _SPDX_TAG:
                tag_offsets[row].append(
                    words.origins[[word_idx, word_idx + length - 1]]
                )
            else:
                notices_by_row[row].append(
                    (word_idx - words.first[row], phrase, self.labels[phrase])
                )

        notices = [[]] * len(texts)
        licenses = [[]] * len(texts)
        categories = [None] * len(texts)
        for row in {*notices_by_row, *tag_offsets}:
            tags = _parse_spdx_tags(
                texts[row].as_buffer().to_pybytes(), tag_offsets[row]
            )
            notices[row] = sorted(notices_by_row[row])
            licenses[row], categories[row] = _verdict(
                {label for *_, label in notices[row]}, tags
            )
        return struct_array(
            n_words=words.counts,
            notices=pa.array(notices, pa.list_(_NOTICE_TYPE)),
            licenses=pa.array(licenses, pa.list_(pa.string())),
            terms=pa.array(
                [None if c is None else c.name.lower() for c in categories], pa.string()
            ),
            freedom=np.array([c or 0 for c in categories]) / max(LicenseCategory),
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """The phrase automaton. Phrases are padded with spaces so that only whole words match."""
        automaton = ahocorasick.Automaton()
        for phrase in [*self.labels, _SPDX_TAG]:
            words = split_words(pa.array([phrase]), NON_ALPHANUMERIC)
            automaton.add_word(
                f" {words.joined.decode('latin-1')}", (phrase, words.counts[0])
            )
        automaton.make_automaton()
        return automaton


def _parse_spdx_tags(text: bytes, offsets: list[np.ndarray]) -> list[list[str]]:
    """Parse the expression after each tag, given the offsets of the tags' first and last words."""
    expressions = []
    ends = [*(first_offset for first_offset, _ in offsets[1:]), len(text)]
    for (_, last_offset), end in zip(offsets, ends):
        if match := _SPDX_VALUE_PATTERN.match(text, last_offset, end):
            try:
                expressions.append(parse(match[1].decode("latin-1")))
            except ValueError:
                expressions.append([MALFORMED_TAG])
    return expressions


def _verdict(
    notice_labels: set[str], tags: list[list[str]]
) -> tuple[list[str], LicenseCategory | None]:
    tag_labels = {label for tag in tags for label in extract_license_labels(tag)}
    untagged_notices = [
        [label]
        for label in notice_labels
        if not any(f"{tag_label}-".startswith(f"{label}-") for tag_label in tag_labels)
    ]
    tag_categories, notice_categories = (
        [evaluate(expr) for expr in exprs] for exprs in (tags, untagged_notices)
    )
    non_reserved = [
        category
        for category in notice_categories
        if category != LicenseCategory.RESERVED
    ]
    return sorted(notice_labels | tag_labels), min(
        tag_categories + non_reserved or notice_categories, default=None
    )
