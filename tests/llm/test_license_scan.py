import pytest

from playmart.llm import queries
from playmart.llm.license_expressions import LicenseCategory, evaluate, parse
from playmart.llm.license_scan import scan_licenses
from tests.comparison import assert_same_rows
from tests.llm.brute_force import alphanumeric_words
from tests.llm.corpora import documents, read_texts

BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def test_base_notices_match_brute_force(spark, corpus):
    expected = []
    for doc_id, text in read_texts(corpus):
        words = alphanumeric_words(text)
        matches = {
            pos: label
            for phrase, label in zip(
                map(str.split, BASE_LICENSE_PHRASES), BASE_LICENSE_PHRASES.values()
            )
            for pos in range(len(words))
            if words[pos : pos + len(phrase)] == phrase
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((doc_id, len(words), len(matches), *position_bounds, labels))
    rows = queries.license_scan(spark, corpus).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    for row in rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1


@pytest.mark.parametrize(
    "expression, postfix, terms",
    [
        ("MIT */", "mit", LicenseCategory.PERMISSIVE),
        ("MIT. And so on", "mit", LicenseCategory.PERMISSIVE),
        (
            "MIT OR GPL-3.0-only AND CC-BY-NC-4.0",
            "mit gpl-3 cc-by-nc and or",
            LicenseCategory.PERMISSIVE,
        ),
        (
            "(MIT OR GPL-3.0) AND CC-BY-NC-SA-4.0",
            "mit gpl-3 or cc-by-nc-sa and",
            LicenseCategory.RESTRICTED,
        ),
        (
            "BSD-3-Clause and GPL-2.0+ with X",
            "bsd-3-clause gpl-2 x with and",
            LicenseCategory.WEAK_COPYLEFT,
        ),
        ("((LGPL-2.1-or-later)))", "lgpl-2.1", LicenseCategory.WEAK_COPYLEFT),
        ("LicenseRef-Own AND MIT", "licenseref-own mit and", LicenseCategory.UNKNOWN),
    ],
)
def test_expressions_respect_precedence_and_parentheses(expression, postfix, terms):
    assert parse(expression) == postfix.split() and evaluate(parse(expression)) == terms


@pytest.mark.parametrize(
    "expression", ["", "MIT OR", "OR MIT", "(MIT", "()", "MIT AND AND ISC"]
)
def test_rejects_incomplete_expressions(expression):
    with pytest.raises(ValueError):
        parse(expression)


def test_parses_deeply_nested_parentheses_without_recursion():
    assert parse("(" * 50_000 + "MIT" + ")" * 50_000) == ["mit"]


def test_derives_license_category_from_spdx_tags_and_notices(spark):
    tag = "é // SPDX-License-Identifier:"
    notice = "GNU General Public License"
    cases = {
        "nothing here under the mit": ([], None),
        "license follows in another document": ([], None),
        "All rights reserved.": (["all-rights-reserved"], "reserved"),
        "All rights reserved. CC BY 4.0": (
            ["all-rights-reserved", "cc-by"],
            "permissive",
        ),
        "under the MIT license; GNU General\n * Public License": (
            ["gpl", "mit"],
            "copyleft",
        ),
        f"{tag} ISC OR GPL-2.0\n{notice}": (["gpl", "gpl-2", "isc"], "permissive"),
        f"{tag} MIT\n{tag} GPL-2.0 WITH Linux-syscall-note": (
            ["gpl-2", "mit"],
            "weak_copyleft",
        ),
        f"{tag} (MIT": (["malformed-tag"], "unknown"),
        "Each file has an SPDX license identifier at its top.": ([], None),
    }
    rows = scan_licenses(documents(spark, list(cases)).coalesce(1)).collect()
    assert {row.text: (row.licenses, row.terms) for row in rows} == cases
