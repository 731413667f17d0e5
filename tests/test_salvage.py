"""Tests for splitting and reloading concatenated JSON. The malformed records are synthetic."""

import json
from contextlib import suppress

import pytest

from playmart.definitions import read_sql_definition
from playmart.plans.salvage import reprocess_quarantine
from playmart.schemas import STAGING_SONGS
from playmart.sources.json_values import split_concatenated_json
from playmart.sources.queries import salvage_glued_events
from playmart.sources.records import CATALOG_FORMAT
from tests.builders import make_df, write_export
from tests.comparison import assert_matches_sql, assert_same_rows, connect


def records(spark, texts):
    return make_df(
        spark, "file_path string, raw_text string", [("f", text) for text in texts]
    )


def extract_leading_json_objects(line):
    """Yield the raw text of each consecutive JSON object at the start of a line."""
    with suppress(ValueError):
        while (line := line.lstrip()).startswith("{"):
            _, end = json.JSONDecoder().raw_decode(line)
            yield line[:end]
            line = line[end:]


def test_splits_records_only_at_object_boundaries(spark):
    cases = [
        ['{"a":{"b":1}}', "{}", '\n {"a":[{},{}]} '],
        [r'{"a":"}{ \"}{ \\"}', '{"a":"cut }{ off'],
        ['{"a":"}{"}'],
        ["{},{}"],
        [""],
    ]
    assert_same_rows(
        split_concatenated_json(records(spark, map("".join, cases))).drop("file_path"),
        [
            (fragment, len(fragments) > 1)
            for fragments in cases
            for fragment in fragments
        ],
    )


@pytest.mark.parametrize("export", ["sample", "awkward"])
def test_concatenated_events_load_same_as_separate_lines(
    spark, request, tmp_path, export
):
    folder = request.getfixturevalue(export)
    lines = connect(folder).sql("SELECT line FROM event_lines").fetchall()
    concatenated = [
        objects
        for (line,) in lines
        if len(objects := list(extract_leading_json_objects(line))) > 1
    ]
    split_lines = [
        ("f", line_no, text) for line_no, text in enumerate(sum(concatenated, []))
    ]
    assert split_lines
    expected = write_export(tmp_path, event_lines=split_lines)
    assert_matches_sql(
        salvage_glued_events(spark, folder),
        read_sql_definition("load_json_paths"),
        expected,
    )


def test_reprocessing_recovers_each_quarantined_record_once(spark, warehouse):
    staging = warehouse[STAGING_SONGS].create()
    texts = ['{"year":1}', '{"year":2}\n{"year":3}', '{"year":4}{"year":"x"}{"ye', "[]"]
    staging.append(CATALOG_FORMAT.parse(records(spark, texts)))
    for recovered_years in ([2, 3, 4], []):
        assert_same_rows(
            reprocess_quarantine(staging, CATALOG_FORMAT).select("year"),
            zip(recovered_years),
        )
        assert_same_rows(staging.read().select("year"), zip([1, 2, 3, 4]))
        quarantined_df = staging.quarantined().select("raw_text")
        assert_same_rows(quarantined_df, zip(['{"year":"x"}', '{"ye', "[]"]))
