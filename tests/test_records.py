"""Tests for parsing raw text into typed rows. The malformed records are synthetic."""

import json

import pytest

from playmart.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, build_schema
from playmart.sources import raw_files
from playmart.sources.json_values import JsonPath, extract_paths, count_top_level_keys
from playmart.sources.records import RecordFormat, build_event_format
from tests.builders import LOG_PATHS, at, make_df, write_files
from tests.comparison import assert_same_rows, collect_rows

BAD_VALUE = "bad_value"


def records(spark, texts):
    rows = [("f", line_no, text) for line_no, text in enumerate(texts)]
    return make_df(spark, "file_path string, line_no bigint, raw_text string", rows)


def load_values(spark, data_type, json_values):
    """Map each JSON value to its result when parsed as `data_type`, or its rejection reason."""
    texts = [f'{{"v": {value}}}' for value in json_values]
    parsed_df = RecordFormat(build_schema(v=data_type)).parse(records(spark, texts))
    results = collect_rows(parsed_df.orderBy("line_no").select("v", "reason"))
    return {
        text: reason or value for text, (value, reason) in zip(json_values, results)
    }


INTEGER_CASES = {
    "246.5": 247,
    "-246.5": -247,
    '"246.49"': 246,
    "0.49999999999999999999": 0,
    "1.692598378174E12": 1692598378174,
    "123456789012345678.5": 123456789012345679,
    "999999999999999999": 999999999999999999,
    '"1e-999999999"': 0,
    '""': None,
    "null": None,
    **dict.fromkeys(
        ["999999999999999999.5", "1e18", '"1e999999999"', "true", "[1]"], BAD_VALUE
    ),
    **dict.fromkeys(
        ['"abc"', '" 1"', '"1\\n"', '"+1"', '"01"', '"1."', '"NaN"'], BAD_VALUE
    ),
}
INT32_CASES = {
    "2147483647.4": 2**31 - 1,
    '"-2147483648"': -(2**31),
    "2147483647.5": BAD_VALUE,
}
FLOAT_CASES = {
    "0.1": 0.1,
    '"-2e3"': -2000.0,
    '""': None,
    **dict.fromkeys(["1e999", '"Infinity"', '"1d"'], BAD_VALUE),
}
TIMESTAMP_CASES = {
    "1710037800123": at("2024-03-10 02:30:00.123"),
    '"-0.5"': at("1969-12-31 23:59:59.999"),
    "-62135596800000": at("0001-01-01"),
    "253402300799999": at("9999-12-31 23:59:59.999"),
    "253402300800000": BAD_VALUE,
    '"27/01/2025"': BAD_VALUE,
}
STRING_CASES = {
    '"caf\\u00e9 \\ud83c\\udfb6 \\"1.50\\" "': 'café 🎶 "1.50" ',
    '""': "",
    '"1.50, 2}"': "1.50, 2}",
    "null": None,
    **{text: text for text in ["708", "1.50", "1e3", "false", '{"a":[1,"b"]}']},
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    "data_type, expected",
    [
        (BIGINT, INTEGER_CASES),
        (INT, INT32_CASES),
        (DOUBLE, FLOAT_CASES),
        (TIMESTAMP, TIMESTAMP_CASES),
        (STRING, STRING_CASES),
    ],
)
def test_casts_values_to_column_type(spark, configure, ansi, data_type, expected):
    configure("spark.sql.ansi.enabled", ansi)
    assert load_values(spark, data_type, list(expected)) == expected


def test_record_must_be_single_json_object(spark):
    malformed = [
        '{"v":1}{"v":2}',
        '{"v":1},{"v":2}',
        '{"v":1}]',
        '{"v":1},{"end of record":"0"}]',
        '{"v":1}],"items":[{"v":2}',
        '{"v":"1\t}',
        '{"v":1} x',
        '{"v":1',
        '{"v":1,}',
        "{'v':1}",
        '{"other":NaN}',
        '[{"v":1}]',
        "null",
        "1",
        "restarted",
    ]
    expected = {
        **dict.fromkeys(malformed, "malformed"),
        **dict.fromkeys(["", " \t\r"], "blank"),
        **dict.fromkeys(["{}", ' {\n"v" : 1\n}\r\n', '{"end of record":1}'], None),
    }
    parsed_df = (
        RecordFormat(build_schema(v=INT))
        .parse(records(spark, expected))
        .orderBy("line_no")
    )
    assert dict(zip(expected, (row.reason for row in parsed_df.collect()))) == expected


def test_rejected_record_reports_first_invalid_column_and_raw_text(spark):
    texts = ['{"b": "x", "a": "y"}', '{"a": 1, "b": "x"}', '{"a": 1}']
    parsed_df = RecordFormat(build_schema(a=INT, b=INT)).parse(records(spark, texts))
    assert_same_rows(
        parsed_df.select("column_name", "raw_text"),
        [("a", texts[0]), ("b", texts[1]), (None, None)],
    )


def test_json_paths_map_to_columns_by_position_and_are_case_sensitive(spark):
    paths = ["$['Level']", "$.level", "$.user.ids[1]", "$['a.b']", '$["it\'s"]']
    schema = build_schema(
        upper=STRING, lower=STRING, second=BIGINT, dotted=INT, quoted=INT
    )
    record = {
        "level": "l",
        "Level": "U",
        "user": {"ids": [1, "2.5"]},
        "a.b": 4,
        "it's": 5,
    }
    texts = [json.dumps(record), '{"LEVEL": 1}']
    valid_df = RecordFormat(schema, paths).accepted(records(spark, texts))
    assert_same_rows(valid_df, [("U", "l", 3, 4, 5), (None,) * 5])


@pytest.mark.parametrize("paths", [LOG_PATHS[:17], [*LOG_PATHS, "$.extra"], []])
def test_rejects_wrong_number_of_json_paths(paths):
    with pytest.raises(ValueError, match="expected 18 JSON paths"):
        build_event_format(paths)


@pytest.mark.parametrize(
    "text", ["artist", "$", "$..a", "$.a[*]", "$.a[-1]", "$[0]", "$['a'"]
)
def test_json_path_must_select_single_value(text):
    with pytest.raises(ValueError, match="not a path"):
        JsonPath.parse(text)


def test_json_path_returns_null_on_type_mismatch(spark):
    values = ['{"b": 1.50}', '["x"]', '"{\\"b\\": 1}"', '{"0": "y"}', "[null]", "7"]
    paths = {"dot": "$.a.b", "bracket": "$['a']['b']", "item": "$.a[0]"}
    df = extract_paths(records(spark, [f'{{"a": {value}}}' for value in values]), paths)
    assert_same_rows(
        df.select(*paths),
        [("1.50", "1.50", None), (None, None, "x"), *[(None, None, None)] * 4],
    )


def test_counts_top_level_keys_by_json_type(spark):
    text = r'{"a": "1", "b": 1, "b": 2, "c": null, "d": [{"e": 1}], "": {}, "f": false}'
    types = {
        "a": "string",
        "b": "number",
        "c": "null",
        "d": "array",
        "": "object",
        "f": "boolean",
    }
    assert_same_rows(
        count_top_level_keys(records(spark, [text, text + text, text])).drop(
            "file_path"
        ),
        [(key, json_type, 2) for key, json_type in types.items()],
    )


def test_reads_files_recursively(spark, tmp_path):
    files = {"top.json": "1\r\n2", "a b/c+d/50%/deep.json": "3\n", "a b/empty.json": ""}
    prefix = write_files(tmp_path, files)
    top, deep, empty = (f"file:{prefix}/{name}" for name in files)
    assert_same_rows(
        raw_files.read_lines(spark, prefix), [(top, "1\r"), (top, "2"), (deep, "3")]
    )
    documents_df = raw_files.read_documents(spark, prefix)
    assert_same_rows(documents_df, [(top, "1\r\n2"), (deep, "3\n"), (empty, "")])


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 200)
    text = "".join(f"{line_no}\n" for line_no in range(1, 501))
    lines_df = raw_files.read_numbered_lines(
        spark, write_files(tmp_path, {"a": text, "b/c": text})
    )
    assert_same_rows(
        lines_df.drop("file_path"), [(n, str(n)) for n in range(1, 501)] * 2
    )


def test_jsonpaths_file_must_contain_path_list(spark, tmp_path):
    folder = write_files(
        tmp_path, {"good": json.dumps({"jsonpaths": LOG_PATHS}), "bad": "[1]"}
    )
    assert raw_files.read_jsonpaths(spark, f"{folder}/good") == LOG_PATHS
    with pytest.raises(ValueError, match="jsonpaths"):
        raw_files.read_jsonpaths(spark, f"{folder}/bad")
