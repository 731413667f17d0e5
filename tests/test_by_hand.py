"""Small test cases with expected results computed by hand rather than from a SQL definition."""

from playmart.basics.queries import order_desc
from playmart.quality.queries import audit_primary_keys
from playmart.reports.queries import plays_by_user
from playmart.sources.json_values import extract_paths
from tests.builders import fact_rows, make_df, write_export
from tests.comparison import collect_rows


def test_rankings_are_sorted_by_descending_play_count(spark, tmp_path):
    plays = fact_rows([(1, "bd"), (2, "cccab"), (3, "abc")])
    export_dir = write_export(tmp_path, stored_songplays=plays)
    assert collect_rows(order_desc(spark, export_dir)) == [
        ("c", 4),
        ("b", 3),
        ("a", 2),
        ("d", 1),
    ]
    assert collect_rows(plays_by_user(spark, export_dir)) == [(2, 5), (3, 3), (1, 2)]


def test_audit_reports_only_duplicate_primary_keys(spark, tmp_path):
    users = [
        {"user_id": 1, "level": "free"},
        {"user_id": 1, "level": "paid"},
        {"user_id": 2},
    ]
    (row,) = audit_primary_keys(
        spark, write_export(tmp_path, stored_users=users)
    ).collect()
    assert row[:3] == ("users", "1", 2)


def test_extract_paths_preserves_raw_json_text_of_nested_values(spark):
    paths = {
        "top": "$.t",
        "version": "$['c']['v']",
        "first": "$.e[0]",
        "third": "$.e[2]",
    }
    cases = {
        '{"c":{"v":2.0},"e":[10.00,1,3.0]}': (None, "2.0", "10.00", "3.0"),
        '{"t":1e400,"c":{"v":-1e400},"e":[-0]}': ("1e400", "-1e400", "-0", None),
        '{"t":"1","c":{"x":1,"x":2,"v":true}}': ("1", "true", None, None),
        '{"c":{"v":null},"e":[null,0,"null"]}': (None, None, None, "null"),
        '{"c":"{\\"v\\":1}","e":"[1]"}': (None, None, None, None),
        '{"c":[{"v":1}],"e":[{"a":"b"},0,""]}': (None, None, '{"a":"b"}', ""),
    }
    records_df = make_df(spark, "line string, raw_text string", zip(cases, cases))
    assert {
        row[0]: row[1:] for row in extract_paths(records_df, paths).collect()
    } == cases
