"""Check that each registered query with a SQL definition returns the same result as that SQL."""

import pytest

from playmart.definitions import list_sql_definitions, read_sql_definition
from playmart.registry import discover_queries
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
DEFINED_QUERY_NAMES = [name for name in list_sql_definitions() if name in QUERIES]


@pytest.mark.parametrize("name", DEFINED_QUERY_NAMES)
def test_query_matches_sql_on_sample_data(spark, sample, name):
    assert_matches_sql(QUERIES[name](spark, sample), read_sql_definition(name), sample)


@pytest.mark.parametrize("name", DEFINED_QUERY_NAMES)
def test_query_matches_sql_on_edge_cases_without_broadcast(
    spark, awkward, no_broadcast, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward), read_sql_definition(name), awkward
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty, name):
    result = QUERIES[name](spark, empty)
    if name in DEFINED_QUERY_NAMES:
        assert_matches_sql(result, read_sql_definition(name), empty)
    else:
        assert result.collect() == []
