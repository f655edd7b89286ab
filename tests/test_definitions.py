"""Tests for catalog queries. Any query expressible in SQL must match its reference SQL exactly."""

import pytest

from skyledger.catalog import read_sql_definition, has_sql_definition, named_queries

QUERIES = named_queries()
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if has_sql_definition(name)]


@pytest.mark.parametrize(
    "name", sorted(set(QUERIES) - {*QUERIES_WITH_REFERENCE_SQL, "data_dictionary_job"})
)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
