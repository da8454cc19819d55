"""Test that corpus queries with a DuckDB SQL equivalent return exactly the same rows."""

import pytest

from lotledger.llm import queries
from tests.helpers import to_multiset, run_duckdb_query


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.nearest_embeddings])
def test_query_matches_duckdb_sql(spark, odd_dir, query):
    result = query(spark, odd_dir).toArrow()
    expected = run_duckdb_query(odd_dir, query.__name__)
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert expected.num_rows > 0 and to_multiset(result.to_pylist()) == to_multiset(
        expected.to_pylist()
    )
