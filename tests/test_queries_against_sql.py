"""Test every query that can be expressed in SQL against its reference statement, executed in DuckDB."""

from citelake.queries.sql import load_statement
from tests.support.builders import create_duckdb_views
from tests.support.catalog import QUERIES_WITH_SQL, parametrize_queries
from tests.support.compare import assert_same_rows

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


@parametrize_queries(*QUERIES_WITH_SQL, on=("odd_dir", "sample_dir", "empty_dir"))
def test_query_matches_reference_sql(query, result, data_dir):
    with create_duckdb_views(data_dir) as connection:
        relation = connection.sql(load_statement(query.__name__))
        types = [
            SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
            for duckdb_type in relation.types
        ]
        expected_dtypes = list(zip(relation.columns, types))
        expected_rows = relation.fetchall()

    assert result.dtypes == expected_dtypes
    assert_same_rows(result, expected_rows)
