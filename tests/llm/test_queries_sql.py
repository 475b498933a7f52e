"""Compare Spark queries that have a SQL equivalent against DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from forecourt.llm import queries, queries_sql
from tests.helpers import assert_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
    ],
    ids=["near duplicates", "nearest vectors"],
)
def test_query_matches_duckdb_on_sample(spark, sample, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(sql))
    actual = query(spark, sample).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual, expected)
