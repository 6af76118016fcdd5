"""Test each built-in query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from colophon.queries.index import QUERIES, get_query_sql
from colophon.schemas import CATALOGUE

WITH_SQL = [name for name in QUERIES if get_query_sql(name)]
WITHOUT_SQL = [name for name in QUERIES if not get_query_sql(name)]


def sort_rows(rows):
    def sort_key(row):
        return repr(
            [round(value, 6) if isinstance(value, float) else value for value in row]
        )

    return sorted(map(tuple, rows), key=sort_key)


def run_on_catalogues(spark, query_name, catalogues):
    """Return a query's column types and sorted rows for each catalogue.

    The runs execute concurrently because they spend most of their time waiting on Spark.
    """

    def run_query(data_dir):
        result_df = QUERIES[query_name](spark, data_dir)
        return dict(result_df.dtypes), sort_rows(result_df.collect())

    with ThreadPoolExecutor() as pool:
        return list(pool.map(run_query, catalogues))


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, odd_dir, empty_dir, name):
    catalogues = [sample_dir, odd_dir, empty_dir]
    for data_dir, (dtypes, rows) in zip(
        catalogues, run_on_catalogues(spark, name, catalogues)
    ):
        connection = duckdb.connect()
        for table in CATALOGUE:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        cursor = connection.execute(get_query_sql(name))

        assert list(dtypes) == [column[0] for column in cursor.description]
        assert rows == [
            tuple(
                pytest.approx(value, 1e-9) if isinstance(value, float) else value
                for value in row
            )
            for row in sort_rows(cursor.fetchall())
        ], data_dir


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_schema_is_same_for_edge_case_and_empty_tables(spark, odd_dir, empty_dir, name):
    (edge_case_dtypes, edge_case_rows), (empty_dtypes, empty_rows) = run_on_catalogues(
        spark, name, [odd_dir, empty_dir]
    )

    assert list(edge_case_dtypes.items()) == list(empty_dtypes.items())
    assert len(empty_rows) <= len(edge_case_rows)
