"""Check that every query with a reference SQL statement matches that statement's result."""

import pytest

from parcelscope.cli import QUERIES
from parcelscope.queries import business, sql
from tests.marketplace import Marketplace, add_edge_case_rows
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = sorted(sql.names() & QUERIES.keys())


def assert_query_matches_sql(spark, folder, name):
    query = QUERIES[name]
    is_report = query.__module__ == business.__name__
    assert_matches_sql(query(spark, str(folder)), folder, name, ordered=is_report)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    market = Marketplace(spark, tmp_path_factory.mktemp("odd"))
    add_edge_case_rows(market)
    return market.save().folder


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return Marketplace(spark, tmp_path_factory.mktemp("empty")).save().folder


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    assert_query_matches_sql(spark, data_dir, name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_data_plans(
    spark, odd_dir, nothing_is_small, name
):
    assert_query_matches_sql(spark, odd_dir, name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_query_matches_sql(spark, empty_dir, name)
