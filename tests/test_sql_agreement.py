"""Verify that every query with reference SQL returns the same result as that SQL."""

import importlib

import pytest

from tallybook.catalog import Query, all_queries
from tallybook.sources.readers import SourceError
from tests.comparison import assert_matches_sql
from tests.tables import SOURCE_TABLES, write_source

QUERIES = all_queries()


def get_reference_sql(query: Query) -> str | None:
    """Return the constant named after the query from its sibling ``sql`` module, or None."""
    package = query.__module__.rpartition(".")[0]
    return getattr(
        importlib.import_module(f"{package}.sql"), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


def check(spark, name: str, source_dir: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, source_dir), get_reference_sql(QUERIES[name]), source_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    check(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_large_table_code_paths_match_sql_on_dirty_tables(
    spark, untidy_dir, as_if_huge, name
):
    check(spark, name, untidy_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    check(spark, name, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_return_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_every_query_raises_on_missing_column(spark, tmp_path):
    for table in SOURCE_TABLES:
        write_source(tmp_path, table._replace(schema=f"renamed_{table.schema}"), [])
    for query in QUERIES.values():
        with pytest.raises(SourceError, match="is missing"):
            query(spark, str(tmp_path))


def test_only_estimates_samples_and_models_lack_sql():
    assert sorted(QUERIES_WITHOUT_SQL) == [
        "ledger.anomaly_scores",
        "ledger.approx_active_customers",
        "ledger.customer_clusters",
        "nodes.approx_stay_percentiles",
        "nodes.long_run_load",
        "nodes.rebalance_plan",
        "sales.weekly_forecast",
        "subscriptions.churn_predictions",
        "subscriptions.journey_sample",
    ]
