"""Test that every query with a reference SQL statement returns the same rows as that statement in DuckDB."""

import importlib
import pkgutil
from functools import partial

import pytest

from clicktrail import queries
from clicktrail.session import run_concurrently
from tests.comparison import assert_query_matches_sql


def _discover_sql_queries() -> dict:
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith("_sql"):
            sql_module = importlib.import_module(module.name)
            query_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, query in vars(query_module).items():
                if getattr(
                    query, "__module__", None
                ) == query_module.__name__ and hasattr(sql_module, name.upper()):
                    queries_by_name[name] = (query, getattr(sql_module, name.upper()))
    return queries_by_name


SQL_QUERIES = _discover_sql_queries()

# Queries whose plans change when a lookup table or partition exceeds its size threshold.
SIZE_DEPENDENT = (
    "validate_raw_job",
    "graded_validation_job",
    "headline_metrics",
    "cleaning_ledger",
    "clean_job",
    "export_file_inventory",
    "quarantine_sessions",
    "resend_upsert",
    "decode_labels",
    "artifact_integrity_check",
    "price_summary",
    "event_transition_matrix",
    "product_co_views",
    "stream_session_features",
)


@pytest.fixture(scope="module")
def comparisons(spark, run_ahead, small_shop_tables, awkward_tables, empty_tables):
    def compare(name):
        assert_query_matches_sql(
            spark, *SQL_QUERIES[name], small_shop_tables, awkward_tables, empty_tables
        )

    return run_ahead(test_query_matches_sql, compare)


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()


def test_queries_match_sql_without_broadcasts(spark, as_if_large, awkward_tables):
    run_concurrently(
        spark,
        *(
            partial(assert_query_matches_sql, spark, *SQL_QUERIES[name], awkward_tables)
            for name in SIZE_DEPENDENT
        ),
    )
