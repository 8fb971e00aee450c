"""Validate each query against its DuckDB reference SQL, where one is defined."""

import importlib
import pkgutil

import pytest

from termtide import plans
from tests.support import assert_matches_sql, configured


def _discover_sql_query_pairs():
    """Pair each public SQL statement in ``x_sql`` with the query of the same name in ``x``."""
    modules = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    for area in sorted(name for name in modules if f"{name}_sql" in modules):
        query_module = importlib.import_module(f"termtide.plans.{area}")
        sql_module = importlib.import_module(f"termtide.plans.{area}_sql")
        for name, sql in vars(sql_module).items():
            if name[0].isupper() and not hasattr(plans.shared_sql, name):
                yield name.lower(), (getattr(query_module, name.lower()), sql)


CASES = dict(_discover_sql_query_pairs())


@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, data_dir, name):
    query, sql = CASES[name]
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "term_scores",
        "top_messages_per_account",
        "search_corpus",
        "rising_terms",
        "export_corpus_text",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(spark, odd_dir, name):
    query, sql = CASES[name]
    no_broadcast_conf = {
        "spark.termtide.broadcastRows": "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, no_broadcast_conf):
        assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
