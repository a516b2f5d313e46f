"""Compare every exact query with its reference SQL definition."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from outlay.plans.analysis import Analysis
from outlay.queries.catalog import discover_queries, stores_results
from outlay.queries.definitions import build_sql_definition, has_sql_definition
from tests.support import (
    LARGE_SCALE_CONFIG,
    assert_matches_sql,
    configured,
    load_duckdb,
    get_sample_dir,
)

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if has_sql_definition(name)
}
READ_ONLY_QUERIES = [
    name for name, query in QUERIES.items() if not stores_results(query)
]
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "ExistingRDD",
)


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, load_duckdb(data_dir).sql(build_sql_definition(name)))
    return result_df


def memoize_analysis(build_analysis):
    """Wrap `build_analysis` in a thread-safe cache so identical inputs share one analysis."""
    lock, analyses = threading.Lock(), {}

    def get_or_build_analysis(raw, *args, **kwargs):
        cache_key = repr((raw.inputFiles(), raw.semanticHash(), args, kwargs))
        with lock:
            if cache_key not in analyses:
                analyses[cache_key] = build_analysis(raw, *args, **kwargs)
        return analyses[cache_key]

    return get_or_build_analysis


@pytest.fixture(scope="session")
def ordinary_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="class")
def checked(request, spark):
    """Check each query selected for the test class and return the futures by query name.

    To save time, the queries run concurrently and share analyses that have identical inputs.
    """
    data_dir = request.getfixturevalue(request.cls.ledger)
    tests = [test for test in request.session.items if test.cls is request.cls]
    query_names = [test.callspec.params["name"] for test in tests]
    with configured(spark, request.cls.limits), pytest.MonkeyPatch.context() as patch:
        patch.setattr(Analysis, "of_raw", memoize_analysis(Analysis.of_raw))
        patch.setattr(Analysis, "needing_only", cache(Analysis.needing_only))
        with ThreadPoolExecutor(5) as pool:
            return {
                name: pool.submit(check, spark, name, data_dir) for name in query_names
            }


class TestOrdinaryLedger:
    ledger, limits = "ordinary_dir", {}

    @pytest.mark.parametrize("name", QUERIES)
    def test_result_and_plan(self, checked, capsys, name):
        checked[name].result().explain()
        plan = capsys.readouterr().out
        assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]


class TestAwkwardLedger:
    ledger, limits = "awkward_dir", {}

    @pytest.mark.parametrize(
        "name",
        [
            "full_analysis_run",
            "clean_ledger",
            "scorecard_weight_sweep",
            *READ_ONLY_QUERIES,
        ],
    )
    def test_result(self, checked, name):
        checked[name].result()


class TestPlansForHugeLedgers:
    ledger, limits = "awkward_dir", LARGE_SCALE_CONFIG

    @pytest.mark.parametrize(
        "name", ["stream_price_alerts", "scorecard_weight_sweep", *READ_ONLY_QUERIES]
    )
    def test_result(self, checked, name):
        checked[name].result()


class TestEmptyLedger:
    ledger, limits = "empty_dir", {}

    @pytest.mark.parametrize("name", QUERIES)
    def test_result(self, checked, name):
        checked[name].result()
