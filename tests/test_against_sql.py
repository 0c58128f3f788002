"""Check each query's result against its reference SQL, where one exists."""

import importlib
import importlib.util

import pytest

from ludolake.registry import QUERIES
from tests.compare import assert_matches_sql
from tests.events import ExecutionSummary, recorded

# Plan nodes that evaluate a Cartesian product or serialize rows to Python workers.
SLOW_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "Python",
    "Pandas",
    "Arrow",
)


def get_reference_sql(query_name: str) -> str | None:
    """Return the constant named after the query from its sibling ``sql`` module, or None."""
    module_name = QUERIES[query_name].__module__.removesuffix("queries") + "sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


def find_slow_nodes(execution: ExecutionSummary) -> list[str]:
    return [
        node
        for node in execution.nodes
        if any(pattern in node for pattern in SLOW_NODES)
    ]


@pytest.mark.parametrize("tables", ["odd_folder", "empty_folder", "sample_folder"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    with recorded(spark) as execution:
        assert_matches_sql(
            QUERIES[name](spark, folder), get_reference_sql(name), folder
        )
    assert any(node.startswith("Scan parquet") for node in execution.nodes)
    assert not find_slow_nodes(execution)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_query_without_reference_sql_runs_on_edge_case_data(spark, odd_folder, name):
    with recorded(spark) as execution:
        assert QUERIES[name](spark, odd_folder).collect()
    assert not find_slow_nodes(execution)
