"""Check that every query with a SQL equivalent matches it and has no slow operators in its plan.

Also check that every job is idempotent: rerunning it on the same target returns the same rows.
"""

from __future__ import annotations

import inspect

import pytest

from curbhouse.catalog import get_all_queries, get_reference_sql
from curbhouse.scratch import new_scratch_path
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    recording_writes,
    side_by_side,
    write_source_tables,
)

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
JOBS = [
    name
    for name, query in QUERIES.items()
    if "target" in inspect.signature(query).parameters
]
CASES = [
    (dataset, name) for dataset in ("awkward", "sample") for name in QUERIES_WITH_SQL
]
CASES += [("empty", name) for name in QUERIES] + [("rerun", name) for name in JOBS]

# Operators that join every pair of rows or send rows through Python workers.
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


def check_rows(result_df, source, name):
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, source, get_reference_sql(QUERIES[name]))
    elif name == "generated_data_run":
        assert_matches_sql(
            result_df, source, get_reference_sql(QUERIES["end_to_end_run"])
        )
    else:
        numeric_values = [
            value
            for row in result_df.collect()
            for value in row
            if not isinstance(value, str)
        ]
        assert not any(numeric_values)


def check_idempotent(spark, source, name):
    target = new_scratch_path(spark, "target")
    first_run_rows = QUERIES[name](spark, source, target).collect()
    assert_rows_equal(QUERIES[name](spark, source, target), first_run_rows)


def check_plans(dfs):
    for df in dfs:
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def sources(awkward, data_root, tmp_path_factory):
    empty_source = write_source_tables(tmp_path_factory.mktemp("empty"))
    return {
        "awkward": awkward,
        "sample": str(data_root / "sf0.001"),
        "empty": empty_source,
    }


@pytest.fixture(scope="module")
def running(request, sources):
    def check_case(session, case):
        scenario, name = case
        if scenario == "rerun":
            check_idempotent(session, sources["awkward"], name)
        else:
            result_df = QUERIES[name](session, sources[scenario])
            check_rows(result_df, sources[scenario], name)
        written_dfs = writes_by_session.pop(session, [])
        if scenario == "sample":
            check_plans([*written_dfs, result_df])

    with recording_writes() as writes_by_session, side_by_side(
        request, check_case
    ) as futures:
        yield futures


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(running, case):
    running[case].result()
