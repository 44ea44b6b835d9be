"""Test each catalog query against its reference SQL."""

import pytest

from driftline.plans.catalog import QUERIES, load_reference_sql
from tests.comparing import assert_same_rows, run_sql
from tests.plan_text import get_final_plan

QUERIES_WITH_SQL = [name for name in QUERIES if load_reference_sql(name)]
DATA_DIR_FIXTURES = [
    "hostile_dir",
    *(
        pytest.param(name, marks=pytest.mark.thorough)
        for name in ("data_dir", "empty_dir")
    ),
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_query_matches_reference_sql(spark, request, tables, name):
    input_dir = request.getfixturevalue(tables)
    result = QUERIES[name](spark, input_dir)
    expected = run_sql(input_dir, load_reference_sql(name))
    assert expected.num_rows or tables == "empty_dir"
    assert_same_rows(result, expected)
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in get_final_plan(result)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_streaming_window_upserts_match_full_recompute(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    result = QUERIES["stream_upsert_windows"](spark, input_dir)
    assert_same_rows(
        result.drop("revision"),
        run_sql(input_dir, load_reference_sql("trade_window_scores")),
    )


@pytest.mark.thorough
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
