"""The physical plans stay on the JVM, push filters into the scans and bound their shuffles."""

from __future__ import annotations

import inspect

import pytest

from clickcredit.plans import queries as q

QUERIES = sorted(
    name
    for name, fn in inspect.getmembers(q, inspect.isfunction)
    if fn.__module__ == q.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "folder"]
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_and_no_nested_loops(spark, data_dir, name):
    plan = _plan(getattr(q, name)(spark, f"{data_dir}/sf0.001"))
    for forbidden in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert forbidden not in plan, f"{name} plans {forbidden}"


def test_last_click_limits_rows_before_the_shuffle(spark, data_dir):
    plan = _plan(q.last_paid_sessions(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(q.last_paid_time(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(medium), Not(EqualTo(medium,organic))]" in plan
    assert "ReadSchema: struct<visitor_id:string,visit_date:timestamp_ntz,medium:string>" in plan


def test_exact_distinct_counts_are_not_estimates(spark, data_dir):
    plan = _plan(q.daily_campaigns(spark, f"{data_dir}/sf0.001"))
    assert "HyperLogLogPlusPlus" not in plan and "approx_count_distinct" not in plan
