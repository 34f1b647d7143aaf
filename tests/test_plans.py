"""Plan shape of every job: no cartesian or nested-loop joins, no Python UDFs, pruned scans."""

from __future__ import annotations

import inspect

import pytest

from countylens.jobs import loading, models, regression, reports
from countylens.plans import models as M
from countylens.tables import Landed

# Jobs whose plans may hold Python: opening ZIP archives is the one place it runs in tasks.
PYTHON_ALLOWED = set()
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF")


def _jobs():
    out = []
    for mod in (models, reports, regression, loading):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params == ["spark", "folder"] \
                    and not name.startswith("_"):
                out.append((name, fn))
    return out


@pytest.mark.parametrize("name, fn", _jobs(), ids=[n for n, _ in _jobs()])
def test_plan_has_no_forbidden_nodes(spark, sf0001, name, fn):
    df = fn(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    if name not in PYTHON_ALLOWED:
        for node in FORBIDDEN:
            assert node not in plan, f"{name} plans a {node}"


def test_loan_scans_read_only_needed_columns(spark, sf0001):
    t = Landed(spark, sf0001)
    plan = M.county_loans(t.relief_loans, t.state_codes)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "relief_loans" in line]
    assert scans
    for line in scans:
        assert "borrower_name" not in line and "lender" not in line


def test_filters_reach_the_scan(spark, sf0001):
    plan = M.county_census(Landed(spark, sf0001).county_population)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(year), IsNotNull(agegrp), EqualTo(year,12), EqualTo(agegrp,0)]" \
        in plan
