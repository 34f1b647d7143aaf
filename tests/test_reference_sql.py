"""Each job against its reference SQL in DuckDB, on the regular and the odd test tables."""

from __future__ import annotations

import os

import pytest

from compare import duck_rows, same_rows
from countylens.jobs import loading, models, regression, reports
from countylens.jobs.sql import reference_sql

JOB_MODULES = (models, reports, regression, loading)
# Queries whose input is staged outside the library (landing folders, stopped loads).
STAGED = {"resume_loan_load", "stream_loan_files", "stream_county_loan_totals",
          "load_state_crosswalk"}


def _job(name):
    for mod in JOB_MODULES:
        fn = getattr(mod, name, None)
        if fn is not None and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise LookupError(name)


NAMES = sorted(n for n in reference_sql() if n not in STAGED)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    cols, rows = duck_rows(folder, reference_sql()[name])
    ok, msg = same_rows(_job(name)(spark, folder), cols, rows)
    assert ok, f"{name} on {folder_name}: {msg}"
