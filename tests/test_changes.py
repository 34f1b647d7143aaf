"""Incremental refreshes of the gold view against building it from all loans at once."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from countylens.jobs.models import features_from
from countylens.plans import bronze as B
from countylens.plans import changes as C
from countylens.plans import models as M
from countylens.plans.lake import BRONZE, SILVER, Lake
from countylens.tables import Landed


class Part(Landed):
    """A landed folder with some of its loan files."""

    def __init__(self, spark, folder, names):
        super().__init__(spark, folder)
        self.relief_loans = self.table("relief_loans").where(F.col("filename").isin(names))


def sums(rows):
    found = defaultdict(list)
    for r in rows:
        found[r["state"], r["county"]].append(r["ppp_loan_amount"])
    return {k: (len(v), sum(x for x in v if x is not None) if any(x is not None for x in v) else None) for k, v in found.items()}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_refreshes_report_what_new_files_change(spark, data_root, tmp_path, folder_name):
    t, lake = Landed(spark, os.path.join(data_root, folder_name)), Lake(spark, str(tmp_path / "lake"))
    others = (t.state_codes, t.county_population, t.wage_annual, t.county_votes, t.rural_urban_codes)
    names = sorted(r["filename"] for r in t.relief_loans.select("filename").distinct().collect())
    old = names[: len(names) // 2]
    before = features_from(Part(spark, t.folder, old)).collect()
    after = features_from(t, with_keys=True).collect()

    C.refresh_counties(lake, Part(spark, t.folder, old).relief_loans, *others)
    stored = os.listdir(lake.path(BRONZE, B.LOANS_TABLE))
    # A refresh that stopped after it had loaded its files: the next one still reports them.
    B.load_new_loan_files(spark, t.relief_loans, lake)
    found = C.refresh_counties(lake, t.relief_loans, *others).collect()
    assert set(stored) < set(os.listdir(lake.path(BRONZE, B.LOANS_TABLE)))

    states = {r["stusab"]: r["state_name"] for r in t.state_codes.collect()}
    new = Counter((states.get(r["project_state"]), r["project_county_name"]) for r in M.merged_loans(t.relief_loans).collect() if r["filename"] not in old)
    fed = defaultdict(set)
    for r in after:
        if new[r["state"], r["project_county_name"]]:
            fed[r["state"], r["county"]].add(r["project_county_name"])
    was, now = sums(before), sums(after)
    assert {(r["state"], r["county"]) for r in found} == fed.keys() and len(found) > 3
    for r in found:
        key = r["state"], r["county"]
        assert r["new_loans"] == sum(new[r["state"], name] for name in fed[key])
        assert (r["rows_before"], r["rows_after"]) == (was.get(key, (0, None))[0], now[key][0])
        assert r["amount_before"] == pytest.approx(was.get(key, (0, None))[1]) and r["amount_after"] == pytest.approx(now[key][1])
    assert C.refresh_counties(lake, t.relief_loans, *others).isEmpty()
    gold = spark.table("gold.wage_adjusted_ppp_target").collect()
    assert sums(gold).keys() == now.keys() and len(gold) == len(after)
    assert lake.read(SILVER, C.FILE_TOTALS_TABLE).select("filename").distinct().count() == len(names)
