"""Nearest counties, repeat borrowers and the industry model against plain Python and NumPy."""

from __future__ import annotations

import os
import random
import unicodedata
from collections import defaultdict

import numpy as np
import pytest

from countylens.functions import keys as K
from countylens.jobs import models as jobs_models
from countylens.jobs import regression as jobs_regression
from countylens.jobs import reports as jobs_reports
from countylens.operators.nearest import nearest_names
from countylens.operators.stats import numeric_columns
from countylens.plans import models as M
from countylens.plans import reports as R
from countylens.tables import LOAN_SCHEMA, Landed


def edits(a: str, b: str) -> int:
    """Least number of single-character insertions, deletions and substitutions."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_names_equal_comparing_all(spark):
    pick = random.Random(2)
    known = {(g, "".join(pick.choices("abñ🎉", k=pick.randint(0, 7)))) for g in "xy" for _ in range(60)} | {("x", "z" * 60), ("x", None)}
    names = {(g, "".join(pick.choices("abcñ🎉", k=pick.randint(0, 12)))) for g in "xyz" for _ in range(150)} | {("x", "z" * 57 + "abc"), ("y", None)}
    columns = "g string, name string"
    found = defaultdict(set)
    for g, name, near, distance in nearest_names(spark.createDataFrame(list(names), columns), spark.createDataFrame(list(known), columns), "g", "name").collect():
        found[g, name].add((distance, near))
    want = {}
    for g, name in names:
        others = [(edits(name, k), k) for h, k in known if h == g and k is not None] if name is not None else []
        if others:
            want[g, name] = {pair for pair in others if pair[0] == min(others)[0]}
    assert found == want and max(min(v)[0] for v in want.values()) > 2


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_suggested_counties_are_the_nearest(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    t = Landed(spark, folder)
    counties = defaultdict(set)
    for r in t.county_population.select("stname", "ctyname", K.fips_compose("state", "county").alias("code"), K.census_name_key("ctyname").alias("key")).distinct().collect():
        counties[r["stname"]].add((r["code"], r["ctyname"], r["key"]))
    states = {r["stusab"]: r["state_name"] for r in t.state_codes.collect()}
    want = set()
    for r in jobs_reports.unmatched_county_names(spark, folder).collect():
        own = counties.get(states.get(r["project_state"]))
        if own:
            ranked = sorted((edits(r["name_key"], key), code, name) for code, name, key in own)
            best = [x for x in ranked if x[0] == ranked[0][0]]
            want.add((r["project_state"], r["project_county_name"], r["name_key"], best[0][2], best[0][1], best[0][0], len({x[1] for x in best}), r["loans"]))
    found = jobs_reports.suggest_county_matches(spark, folder).drop("current_approval_amount").collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 3


def test_repeat_borrowers_are_told_by_letters_and_digits(spark):
    # Made-up borrowers. A combining accent stays a letter's part, so "e" with one is not plain "é".
    names = ["Café 24", "CAFÉ-24!", "cafe 24", "Café 24", "日本 ٣", "日本٣", "...", "...", "ÅSA's", "åsa s", None, None]
    rows = []
    for i, name in enumerate(names):
        row = dict.fromkeys(LOAN_SCHEMA.names) | {"loan_number": i, "filename": "a.csv", "source_line": i, "borrower_name": name, "project_state": "AL",
                                                  "project_county_name": "ST CLAIR" if i % 2 else "SAINT CLAIR", "lender": "x" if i < 5 else None, "current_approval_amount": 1.0 * i}
        rows += [tuple(row.values()), tuple((row | {"filename": "b.csv"}).values())]
    want = defaultdict(list)
    for i, name in enumerate(names):
        key = "".join(c for c in (name or "").lower() if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd")
        if key:
            want[key].append((i, name))
    found = R.repeat_borrowers(spark.createDataFrame(rows, LOAN_SCHEMA)).collect()
    assert {(r["borrower_key"], r["loans"], r["lenders"], r["spellings"], r["current_approval_amount"]) for r in found} == {
        (key, len(own), len({"x" for i, _ in own if i < 5}), len({n for _, n in own}), sum(i for i, _ in own)) for key, own in want.items() if len(own) > 1}
    assert len(found) == 3 and {r["county_key"] for r in found} == {"saintclair"}


def test_industry_model_equals_numpy(spark, sf001):
    t = Landed(spark, sf001)
    shares = [("31-33", "manufacturing_share"), ("44-45", "retail_share"), ("62", "health_share"), ("72", "lodging_food_share")]
    mix = R.county_industry_mix(t.wage_annual).toPandas().pivot(index="area_fips", columns="industry_code", values="wage_share")
    rows = jobs_models.features_from(t, with_keys=True).toPandas().join(mix[[code for code, _ in shares]], on="area_fips")
    rows = rows[list(M.DESIGN_COLUMNS) + [code for code, _ in shares]].dropna()
    rows = rows[rows["wage_adjusted_ppp_loan_amount"] > 0]
    y = np.log(rows["wage_adjusted_ppp_loan_amount"].to_numpy(float))
    plain = ["yoy_job_change_pct", "white_pop_share", "asian_pop_share", "hispanic_share", "trump_share"]
    x = np.column_stack([np.ones(len(rows)), rows["urbanicity"] == "rural", rows["urbanicity"] == "suburban", rows[plain + [code for code, _ in shares]]]).astype(float)

    def fit(x):
        inverse = np.linalg.inv(x.T @ x)
        coef = inverse @ x.T @ y
        e, h = y - x @ coef, np.einsum("ij,jk,ik->i", x, inverse, x)
        errors = np.sqrt(np.diag(inverse @ (x.T * (e / (1 - h)) ** 2) @ x @ inverse))
        n, k = x.shape
        return coef, errors, 1 - (e @ e / np.sum((y - y.mean()) ** 2)) * (n - 1) / (n - k)

    coef, errors, adjusted = fit(x)
    found = jobs_regression.industry_mix_model(spark, sf001).toPandas()
    assert found["term"].tolist() == ["intercept", "rural", "suburban", *plain, *[name for _, name in shares]]
    assert found["coef"].to_numpy() == pytest.approx(coef, rel=1e-6) and found["std_err"].to_numpy() == pytest.approx(errors, rel=1e-6)
    assert (found["n"] == len(rows)).all()
    assert found["adj_r2"].iloc[0] == pytest.approx(adjusted, rel=1e-9) and found["base_adj_r2"].iloc[0] == pytest.approx(fit(x[:, :8])[2], rel=1e-9)


def test_correlations_take_the_numeric_columns(spark, sf0001):
    design = jobs_models.design_matrix(spark, sf0001)
    assert numeric_columns(design) == [c for c in M.DESIGN_COLUMNS if c not in ("county", "state", "urbanicity")]
    pairs = jobs_regression.corr_matrix(spark, sf0001).select("col_a").distinct().collect()
    assert {r["col_a"] for r in pairs} == set(numeric_columns(design))
