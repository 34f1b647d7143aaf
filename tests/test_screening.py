"""Loan screening, accounting and feature selection against plain Python, and a lasso by slow descent."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from countylens.functions import keys as K
from countylens.jobs import models as jm
from countylens.jobs import regression as jg
from countylens.jobs import reports as jr
from countylens.plans import models as M
from countylens.plans import regression as RG
from countylens.plans import reports as R
from countylens.plans import selection as S
from countylens.tables import Landed


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_root, request) -> str:
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def facts(spark, folder):
    """Latest loans, and the counties of each spelling by postal code."""
    t = Landed(spark, folder)
    codes = {r["state_name"]: r["stusab"] for r in t.state_codes.collect()}
    areas = defaultdict(set)
    for r in M.county_bridge(t.relief_loans, t.state_codes, t.county_population).collect():
        areas[codes[r["state_name"]], r["project_county_name"]].add(r["area_fips"])
    return R.latest_loan_state(t.relief_loans).collect(), areas


def sectors_of(naics: str | None, known) -> list[str]:
    start = (naics or "")[:2]
    return [s for s in known if len(start) == 2 and start.isdigit() and int(s[:2]) <= int(start) <= int(s[-2:])]


def by_sector(spark, folder, facts):
    latest, areas = facts
    firms = Counter()
    for r in Landed(spark, folder).wage_annual.where("own_code = 5 AND year = 2019").collect():
        code = r["industry_code"]
        if code != "10" and (len(code) == 2 or (len(code) == 5 and code[2] == "-")):
            firms[r["area_fips"].rjust(5, "0"), code] += r["annual_avg_estabs"]
    loans, jobs = Counter(), defaultdict(list)
    for r in latest:
        for area in areas.get((r["project_state"], r["project_county_name"]), ()):
            for sector in sectors_of(r["naics_code"], {s for _, s in firms}):
                if (area, sector) in firms:
                    loans[area, sector] += 1
                    jobs[area, sector].append(r["jobs_reported"])
    return firms, loans, jobs


def test_loans_per_establishment(spark, folder, facts):
    firms, loans, jobs = by_sector(spark, folder, facts)
    found = {(r["area_fips"], r["industry_code"]): r for r in jr.loans_per_establishment(spark, folder).collect()}
    assert found.keys() == loans.keys() and len(found) > 3
    for key, r in found.items():
        reported = [x for x in jobs[key] if x is not None]
        assert (r["loans"], r["establishments"], r["jobs_reported"]) == (loans[key], firms[key], sum(reported) if reported else None)
        assert r["loans_per_establishment"] == (loans[key] / firms[key] if firms[key] else None)


def test_screened_loans(spark, folder, facts):
    latest, areas = facts
    firms, loans, _ = by_sector(spark, folder, facts)
    t = Landed(spark, folder)
    urban = {r["area_fips"] for r in M.county_urbanicity(t.rural_urban_codes).where("urbanicity = 'urban'").collect()}
    keys = {(r["project_state"], r["project_county_name"]): r["k"] for r in t.relief_loans.select("project_state", "project_county_name", K.loan_name_key("project_state", "project_county_name").alias("k")).distinct().collect()}
    groups = Counter()
    names = {r["borrower_name"]: r["k"] for r in t.relief_loans.select("borrower_name", R.borrower_key("borrower_name").alias("k")).distinct().collect()}

    def group(r):
        parts = (r["project_state"], keys[r["project_state"], r["project_county_name"]], names[r["borrower_name"]])
        return parts if all(x is not None for x in parts) and parts[2] else None

    groups.update(map(group, latest))
    want = {}
    for r in latest:
        own = areas.get((r["project_state"], r["project_county_name"]), set())
        crowded = any(loans[a, s] > firms[a, s] for a in own for s in sectors_of(r["naics_code"], {s for _, s in firms}) if (a, s) in firms)
        farm = bool(own & urban) and (r["naics_code"] or "")[:3] in ("111", "112")
        signs = (group(r) is not None and groups[group(r)] > 1, farm, crowded)
        if any(signs):
            want[r["loan_number"]] = (*signs, r["borrower_name"], r["lender"])
    found = jr.screen_loans(spark, folder).collect()
    assert {r["loan_number"]: (r["repeat_borrower"], r["urban_farm"], r["crowded_sector"], r["borrower_name"], r["lender"]) for r in found} == want
    assert len(found) == len(want) > 3


def test_every_loan_line_is_accounted_for(spark, folder):
    t = Landed(spark, folder)
    states = {r["stusab"]: r["state_name"] for r in t.state_codes.collect()}
    bridge = defaultdict(set)
    for r in M.county_bridge(t.relief_loans, t.state_codes, t.county_population).collect():
        bridge[r["state_name"], r["project_county_name"]].add(r["area_fips"])
    tables = [("no_population", M.county_census(t.county_population)), ("no_wages", M.county_wages(t.wage_annual)),
              ("no_votes", M.county_elections(t.county_votes)), ("no_urbanicity", M.county_urbanicity(t.rural_urban_codes))]
    known = [(name, {r["area_fips"] for r in rows.select("area_fips").collect()}) for name, rows in tables]
    fitted = {(r["state"], r["project_county_name"]) for r in RG.fitted_rows(jm.features_from(t, with_keys=True)).collect()}

    def outcome(r) -> str:
        if r["project_state"] not in states:
            return "unknown_state"
        if r["project_county_name"] is None:
            return "no_county_name"
        if r["project_state"] in ("PR", "MP", "AE", "VI", "AS", "GU"):
            return "territory"
        spelling = states[r["project_state"]], r["project_county_name"]
        left = set(bridge.get(spelling, ()))
        if not left:
            return "no_census_match"
        for name, areas in known:
            left &= areas
            if not left:
                return name
        return "used" if spelling in fitted else "incomplete"

    seen, want = set(), Counter()
    for r in sorted(t.relief_loans.collect(), key=lambda r: -r["source_line"]):
        key = r["loan_number"], r["filename"]
        want[r["filename"], "repeated_line" if key in seen else outcome(r)] += 1
        seen.add(key)
    found = jr.reconcile_loans(spark, folder).collect()
    assert {(r["filename"], r["outcome"]): r["lines"] for r in found} == want
    stored = spark.table("silver.unused_loan_lines").groupBy("outcome").count().collect()
    unused = Counter()
    for (_, name), n in want.items():
        unused[name] += n
    assert {r["outcome"]: r["count"] for r in stored} == {name: n for name, n in unused.items() if name != "used"}


def slow_lasso(z: np.ndarray, y: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """One coefficient after the other, until none moves."""
    zc, yc, b = z - z.mean(axis=0), y - y.mean(), np.zeros(z.shape[1])
    size = (zc**2).sum(axis=0)
    for _ in range(100_000):
        last = b.copy()
        for j in np.flatnonzero(size > 1e-18):
            rest = zc[:, j] @ (yc - zc @ b) + size[j] * b[j]
            b[j] = np.sign(rest) * max(0.0, abs(rest) - penalty * len(y)) / size[j]
        if np.abs(b - last).max() < 1e-13:
            break
    return y.mean() - z.mean(axis=0) @ b, b


def test_selected_features_equal_slow_descent(spark):
    random = np.random.default_rng(4)
    n = 90
    x = random.normal(size=(n, 5)) @ np.array([[1, 0.9, 0, 0, 0], [0, 0.3, 0, 0, 0], [0, 0, 1, 0, 0], [0, 0, 0, 9, 0], [0, 0, 0, 0, 0]]) + 2
    states = np.array(list("abcde"))[random.integers(0, 5, n)]
    y = x[:, 0] - 0.5 * x[:, 2] + (states == "a") + random.normal(size=n)
    names = [f"x{i}" for i in range(5)]
    rows = spark.createDataFrame([(s, *map(float, r), float(v)) for s, r, v in zip(states, x, y)], ", ".join(["state string", *[f"{c} double" for c in names], "y double"]))
    spread = x.std(axis=0)
    z = np.divide(x, spread, out=np.zeros_like(x), where=spread > 1e-9)
    top = np.abs((z - z.mean(axis=0)).T @ (y - y.mean())).max() / n
    penalties, errors = top * np.geomspace(1, 1e-3, 50), []
    for penalty in penalties:
        total = 0.0
        for state in set(states):
            a, b = slow_lasso(z[states != state], y[states != state], penalty)
            total += np.sum((y[states == state] - a - z[states == state] @ b) ** 2)
        errors.append(total / n)
    best = int(np.argmin(errors))
    a, b = slow_lasso(z, y, penalties[best])
    found = S.select_features(rows, "y", names, "state").toPandas()
    assert found["term"].tolist() == ["intercept", *names] and (found["n"] == n).all()
    assert found["penalty"].iloc[0] == pytest.approx(penalties[best]) and found["cv_error"].iloc[0] == pytest.approx(errors[best], rel=1e-8)
    want = np.divide(b, spread, out=np.zeros(5), where=spread > 1e-9)
    assert found["coef"].to_numpy() == pytest.approx([a, *want], rel=1e-6, abs=1e-9)
    with pytest.raises(ValueError, match="two values of state"):
        S.select_features(rows.where("state = 'a'"), "y", names, "state")


def test_selection_over_counties(spark, data_root):
    found = jg.select_features(spark, os.path.join(data_root, "sf0.01")).toPandas()
    assert found["term"].tolist() == ["intercept", *RG.competing_terms()]
    assert np.isfinite(found["coef"]).all() and (found["coef"] != 0).any()
