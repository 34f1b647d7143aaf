"""Hand cases for the county models, built from small rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from countylens.operators.merge import latest_per_key, upsert
from countylens.plans import models as M
from countylens.tables import (LOAN_SCHEMA, POPULATION_SCHEMA, STATE_SCHEMA, VOTES_SCHEMA,
                               WAGE_SCHEMA)

T0 = dt.datetime(2021, 1, 1)


def loans(spark, rows):
    """Loan lines from (number, file, line, state, county, current, forgiven) tuples."""
    full = [(n, f, line, T0, "01/01/2020", "b", s, s, c, "1", 1, "L", "ok", cur, cur, cur, fg)
            for n, f, line, s, c, cur, fg in rows]
    return spark.createDataFrame(full, LOAN_SCHEMA)


def states(spark):
    return spark.createDataFrame(
        [(1, "AL", "Alabama", "01"), (72, "PR", "Puerto Rico", "72"), (22, "LA", "Louisiana", "22")],
        STATE_SCHEMA)


def population(spark, rows):
    """Population rows from (state, county, stname, ctyname, year, agegrp, tot)."""
    out = []
    for s, c, sn, cn, y, a, tot in rows:
        out.append(("050", s, c, sn, cn, y, a, tot) + tuple([tot // 20] * 14))
    return spark.createDataFrame(out, POPULATION_SCHEMA)


def test_bridge_and_loans_drop_territories_unknown_states_and_null_names(spark):
    lo = loans(spark, [(1, "a", 2, "PR", "SAN JUAN", 10.0, None),
                       (2, "a", 3, "AE", "BASE", 10.0, None),
                       (3, "a", 4, "AL", None, 10.0, None),
                       (4, "a", 5, "AL", "AUTAUGA", 10.0, None),
                       (5, "a", 6, "al", "AUTAUGA", 10.0, None)])
    pop = population(spark, [(1, 1, "Alabama", "Autauga County", 12, 0, 100),
                             (72, 1, "Puerto Rico", "San Juan Municipio", 12, 0, 100)])
    bridge = M.county_bridge(lo, states(spark), pop).collect()
    assert [(r.state_name, r.project_county_name, r.area_fips) for r in bridge] == [
        ("Alabama", "AUTAUGA", "01001")]
    totals = {(r.state_name, r.project_county_name): r.current_approval_amount
              for r in M.county_loans(lo, states(spark)).collect()}
    assert totals == {("Puerto Rico", "SAN JUAN"): 10.0, ("Alabama", "AUTAUGA"): 10.0}


def test_county_loans_merges_keys_and_keeps_all_null_sums_null(spark):
    lo = loans(spark, [(1, "a", 2, "AL", "AUTAUGA", 10.0, None),
                       (1, "a", 9, "AL", "AUTAUGA", 30.0, None),   # later line of the same key
                       (1, "a", 9, "AL", "AUTAUGA", 30.0, None),   # exact copy
                       (1, "b", 2, "AL", "AUTAUGA", 5.0, None)])   # same loan, another file
    (row,) = M.county_loans(lo, states(spark)).collect()
    assert row.current_approval_amount == 35.0
    assert row.forgiveness_amount is None


def test_census_keeps_latest_vintage_all_ages_only(spark):
    pop = population(spark, [(1, 1, "Alabama", "Autauga County", 12, 0, 100),
                             (1, 1, "Alabama", "Autauga County", 11, 0, 90),
                             (1, 1, "Alabama", "Autauga County", 12, 1, 10)])
    rows = M.county_census(pop).collect()
    assert [(r.area_fips, r.total_population, r.white_population) for r in rows] == [
        ("01001", 100, 10)]


def wage_rows(spark, rows):
    """Wage rows from (area, own, industry, year, wages, jobs, change)."""
    full = [(a, o, i, 70, 0, y, "A", None, 1, e, w, w, 1, 1, ch, 0, None)
            for a, o, i, y, w, e, ch in rows]
    return spark.createDataFrame(full, WAGE_SCHEMA)


def test_county_wages_filters_and_ratios(spark):
    w = wage_rows(spark, [("1001", 5, "10", 2019, 1000, 3, -1),
                          ("1003", 5, "10", 2019, 0, 3, 0),
                          ("1005", 5, "31-33", 2019, 1000, 3, 0),
                          ("1007", 0, "10", 2019, 1000, 3, 0),
                          ("1009", 5, "10", 2020, 1000, 3, 0),
                          ("1011", 5, "10", 2019, 1000, 0, 5),
                          ("1013", 5, "10", 2019, 1001, 200, 0)])
    rows = {r.area_fips: r for r in M.county_wages(w).collect()}
    assert set(rows) == {"01001", "01011", "01013"}
    assert rows["01001"].wages_per_job == 333.33
    assert rows["01001"].yoy_job_change_pct == pytest.approx(-1 / 3)
    assert rows["01011"].wages_per_job is None and rows["01011"].yoy_job_change_pct is None
    # 1001 / 200 = 5.005 exactly, rounded half up.
    assert rows["01013"].wages_per_job == 5.01


def votes(spark, rows):
    return spark.createDataFrame(
        [(y, "S", "SS", "C", f, "US PRESIDENT", "cand", p, v, 0, "TOTAL") for y, f, p, v in rows],
        VOTES_SCHEMA)


def test_election_pivot_total_and_missing_party(spark):
    v = votes(spark, [(2016, "01001", "REPUBLICAN", 40), (2016, "01001", "REPUBLICAN", 20),
                      (2016, "01001", "DEMOCRAT", 30), (2016, "01001", "OTHER", 10),
                      (2016, "01001", "GREEN", 5), (2016, "1003", "REPUBLICAN", 7),
                      (2016, "1003", "DEMOCRAT", 3), (2020, "01001", "REPUBLICAN", 99)])
    rows = {r.area_fips: r for r in M.county_elections(v).collect()}
    assert (rows["01001"].republican, rows["01001"].total) == (60, 100)
    assert rows["01003"].total is None and rows["01003"].other is None


def test_two_spellings_give_two_feature_rows_with_full_wages(spark):
    lo = loans(spark, [(1, "a", 2, "LA", "ST MARY", 10.0, 1.0),
                       (2, "a", 3, "LA", "SAINT MARY", 30.0, 1.0)])
    pop = population(spark, [(22, 101, "Louisiana", "St. Mary Parish", 12, 0, 100)])
    w = wage_rows(spark, [("22101", 5, "10", 2019, 1000, 10, 1)])
    v = votes(spark, [(2016, "22101", p, n) for p, n in
                      (("REPUBLICAN", 6), ("DEMOCRAT", 3), ("OTHER", 1))])
    codes = spark.createDataFrame([(22101, "LA", "St. Mary Parish", 1, 7, "d")] * 2,
                                  "fips long, state string, county_name string, "
                                  "population_2010 long, rucc_2013 long, description string")
    f = M.county_features(M.county_loans(lo, states(spark)),
                          M.county_bridge(lo, states(spark), pop), M.county_census(pop),
                          M.county_wages(w), M.county_elections(v), M.county_urbanicity(codes))
    rows = sorted(f.collect(), key=lambda r: r.ppp_loan_amount)
    assert [r.ppp_loan_amount for r in rows] == [10.0, 30.0]
    assert all(r.total_annual_wages == 1000 and r.urbanicity == "suburban" for r in rows)
    assert rows[0].trump_share == pytest.approx(0.6)
    assert rows[0].wage_adjusted_ppp_loan_amount == pytest.approx(0.01)


def test_design_matrix_drops_nan_and_null_and_strict_raises(spark):
    schema = ", ".join(f"{c} {'string' if i < 3 else 'double'}"
                       for i, c in enumerate(M.FEATURE_COLUMNS))
    base = ["c", "s", "urban", 1.0, 2.0, 0.1, 0.5, 0.5, 0.1, 0.1, 0.1, 0.1, 0.5]
    nan_row = list(base)
    nan_row[M.FEATURE_COLUMNS.index("trump_share")] = float("nan")
    null_row = list(base)
    null_row[2] = None
    inf_row = list(base)
    inf_row[M.FEATURE_COLUMNS.index("yoy_job_change_pct")] = float("inf")
    f = spark.createDataFrame([base, nan_row, null_row, inf_row], schema)
    assert M.design_matrix(f).count() == 2
    with pytest.raises(M.IncompleteDesign):
        M.design_matrix(f, strict=True)
    report = {r.column_name: r for r in M.completeness_report(f).collect()}
    assert report["trump_share"].missing == 1 and report["urbanicity"].missing == 1
    assert report["county"].incomplete_rows == 2 and report["county"].rows == 4
    with pytest.raises(M.IncompleteDesign):
        M.check_complete(M.completeness_report(f))


def test_latest_per_key_and_upsert(spark):
    target = spark.createDataFrame([(1, "a", 1, 10.0), (2, "a", 1, 20.0)],
                                   "k long, f string, line long, v double")
    batch = spark.createDataFrame([(1, "a", 5, 11.0), (1, "a", 3, 12.0), (3, "a", 1, 30.0)],
                                  "k long, f string, line long, v double")
    one = latest_per_key(batch, ["k", "f"], ["line"])
    merged = {r.k: r.v for r in upsert(target, one, ["k", "f"]).collect()}
    assert merged == {1: 11.0, 2: 20.0, 3: 30.0}
    twice = {r.k: r.v for r in upsert(upsert(target, one, ["k", "f"]), one, ["k", "f"]).collect()}
    assert twice == merged


def test_null_keys_merge_null_safely(spark):
    target = spark.createDataFrame([(None, 1.0)], "k string, v double")
    batch = spark.createDataFrame([(None, 2.0)], "k string, v double")
    assert [r.v for r in upsert(target, batch, ["k"]).collect()] == [2.0]
    assert F is not None
