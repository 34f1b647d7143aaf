"""Values of load counts, profiles and diagnostics against plain Python and published figures."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from countylens.jobs import loading as jl
from countylens.jobs import models as jm
from countylens.jobs import regression as jg
from countylens.jobs import reports as jr
from countylens.operators import diagnostics as DG
from countylens.plans import bronze as B
from countylens.plans import layers as L
from countylens.tables import LANDED_TABLES, Landed


def test_normality_equals_published_figures(spark):
    # Weights of eleven men, a textbook sample whose test statistics are widely published.
    weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    (row,) = DG.normality(spark.createDataFrame([("m", float(x)) for x in weights], "model string, residual double"), ["model"]).collect()
    assert (row["jarque_bera"], row["jb_p"]) == pytest.approx((6.982848237344646, 0.03045746622458189), rel=1e-9)
    assert (row["omnibus"], row["omnibus_p"]) == pytest.approx((13.034263121192582, 0.0014779023013100172), rel=1e-9)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_bronze_holds_every_row_once(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    t = Landed(spark, folder)
    found = {r["table_name"]: r["rows"] for r in jl.load_bronze(spark, folder).collect()}
    assert found == {
        B.LOANS_TABLE: len({(r["loan_number"], r["filename"]) for r in t.relief_loans.collect()}),
        B.STATES_TABLE: t.state_codes.count(), B.CENSUS_TABLE: t.county_population.count(),
        B.ELECTIONS_TABLE: t.county_votes.count(), B.AREA_CODES_TABLE: t.area_titles.count(),
        B.WAGES_TABLE: jl.load_wage_archives(spark, folder).count(),
        B.RURAL_URBAN_TABLE: len(set(map(tuple, t.rural_urban_codes.collect())))}
    # The catalog shows the merged tables too.
    assert spark.table(f"bronze.{B.LOANS_TABLE}").count() == found[B.LOANS_TABLE]


def test_layers_hold_the_rows_of_each_model(spark, sf0001):
    found = {r["model"]: (r["layer"], r["rows"]) for r in jl.transform_layers(spark, sf0001).collect()}
    jobs = {L.BRIDGE_MODEL: jl.county_bridge_from_bronze, L.LOANS_MODEL: jm.county_loans, L.CENSUS_MODEL: jm.county_census,
            L.WAGES_MODEL: jm.county_wages, L.ELECTIONS_MODEL: jm.county_elections,
            L.URBANICITY_MODEL: jm.county_urbanicity, L.FEATURES_MODEL: jm.county_features}
    assert {name: rows for name, (_, rows) in found.items()} == {name: job(spark, sf0001).count() for name, job in jobs.items()}
    assert {name for name, (layer, _) in found.items() if layer == "gold"} == {L.FEATURES_MODEL}


def test_bridge_of_merged_loans_drops_superseded_spellings(spark, sf0001):
    t = Landed(spark, sf0001)
    last = {}
    for r in t.relief_loans.collect():
        key = r["loan_number"], r["filename"]
        last[key] = max(last.get(key, (-1,)), (r["source_line"], r["project_state"], r["project_county_name"]), key=lambda x: x[0])
    states = {r["stusab"]: r["state_name"] for r in t.state_codes.collect()}
    kept = {(states.get(state), name) for _, state, name in last.values()}
    want = {tuple(r) for r in jm.county_bridge(spark, sf0001).collect() if (r["state_name"], r["project_county_name"]) in kept}
    assert {tuple(r) for r in jl.county_bridge_from_bronze(spark, sf0001).collect()} == want


def test_profile_counts_missing_and_distinct_values(spark, data_root):
    folder = os.path.join(data_root, "odd")
    found = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in jr.null_profile(spark, folder).collect()}
    want = {}
    for name in LANDED_TABLES:
        rows = Landed(spark, folder).table(name)
        data = rows.collect()
        for i, column in enumerate(rows.columns):
            held = [r[i] for r in data if r[i] is not None and r[i] == r[i]]
            blank = sum(isinstance(v, str) and not v.strip(" \t\n\v\f\r") for v in held)
            want[name, column] = (len(data), len(data) - len(held), blank, len(set(held)))
    assert found == want


def test_diagnostics_agree_with_the_single_reports(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    summary = {r["model"]: r for r in jg.model_diagnostics(spark, folder).collect()}
    box = jg.residual_box(spark, folder).withColumn("outliers", F.col("low_outliers") + F.col("high_outliers"))
    parts = [(jg.breusch_pagan(spark, folder), ("bp_stat", "bp_p")), (jg.residual_normality(spark, folder), ("skew", "kurtosis", "jarque_bera")),
             (jg.durbin_watson(spark, folder), ("durbin_watson",)), (box, ("outliers",))]
    for report, columns in parts:
        rows = {r["model"]: r for r in report.collect()}
        assert rows.keys() == summary.keys() == {"baseline", "robust"}
        for model, row in rows.items():
            assert [summary[model][c] for c in columns] == pytest.approx([row[c] for c in columns], rel=1e-9)
