"""Least-squares fits and diagnostics against hand values and an independent NumPy route."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from countylens.functions import distributions as D
from countylens.jobs.models import features_from
from countylens.operators import diagnostics as DG
from countylens.operators.ols import FitError, fit_ols
from countylens.operators.ranking import with_global_rank
from countylens.plans import models as M
from countylens.plans import regression as RG
from countylens.session import materialise
from countylens.tables import Landed

X = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
Y = [1.0, 3.0, 2.0, 5.0, 4.0, 9.0]


@pytest.fixture(scope="module")
def small(spark):
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(zip(X, Y))],
                               "i long, x double, y double")
    return df


def test_hand_example(spark, small):
    classical = fit_ols(small, "y", ["x"])
    robust = fit_ols(small, "y", ["x"], cov_type="HC3")
    (g,) = classical.ok_groups()
    (h,) = robust.ok_groups()
    assert g.coef == pytest.approx([-0.6, 1.314286], abs=1e-6)
    assert np.sqrt(np.diag(g.cov("nonrobust"))) == pytest.approx([1.455041, 0.373620], abs=1e-6)
    assert np.sqrt(np.diag(h.cov("HC3"))) == pytest.approx([1.531274, 0.587896], abs=1e-6)
    assert [v for _, v in g.vif()] == pytest.approx([5.2, 1.0], abs=1e-9)
    assert g.r2 == pytest.approx(0.755714, abs=1e-6)
    assert g.breusch_pagan()[0] == pytest.approx(3.282394, abs=1e-6)
    res = classical.residuals(keep=["i"]).select(F.lit("m").alias("model"), "i", "residual")
    (dw,) = DG.durbin_watson(res, ["model"], ["i"]).collect()
    assert dw.durbin_watson == pytest.approx(2.825397, abs=1e-6)


def test_fit_errors(spark):
    rows = [(float(i), 1.0, float(i % 3), float(i) * 2) for i in range(10)]
    df = spark.createDataFrame(rows, "y double, const double, a double, twice double")
    with pytest.raises(FitError, match="constant"):
        fit_ols(df, "y", ["const"])
    with pytest.raises(FitError, match="dependent"):
        fit_ols(df, "y", ["y", "twice"])
    with pytest.raises(FitError, match="rows"):
        fit_ols(df.limit(2), "y", ["a", "twice"])
    # A level with a single row has leverage 1, so HC3 errors are undefined.
    one = spark.createDataFrame([(float(i), float(i == 0), float(i) ** 0.5) for i in range(8)],
                                "y double, lone double, z double")
    with pytest.raises(FitError, match="leverage"):
        fit_ols(one, "y", ["lone", "z"], cov_type="HC3")
    # Grouped fits leave such groups out instead of failing.
    grouped = one.withColumn("g", F.lit("a"))
    fit = fit_ols(grouped, "y", ["lone", "z"], group_cols=["g"], cov_type="HC3", strict=False)
    assert fit.ok_groups() == []


def _simpson(f, lo, hi, n=400_001):
    x = np.linspace(lo, hi, n)
    y = f(x)
    step = x[1] - x[0]
    return step / 3 * (y[0] + y[-1] + 4 * y[1:-1:2].sum() + 2 * y[2:-1:2].sum())


def test_distributions_match_numerical_integration():
    for nu in (4, 10, 104):
        c = math.exp(math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2)) / math.sqrt(nu * math.pi)
        t = D.t_ppf(0.975, nu)
        area = _simpson(lambda x: c * (1 + x * x / nu) ** (-(nu + 1) / 2), 0.0, t)
        assert 0.5 + area == pytest.approx(0.975, abs=1e-10)
        assert D.t_two_sided(t, nu) == pytest.approx(0.05, abs=1e-12)
    # One degree of freedom: the tail is erfc(sqrt(x / 2)) exactly.
    assert D.chi2_sf(3.282394, 1) == pytest.approx(math.erfc(math.sqrt(3.282394 / 2)), abs=1e-12)
    dens = _simpson(lambda z: z ** 2.5 * np.exp(-z / 2) / (2 ** 3.5 * math.gamma(3.5)),
                    0.0, 14.06714)
    assert D.chi2_sf(14.06714, 7) == pytest.approx(1 - dens, abs=1e-9)
    # F(d1, d2) tail equals a Beta tail: compare with integrating the F density.
    d1, d2, f = 7, 104, 2.0
    beta = math.exp(math.lgamma(d1 / 2) + math.lgamma(d2 / 2) - math.lgamma((d1 + d2) / 2))
    dens = _simpson(lambda z: (d1 * z) ** (d1 / 2) * d2 ** (d2 / 2)
                    / (d1 * z + d2) ** ((d1 + d2) / 2) / (z * beta), 1e-9, f, n=2_000_001)
    assert D.f_sf(f, d1, d2) == pytest.approx(1 - dens, abs=1e-6)
    assert D.norm_two_sided(D.NORMAL_975) == pytest.approx(0.05, abs=1e-12)


@pytest.fixture(scope="module")
def real(spark, sf001):
    design = M.design_matrix(features_from(Landed(spark, sf001)))
    reg = materialise(RG.regression_design(design))
    pdf = reg.toPandas()
    return reg, pdf, RG.fit_models(reg)


def _numpy_design(pdf, spec):
    x = np.column_stack([np.ones(len(pdf))] + [pdf[t].to_numpy(float) for t in spec.terms])
    return x, pdf[RG.Y].to_numpy(float)


@pytest.mark.parametrize("spec", RG.MODELS, ids=lambda s: s.name)
def test_fits_match_numpy(real, spec):
    _, pdf, fits = real
    (g,) = fits[spec.name].ok_groups()
    x, y = _numpy_design(pdf, spec)
    n, k = x.shape
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert g.coef == pytest.approx(beta, rel=1e-7, abs=1e-9)
    e = y - x @ beta
    a = np.linalg.inv(x.T @ x)
    if spec.cov_type == "HC3":
        h = np.einsum("ij,jk,ik->i", x, a, x)
        cov = a @ (x.T * (e ** 2 / (1 - h) ** 2)) @ x @ a
    else:
        cov = (e @ e) / (n - k) * a
    assert np.sqrt(np.diag(g.cov(spec.cov_type))) == pytest.approx(np.sqrt(np.diag(cov)),
                                                                   rel=1e-6)
    # VIF from one auxiliary regression per column.
    for j, (term, vif) in enumerate(g.vif()):
        others = np.delete(x, j, axis=1)
        fit, *_ = np.linalg.lstsq(others, x[:, j], rcond=None)
        resid = x[:, j] - others @ fit
        if j == 0:
            r2 = 1 - resid @ resid / (x[:, j] @ x[:, j])
        else:
            r2 = 1 - resid @ resid / np.sum((x[:, j] - x[:, j].mean()) ** 2)
        assert vif == pytest.approx(1 / (1 - r2), rel=1e-6), term
    # Breusch-Pagan: n R² of e² on X.
    u = e ** 2
    bfit, *_ = np.linalg.lstsq(x, u, rcond=None)
    r2u = 1 - np.sum((u - x @ bfit) ** 2) / np.sum((u - u.mean()) ** 2)
    assert g.breusch_pagan()[0] == pytest.approx(n * r2u, rel=1e-6)
    stats = g.fit_stats(spec.cov_type)
    assert stats["r2"] == pytest.approx(1 - e @ e / np.sum((y - y.mean()) ** 2), rel=1e-9)
    assert stats["cond_no"] == pytest.approx(np.linalg.cond(x), rel=1e-6)


def test_residual_outputs_are_consistent(real):
    _, pdf, fits = real
    res = RG.residual_table(fits)
    for spec in RG.MODELS:
        part = res.where(F.col("model") == spec.name).toPandas()
        x, _ = _numpy_design(pdf, spec)
        assert part["residual"].sum() == pytest.approx(0, abs=1e-8)
        assert part["leverage"].sum() == pytest.approx(len(spec.terms) + 1, rel=1e-9)
        assert ((part["leverage"] >= 0) & (part["leverage"] <= 1)).all()


def test_diagnostics_match_numpy(spark, real):
    _, pdf, fits = real
    res = materialise(RG.residual_table(fits))
    pres = res.toPandas()
    norm = {r.model: r for r in DG.normality(res, ["model"]).collect()}
    box = {r.model: r for r in DG.box_stats(res, ["model"]).collect()}
    qq = DG.qq_points(res, ["model"]).toPandas()
    hist = DG.histogram(res, ["model"]).toPandas()
    dw = {r.model: r.durbin_watson for r in DG.durbin_watson(res, ["model"], RG.ROW_ORDER)
          .collect()}
    approx = {r.model: r for r in DG.box_stats_approx(res, ["model"]).collect()}
    for spec in RG.MODELS:
        e = pres.loc[pres["model"] == spec.name, "residual"].to_numpy()
        n = len(e)
        d = e - e.mean()
        m2, m3, m4 = (d ** 2).mean(), (d ** 3).mean(), (d ** 4).mean()
        assert norm[spec.name].skew == pytest.approx(m3 / m2 ** 1.5, rel=1e-9)
        assert norm[spec.name].kurtosis == pytest.approx(m4 / m2 ** 2, rel=1e-9)
        q1, med, q3 = np.percentile(e, [25, 50, 75])
        b = box[spec.name]
        assert (b.q1, b.median, b.q3) == pytest.approx((q1, med, q3), rel=1e-9)
        iqr = q3 - q1
        assert b.lower_whisker == pytest.approx(e[e >= q1 - 1.5 * iqr].min())
        assert b.high_outliers == int((e > e[e <= q3 + 1.5 * iqr].max()).sum())
        part = qq[qq["model"] == spec.name].sort_values("i")
        assert part["i"].tolist() == list(range(1, n + 1))
        assert part["residual"].to_numpy() == pytest.approx(np.sort(e))
        mn = 0.5 ** (1 / n)
        pos = np.r_[1 - mn, (np.arange(2, n) - 0.3175) / (n + 0.365), mn]
        theo = np.array([NormalDist().inv_cdf(p) for p in pos])
        assert part["theoretical"].to_numpy() == pytest.approx(theo, rel=1e-9)
        slope, intercept = np.polyfit(theo, np.sort(e), 1)
        assert part["slope"].iloc[0] == pytest.approx(slope, rel=1e-9)
        h = hist[hist["model"] == spec.name]
        assert len(h) == 50 and h["count"].sum() == n
        assert (h["density"] * (h["bin_high"] - h["bin_low"])).sum() == pytest.approx(1.0)
        counts, _ = np.histogram(e, bins=50)
        assert h.sort_values("bin")["count"].tolist() == counts.tolist()
        ordered = pdf.assign(residual=e).sort_values(list(RG.ROW_ORDER), kind="stable")
        r = ordered["residual"].to_numpy()
        assert dw[spec.name] == pytest.approx(np.sum(np.diff(r) ** 2) / np.sum(r ** 2), rel=1e-9)
        ranks = np.searchsorted(np.sort(e), [approx[spec.name].q1, approx[spec.name].median,
                                             approx[spec.name].q3], side="right")
        for p, rank in zip((0.25, 0.5, 0.75), ranks):
            assert abs(rank - math.ceil(p * n)) <= max(1, 0.01 * n)


def test_ranks_across_many_buckets(spark):
    rows = [(g, float((i * 37) % 101) // 3) for g in ("a", "b") for i in range(1000)]
    df = spark.createDataFrame(rows, "g string, v double")
    ranked = with_global_rank(df, ["v"], rank_col="r", group_cols=["g"], ranges=50)
    pdf = ranked.toPandas()
    for g, part in pdf.groupby("g"):
        part = part.sort_values("r")
        assert part["r"].tolist() == list(range(1, 1001))
        assert part["v"].is_monotonic_increasing


def test_ranks_with_one_hot_value(spark):
    # A third of the rows share one value; ranks must still be exact.
    rows = [("a", 0.0 if i % 3 == 0 else float(i)) for i in range(900)]
    ranked = with_global_rank(spark.createDataFrame(rows, "g string, v double"), ["v"],
                              rank_col="r", group_cols=["g"], ranges=18).toPandas()
    ranked = ranked.sort_values("r")
    assert ranked["r"].tolist() == list(range(1, 901))
    assert ranked["v"].is_monotonic_increasing
    assert (ranked["v"].iloc[:300] == 0.0).all()


def test_fit_within_levels(real):
    reg, pdf, _ = real
    out = RG.fit_within_levels(reg).toPandas()
    spec = RG.ROBUST_WITHIN_LEVEL
    for level, part in out.groupby("urbanicity"):
        rows = pdf[pdf["urbanicity"] == level]
        x = np.column_stack([np.ones(len(rows))] + [rows[t].to_numpy(float) for t in spec.terms])
        beta, *_ = np.linalg.lstsq(x, rows[RG.Y].to_numpy(float), rcond=None)
        got = part.set_index("term").loc[["intercept", *spec.terms], "coef"].to_numpy()
        assert got == pytest.approx(beta, rel=1e-6, abs=1e-9)
        assert (part["n"] == len(rows)).all()
