"""Ordinary least squares as three aggregation passes over a distributed design.

Pass 1 takes group sizes, means and the centred cross-products ZcᵀZc and
Zcᵀy; pass 2 the residual sums (SSR, the HC3 meat, the largest leverage and
the Breusch-Pagan moments). Only k x k matrices per group reach
the driver, where they are solved with NumPy; rows never leave the executors.
Centring the predictors keeps the normal equations well conditioned, and the
covariance is transformed back to the uncentred parameters exactly.

With ``group_cols`` the same passes fit one model per group, and the per-group
parameters join back to the rows as a small table whose size is the number of
groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countylens.functions import distributions as D

INTERCEPT = "intercept"
_RANK_TOL = 1e-10
_LEVERAGE_ONE = 1e-9


class FitError(ValueError):
    """The model cannot be fitted: too few rows, rank deficiency or unit leverage."""


@dataclass
class GroupFit:
    key: tuple
    n: int
    terms: list[str]
    y_mean: float
    means: np.ndarray
    s: np.ndarray
    s_inv: np.ndarray
    slopes: np.ndarray
    sst: float
    status: str = "ok"
    ssr: float = math.nan
    max_leverage: float = math.nan
    meat: np.ndarray | None = None
    bp_g: np.ndarray | None = None
    sum_e4: float = math.nan

    @property
    def k(self) -> int:
        return len(self.terms)

    @property
    def coef(self) -> np.ndarray:
        return np.concatenate([[self.y_mean - float(self.means @ self.slopes)], self.slopes])

    def _minv(self) -> np.ndarray:
        m = np.eye(self.k)
        m[0, 1:] = -self.means
        return m

    def _a_centred(self) -> np.ndarray:
        a = np.zeros((self.k, self.k))
        a[0, 0] = 1.0 / self.n
        a[1:, 1:] = self.s_inv
        return a

    @property
    def xtx_inv(self) -> np.ndarray:
        m = self._minv()
        return m @ self._a_centred() @ m.T

    @property
    def sigma2(self) -> float:
        return self.ssr / (self.n - self.k)

    def cov(self, cov_type: str) -> np.ndarray:
        if cov_type == "nonrobust":
            return self.sigma2 * self.xtx_inv
        if cov_type == "HC3":
            a = self._a_centred()
            m = self._minv()
            return m @ (a @ self.meat @ a) @ m.T
        raise ValueError(f"unknown covariance type {cov_type!r}")

    @property
    def r2(self) -> float:
        return 1.0 - self.ssr / self.sst if self.sst > 0 else math.nan

    @property
    def adj_r2(self) -> float:
        return 1.0 - (1.0 - self.r2) * (self.n - 1) / (self.n - self.k)

    def fit_stats(self, cov_type: str) -> dict:
        n, k = self.n, self.k
        r2 = self.r2
        if cov_type == "nonrobust":
            f = (r2 / (k - 1)) / ((1.0 - r2) / (n - k)) if r2 < 1 else math.inf
        else:
            v = self.cov(cov_type)[1:, 1:]
            b = self.slopes
            f = float(b @ np.linalg.solve(v, b)) / (k - 1)
        log_lik = -n / 2.0 * (math.log(2 * math.pi) + math.log(self.ssr / n) + 1.0)
        xtx = np.zeros((k, k))
        xtx[0, 0] = n
        xtx[1:, 1:] = self.s
        mfwd = np.eye(k)
        mfwd[0, 1:] = self.means
        raw = mfwd.T @ xtx @ mfwd
        eig = np.linalg.eigvalsh(raw)
        return {
            "n": n, "df_model": k - 1, "df_resid": n - k, "r2": r2, "adj_r2": self.adj_r2,
            "f_stat": f, "f_p": D.f_sf(f, k - 1, n - k),
            "log_lik": log_lik, "aic": -2 * log_lik + 2 * k, "bic": -2 * log_lik + k * math.log(n),
            "cond_no": math.sqrt(eig.max() / eig.min()) if eig.min() > 0 else math.inf,
        }

    def coef_rows(self, cov_type: str) -> list[tuple]:
        cov = self.cov(cov_type)
        se = np.sqrt(np.diag(cov))
        coef = self.coef
        rows = []
        df = self.n - self.k
        crit = D.NORMAL_975 if cov_type == "HC3" else D.t_ppf(0.975, df)
        for term, b, s in zip(self.terms, coef, se):
            stat = b / s if s > 0 else math.nan
            p = D.norm_two_sided(stat) if cov_type == "HC3" else D.t_two_sided(stat, df)
            rows.append((term, float(b), float(s), float(stat), float(p),
                         float(b - crit * s), float(b + crit * s)))
        return rows

    def vif(self) -> list[tuple]:
        """Variance inflation of every design column, the intercept included.

        For a slope j it is A_jj · Σ(x_j − x̄_j)²; for the intercept, whose
        auxiliary regression has no constant, it is n · A_00.
        """
        a = self.xtx_inv
        out = [(self.terms[0], float(self.n * a[0, 0]))]
        for j, term in enumerate(self.terms[1:], start=1):
            out.append((term, float(a[j, j] * self.s[j - 1, j - 1])))
        return out

    def breusch_pagan(self) -> tuple[float, float]:
        """Koenker's n·R² of the squared residuals on the design."""
        tss = self.sum_e4 - self.ssr ** 2 / self.n
        ess = float(self.bp_g @ self.s_inv @ self.bp_g)
        stat = self.n * ess / tss if tss > 0 else math.nan
        return stat, D.chi2_sf(stat, self.k - 1)


@dataclass
class OlsFit:
    """A fitted model over a design DataFrame, possibly one model per group."""

    design: DataFrame
    y_col: str
    x_cols: list[str]
    group_cols: list[str]
    groups: dict[tuple, GroupFit] = field(default_factory=dict)
    _params: DataFrame | None = None

    @property
    def terms(self) -> list[str]:
        return [INTERCEPT, *self.x_cols]

    def ok_groups(self) -> list[GroupFit]:
        return [g for g in self.groups.values() if g.status == "ok"]

    # -- parameters as columns
    def _param(self, name: str, values: dict[tuple, float]) -> Column:
        if not self.group_cols:
            (value,) = values.values()
            return F.lit(float(value))
        return F.col(f"__p_{name}")

    def _param_values(self) -> dict[str, dict[tuple, float]]:
        p: dict[str, dict[tuple, float]] = {}
        for g in self.ok_groups():
            kk = len(self.x_cols)
            vals = {"n": g.n, "ym": g.y_mean, "ssr": g.ssr}
            for j in range(kk):
                vals[f"m{j}"] = g.means[j]
                vals[f"b{j}"] = g.slopes[j]
                for i in range(j, kk):
                    vals[f"s{j}_{i}"] = g.s_inv[j, i]
            for name, v in vals.items():
                p.setdefault(name, {})[g.key] = float(v)
        return p

    def _with_params(self, df: DataFrame) -> tuple[DataFrame, dict]:
        values = self._param_values()
        if not self.group_cols:
            return df, values
        spark = df.sparkSession
        names = sorted(values)
        schema = T.StructType(
            [df.schema[c] for c in self.group_cols]
            + [T.StructField(f"__p_{n}", T.DoubleType()) for n in names])
        rows = [tuple(g.key) + tuple(values[n][g.key] for n in names) for g in self.ok_groups()]
        params = spark.createDataFrame(rows, schema)
        return df.join(params, self.group_cols, "inner"), values

    def _row_terms(self, values) -> tuple[list[Column], Column, Column]:
        kk = len(self.x_cols)
        zc = [F.col(c) - self._param(f"m{j}", values[f"m{j}"]) for j, c in enumerate(self.x_cols)]
        yc = F.col(self.y_col) - self._param("ym", values["ym"])
        e = yc
        for j in range(kk):
            e = e - zc[j] * self._param(f"b{j}", values[f"b{j}"])
        h = F.lit(1.0) / self._param("n", values["n"])
        for j in range(kk):
            for i in range(j, kk):
                coef = self._param(f"s{j}_{i}", values[f"s{j}_{i}"])
                term = zc[j] * zc[j] * coef if i == j else F.lit(2.0) * zc[j] * zc[i] * coef
                h = h + term
        return zc, e, h

    def residuals(self, keep: Sequence[str] = ()) -> DataFrame:
        """Design rows of fitted groups with fitted value, residual, leverage and Cook's distance."""
        df, values = self._with_params(self.design)
        zc, e, h = self._row_terms(values)
        k = float(len(self.terms))
        s2 = self._param("ssr", values["ssr"]) / (self._param("n", values["n"]) - F.lit(k))
        out = df.select(*self.group_cols, *keep, F.col(self.y_col).alias("_y"),
                        e.alias("residual"), h.alias("leverage"), s2.alias("_s2"))
        one_minus = F.lit(1.0) - F.col("leverage")
        cooks = F.when(one_minus > F.lit(_LEVERAGE_ONE),
                       F.col("residual") * F.col("residual") / (F.lit(k) * F.col("_s2"))
                       * F.col("leverage") / (one_minus * one_minus))
        return out.select(*self.group_cols, *keep,
                          (F.col("_y") - F.col("residual")).alias("fitted"),
                          "residual", "leverage", cooks.alias("cooks_distance"))

    def coef_table(self, cov_type: str) -> DataFrame:
        spark = self.design.sparkSession
        schema = T.StructType(
            [self.design.schema[c] for c in self.group_cols]
            + ([T.StructField("n", T.LongType())] if self.group_cols else [])
            + [T.StructField(c, T.StringType() if c == "term" else T.DoubleType())
               for c in ("term", "coef", "std_err", "statistic", "p_value", "ci_low", "ci_high")])
        rows = []
        for g in self.ok_groups():
            extra = tuple(g.key) + ((g.n,) if self.group_cols else ())
            rows += [extra + r for r in g.coef_rows(cov_type)]
        return spark.createDataFrame(rows, schema)


def _check_group(g: GroupFit) -> str:
    if g.n <= g.k:
        return f"only {g.n} rows for {g.k} parameters"
    d = np.diag(g.s)
    if np.any(d <= 0) or not np.all(np.isfinite(g.s)):
        bad = [g.terms[1 + j] for j in np.where(~(d > 0))[0]]
        return f"design is rank deficient: constant column(s) {bad}"
    scale = 1.0 / np.sqrt(d)
    corr = g.s * scale[:, None] * scale[None, :]
    eig = np.linalg.eigvalsh(corr)
    if eig.min() <= _RANK_TOL * eig.max():
        return "design is rank deficient: columns are linearly dependent"
    return "ok"


def fit_ols(design: DataFrame, y_col: str, x_cols: Sequence[str],
            group_cols: Sequence[str] = (), cov_type: str = "nonrobust",
            strict: bool = True) -> OlsFit:
    """Fit y on an intercept and ``x_cols``, per group of ``group_cols``.

    ``design`` should be materialised (persisted or checkpointed) by the
    caller, since the passes read it several times. With ``strict`` and no
    groups, a fit that cannot be made raises ``FitError`` naming the cause;
    groups that cannot be fitted are marked and left out of every output.
    """
    x_cols, group_cols = list(x_cols), list(group_cols)
    terms = [INTERCEPT, *x_cols]
    kk = len(x_cols)
    fit = OlsFit(design, y_col, x_cols, group_cols)
    y = F.col(y_col)

    def grouped(df: DataFrame):
        return df.groupBy(*group_cols) if group_cols else df.groupBy()

    # Pass 1: sizes, means and centred cross-products in one aggregation. Spark's
    # population co-moments merge partial results stably (no raw sums of
    # squares), so no separate pass for the means is needed.
    n = F.count(F.lit(1))
    aggs = [n.alias("n"), F.avg(y).alias("ym"), (F.var_pop(y) * n).alias("syy")]
    aggs += [F.avg(c).alias(f"m{j}") for j, c in enumerate(x_cols)]
    aggs += [(F.covar_pop(c, y) * n).alias(f"zy{j}") for j, c in enumerate(x_cols)]
    aggs += [((F.var_pop(c) if i == j else F.covar_pop(c, x_cols[i])) * n).alias(f"zz{j}_{i}")
             for j, c in enumerate(x_cols) for i in range(j, kk)]
    first = grouped(design).agg(*aggs).collect()
    if not first and not group_cols:
        raise FitError("no rows to fit")
    for r in first:
        key = tuple(r[c] for c in group_cols)
        s = np.zeros((kk, kk))
        for j in range(kk):
            for i in range(j, kk):
                s[j, i] = s[i, j] = r[f"zz{j}_{i}"] if r[f"zz{j}_{i}"] is not None else np.nan
        zy = np.array([r[f"zy{j}"] for j in range(kk)], dtype=float)
        g = GroupFit(key=key, n=int(r["n"]), terms=terms, y_mean=float(r["ym"]),
                     means=np.array([r[f"m{j}"] for j in range(kk)], dtype=float),
                     s=s, s_inv=np.zeros_like(s), slopes=np.zeros(kk),
                     sst=float(r["syy"]) if r["syy"] is not None else 0.0)
        g.status = _check_group(g)
        if g.status == "ok":
            g.s_inv = np.linalg.inv(s)
            g.s_inv = (g.s_inv + g.s_inv.T) / 2.0
            g.slopes = np.linalg.solve(s, zy)
        fit.groups[key] = g
    _raise_if_strict(fit, strict)
    if not fit.ok_groups():
        return fit
    # Pass 2: residual sums, HC3 meat, leverage and Breusch-Pagan moments, over
    # per-row residual, leverage and HC3 weight projected once.
    df, values = fit._with_params(design)
    zc_expr, e_expr, h_expr = fit._row_terms(values)
    rows = df.select(*group_cols, e_expr.alias("__e"), h_expr.alias("__h"),
                     *[z.alias(f"__z{j}") for j, z in enumerate(zc_expr)])
    rows = rows.select("*", (F.col("__e") * F.col("__e")).alias("__e2"))
    one_minus_h = F.lit(1.0) - F.col("__h")
    rows = rows.select("*", F.try_divide(F.col("__e2"), one_minus_h * one_minus_h).alias("__w"))
    zc = [F.col(f"__z{j}") for j in range(kk)]
    e2, h, w = F.col("__e2"), F.col("__h"), F.col("__w")
    xc = [None, *zc]
    aggs = [F.sum(e2).alias("ssr"), F.max(h).alias("hmax"), F.sum(e2 * e2).alias("e4")]
    aggs += [F.sum(zc[j] * e2).alias(f"g{j}") for j in range(kk)]
    if cov_type == "HC3":
        def weighted(a, b):
            if a == 0 and b == 0:
                return w
            if a == 0:
                return xc[b] * w
            return xc[a] * xc[b] * w
        aggs += [F.sum(weighted(a, b)).alias(f"w{a}_{b}")
                 for a in range(kk + 1) for b in range(a, kk + 1)]
    df = rows
    third = grouped(df).agg(*aggs).collect()
    for r in third:
        key = tuple(r[c] for c in group_cols)
        g = fit.groups[key]
        g.ssr = float(r["ssr"])
        g.max_leverage = float(r["hmax"])
        g.sum_e4 = float(r["e4"])
        g.bp_g = np.array([r[f"g{j}"] for j in range(kk)], dtype=float)
        if cov_type == "HC3":
            if g.max_leverage >= 1.0 - _LEVERAGE_ONE:
                g.status = "a row has leverage 1, so HC3 errors are undefined"
                continue
            meat = np.zeros((kk + 1, kk + 1))
            for a in range(kk + 1):
                for b in range(a, kk + 1):
                    meat[a, b] = meat[b, a] = r[f"w{a}_{b}"]
            g.meat = meat
    _raise_if_strict(fit, strict)
    return fit


def _raise_if_strict(fit: OlsFit, strict: bool) -> None:
    if strict and not fit.group_cols:
        for g in fit.groups.values():
            if g.status != "ok":
                raise FitError(g.status)


def treatment_columns(col: str, levels: Sequence[str], reference: str) -> list[Column]:
    """0/1 indicator per level other than ``reference``, named after the level."""
    return [(F.col(col) == F.lit(level)).cast("double").alias(level)
            for level in sorted(levels) if level != reference]
