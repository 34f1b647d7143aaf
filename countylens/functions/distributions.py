"""Tail probabilities and quantiles for the handful of statistics a fit reports.

They are computed by the Commons Math library that Spark ships, on the driver,
over k numbers per model and never per data row.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# 97.5% point of the standard normal distribution.
NORMAL_975 = 1.959963984540054


def _library():
    return SparkSession.active()._jvm.org.apache.commons.math3


def norm_two_sided(z: float) -> float:
    """Two-sided p-value of a standard normal statistic."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def t_two_sided(t: float, df: float) -> float:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    if math.isnan(t):
        return math.nan
    if math.isinf(t):
        return 0.0
    # The tails of t are a beta distribution's, which stays exact where 1 - cdf would not.
    return _library().special.Beta.regularizedBeta(df / (df + t * t), df / 2.0, 0.5)


def t_ppf(p: float, df: float) -> float:
    """Quantile of Student's t."""
    if not 0.0 < p < 1.0:
        raise ValueError("p must lie in (0, 1)")
    return _library().distribution.TDistribution(float(df), 1e-14).inverseCumulativeProbability(float(p))


def chi2_sf(x: float, df: float) -> float:
    """Upper tail of the chi-square distribution."""
    if math.isnan(x):
        return math.nan
    return _library().special.Gamma.regularizedGammaQ(df / 2.0, x / 2.0) if x > 0 else 1.0


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail of the F distribution with (d1, d2) degrees of freedom."""
    if math.isnan(f):
        return math.nan
    return _library().special.Beta.regularizedBeta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0) if f > 0 else 1.0
