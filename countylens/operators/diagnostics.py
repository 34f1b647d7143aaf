"""Residual diagnostics as grouped aggregations over a residual DataFrame.

Every function takes rows with the group columns (usually ``model``) and a
``residual`` column and returns one small DataFrame. Order statistics use the
distributed ranking operator instead of collecting or sorting in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countylens.operators.ranking import (PLACE, RANGE, exact_quantiles, in_ranges, join_groups,
                                          with_global_rank)

R = "residual"


def _c(v: float) -> Column:
    return F.lit(float(v))


def normality(res: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Skew, kurtosis, Jarque-Bera and the D'Agostino-Pearson omnibus test per group.

    Moments are population moments (Spark's ``skewness`` and ``kurtosis``, the
    latter plus 3). The omnibus statistic combines the skewness test and the
    Anscombe-Glynn kurtosis test (D'Agostino, Belanger and D'Agostino, 1990)
    and is NULL below eight rows.
    """
    g = list(group_cols)
    m = res.groupBy(*g).agg(F.count(F.lit(1)).cast("double").alias("n"),
                            F.skewness(R).alias("skew"),
                            (F.kurtosis(R) + _c(3)).alias("kurtosis"))
    n, s, k = F.col("n"), F.col("skew"), F.col("kurtosis")
    jb = n / _c(6) * (s * s + (k - _c(3)) * (k - _c(3)) / _c(4))
    # Skewness test.
    y = s * F.sqrt((n + _c(1)) * (n + _c(3)) / (_c(6) * (n - _c(2))))
    beta2 = (_c(3) * (n * n + _c(27) * n - _c(70)) * (n + _c(1)) * (n + _c(3))
             / ((n - _c(2)) * (n + _c(5)) * (n + _c(7)) * (n + _c(9))))
    w2 = F.sqrt(_c(2) * (beta2 - _c(1))) - _c(1)
    delta = _c(1) / F.sqrt(_c(0.5) * F.log(w2))
    alpha = F.sqrt(_c(2) / (w2 - _c(1)))
    z1 = delta * F.asinh(y / alpha)
    # Kurtosis test.
    e = _c(3) * (n - _c(1)) / (n + _c(1))
    var_b2 = (_c(24) * n * (n - _c(2)) * (n - _c(3))
              / ((n + _c(1)) * (n + _c(1)) * (n + _c(3)) * (n + _c(5))))
    x = (k - e) / F.sqrt(var_b2)
    sqrt_beta1 = (_c(6) * (n * n - _c(5) * n + _c(2)) / ((n + _c(7)) * (n + _c(9)))
                  * F.sqrt(_c(6) * (n + _c(3)) * (n + _c(5)) / (n * (n - _c(2)) * (n - _c(3)))))
    a = _c(6) + _c(8) / sqrt_beta1 * (_c(2) / sqrt_beta1
                                      + F.sqrt(_c(1) + _c(4) / (sqrt_beta1 * sqrt_beta1)))
    term1 = _c(1) - _c(2) / (_c(9) * a)
    denom = _c(1) + x * F.sqrt(_c(2) / (a - _c(4)))
    term2 = F.cbrt((_c(1) - _c(2) / a) / denom)
    z2 = (term1 - term2) / F.sqrt(_c(2) / (_c(9) * a))
    omnibus = F.when(n >= _c(8), z1 * z1 + z2 * z2)
    return m.select(*g, "skew", "kurtosis", jb.alias("jarque_bera"),
                    F.exp(-jb / _c(2)).alias("jb_p"), omnibus.alias("omnibus"),
                    F.exp(-omnibus / _c(2)).alias("omnibus_p"))


def histogram(res: DataFrame, group_cols: Sequence[str], bins: int = 50) -> DataFrame:
    """Equal-width density histogram per group, every bin present.

    Bins span [lo + (b−1)w, lo + b·w); the last also holds the maximum. A flat
    range is widened by 0.5 on each side.
    """
    g = list(group_cols)
    rng = res.groupBy(*g).agg(F.count(F.lit(1)).alias("n"), F.min(R).alias("mn"),
                              F.max(R).alias("mx"))
    rng = rng.select(*g, "n",
                     F.when(F.col("mn") == F.col("mx"), F.col("mn") - _c(0.5))
                     .otherwise(F.col("mn")).alias("lo"),
                     F.when(F.col("mn") == F.col("mx"), F.col("mx") + _c(0.5))
                     .otherwise(F.col("mx")).alias("hi"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / _c(bins))
    idx = F.floor((F.col(R) - F.col("lo")) / F.col("w")).cast("long") + F.lit(1)
    binned = (res.join(rng, g)
              .withColumn("bin", F.least(F.greatest(idx, F.lit(1)), F.lit(bins)))
              .groupBy(*g, "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = rng.select(*g, "n", "lo", "w",
                      F.explode(F.sequence(F.lit(1).cast("long"), F.lit(bins).cast("long")))
                      .alias("bin"))
    out = grid.join(binned, [*g, "bin"], "left")
    count = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return out.select(
        *g, "bin",
        (F.col("lo") + (F.col("bin") - F.lit(1)) * F.col("w")).alias("bin_low"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_high"),
        count.alias("count"),
        (count / (F.col("n") * F.col("w"))).alias("density"))


def inverse_normal(p: Column) -> Column:
    """Standard normal quantile, evaluated in the JVM by Commons Math's inverse error function."""
    arg = _c(2) * p - _c(1)
    return (F.sqrt(_c(2)) * F.call_function("reflect", F.lit("org.apache.commons.math3.special.Erf"),
                                            F.lit("erfInv"), arg).cast("double"))


def qq_points(res: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sorted residuals against normal quantiles, with the least-squares line per group.

    Positions follow Filliben (1975): m_n = 0.5^(1/n), m_1 = 1 − m_n, and
    (i − 0.3175)/(n + 0.365) between.
    """
    g = list(group_cols)
    ranked = with_global_rank(res.select(*g, R), [R], rank_col="i", group_cols=g)
    sizes = res.groupBy(*g).agg(F.count(F.lit(1)).alias("n"))
    pts = ranked.join(sizes, g)
    i, n = F.col("i").cast("double"), F.col("n").cast("double")
    last = F.pow(_c(0.5), _c(1) / n)
    pos = (F.when(F.col("i") == F.col("n"), last)
           .when(F.col("i") == F.lit(1), _c(1) - last)
           .otherwise((i - _c(0.3175)) / (n + _c(0.365))))
    pts = pts.withColumn("theoretical", inverse_normal(pos))
    line = pts.groupBy(*g).agg(F.regr_slope(R, "theoretical").alias("slope"),
                               F.regr_intercept(R, "theoretical").alias("intercept"),
                               F.corr(R, "theoretical").alias("r"))
    return (pts.join(line, g)
            .select(*g, F.col("i").cast("long").alias("i"), "theoretical", R, "slope",
                    "intercept", "r"))


def box_stats(res: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Exact interpolated quartiles, 1.5·IQR whiskers and outlier counts per group.

    Quantile p is interpolated at position (n−1)·p of the sorted residuals.
    """
    g = list(group_cols)
    quart = exact_quantiles(res, R, (0.25, 0.5, 0.75), g).select(
        *g, *[F.col("quantiles")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))])
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    low_fence = F.col("q1") - _c(1.5) * F.col("iqr")
    high_fence = F.col("q3") + _c(1.5) * F.col("iqr")
    # A residual beyond a fence is an outlier: the whisker is the last one within it.
    return join_groups(res.select(*g, R), quart, g).groupBy(*g, "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col(R) >= low_fence, F.col(R))).alias("lower_whisker"),
        F.max(F.when(F.col(R) <= high_fence, F.col(R))).alias("upper_whisker"),
        F.count_if(F.col(R) < low_fence).alias("low_outliers"),
        F.count_if(F.col(R) > high_fence).alias("high_outliers"))


def box_stats_approx(res: DataFrame, group_cols: Sequence[str], accuracy: int = 10_000
                     ) -> DataFrame:
    """Approximate quartiles from a mergeable quantile sketch, for fits too large to rank."""
    g = list(group_cols)
    q = F.percentile_approx(R, [0.25, 0.5, 0.75], accuracy)
    return res.groupBy(*g).agg(q.alias("_q")).select(
        *g, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"))


def durbin_watson(res: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
                  ) -> DataFrame:
    """Σ(e_i − e_{i−1})² / Σe² per group with rows in ``order_cols`` order.

    Neighbours within a range of the order are paired there; the last row of a
    range and the first of the next make one more pair for each boundary.
    """
    g = list(group_cols)
    rows = in_ranges(res.select(*g, *order_cols, R), order_cols, g).select(*g, RANGE, PLACE, R)
    step = F.col(R) - F.lag(R).over(Window.partitionBy(RANGE, *g).orderBy(PLACE))
    within = rows.withColumn("_step", step).groupBy(RANGE, *g).agg(
        F.sum(F.col("_step") * F.col("_step")).alias("_steps"), F.sum(F.col(R) * F.col(R)).alias("_squares"),
        F.min_by(R, PLACE).alias("_head"), F.max_by(R, PLACE).alias("_tail"))
    jump = F.col("_head") - F.lag("_tail").over(Window.partitionBy(*g).orderBy(RANGE))
    sums = within.withColumn("_jump", jump).groupBy(*g).agg(
        (F.coalesce(F.sum("_steps"), _c(0)) + F.coalesce(F.sum(F.col("_jump") * F.col("_jump")), _c(0)))
        .alias("_num"), F.sum("_squares").alias("_den"))
    return sums.select(*g, F.try_divide("_num", "_den").alias("durbin_watson"))
