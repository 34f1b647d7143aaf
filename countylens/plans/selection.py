"""Which county characteristics predict loans when all compete: the lasso, judged on unseen states.

One aggregation gives each state's size, means and co-moments. Everything else,
fits without a state and errors on it included, follows from these few numbers,
so no fit reads the rows again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENALTIES = 50
# The smallest penalty tried, as a share of the one that leaves no term.
LEAST_PENALTY = 1e-3


@dataclass
class Moments:
    """Size, means and centred sums of products of some rows; the dependent variable comes last."""

    n: float
    means: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        gap = other.means - self.means
        return Moments(n, self.means + gap * other.n / n,
                       self.products + other.products + np.outer(gap, gap) * self.n * other.n / n)


def group_moments(rows: DataFrame, group: str, columns: list[str]) -> dict[str, Moments]:
    """Moments of the columns for each value of ``group``; one row per value reaches the driver."""
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)]
    aggs += [F.covar_pop(columns[i], columns[j]).alias(f"c{i}_{j}") for i, j in pairs]
    found = {}
    for row in rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), *aggs).collect():
        products = np.zeros((len(columns), len(columns)))
        for i, j in pairs:
            products[i, j] = products[j, i] = row[f"c{i}_{j}"] * row["n"]
        found[row[group]] = Moments(row["n"], np.array([row[f"m{i}"] for i in range(len(columns))]), products)
    return found


def lasso(gram: np.ndarray, target: np.ndarray, penalty: float, start: np.ndarray) -> np.ndarray:
    """The b with the least b'Gb/2 − t'b + penalty·Σ|b|, from a nearby start.

    Signs are guessed and the fit with these signs solved exactly; where a term
    would cross zero on the way there, the search stops at the best crossing.
    """
    b = np.where(np.diag(gram) > 0, start, 0.0)
    tolerance = 1e-12 * max(1.0, float(np.abs(target).max()))

    def loss(x: np.ndarray) -> float:
        return float(x @ gram @ x / 2 - target @ x + penalty * np.abs(x).sum())

    while True:
        slope = gram @ b - target
        idle = np.where((b == 0) & (np.diag(gram) > 0), np.abs(slope) - penalty, -np.inf)
        signs = np.sign(b)
        settled = np.all(np.abs(slope + penalty * signs)[b != 0] <= tolerance)
        if settled:
            if idle.max() <= tolerance:
                return b
            signs[idle.argmax()] = -np.sign(slope[idle.argmax()])
        active = np.flatnonzero(signs)
        goal = np.zeros_like(b)
        goal[active] = np.linalg.lstsq(gram[np.ix_(active, active)], (target - penalty * signs)[active], rcond=None)[0]
        crossing = active[(b[active] != 0) & (np.sign(goal[active]) != np.sign(b[active]))]
        steps = [1.0, *(b[crossing] / (b[crossing] - goal[crossing]))]
        tried = []
        for step, zero in zip(steps, [None, *crossing]):
            x = b + step * (goal - b)
            if zero is not None:
                x[zero] = 0.0
            tried.append(x)
        best = min(tried, key=loss)
        if loss(best) >= loss(b) and np.allclose(best, b, rtol=0, atol=1e-15):
            return b
        b = best


def select_features(rows: DataFrame, target: str, candidates: list[str], group: str) -> DataFrame:
    """Coefficients of a lasso whose penalty predicts best the groups that a fit has not seen.

    Candidates are compared in units of their standard deviation and returned per
    unit of their own; a constant one has the coefficient 0. Returns ``term``
    (the intercept first), ``coef``, and on every row ``n``, ``penalty`` and
    ``cv_error``, the mean squared error over rows predicted without their group.
    """
    groups = group_moments(rows, group, [*candidates, target])
    if len(groups) < 2:
        raise ValueError(f"rows of at least two values of {group} are needed, not {len(groups)}")
    whole = sum(list(groups.values())[1:], start=next(iter(groups.values())))
    spread = np.sqrt(np.diag(whole.products)[:-1] / whole.n)
    # Rounding leaves a trace of spread in a constant column.
    spread[spread <= 1e-12 * np.maximum(1.0, np.abs(whole.means[:-1]))] = 0.0
    scale = np.append(np.divide(1.0, spread, out=np.zeros_like(spread), where=spread > 0), 1.0)

    def scaled(m: Moments) -> Moments:
        return Moments(m.n, m.means * scale, m.products * np.outer(scale, scale))

    def fits(m: Moments, penalties: np.ndarray) -> list[np.ndarray]:
        """Coefficients at each penalty, the largest first, each from the one before."""
        out, b = [], np.zeros(len(candidates))
        for penalty in penalties:
            b = lasso(m.products[:-1, :-1] / m.n, m.products[:-1, -1] / m.n, penalty, b)
            out.append(b)
        return out

    whole = scaled(whole)
    largest = np.abs(whole.products[:-1, -1]).max() / whole.n
    penalties = largest * np.geomspace(1.0, LEAST_PENALTY, PENALTIES)
    errors = np.zeros(PENALTIES)
    for left_out, own in groups.items():
        others = [m for name, m in groups.items() if name != left_out]
        seen, own = scaled(sum(others[1:], start=others[0])), scaled(own)
        for i, b in enumerate(fits(seen, penalties)):
            weights = np.append(-b, 1.0)
            bias = weights @ (own.means - seen.means)
            errors[i] += weights @ own.products @ weights + own.n * bias**2
    errors /= whole.n
    best = int(np.argmin(errors))
    b = fits(whole, penalties[: best + 1])[-1]
    intercept, coef = whole.means[-1] - b @ whole.means[:-1], b * scale[:-1]
    found = [("intercept", intercept), *zip(candidates, coef)]
    return rows.sparkSession.createDataFrame(
        [(term, float(value), int(whole.n), float(penalties[best]), float(errors[best])) for term, value in found],
        "term string, coef double, n long, penalty double, cv_error double")
