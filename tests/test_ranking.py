"""Global order, exact quantiles and neighbour statistics against sorting in plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from countylens.operators import diagnostics as DG
from countylens.operators.ranking import exact_quantiles, in_ranges


@pytest.fixture
def many_ranges(spark):
    """Keep ranges apart that adaptive execution would merge."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[float]]:
    pick = random.Random(3)
    return {
        "spread": [pick.gauss(0, 1) for _ in range(3001)],
        "hot": [1.5] * 900 + [pick.random() for _ in range(600)],
        "few": [3.0, 1.0], "one": [7.0], None: [float(i) for i in range(10)],
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    data = [(g, v, i) for g, values in groups.items() for i, v in enumerate(values)]
    return spark.createDataFrame(data + [("spread", None, -1)], "g string, residual double, i int").repartition(7)


def test_quantiles_equal_numpy(rows, groups, many_ranges):
    shares = (0.0, 0.25, 0.5, 0.9, 1.0)
    found = {r["g"]: r["quantiles"] for r in exact_quantiles(rows, "residual", shares, ["g"]).collect()}
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert found[g] == pytest.approx(np.quantile(values, shares), rel=1e-12), g


def test_ranges_hold_the_order(rows, groups, many_ranges):
    placed = in_ranges(rows.where("residual is not null"), ["residual"]).collect()
    placed.sort(key=lambda r: (r["__range"], r["__place"]))
    assert [r["residual"] for r in placed] == sorted(v for values in groups.values() for v in values)
    assert len({r["__range"] for r in placed}) > 4
    # The value that a fifth of the rows share does not lie in one range.
    assert len({r["__range"] for r in placed if r["residual"] == 1.5}) > 1


def test_neighbours_across_ranges(rows, groups, many_ranges):
    known = rows.where("residual is not null")
    found = {r["g"]: r["durbin_watson"] for r in DG.durbin_watson(known, ["g"], ["i"]).collect()}
    for g, values in groups.items():
        want = np.sum(np.diff(values) ** 2) / np.sum(np.square(values))
        assert found[g] == pytest.approx(want, rel=1e-9), g


def test_box_counts_outliers(rows, groups, many_ranges):
    found = {r["g"]: r for r in DG.box_stats(rows, ["g"]).collect()}
    for g, values in groups.items():
        q1, q3 = np.quantile(values, [0.25, 0.75])
        inside = [v for v in values if q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)]
        assert (found[g]["lower_whisker"], found[g]["upper_whisker"]) == (min(inside), max(inside))
        assert found[g]["low_outliers"] == sum(v < min(inside) for v in values)
        assert found[g]["high_outliers"] == sum(v > max(inside) for v in values)
