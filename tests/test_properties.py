"""Properties checked on generated inputs: merges, partitioning and name keys."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from countylens.functions import keys as K
from countylens.operators.merge import latest_per_key, upsert
from countylens.plans import models as M
from countylens.tables import LOAN_SCHEMA, STATE_SCHEMA

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

rows = st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["a", "b"]), st.integers(0, 9),
                          st.floats(-100, 100, allow_nan=False)), min_size=1, max_size=30)


@SETTINGS
@given(target=rows, batch=rows)
def test_merging_twice_equals_merging_once(spark, target, batch):
    schema = "k long, f string, line long, v double"
    t = latest_per_key(spark.createDataFrame(target, schema), ["k", "f"], ["line", "v"])
    b = latest_per_key(spark.createDataFrame(batch, schema), ["k", "f"], ["line", "v"])
    once = sorted(upsert(t, b, ["k", "f"]).collect())
    twice = sorted(upsert(upsert(t, b, ["k", "f"]), b, ["k", "f"]).collect())
    assert once == twice
    expected = {(k, f): (line, v) for k, f, line, v in
                sorted(target, key=lambda r: (r[2], r[3]))}
    expected.update({(k, f): (line, v) for k, f, line, v in
                     sorted(batch, key=lambda r: (r[2], r[3]))})
    assert {(r.k, r.f): (r.line, r.v) for r in once} == expected


loan_rows = st.lists(st.tuples(st.integers(0, 8), st.sampled_from(["x.csv", "y.csv"]),
                               st.integers(2, 6), st.sampled_from(["AL", "LA", "al", None]),
                               st.sampled_from(["AUTAUGA", "ST MARY", None]),
                               st.integers(0, 1000)), min_size=1, max_size=40)


@SETTINGS
@given(data=loan_rows, parts=st.integers(1, 7))
def test_county_loans_ignore_partitioning(spark, data, parts):
    full = [(n, f, line, None, "d", "b", s, s, c, "1", 1, "L", "ok", float(a), float(a), float(a),
             None) for n, f, line, s, c, a in data]
    # Equal (filename, line) pairs must be exact copies, as landed files guarantee.
    seen = {}
    full = [seen.setdefault((r[1], r[2]), r) for r in full]
    loans = spark.createDataFrame(full, LOAN_SCHEMA)
    states = spark.createDataFrame([(1, "AL", "Alabama", "01"), (22, "LA", "Louisiana", "22")],
                                   STATE_SCHEMA)
    a = sorted(M.county_loans(loans, states).collect())
    b = sorted(M.county_loans(loans.repartition(parts), states).collect())
    assert a == b


def _loan_key(state, name):
    """The loan-name rules written out in plain Python."""
    for scope, names, rep in K.LOAN_NAME_OVERRIDES:
        if (scope is None or state == scope) and name in names:
            name = name + rep[1:] if rep.startswith("+") else rep
            break
    name = re.sub(r"(?i)^(ST |SAINTE)", "SAINT", name, count=1)
    return re.sub(r"[ \-']", "", name).lower()


def _census_key(name):
    name = re.sub(r"(?is)^(.*?) (?:County|Parish|City and Borough|Borough|Municipality|Census Area)",
                  r"\1", name, count=1)
    name = re.sub(r"(?is)^(.*?)(?:St\. |Ste\. |^St )", r"\1SAINT", name, count=1)
    return re.sub(r"[ \-']", "", name).lower()


words = st.lists(st.sampled_from(["ST", "St.", "Ste.", "SAINTE", "Saint", "County", "city",
                                  "Borough", "City and Borough", "Census Area", "Parish",
                                  "O'Neil", "Miami-Dade", "DONA ANA", "Doña", "SALEM", "x"]),
                 min_size=1, max_size=4).map(" ".join)


@SETTINGS
@given(names=st.lists(st.tuples(st.sampled_from(["VA", "SD", "NM", None]), words),
                      min_size=1, max_size=20))
def test_name_keys_follow_the_rules(spark, names):
    df = spark.createDataFrame(names, "s string, n string")
    out = df.select("s", "n", K.loan_name_key("s", "n").alias("lk"),
                    K.census_name_key("n").alias("ck")).collect()
    for r in out:
        assert r.lk == _loan_key(r.s, r.n), (r.s, r.n)
        assert r.ck == _census_key(r.n), r.n
