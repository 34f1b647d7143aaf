"""Hand cases for county codes, name keys and bands."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from countylens.functions import keys as K

NAME_CASES = [
    # state, loan name, census name, loan key, census key
    ("AL", "AUTAUGA", "Autauga County", "autauga", "autauga"),
    ("LA", "ST MARY", "St. Mary Parish", "saintmary", "saintmary"),
    ("MO", "SAINTE GENEVIEVE", "Ste. Genevieve County", "saintgenevieve", "saintgenevieve"),
    ("MD", "PRINCE GEORGES", "Prince George's County", "princegeorges", "princegeorges"),
    ("FL", "MIAMI DADE", "Miami-Dade County", "miamidade", "miamidade"),
    ("AK", "JUNEAU", "Juneau City and Borough", "juneau", "juneau"),
    ("AK", "ANCHORAGE", "Anchorage Municipality", "anchorage", "anchorage"),
    ("AK", "NOME", "Nome Census Area", "nome", "nome"),
    ("VA", "SALEM", "Salem city", "salemcity", "salemcity"),
    ("NJ", "SALEM", "Salem County", "salem", "salem"),
    ("SD", "PINE RIDGE", "Oglala Lakota County", "oglalalakota", "oglalalakota"),
    ("NM", "DONA ANA", "Doña Ana County", "doñaana", "doñaana"),
    ("MD", "BALTIMORE", "Baltimore city", "baltimore", "baltimorecity"),
    ("MO", "ST. LOUIS", "St. Louis County", "st.louis", "saintlouis"),
    ("MO", "STE GENEVIEVE", "Ste. Genevieve County", "stegenevieve", "saintgenevieve"),
    # An invented name with two suffixes: only the first one goes.
    ("AL", "TWIN BOROUGH", "Twin County Borough", "twinborough", "twinborough"),
    ("KY", "st charles", "st Charles County", "saintcharles", "saintcharles"),
]


def test_name_keys(spark):
    df = spark.createDataFrame([c[:3] for c in NAME_CASES], "s string, n string, c string")
    got = df.select(K.loan_name_key("s", "n").alias("lk"), K.census_name_key("c").alias("ck"))
    rows = got.collect()
    for case, row in zip(NAME_CASES, rows):
        assert (row.lk, row.ck) == (case[3], case[4]), case


def test_loan_key_with_null_state_keeps_any_state_override(spark):
    df = spark.createDataFrame([(None, "DONA ANA"), (None, "SALEM")], "s string, n string")
    assert [r[0] for r in df.select(K.loan_name_key("s", "n")).collect()] == ["doñaana", "salem"]


def test_fips_builders(spark):
    df = spark.createDataFrame([(1, 1, 1001), (1, None, 1234567), (123, 4567, 5)],
                               "s long, c long, f long")
    rows = df.select(K.fips_compose("s", "c").alias("a"), K.fips_pad("f").alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [("01001", "01001"), (None, "12345"), ("12456", "00005")]


@pytest.mark.parametrize("code, padded_first, sliced_first", [
    ("01001", "01001", "01001"),
    ("1001", "01001", "10001"),
    ("1001.0", "01001", "101.0"),
    ("2938000", "29000", "29000"),
    (" 5001 ", "05001", None),
    ("NA", None, "0NANA"),
    ("12.5", None, None),
    (None, None, None),
])
def test_fips_repair(spark, code, padded_first, sliced_first):
    df = spark.createDataFrame([(code,)], "c string")
    row = df.select(K.fips_repair("c").alias("a"), K.fips_repair("c", pad_first=False).alias("b")
                    ).first()
    assert row.a == padded_first
    if sliced_first is not None:
        assert row.b == sliced_first


def test_regexp_replace_first_replaces_once(spark):
    df = spark.createDataFrame([("a-b-c",), ("x$y",)], "t string")
    out = [r[0] for r in df.select(K.regexp_replace_first(F.col("t"), "-|\\$", "+$")).collect()]
    assert out == ["a+$b-c", "x+$y"]


def test_urbanicity_bands(spark):
    df = spark.createDataFrame([(3,), (4,), (7,), (8,), (0,), (None,)], "c long")
    assert [r[0] for r in df.select(K.case_band("c")).collect()] == [
        "urban", "suburban", "suburban", "rural", None, None]
