"""Lake tables: loads by source, keys resolved on read, stopped loads, and catalog names."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from countylens.operators.merge import latest_per_key
from countylens.plans import bronze as B
from countylens.plans import layers as L
from countylens.plans.lake import BRONZE, GOLD, META, SILVER, Lake
from countylens.tables import LOAN_SCHEMA, Landed


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def load(lake, source, data, columns="k long, v string", part=None):
    lake.load(lake.spark.createDataFrame(data, columns), BRONZE, "t", F.lit(source), part)


def files(lake) -> set[str]:
    root = lake.path(BRONZE, "t")
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def test_a_load_writes_only_its_own_source(lake):
    load(lake, "001", [(1, "a"), (2, "b")])
    load(lake, "x [1]=/%.csv", [(3, "c")])
    before = files(lake)
    load(lake, "2020", [(4, "d")])
    assert before < files(lake)
    load(lake, "001", [(1, "new")])
    assert len(before & files(lake)) == 1
    assert sorted(map(tuple, lake.read(BRONZE, "t").collect())) == [(1, "new"), (3, "c"), (4, "d")]
    some = lake.read(BRONZE, "t", sources=["001", "x [1]=/%.csv"])
    assert sorted(r["k"] for r in some.collect()) == [1, 3]


def test_parts_of_a_source_are_replaced_one_by_one(lake):
    load(lake, "f", [(1, "a")], part=F.lit("first"))
    load(lake, "f", [(2, "b")], part=F.lit("second"))
    load(lake, "f", [(3, "c")], part=F.lit("first"))
    assert {r["k"] for r in lake.read(BRONZE, "t", sources=["f"]).collect()} == {2, 3}


def test_new_columns_widen_the_table(lake):
    load(lake, "old", [(1, "a")])
    load(lake, "new", [(2, "b", 7)], "k long, v string, extra int")
    assert {r["k"]: r["extra"] for r in lake.read(BRONZE, "t").collect()} == {1: None, 2: 7}


def test_replace_may_read_its_own_table(lake, spark):
    lake.replace(spark.range(5), SILVER, "own")
    lake.replace(lake.read(SILVER, "own").where("id > 2"), SILVER, "own")
    assert spark.table("silver.own").count() == lake.read(SILVER, "own").count() == 2


def test_later_sessions_read_the_latest_rows(lake, spark):
    load(lake, "a", [(1, "a"), (2, "b")])
    lake.publish_latest(BRONZE, "t", ["k"], ["v"])
    assert {tuple(r) for r in spark.newSession().table("bronze.t").collect()} == {(1, "a"), (2, "b")}
    load(lake, "b", [(1, "z", 3)], "k long, v string, extra int")
    lake.publish_latest(BRONZE, "t", ["k"], ["v"])
    assert {tuple(r) for r in spark.newSession().table("bronze.t").collect()} == {(1, "z", 3), (2, "b", None)}


def loan_lines(spark, name: str, count: int):
    # Made-up loan lines, each delivered twice with different amounts.
    rows = spark.range(2 * count).select((F.col("id") % count).alias("loan_number"), F.lit(name).alias("filename"), (F.col("id") + 2).alias("source_line"))
    kept = ("loan_number", "filename", "source_line")
    return rows.select(*[F.col(f.name) if f.name in kept else F.lit(None).cast(f.dataType).alias(f.name) for f in LOAN_SCHEMA])


def test_a_stopped_load_is_repaired_by_a_rerun(lake, spark):
    first, second = loan_lines(spark, "a.csv", 5), loan_lines(spark, "b.csv", 7)
    B.load_new_loan_files(spark, first, lake)
    # A load that stopped: it was logged as started and had stored only some rows.
    started = spark.createDataFrame([("b.csv", None, "started", None)], B.read_load_log(lake).schema)
    lake.append(started, META, B.LOAD_LOG_TABLE)
    lake.load(second.limit(3), BRONZE, B.LOANS_TABLE, F.col("filename"))
    both = first.unionByName(second)
    assert B.load_new_loan_files(spark, both, lake).count() == 7
    assert B.load_new_loan_files(spark, both, lake).isEmpty()
    want = latest_per_key(both, ["loan_number", "filename"], ["source_line"], columns=LOAN_SCHEMA.names)
    assert sorted(map(str, B.read_bronze_loans(lake).collect())) == sorted(map(str, want.collect()))
    done = B.read_load_log(lake).where("status = 'complete'").collect()
    assert {r["filename"]: r["rows_loaded"] for r in done} == {"a.csv": 5, "b.csv": 7}


def test_models_are_stored_and_published(lake, spark, sf0001):
    t = Landed(spark, sf0001)
    models = L.build_models(lake, t.relief_loans, t.state_codes, t.county_population, t.wage_annual, t.county_votes, t.rural_urban_codes)
    other = spark.newSession()
    for (layer, name), rows in models.items():
        stored = other.table(f"{layer}.{name}")
        assert stored.count() == rows.count() > 0
        (kind,) = {x.tableType for x in other.catalog.listTables(layer) if x.name == name}
        assert kind == ("VIEW" if layer == GOLD else "EXTERNAL")


def test_parts_of_a_source_are_stored_without_a_shuffle(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    rows = spark.range(100).selectExpr("id", "concat('file ', id % 2) AS source", "concat('part ', id % 3) AS part")
    spark.sparkContext.setJobGroup("store parts", "store parts")
    lake.load(rows, "bronze", "numbers", F.col("source"), F.col("part"))
    spark.sparkContext.setJobGroup("later", "later")
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("store parts")]
    assert sum(len(job.stageIds) for job in jobs) == 1
    assert lake.read("bronze", "numbers").count() == 100
