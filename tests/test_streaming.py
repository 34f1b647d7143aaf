"""File streams: restarts skip processed files, re-landed files change nothing."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from countylens.plans import bronze as B
from countylens.plans import models as M
from countylens.plans.lake import Lake
from countylens.streaming import ingest as S
from countylens.tables import LOAN_SCHEMA, MEMBER_SCHEMA, STATE_SCHEMA, WAGE_SCHEMA


def _loans(spark, name, n, day, amount=1.0, county="AUTAUGA"):
    t0 = dt.datetime(2021, 1, 1) + dt.timedelta(days=day)
    rows = [(i, name, i + 2, t0, "01/01/2020", "b", "AL", "AL", county, "1", 1, "L", "ok",
             amount, amount, amount, None) for i in range(n)]
    # A re-delivered copy of the first line and a later line for the same key.
    rows.append(rows[0])
    rows.append((0, name, n + 5, t0, "01/01/2020", "b", "AL", "AL", county, "1", 1, "L", "ok",
                 amount * 10, amount * 10, amount * 10, None))
    return spark.createDataFrame(rows, LOAN_SCHEMA)


def _land(df, path):
    df.coalesce(1).write.mode("overwrite").parquet(path)


def test_loan_stream_restart_and_relanding(spark):
    run = tempfile.mkdtemp(prefix="countylens-stream-")
    lake, ckpt, glob = Lake(spark, f"{run}/lake"), f"{run}/ckpt", f"{run}/landing/*/*.parquet"
    states = spark.createDataFrame([(1, "AL", "Alabama", "01")], STATE_SCHEMA)
    f1, f2 = _loans(spark, "f1.csv", 3, 0), _loans(spark, "f2.csv", 2, 1, county="BALDWIN")
    _land(f1, f"{run}/landing/00001")
    S.stream_county_loan_totals(spark, glob, states, lake, ckpt)
    _land(f2, f"{run}/landing/00002")
    _land(f1, f"{run}/landing/00003")  # the first file lands a second time
    totals = S.stream_county_loan_totals(spark, glob, states, lake, ckpt)
    again = S.stream_county_loan_totals(spark, glob, states, lake, ckpt)
    both = f1.unionByName(f2)
    expected = {(r.state_name, r.project_county_name): r.current_approval_amount
                for r in M.county_loans(both, states).collect()}
    got = {(r.state_name, r.project_county_name): r.current_approval_amount
           for r in totals.collect()}
    assert got == expected == {("Alabama", "AUTAUGA"): 12.0, ("Alabama", "BALDWIN"): 11.0}
    assert {(r.state_name, r.project_county_name): r.current_approval_amount
            for r in again.collect()} == expected
    bronze = B.read_bronze_loans(lake)
    assert bronze.count() == 5
    assert bronze.groupBy("loan_number", "filename").count().where(F.col("count") > 1).count() == 0
    assert bronze.where((F.col("loan_number") == 0) & (F.col("filename") == "f1.csv")).first() \
        .source_line == 8


def test_loan_stream_into_bronze(spark):
    run = tempfile.mkdtemp(prefix="countylens-stream-")
    lake = Lake(spark, f"{run}/lake")
    _land(_loans(spark, "a.csv", 4, 0), f"{run}/landing/00001")
    out = S.stream_loan_files(spark, f"{run}/landing/*/*.parquet", lake, f"{run}/ckpt")
    assert out.count() == 4
    restarted = S.stream_loan_files(spark, f"{run}/landing/*/*.parquet", lake, f"{run}/ckpt")
    assert restarted.count() == 4


HEADER = ",".join(f'"{c}"' for c in WAGE_SCHEMA.names[:16])


def _member(archive, wages, year=2020):
    line = ",".join(['"01001"', "5", '"10"', "70", "0", str(year), '"A"', "", "1", "10",
                     str(wages), str(wages), "1", "1", "0", "0"])
    return (archive, f"x/{year}.annual 01001 A.csv", HEADER + "\n" + line + "\n")


def test_wage_stream_later_archive_wins_whatever_the_order(spark):
    run = tempfile.mkdtemp(prefix="countylens-stream-")
    lake, ckpt, glob = Lake(spark, f"{run}/lake"), f"{run}/ckpt", f"{run}/landing/*/*.parquet"
    B.seed_wages(lake, spark.createDataFrame([], WAGE_SCHEMA))
    newer = spark.createDataFrame([_member("b_2020_revised.zip", 900)], MEMBER_SCHEMA)
    older = spark.createDataFrame([_member("a_2020.zip", 100),
                                   ("a_2020.zip", "x/2020.annual 01003 B.csv", "")],
                                  MEMBER_SCHEMA)
    _land(newer, f"{run}/landing/00001")
    S.stream_wage_archives(spark, glob, lake, ckpt)
    _land(older, f"{run}/landing/00002")
    out = S.stream_wage_archives(spark, glob, lake, ckpt)
    assert [(r.area_fips, r.total_annual_wages) for r in out.collect()] == [("01001", 900)]
