"""File readers, link discovery, archive members and the bronze loaders on files made by the test."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from countylens.plans import bronze as B
from countylens.plans.lake import BRONZE, META, Lake
from countylens.sources import files as FS
from countylens.sources import links as LK
from countylens.tables import LOAN_SCHEMA, MEMBER_SCHEMA, WAGE_SCHEMA


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="countylens-test-")


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_snake_case():
    assert [FS.snake_case(n) for n in ("LoanNumber", "STATE_NAME", "Area Title", "rucc_2013",
                                       "ProjectCountyName")] == [
        "loan_number", "state_name", "area_title", "rucc_2013", "project_county_name"]


def test_lenient_csv_read(spark, scratch):
    # Invented loan lines: an invalid byte in a name, a doubled quote and an NA token.
    body = (b'LoanNumber,BorrowerName,ProjectCountyName,CurrentApprovalAmount\n'
            b'1,"Caf\xf1 Co","SAN ""X"" PARK",10.5\n'
            b'2,NA,NA,NA\n')
    _write(f"{scratch}/in/a.csv", body)
    df = FS.scan_csv(spark, f"{scratch}/in", with_filename=True)
    rows = sorted(df.collect(), key=lambda r: r.loan_number)
    assert rows[0].borrower_name == "Caf� Co"
    assert rows[0].project_county_name == 'SAN "X" PARK'
    assert rows[1].borrower_name is None and rows[1].current_approval_amount is None
    assert rows[0].filename == "a.csv"
    typed = FS.cast_to_schema(df, LOAN_SCHEMA)
    assert typed.schema["loan_number"].dataType.typeName() == "long"
    assert sorted(r.current_approval_amount or 0 for r in typed.collect()) == [0, 10.5]


def test_files_with_reordered_headers_align_by_name(spark, scratch):
    _write(f"{scratch}/in/a.csv", b"a,b\n1,2\n")
    _write(f"{scratch}/in/b.csv", b"b,a,c\n20,10,x\n")
    df = FS.scan_csv_by_header(spark, [f"{scratch}/in/a.csv", f"{scratch}/in/b.csv"])
    rows = sorted((r.a, r.b, r.c, r.filename) for r in df.collect())
    assert rows == [("1", "2", None, "a.csv"), ("10", "20", "x", "b.csv")]


def test_pipe_separated_lookup(spark, scratch):
    _write(f"{scratch}/states/state.txt", b"STATE|STUSAB|STATE_NAME|STATENS\n01|AL|Alabama|01779775\n")
    lake = Lake(spark, f"{scratch}/lake")
    out = B.load_state_crosswalk(spark, f"{scratch}/states", lake).collect()
    assert [tuple(r) for r in out] == [(1, "AL", "Alabama", "01779775")]
    again = B.load_state_crosswalk(spark, f"{scratch}/states", lake)
    assert again.count() == 1


def test_discover_links(spark):
    # An invented catalogue page.
    html = """<html><body>
      <a href="https://x.org/r/1" title="a.csv">A</a>
      <A TITLE='b.csv' class="k" href='/r/2'>B</A>
      <a data-title="z.csv" href="r/3" title="c.csv">C</a>
      <a title="d.CSV" href="/r/4">D</a>
      <a title="e.csv.zip" href="/r/5">E</a>
      <a href="/r/6">no title</a>
      <abbr title="f.csv">not an anchor</abbr>
      <a title="g > h.csv" href="/r/7">quoted bracket</a>
    </body></html>"""
    pages = spark.createDataFrame([(7, "https://data.example.org/dataset/x", html)],
                                  "page_id long, url string, html string")
    rows = sorted((r.filename, r.url) for r in LK.discover_links(pages).collect())
    assert rows == [
        ("a.csv", "https://x.org/r/1/download/a.csv"),
        ("b.csv", "https://data.example.org/r/2/download/b.csv"),
        ("c.csv", "https://data.example.org/r/3/download/c.csv"),
        ("g > h.csv", "https://data.example.org/r/7/download/g > h.csv"),
    ]


HEADER = ",".join(f'"{c}"' for c in WAGE_SCHEMA.names[:16])


def _member_line(area, own, year, wages):
    vals = [f'"{area}"', str(own), '"10"', "70", "0", str(year), '"A"', "", "1", "10",
            str(wages), str(wages), "1", "1", "0", "0"]
    return ",".join(vals)


def _zip_bytes():
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("2019.annual/", b"")
        zf.writestr("2019.annual/2019.annual 01001 A.csv",
                    (HEADER + "\n" + _member_line("01001", 5, 2019, 100) + "\n").encode())
        zf.writestr("2019.annual/2019.annual US000 B.csv",
                    (HEADER + "\n" + _member_line("US000", 5, 2019, 900) + "\n").encode())
        zf.writestr("2019.annual/2019.annual 01003 C.csv", b"")
        wide = HEADER + "\n" + _member_line("01005", 5, 2019, 1) + ",extra\n"
        zf.writestr("2019.annual/2019.annual 01005 D.csv", wide.encode())
        reordered = ('"year","area_fips","own_code","industry_code","qtr","total_annual_wages",'
                     '"lq_annual_avg_emplvl"\n2019,"01007",5,"10","A",77,1.5\n')
        zf.writestr("2019.annual/2019.annual 01007 E.csv", reordered.encode())
    return buf.getvalue()


def _loan_rows(spark, files):
    t0 = dt.datetime(2021, 1, 1)
    rows = []
    for fi, (name, n) in enumerate(files):
        for i in range(n):
            rows.append((i, name, i + 2, t0 + dt.timedelta(days=fi), "01/01/2020", "b", "AL", "AL",
                         "AUTAUGA", "1", 1, "L", "ok", 1.0, 1.0, 1.0, None))
    return spark.createDataFrame(rows, LOAN_SCHEMA)


def test_incremental_loan_load(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    two = _loan_rows(spark, [("f1.csv", 3), ("f2.csv", 2)])
    assert B.load_new_loan_files(spark, two, lake).count() == 5
    assert B.load_new_loan_files(spark, two, lake).count() == 0
    three = _loan_rows(spark, [("f1.csv", 3), ("f2.csv", 2), ("f3.csv", 4)])
    new = B.load_new_loan_files(spark, three, lake)
    assert sorted({r.filename for r in new.collect()}) == ["f3.csv"]
    assert B.read_bronze_loans(lake).count() == 9
    log = B.read_load_log(lake).where(F.col("status") == "complete").collect()
    assert sorted((r.filename, r.rows_loaded) for r in log) == [
        ("f1.csv", 3), ("f2.csv", 2), ("f3.csv", 4)]


def test_wage_merge_repeated_key_batch_and_target(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    base = spark.createDataFrame([("01001", 5, "10", 70, 0, 2019, "A", None, 1, 1, 10, 10, 1, 1,
                                   0, 0, None)], WAGE_SCHEMA)
    B.seed_wages(lake, base)
    line = _member_line("01001", 5, 2019, 500)
    later = _member_line("01001", 5, 2019, 700)
    members = spark.createDataFrame(
        [("b.zip", "x/2019 01001 a.csv", HEADER + "\n" + line + "\n"),
         ("c.zip", "x/2019 01001 a.csv", HEADER + "\n" + later + "\n")], MEMBER_SCHEMA)
    out = B.load_wage_archives(spark, members, lake).collect()
    assert [(r.area_fips, r.total_annual_wages) for r in out] == [("01001", 700)]
    # Landing the older archive again changes nothing.
    again = B.load_wage_archives(spark, members.where(F.col("archive") == "b.zip"), lake)
    assert [r.total_annual_wages for r in again.collect()] == [700]
    assert lake.exists(META, B.MEMBER_ERRORS_TABLE)
    assert lake.exists(BRONZE, B.WAGES_TABLE)
