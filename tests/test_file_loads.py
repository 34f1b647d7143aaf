"""Loan CSV files and wage ZIP archives into the bronze tables."""

from __future__ import annotations

import zipfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from countylens.plans import bronze as B
from countylens.plans import models as M
from countylens.plans.lake import Lake
from countylens.sources.files import scan_csv, scan_csv_by_header


def test_loan_files_align_by_name_and_load_once(spark, tmp_path):
    # Made-up loan lines; the second file has another column order, a new column and an invalid byte.
    folder = tmp_path / "loans"
    folder.mkdir()
    (folder / "first part.csv").write_bytes(
        b'LoanNumber,SourceLine,BorrowerName,NaicsCode\n1,2,"A ""B"", C\nD ",0011\n1,3,NULL,0012\n2,4, x,\n')
    lake = Lake(spark, str(tmp_path / "lake"))
    assert B.load_loan_files(spark, str(folder), lake).count() == 2
    (folder / "revised.csv").write_bytes(b"ServicingLenderName,BorrowerName,LoanNumber,SourceLine\nbank,caf\xff,1,2\n")
    for _ in range(2):
        stored = B.load_loan_files(spark, str(folder), Lake(spark, str(tmp_path / "lake")))
        rows = stored.select("loan_number", "filename", "borrower_name", "naics_code", "servicing_lender_name")
        assert sorted(map(tuple, rows.collect()), key=lambda r: (r[1], r[0])) == [
            (1, "first part.csv", None, "0012", None),
            (2, "first part.csv", " x", None, None),
            (1, "revised.csv", "caf�", None, "bank"),
        ]
    log = B.read_load_log(lake).where("status = 'complete'")
    assert {r["filename"]: r["rows_loaded"] for r in log.collect()} == {"first part.csv": 2, "revised.csv": 1}


def test_wage_archives_widen_the_table_and_load_once(spark, tmp_path):
    folder = tmp_path / "wages"
    folder.mkdir()
    header = "area_fips,own_code,industry_code,year,qtr,total_annual_wages"
    with zipfile.ZipFile(folder / "2020.zip", "w") as file:
        file.writestr("2020/", "")
        file.writestr("2020/01001 a.csv", f'{header},new_share\n"01001",5,"10",2020,"A",70,high\n')
        file.writestr("2020/01003 b.csv", "")
        file.writestr("2020/national.csv", f"{header}\nUS000,5,10,2020,A,1\n")
    before = spark.createDataFrame([("01001", 5, "10", 2020, "A", 60), ("01005", 5, "10", 2020, "A", 50)],
                                   "area_fips string, own_code long, industry_code string, year long, qtr string, total_annual_wages long")
    lake = Lake(spark, str(tmp_path / "lake"))
    B.seed_wages(lake, before)
    for _ in range(2):
        stored = B.load_wage_files(spark, str(folder), lake).select("area_fips", "total_annual_wages", "new_share")
        assert sorted(map(tuple, stored.collect())) == [("01001", 70, "high"), ("01005", 50, None)]
    log = B.read_load_log(lake, B.ARCHIVE_LOG_TABLE).collect()
    assert [(r["filename"], r["status"], r["rows_loaded"]) for r in log] == [("2020.zip", "complete", 1)]
    errors = lake.read("meta", B.MEMBER_ERRORS_TABLE)
    assert [(r["member"], r["reason"]) for r in errors.collect()] == [("2020/01003 b.csv", "empty")]


def test_files_with_names_like_patterns(spark, tmp_path):
    # Made-up files whose names hold every character that path patterns give a meaning to.
    names = ["loans [1].csv", "loans {a,b}.csv", "loans *.csv", "loans ?.csv", "a+b %20 ä.csv"]
    for i, name in enumerate(names):
        (tmp_path / name).write_text(f"LoanNumber,SourceLine,Extra{i % 2}\n{i},2,x\n")
    (tmp_path / "header only.csv").write_text("LoanNumber,SourceLine\n")
    lake = Lake(spark, f"{tmp_path}/lake")
    stored = B.load_loan_files(spark, str(tmp_path), lake)
    assert {r["filename"]: (r["loan_number"], r["extra0"], r["extra1"]) for r in stored.collect()} == {
        name: (i, *(("x", None) if i % 2 == 0 else (None, "x"))) for i, name in enumerate(names)}
    log = B.read_load_log(lake).where("status = 'complete'")
    assert {r["filename"]: r["rows_loaded"] for r in log.collect()} == dict.fromkeys(names, 1) | {"header only.csv": 0}


def test_tasks_share_a_csv_file_unless_records_span_lines(spark, tmp_path):
    # Made-up records: quoted, with doubled and stray quotes, line breaks, returns, blank lines, invalid bytes.
    plain = b'1,"A ""B"", C",x\n\n2,"""",\n3,caf\xff,"",\n4\n' * 50
    bodies = {"plain": plain, "returns": plain.replace(b"\n", b"\r\n"), "no end": plain + b"5,x,y",
              "break": plain + b'5,"x\ny",z\n' + plain, "stray": b'5,6" pipe,"a\nb"\n' + plain, "open": plain + b'5,"x\n',
              "blank": plain + b"  \n" + plain, "some returns": plain + b"5,x,y\r\n", "inner return": plain + b"5,x\ry,z\n"}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500b")
    try:
        for name, body in bodies.items():
            path = tmp_path / f"{name}.csv"
            end = b"\r\n" if name == "returns" else b"\n"
            path.write_bytes(b"A,B,C" + end + body)
            rows = scan_csv_by_header(spark, [str(path)], multi_line=True).withColumn("task", F.spark_partition_id()).collect()
            whole = scan_csv(spark, str(path), with_filename=True, multi_line=True).collect()
            assert Counter(tuple(r)[:-1] for r in rows) == Counter(map(tuple, whole)), name
            assert (len({r["task"] for r in rows}) > 1) == (name in ("plain", "returns", "no end")), name
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_strict_design_fails_on_incomplete_rows(spark):
    row = {name: 1.0 for name in M.DESIGN_COLUMNS}
    kinds = ", ".join(f"{name} double" for name in row)
    features = spark.createDataFrame([tuple(row.values()), (None, *list(row.values())[1:])], kinds)
    assert M.design_matrix(features).count() == 1
    with pytest.raises(M.IncompleteDesign):
        M.design_matrix(features, strict=True)


def test_repeated_election_areas_are_counted(spark):
    areas = spark.createDataFrame([("01001",), ("01001",), ("01003",), (None,), (None,)], "area_fips string")
    assert M.report_repeated_areas(areas) == 1
