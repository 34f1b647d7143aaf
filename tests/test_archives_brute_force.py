"""Archive member parsing and the wage merge against a plain-Python version of the rules."""

from __future__ import annotations

import csv
import io
import os
import re

import duckdb
import pytest

from countylens.jobs import loading
from countylens.tables import WAGE_KEY, WAGE_SCHEMA

TEXT = {"area_fips", "industry_code", "qtr", "disclosure_code"}


def _members(folder):
    path = os.path.join(folder, "wage_members.parquet")
    return duckdb.sql(f"SELECT archive, member, body FROM read_parquet('{path}')").fetchall()


def _parse(folder):
    rows, errors = [], {}
    for archive, member, body in _members(folder):
        base = member.rsplit("/", 1)[-1]
        if member.endswith("/") or not re.search("[0-9]{5}", base):
            continue
        if not body:
            errors[(archive, member)] = "empty"
            continue
        lines = [ln.rstrip("\r") for ln in body.split("\n")]
        header = [h.strip() for h in next(csv.reader([lines[0]]))]
        data = [next(csv.reader([ln])) for ln in lines[1:] if ln != ""]
        if any(len(f) > len(header) for f in data):
            errors[(archive, member)] = "too_many_fields"
            continue
        for i, fields in enumerate(data):
            rec = dict(zip(header, fields))
            out = [archive, member]
            for field in WAGE_SCHEMA.fields:
                v = rec.get(field.name)
                v = None if v in (None, "") else v
                if v is not None and field.name not in TEXT:
                    num = float(v)
                    v = num if field.dataType.typeName() == "double" else (
                        int(num) if num == int(num) else None)
                out.append(v)
            rows.append((tuple(out), i))
    return rows, errors


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_parse_and_errors_match_plain_python(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    expected_rows, expected_errors = _parse(folder)
    got = [tuple(r) for r in loading.parse_csv_members(spark, folder).collect()]
    assert sorted(got, key=str) == sorted((r for r, _ in expected_rows), key=str)
    errors = {(r.archive, r.member): r.reason
              for r in loading.member_parse_errors(spark, folder).collect()}
    assert errors == expected_errors


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_wage_merge_matches_plain_python(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    parsed, _ = _parse(folder)
    names = [f.name for f in WAGE_SCHEMA.fields]
    key_idx = [names.index(k) for k in WAGE_KEY]
    best = {}
    for row, line in parsed:
        archive, member, values = row[0], row[1], row[2:]
        key = tuple(values[i] for i in key_idx)
        rank = (archive, member, line)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, values)
    path = os.path.join(folder, "wage_annual.parquet")
    base = duckdb.sql(f"SELECT * FROM read_parquet('{path}')").fetchall()
    cols = [d[0] for d in duckdb.sql(f"DESCRIBE SELECT * FROM read_parquet('{path}')").fetchall()]
    merged = {k: v for k, (_, v) in best.items()}
    for r in base:
        rec = dict(zip(cols, r))
        values = tuple(rec.get(n) for n in names)
        key = tuple(values[i] for i in key_idx)
        merged.setdefault(key, values)
    got = {tuple(r[k] for k in WAGE_KEY): tuple(r) for r in
           loading.load_wage_archives(spark, folder).collect()}
    assert got.keys() == merged.keys()
    for key, values in merged.items():
        assert tuple(got[key]) == tuple(values), key
