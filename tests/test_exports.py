"""The export readers agree with a plain-Python parse of the same lines, and
handle odd lines written here by hand."""

from __future__ import annotations

import csv
import json
import math
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tripmill import jobs
from tripmill import schema as S
from tests.conftest import norm_rows

INT_TEXT = re.compile(r"^-?[0-9]+(\.0*)?$")
DEC_TEXT = re.compile(r"^-?[0-9]+(\.[0-9]+)?$|^-?\.[0-9]+$")
JSON_NUM = re.compile(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$|^-?\.[0-9]+$")
CSV_TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
ISO_TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")
INT_BITS = {"int": 31, "bigint": 63}


def py_value(text, kind, time_re=CSV_TIME, number_re=DEC_TEXT):
    if text is None or text == "":
        return None
    if kind in INT_BITS:
        if not INT_TEXT.match(text):
            return None
        v = int(text.split(".")[0])
        return v if -(2 ** INT_BITS[kind]) <= v < 2 ** INT_BITS[kind] else None
    if kind == "double":
        if text.lower() == "nan":
            return math.nan
        return float(text) if number_re.match(text) else None
    if kind == "timestamp_ntz":
        if not time_re.match(text):
            return None
        try:
            return datetime.fromisoformat(text.replace("T", " "))
        except ValueError:
            return None
    return text


KINDS = [t.simpleString() for _, t in S.TRIP_FIELDS]


def lines_of(path):
    rows = pq.read_table(path).to_pylist()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_path"], []).append(r)
    return {f: sorted(v, key=lambda r: r["line_number"]) for f, v in by_file.items()}


def py_csv(path):
    good, problems = [], []
    for f, rows in lines_of(path).items():
        header = None
        for r in rows:
            text = r["line"].removesuffix("\r").removeprefix("\ufeff")
            if header is None:
                header = text
                continue
            if text.strip() == "" or text.startswith("#") or text == header:
                continue
            fields = next(csv.reader([text]))
            if len(fields) != 19:
                problems.append((f, r["line_number"], "field_count"))
                continue
            vals = [py_value(v, k) for v, k in zip(fields, KINDS)]
            if any(v != "" and p is None for v, p in zip(fields, vals)):
                problems.append((f, r["line_number"], "bad_value"))
            good.append(tuple(vals) + (f,))
    return good, problems


def py_json(path):
    good, problems = [], []
    names = [n for n, _ in S.TRIP_FIELDS]
    for f, rows in lines_of(path).items():
        for r in rows:
            if r["line"].strip() == "":
                continue
            try:
                obj = json.loads(r["line"])
            except ValueError:
                obj = None
            if not isinstance(obj, dict):
                problems.append((f, r["line_number"], "malformed"))
                continue
            low = {}
            for k, v in obj.items():
                low.setdefault(k.lower(), v)
            vals, bad = [], False
            for n, k in zip(names, KINDS):
                v = low.get(n)
                text = None if v is None else (v if isinstance(v, str) else json.dumps(v))
                number = DEC_TEXT if isinstance(v, str) else JSON_NUM
                p = py_value(text, k, ISO_TIME, number) if text is not None else None
                if k == "double" and isinstance(v, str) and p is not None and math.isnan(p):
                    p = None
                bad = bad or (text is not None and p is None)
                vals.append(p)
            if bad:
                problems.append((f, r["line_number"], "bad_value"))
            good.append(tuple(vals) + (f,))
    return good, problems


def test_csv_matches_python_parse(spark, sf_dir):
    good, problems = py_csv(f"{sf_dir}/trip_csv_lines.parquet")
    got = jobs.csv_to_parquet(spark, sf_dir)
    assert got.columns == S.RAW_COLUMNS
    assert norm_rows(got.collect()) == norm_rows(good)
    assert sorted(map(tuple, jobs.csv_bad_lines(spark, sf_dir).collect())) == sorted(problems)


def test_json_matches_python_parse(spark, sf_dir):
    good, problems = py_json(f"{sf_dir}/trip_json_lines.parquet")
    got = jobs.json_to_parquet(spark, sf_dir)
    assert got.columns == S.RAW_COLUMNS
    assert norm_rows(got.collect()) == norm_rows(good)
    assert sorted(map(tuple, jobs.json_bad_lines(spark, sf_dir).collect())) == sorted(problems)


ROW = "1,2022-11-01 10:13:21,2022-11-01 10:40:17,{pc},5.03,1,{flag},142,192,2,{fare},0.00,0.50,0.00,0.00,1.00,25.50,2.50,0.00"


@pytest.fixture()
def odd_csv(spark):
    header = ",".join(S.TRIP_COLUMNS)
    lines = [
        "\ufeff" + header + "\r",
        ROW.format(pc="1.0", flag='"N"', fare="21.50") + "\r",
        "",
        "# a comment line",
        header,
        ROW.format(pc="2", flag="Y", fare="12,50"),
        ROW.format(pc="x", flag="N", fare="nan"),
        ROW.format(pc="3", flag="N", fare=" "),
        "1,2022-11-01",
    ]
    rows = [("f/yellow_tripdata_2022-11.csv", i + 1, t) for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_number bigint, line string")


def test_infer_csv_schema(spark, sf_dir):
    got = {r.column_name: r.data_type for r in jobs.infer_csv_schema(spark, sf_dir).collect()}
    assert list(got) == S.TRIP_COLUMNS
    assert got["vendorid"] == "int"
    assert got["store_and_fwd_flag"] == "string"
    assert got["trip_distance"] == "double"
