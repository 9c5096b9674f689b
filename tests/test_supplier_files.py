"""Accepting supplier files against a check of every field in Python."""

import csv
import datetime
import io
import re

import pytest

from mapwright.plans.supplier_files import INVOICE_TYPES, accept_files, accept_supplier_csv
from tests.conftest import data_dir


def fits(type_, value):
    if type_ == "date":
        try:
            return bool(re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", value)) and bool(datetime.date.fromisoformat(value))
        except ValueError:
            return False
    if type_ in ("int", "bigint"):
        half = 1 << (31 if type_ == "int" else 63)
        return bool(re.fullmatch("[+-]?[0-9]+", value)) and -half <= int(value) < half
    return type_ != "double" or bool(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", value))


def expected(files):
    faults, good = set(), {}
    for path, body in files:
        header, *records = [r for r in csv.reader(io.StringIO(body, newline="")) if r] or [[]]
        names = [n.lower() for n in header]
        own = {(path, i, n, v) for i, r in enumerate(records, 1) for n, v in zip(names, r)
               if v and not fits(INVOICE_TYPES.get(n), v)}
        own |= {(path, i, None, None) for i, r in enumerate(records, 1) if len(r) != len(names)}
        faults |= own
        if not own:
            good[path] = len(records)
    return faults, good


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_faults_and_accepted_records(spark, tmp_path, scale):
    files = [(r.file_path, r.body) for r in spark.read.parquet(f"{data_dir(scale)}/landed_csv.parquet").collect()]
    faults, good = expected(files)
    found = accept_supplier_csv(spark, data_dir(scale), str(tmp_path / "out")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, faults))
    accepted = spark.read.parquet(str(tmp_path / "out" / "accepted"))
    assert {r.file_path: r["count"] for r in accepted.groupBy("file_path").count().collect()} == {
        p: n for p, n in good.items() if n}
    assert {c: t for c, t in accepted.dtypes if c in INVOICE_TYPES} == INVOICE_TYPES


def test_one_bad_field_rejects_a_file_and_missing_columns_are_null(spark, tmp_path):
    # Made-up files for the test.
    files = [("a.csv", 'Quantity,City\n7,"x, ""y"""\n'), ("b.csv", "city,quantity\nz,7.5\nz,1\n"), ("c.csv", "amount\n1,2\n"),
             ("d.csv", "AMOUNT\n.5\n\n"), ("e.csv", "")]
    found = accept_files(spark, spark.createDataFrame(files, "file_path string, body string"), str(tmp_path / "out"))
    assert sorted(map(str, map(tuple, found.collect()))) == ["('b.csv', 1, 'quantity', '7.5')", "('c.csv', 1, None, None)"]
    accepted = spark.read.parquet(str(tmp_path / "out" / "accepted")).orderBy("file_path")
    assert accepted.columns == ["file_path", "line_no", "amount", "city", "quantity"]
    assert [tuple(r) for r in accepted.collect()] == [("a.csv", 1, None, 'x, "y"', 7), ("d.csv", 1, 0.5, None, None)]
