"""Reading CSV texts, typing landed files and comparing rule releases."""

import csv
import io
import os
from mapwright.plans import landed_tables, rule_release
from mapwright.sources.tables import  read_table

# Made-up files for the tests.
FILES = [
    ("in/Costs.1.csv", 'ID,Day,Note\n007,2024-02-29,"a, ""b""\nc"\n8,2024-03-01,\n9\n'),
    ("in/costs.2.csv", "note,id,day\r\nx y,5000000000,2024-03-01 10:00:00\r\n\r\n"),
    ("in/flags.csv", "on,share\nTRUE,.5\nfalse,1e3\n"),
    ("in/empty.csv", "id\n"),
    ("in/nothing.csv", ""),
    ("in/null.csv", None),
]


def files(spark, rows=None):
    return spark.createDataFrame(rows or FILES, "file_path string, body string")


def test_typed_tables_and_report(spark, tmp_path):
    report = {(r["file_path"], r["column_name"]): tuple(r)[2:]
              for r in landed_tables.load_landed_files(spark, files(spark), str(tmp_path)).collect()}
    assert report == {
        ("in/Costs.1.csv", "id"): ("costs", 3, 0, "int", "bigint", True),
        ("in/Costs.1.csv", "day"): ("costs", 3, 1, "date", "timestamp", True),
        ("in/Costs.1.csv", "note"): ("costs", 3, 2, "string", "string", False),
        ("in/costs.2.csv", "id"): ("costs", 1, 0, "bigint", "bigint", False),
        ("in/costs.2.csv", "day"): ("costs", 1, 0, "timestamp", "timestamp", False),
        ("in/costs.2.csv", "note"): ("costs", 1, 0, "string", "string", False),
        ("in/flags.csv", "on"): ("flags", 2, 0, "boolean", "boolean", False),
        ("in/flags.csv", "share"): ("flags", 2, 0, "double", "double", False),
        ("in/empty.csv", "id"): ("empty", 0, 0, None, None, False)}
    costs = spark.read.parquet(os.path.join(tmp_path, "tables", "costs"))
    assert dict(costs.dtypes) == {"file_path": "string", "day": "timestamp_ntz", "id": "bigint", "note": "string"}
    assert sorted(r["id"] for r in costs.collect()) == [7, 8, 9, 5_000_000_000]


def test_release_impact_names_invalid_versions(spark):
    lines = spark.createDataFrame([("a/x.csv", 1, "1"), ("a/x.csv", 1, "1"), ("a/y.csv", 1, None), ("a/z.csv", 1, "2")],
                                  "file_name string, line_no int, city string")
    routes = spark.createDataFrame([(1, "X", "Good"), (2, "y", "Bad"), (3, "z", "none")],
                                   "seq int, file_config_name string, transformation string")
    schema = ("seq int, transformation string, output_column string, dependent_column string, command string, "
              "logic string")
    old = spark.createDataFrame([(1, "good", "City", None, "FillNull", "?|city"),
                                 (2, "bad", "a", None, "DirectMap", "city")], schema)
    new = spark.createDataFrame([(1, "GOOD", "city", None, "StaticValue", "2"),
                                 (2, "bad", "a", None, "DirectMap", "absent")], schema)
    assert sorted(tuple(r) for r in rule_release.release_impact(lines, routes, old, new).collect()) == [
        ("bad", None, 1, None, "new_invalid"), ("good", "city", 1, 1, "ok")]


def test_folder_names_are_distinct_and_visible():
    names = ["a b", "a_b", "a%20b", "a/b", "_a", "%5Fa", ".", "..", "A"]
    folders = [landed_tables.folder_name(n) for n in names]
    assert len(set(folders)) == len(names) and not any(f[0] in "._" or "/" in f for f in folders)
