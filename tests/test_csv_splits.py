"""CSV files read in splits give the same rows as files read whole."""

import csv
import random

import pytest
from mapwright.sources.csv_splits import split_records

SPLIT = "spark.sql.files.maxPartitionBytes"


def write_csv(path, rows, line_end="\n"):
    with open(path, "w", newline="") as out:
        csv.writer(out, lineterminator=line_end).writerows(rows)


def test_blank_lines_empty_files_and_open_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_text('\n\nid,note\n\n1,x\n\r\n2,"never closed\nend\n')  # made-up damaged file
    (tmp_path / "b.csv").write_text("id,note\n")
    (tmp_path / "c.csv").write_text("")
    found = [r.record for r in split_records(spark, str(tmp_path)).collect()]
    assert sorted(found) == ["1,x", '2,"never closed\nend']
