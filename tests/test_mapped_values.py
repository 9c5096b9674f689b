"""Stored mapped values follow releases of the control files."""

import os

import pytest

from mapwright.operators import rules as R
from mapwright.sources.tables import  read_table


def differences(old, new):
    found = [(*k, "insert", None, v) for k, v in new.items() if k not in old]
    found += [(*k, "delete", v, None) for k, v in old.items() if k not in new]
    return found + [(*k, "update", old[k], new[k]) for k in old.keys() & new.keys() if old[k] != new[k]]


RULES = "seq int, transformation string, output_column string, dependent_column string, command string, logic string"


def test_substring_bounds_beyond_32_bits(spark):
    df = spark.createDataFrame([("abcdef",)], "c string")
    far = 99_999_999_999
    for position, length, expected in [(2, far, "bcdef"), (far, 3, ""), (-far, far, "abcdef"), (-far, far - 2, "abcd"),
                                       (-2, far, "ef"), (1, -far, "")]:
        rule = R.Rule("out", None, "Substring", f"c|{position}|{length}")
        assert R.apply_rules(df, [rule]).first()["out"] == expected
