"""Totals that grow file by file, and whole numbers in odd spellings."""

import decimal

import pytest

from mapwright.functions.numbers import cast_int
from mapwright.plans import file_totals
from mapwright.sources.tables import invoice_lines
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_totals_equal_a_full_run(spark, tmp_path, scale):
    base, root = data_dir(scale), str(tmp_path / "totals")
    found = file_totals.incremental_mode_totals(spark, base, root)
    assert_same(found, base, file_totals.INCREMENTAL_MODE_TOTALS_SQL)
    lines = invoice_lines(spark, base)
    assert file_totals.add_files(lines, lines.select("file_name"), root) == 0


def test_a_new_file_reads_no_other(spark, tmp_path):
    root, schema = str(tmp_path / "totals"), "file_name string, line_no int, ship_mode string, quantity string, erp_commodity_id string"
    first = [("a", 1, "AIR", "2", "x"), ("a", 1, "AIR", "2", "x"), ("a", 2, None, "word", None), ("a", 3, "AIR", "1", "y")]
    files = spark.createDataFrame([("a",), ("empty",)], "file_name string")
    assert file_totals.add_files(spark.createDataFrame(first, schema), files, root) == 2
    # Lines of the first file, changed since, would show if they were read again.
    later = [("a", 1, "AIR", "99", "changed"), ("b", 1, "AIR", "5", "y"), ("b", 2, "AIR", "5", "z"), ("b", 3, "SEA", None, "x")]
    files = spark.createDataFrame([("a",), ("b",), ("empty",)], "file_name string")
    assert file_totals.add_files(spark.createDataFrame(later, schema), files, root) == 1
    assert sorted(map(str, map(tuple, file_totals.mode_totals(spark, root).collect()))) == [
        "('AIR', 4, 13, 3)", "('SEA', 1, None, 1)", "(None, 1, None, 0)"]


def test_exponents_are_applied_before_the_fraction_is_cut(spark):
    texts = ["9.99999999999999999999e0", "1.9999999999999999999999e1", "-12345.678e-2", "1e2", ".5e1", "5.e0", "0e99999999999", "1e99999999999",
             "9e-99999999999", "21474836479e-1", "2147483648e0", "000000000000000000000012E+1", " 7.9 ", "-7.9"]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(cast_int("t")).collect()]
    expected = []
    for text in texts:
        huge = {"1e99999999999": None, "0e99999999999": 0, "9e-99999999999": 0}
        value = huge[text] if text in huge else int(decimal.Decimal(text.strip()))
        expected.append(value if value is not None and -2**31 <= value < 2**31 else None)
    assert found == expected
