"""Date order and quantity drift of whole files."""

import bisect
import collections
import datetime

import pytest

from mapwright.functions.numbers import cast_int
from mapwright.plans import file_checks
from mapwright.sources.tables import invoice_lines
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dates_are_read_in_the_order_of_their_file(spark, tmp_path, scale):
    base = data_dir(scale)
    found = file_checks.repair_invoice_dates(spark, base, str(tmp_path / "out"))
    assert_same(found, base, file_checks.REPAIR_INVOICE_DATES_SQL)
    repairs = {(r.file_name, r.line_no): r.repaired_date for r in found.collect() if r.repaired_date}
    assert repairs
    expected = collections.Counter()
    for row in invoice_lines(spark, base).collect():
        date = repairs.get((row.file_name, row.line_no))
        expected[tuple(row[:3]) + (str(date) if date else row.accounting_date,) + tuple(row[4:])] += 1
    written = spark.read.parquet(str(tmp_path / "out" / "lines"))
    assert collections.Counter(map(tuple, written.collect())) == expected


def test_votes_decide_only_dates_that_read_in_two_ways(spark):
    dates = {"us": ["12/31/2023", "03/04/2024", "31/12/2023", "01/13/2024", "05/05/2024", "31/02/2024", None],
             "tie": ["13/01/2024", "01/13/2024", "03/04/2024"], "none": ["03/04/2024", " 03/04/2024"]}
    lines = spark.createDataFrame([(f, i, d) for f, ds in dates.items() for i, d in enumerate(ds)] + [("us", 2, "31/12/2023")] * 3,
                                  "file_name string, line_no int, accounting_date string")
    found = file_checks.with_repaired_dates(lines.distinct(), file_checks.date_votes(lines)).collect()
    day = datetime.date
    assert {(r.file_name, r.line_no): r.repaired_date for r in found if r.repaired_date} == {
        ("us", 0): day(2023, 12, 31), ("us", 1): day(2024, 3, 4), ("us", 2): day(2023, 12, 31), ("us", 3): day(2024, 1, 13),
        ("us", 4): day(2024, 5, 5), ("tie", 0): day(2024, 1, 13), ("tie", 1): day(2024, 1, 13)}


def exact_drift(rows):
    """The largest difference of shares, from all quantities."""
    files = collections.defaultdict(lambda: [None, []])
    for (name, _), (loaded, quantity) in {r[:2]: r[2:] for r in rows}.items():
        files[name][0] = min(filter(None, [files[name][0], loaded]))
        if quantity is not None:
            files[name][1].append(quantity)
    out = {}
    for name, (loaded, own) in files.items():
        kind = name.split("/")[-1].split(".")[0].lower()
        history = sorted(q for n, (t, qs) in files.items() if n.split("/")[-1].split(".")[0].lower() == kind and t < loaded for q in qs)
        own.sort()
        if own and history:
            out[name] = (kind, len(own), len(history), max(abs(bisect.bisect(own, x) / len(own) - bisect.bisect(history, x) / len(history))
                                                          for x in {*own, *history}))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drift_is_close_to_the_exact_distance(spark, scale):
    base = data_dir(scale)
    rows = invoice_lines(spark, base).select("file_name", "line_no", "loaded_at", cast_int("quantity")).collect()
    expected = exact_drift(map(tuple, rows))
    found = {r.file_name: tuple(r[1:]) for r in file_checks.file_quantity_drift(spark, base).collect()}
    assert {f: v[:3] for f, v in found.items()} == {f: v[:3] for f, v in expected.items()}
    assert max(abs(found[f][3] - expected[f][3]) for f in expected) <= 0.02


def test_a_change_of_unit_is_found(spark):
    time = datetime.datetime(2024, 1, 1)
    rows = [(f"in/costs.{f}.csv", i, time + datetime.timedelta(days=f), str((i * 37 % 900 + 1) * (1000 if f == 7 else 1)))
            for f in range(9) for i in range(5000)]
    rows += [("in/costs.same.csv", i, time, "5") for i in range(3)]
    found = {r.file_name: r.distance for r in file_checks.quantity_drift(
        spark.createDataFrame(rows, "file_name string, line_no int, loaded_at timestamp_ntz, quantity string")).collect()}
    assert len(found) == 8 and found.pop("in/costs.7.csv") > 0.98
    assert max(found.pop("in/costs.8.csv") - 1 / 8, *found.values()) < 0.02
