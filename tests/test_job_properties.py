"""Jobs whose result is not fixed by one SQL query: error bounds, samples,
predictions, rule checks and cross-checks between jobs."""

import math

import pytest
from pyspark.sql import functions as F

from mapwright.plans import invoice_reports, rule_jobs, ship_mode
from mapwright.plans.sql_fragments import iso_date_ok, qty
from tests.conftest import data_dir
from tests.oracle import duck

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_within_five_percent(spark, scale):
    base = data_dir(scale)
    got = {r["month"]: r["distinct_est"] for r in
           invoice_reports.approx_distinct_commodities_by_month(spark, base).collect()}
    _, exact = duck(base, f"""SELECT substring(accounting_date, 1, 7), count(DISTINCT erp_commodity_id)
                             FROM invoice_lines WHERE {iso_date_ok('accounting_date')} GROUP BY 1""")
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quantiles_within_rank_error(spark, scale):
    base = data_dir(scale)
    got = {r["ship_mode"]: r for r in invoice_reports.approx_quantity_quantiles_by_mode(spark, base).collect()}
    _, rows = duck(base, f"""SELECT ship_mode, list_sort(list(q)) FROM (
        SELECT DISTINCT file_name, line_no, ship_mode, {qty('quantity')} AS q FROM invoice_lines)
        WHERE q IS NOT NULL GROUP BY 1""")
    assert set(got) == {m for m, _ in rows}
    for mode, values in rows:
        n = len(values)
        assert got[mode]["n"] == n
        for p, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact_pos = math.ceil(p * n)
            v = got[mode][col]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (mode, col, v)
            assert min(abs(pos - exact_pos) for pos in positions) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_commodities_bounds(spark, scale):
    base = data_dir(scale)
    got = {r["commodity"]: r["lines_est"] for r in invoice_reports.approx_heavy_commodities(spark, base).collect()}
    _, rows = duck(base, """SELECT erp_commodity_id, count(*) FROM
                            (SELECT DISTINCT file_name, line_no, erp_commodity_id FROM invoice_lines) GROUP BY 1""")
    n = sum(c for _, c in rows)
    exact = {k: c for k, c in rows if k is not None}
    for code, c in exact.items():
        if c >= 0.01 * n:
            assert code in got
        if c < 0.009 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.001 * n


@pytest.mark.parametrize("scale", SCALES)
def test_review_sample(spark, scale):
    base = data_dir(scale)
    got = invoice_reports.review_sample_per_file(spark, base)
    rows = got.collect()
    _, per_file = duck(base, "SELECT file_name, count(DISTINCT line_no) FROM invoice_lines GROUP BY 1")
    counts = {}
    for r in rows:
        counts[r["file_name"]] = counts.get(r["file_name"], 0) + 1
    assert counts == {f: min(5, n) for f, n in per_file}
    assert len({(r["file_name"], r["line_no"]) for r in rows}) == len(rows)
    # the same seed picks the same lines, whatever the partitioning
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {(r["file_name"], r["line_no"]) for r in
                 invoice_reports.review_sample_per_file(spark, base).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert again == {(r["file_name"], r["line_no"]) for r in rows}
    # rows are stored rows
    stored = spark.read.parquet(f"{base}/invoice_lines.parquet")
    assert got.subtract(stored).count() == 0


def test_validate_rules_on_the_rule_table(spark):
    got = sorted(tuple(r) for r in rule_jobs.validate_rules(spark, data_dir("sf0.001")).collect())
    assert got == [(29, "LEGACY_MAP", "src_date", "DirectMap", "unknown_column"),
                   (30, "LEGACY_MAP", "year", "Substring", "too_few_arguments"),
                   (31, "LEGACY_MAP", "ref", "AddPrefx", "unknown_command"),
                   (41, "unused_set", "z", "Lookup", "unknown_command")]


def test_apply_named_ruleset_fails_on_bad_set(spark):
    from mapwright.operators.rules import RuleError
    with pytest.raises(RuleError, match="seq 29"):
        rule_jobs.apply_named_ruleset(spark, data_dir("sf0.001"), "legacy_map")


def test_ship_mode_prediction_beats_the_bar(spark):
    base = data_dir("sf0.01")
    lines = spark.read.parquet(f"{base}/invoice_lines.parquet")
    pred = ship_mode.predict_missing_ship_mode(spark, base)
    distinct = lines.select("file_name", "line_no", "ship_mode").distinct()
    unlabelled = distinct.where(ship_mode.ship_mode_label(F.col("ship_mode")).isNull())
    assert pred.count() == unlabelled.count()
    assert {r[0] for r in pred.select("predicted_mode").distinct().collect()} <= set(ship_mode.SHIP_MODES)
    # Held-out check: hide the labels of a seeded random 20% of labelled lines,
    # predict them back, and compare with the majority share of the training labels.
    label = ship_mode.ship_mode_label(F.col("ship_mode"))
    hide = F.abs(F.xxhash64(F.lit(2024), "file_name", "line_no")) % 5 == 0
    masked = lines.withColumn("ship_mode", F.when(label.isNotNull() & hide, F.lit(None)).otherwise(F.col("ship_mode")))
    truth = distinct.where(label.isNotNull() & hide).select("file_name", "line_no", label.alias("truth"))
    got = ship_mode.predict_ship_modes(masked).join(truth, ["file_name", "line_no"])
    acc = got.agg(F.avg((F.col("predicted_mode") == F.col("truth")).cast("double"))).first()[0]
    train = distinct.where(label.isNotNull() & ~hide).groupBy(label.alias("m")).count()
    top = train.orderBy(F.desc("count")).first()["m"]
    share = truth.agg(F.avg((F.col("truth") == top).cast("double"))).first()[0]
    assert acc >= share - 0.01
