"""Physical plans have the shape the jobs are designed for."""

import pytest

from mapwright.operators.lines import distinct_lines_in_place
from mapwright.plans import invoice_reports, invoice_versions, rate_jobs, rule_jobs, rule_release
from tests.conftest import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_mapping_projection_does_not_shuffle(spark):
    from mapwright.operators.rules import apply_rules
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/invoice_lines.parquet")
    p = plan(apply_rules(lines, rule_jobs.FIXED_RULES))
    assert "Exchange" not in p and "EvalPython" not in p


def test_top_k_limits_before_the_shuffle(spark):
    for df in [invoice_reports.top_commodities_by_month(spark, data_dir("sf0.001")),
               invoice_reports.review_sample_per_file(spark, data_dir("sf0.001"))]:
        assert "WindowGroupLimit" in plan(df)


def test_rate_lookup_joins_no_rates_to_shipments(spark):
    assert "Join" not in plan(rate_jobs.shipment_rate_lookup(spark, data_dir("sf0.001")))


def test_rate_matches_are_an_equi_join(spark):
    for df in [rate_jobs.shipment_rate_matches(spark, data_dir("sf0.001")),
               rate_jobs.rate_interval_overlaps(spark, data_dir("sf0.001"))]:
        p = plan(df)
        assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p
        assert "HashJoin" in p or "SortMergeJoin" in p


def test_filter_reaches_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        p = plan(rate_jobs.carrier_destination_rates(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(rate_carrier), IsNotNull(rate_destination), " \
           "EqualTo(rate_carrier,kestrel line), EqualTo(rate_destination,velhalden bay)]" in p


def write_lines(spark, folder, rows):
    """Invoice lines of (file, line, day loaded, invoice, quantity); the rest is made up."""
    spark.createDataFrame(rows, "file_name string, line_no int, day string, invoice_id string, quantity string").selectExpr(
        "file_name", "line_no", "cast(day AS timestamp_ntz) AS loaded_at", "'2024-01-05' AS accounting_date", "quantity",
        "invoice_id", "'1' AS invoice_line_number", "'ABCDE-12345' AS erp_commodity_id", "'1.00' AS amount",
        "'Bergen' AS city", "'SEA' AS ship_mode").write.parquet(str(folder / "invoice_lines.parquet"))
    return str(folder)


def test_line_history_shuffles_lines_once(spark, tmp_path):
    base = write_lines(spark, tmp_path, [
        ("a", 1, "2024-01-01", "7", "1"), ("a", 2, "2024-01-01", "7", "2"), ("b", 1, "2024-01-02", "7", "2"),
        ("b", 1, "2024-01-02", "7", "2"), ("c", 1, "2024-01-03", "7", None), ("d", 1, "2024-01-04", "7", "2")])
    history = invoice_versions.invoice_line_history(spark, base)
    assert plan(history).count("Exchange hashpartitioning") == 1
    assert [(r["version"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["quantity"])
            for r in history.orderBy("version").collect()] == [(1, 1, 3, "2"), (2, 3, 4, None), (3, 4, None, "2")]


def test_overlapping_rates_are_not_spread_over_months_in_every_task(spark, tmp_path):
    rates = [(i, "c", "a", "b", f"2024-01-{i:02d} 00:00:00", "2024-12-31 00:00:00", float(i % 2)) for i in range(1, 5)]
    spark.createDataFrame(rates, "rate_id int, rate_carrier string, rate_origin string, rate_destination string, "
                          "rate_effective_date string, rate_expiry_date string, ocean_l1q_ou double"
                          ).write.parquet(str(tmp_path / "freight_rates.parquet"))
    pairs = rate_jobs.rate_interval_overlaps(spark, str(tmp_path))
    assert pairs.count() == 6
    assert "BroadcastHashJoin" not in plan(pairs)


def test_review_sample_ranks_only_lines_that_may_be_drawn(spark, tmp_path):
    base = write_lines(spark, tmp_path, [("a", i, "2024-01-01", "7", "1") for i in range(500)] * 2
                       + [("b", i, "2024-01-01", "7", "1") for i in range(3)])
    sample = invoice_reports.review_sample_per_file(spark, base)
    lowest = spark.read.parquet(f"{base}/invoice_lines.parquet").where("file_name = 'a'").selectExpr(
        "line_no", f"xxhash64({invoice_reports.REVIEW_SAMPLE_SEED}, file_name, line_no) AS h").distinct().orderBy("h").limit(5)
    drawn = {(r["file_name"], r["line_no"]) for r in sample.collect()}
    assert drawn == {("a", r["line_no"]) for r in lowest.collect()} | {("b", i) for i in range(3)}
    assert "__limit" in plan(sample)


@pytest.mark.parametrize("most_copied", [0, 10])
def test_lines_without_copies_are_not_shuffled(spark, tmp_path, most_copied):
    base = write_lines(spark, tmp_path, [("a", i, "2024-01-01", "7", "1") for i in range(50)]
                       + [("a", i, "2024-01-01", "7", "1") for i in range(5)])
    table = spark.read.parquet(f"{base}/invoice_lines.parquet")
    found = distinct_lines_in_place(table, ["city"], most_copied)
    assert found.columns == ["file_name", "line_no", "city"]
    assert sorted(r["line_no"] for r in found.collect()) == list(range(50))
    assert ("LeftAnti" in plan(found)) == (most_copied > 0)


def test_release_impact_leaves_lines_without_copies_in_place(spark):
    p = plan(rule_release.rule_release_impact(spark, data_dir("sf0.001")))
    assert "LeftAnti" in p and "LeftSemi" in p
