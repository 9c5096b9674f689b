"""Persistent outputs: upserts, incremental ingest restarts, CSV exchange, quarantine."""

import os

from pyspark.sql import functions as F

from mapwright.operators.lines import latest_per_key
from mapwright.plans import ingest
from mapwright.sources.tables import INVOICE_CONTENT_COLUMNS
from tests.conftest import data_dir


def rows(df, order):
    return sorted(map(tuple, df.select(*order).collect()), key=repr)


def test_incremental_ingest_restarts_without_repeats(spark, tmp_path):
    base = data_dir("sf0.001")
    landed = spark.read.parquet(f"{base}/landed_files.parquet")
    lines = spark.read.parquet(f"{base}/invoice_lines.parquet")
    target = str(tmp_path / "ingest")
    assert ingest.run_ingest(spark, landed, lines, target, max_files=2) == 2
    # a stopped run: data of the next files written, progress not yet logged
    loaded = ingest.read_progress(spark, target).withColumnRenamed("file_path", "file_name")
    lines.join(loaded, "file_name", "left_anti").distinct().write.parquet(os.path.join(target, "lines", "run=stopped"))
    assert ingest.read_ingested(spark, target).select("file_name").distinct().count() == 2
    while ingest.run_ingest(spark, landed, lines, target, max_files=3):
        pass
    got = ingest.read_ingested(spark, target)
    want = spark.read.parquet(f"{base}/invoice_lines.parquet").distinct()
    assert got.count() == want.count() == got.select("file_name", "line_no").distinct().count()
    assert ingest.run_ingest(spark, landed, lines, target) == 0
    orders = {r["file_name"]: r["batch_order"] for r in got.select("file_name", "batch_order").distinct().collect()}
    ranked = landed.where("feed = 'erp'").orderBy("received_at", "file_path").collect()
    rank = {r["file_path"]: i + 1 for i, r in enumerate(ranked)}
    assert all(rank[f] == o for f, o in orders.items())


def test_a_file_listed_late_takes_its_place_among_the_others(spark, tmp_path):
    # made-up file list for the test
    times = {"b.csv": "2024-01-02 10:00:00", "c.csv": "2024-01-02 10:30:00", "a.csv": "2024-01-01 09:00:00"}
    landed = spark.createDataFrame(list(times.items()), "file_path string, received_at string").selectExpr(
        "file_path", "cast(received_at AS timestamp_ntz) received_at", "'erp' feed")
    lines = spark.read.parquet(f"{data_dir('odd')}/invoice_lines.parquet").limit(1)
    lines = lines.drop("file_name").crossJoin(landed.select(F.col("file_path").alias("file_name")))
    target = str(tmp_path / "late")
    assert ingest.run_ingest(spark, landed.where("file_path != 'a.csv'"), lines, target) == 2
    ranks = lambda: dict(ingest.read_ingested(spark, target).select("file_name", "batch_order").collect())
    assert ranks() == {"b.csv": 1, "c.csv": 2}
    assert ingest.run_ingest(spark, landed, lines, target) == 1
    assert ranks() == {"a.csv": 1, "b.csv": 2, "c.csv": 3}


def test_stage_round_trips_below_the_checkpoint_folder(spark):
    from mapwright.session import checkpoint_root, stage
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    staged = stage(spark, df, "stage_test")
    assert rows(staged, ["k", "v"]) == rows(df, ["k", "v"])
    from urllib.parse import urlparse
    root = os.path.normpath(urlparse(checkpoint_root(spark)).path)
    assert staged.inputFiles()
    assert all(os.path.normpath(urlparse(p).path).startswith(root + os.sep) for p in staged.inputFiles())


def test_a_row_ordered_by_all_its_columns_is_aggregated_once(spark):
    rows = [(1, None, "z"), (1, 2, None), (1, 2, "a"), (1, 2, "a"), (None, None, None), (None, None, "b"), (2, None, None)]
    df = spark.createDataFrame(rows, "k long, version int, v string")
    latest = latest_per_key(df, ["k"], ["version", "v"])
    assert sorted(map(tuple, latest.collect()), key=str) == sorted(
        [(1, 2, "a"), (None, None, "b"), (2, None, None)], key=str)
    assert "max_by" not in latest._jdf.queryExecution().optimizedPlan().toString()


def test_ingested_lines_get_their_rank_without_a_shuffle(spark, tmp_path):
    landed = spark.sql("SELECT 'a.csv' file_path, 'erp' feed, timestamp_ntz'2024-01-02 00:00:00' received_at")
    lines = spark.range(3).selectExpr("'a.csv' file_name", "cast(id AS int) line_no",
                                      "timestamp_ntz'2024-01-02 00:00:00' loaded_at", *[f"'x' {c}" for c in INVOICE_CONTENT_COLUMNS])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ingest.run_ingest(spark, landed, lines, str(tmp_path / "t"))
        found = ingest.read_ingested(spark, str(tmp_path / "t"))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert [r["batch_order"] for r in found.collect()] == [1, 1, 1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin [file_name" in plan
