"""Streaming jobs on feeds the tests build: results equal the batch jobs,
however the feed is split and when the job is stopped and restarted."""

import os
import shutil

from mapwright.operators.lookup import rate_pieces
from mapwright.plans import invoice_reports
from mapwright.streaming import jobs as J
from tests.conftest import data_dir


def write_feed(spark, base, feed_dir, parts, start=0, stop=None):
    """Write the lines ordered by load time as numbered Parquet files."""
    lines = spark.read.parquet(f"{base}/invoice_lines.parquet")
    ordered = lines.repartitionByRange(parts, "loaded_at").sortWithinPartitions("loaded_at")
    tmp = feed_dir + "_all"
    if not os.path.exists(tmp):
        ordered.write.parquet(tmp)
    files = sorted(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    os.makedirs(feed_dir, exist_ok=True)
    for i, f in enumerate(files[start:stop], start):
        shutil.copy(os.path.join(tmp, f), os.path.join(feed_dir, f"{i:05d}.parquet"))
        os.utime(os.path.join(feed_dir, f"{i:05d}.parquet"), (1_000_000 + i, 1_000_000 + i))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dedupe_and_monthly_quantity_survive_restart(spark, tmp_path):
    base = data_dir("odd")
    feed = str(tmp_path / "feed")
    write_feed(spark, base, feed, 6, 0, 3)
    stream = lambda: J.read_stream(spark, feed, J.INVOICE_SCHEMA, max_files_per_trigger=1)
    table, ck = str(tmp_path / "dedupe"), str(tmp_path / "ck1")
    results, ck2 = str(tmp_path / "monthly"), str(tmp_path / "ck2")
    J.start_dedupe_lines(stream(), table, ck).awaitTermination()
    J.start_monthly_quantity(stream(), results, ck2).awaitTermination()
    write_feed(spark, base, feed, 6, 3, None)  # more files land; restart from the checkpoints
    J.start_dedupe_lines(stream(), table, ck).awaitTermination()
    J.start_monthly_quantity(stream(), results, ck2).awaitTermination()
    lines = spark.read.parquet(f"{base}/invoice_lines.parquet")
    assert same(spark.read.parquet(table), lines.distinct())
    assert same(J.read_monthly_quantity(spark, results).select("month", "quantity_sum"),
                invoice_reports.monthly_quantity(spark, base))


def test_stream_rate_lookup_equals_batch(spark, tmp_path):
    base = data_dir("odd")
    ships = spark.read.parquet(f"{base}/shipments.parquet")
    feed = str(tmp_path / "ships")
    ships.repartitionByRange(4, "received_at").write.parquet(feed)
    stream = J.read_stream(spark, feed, J.SHIPMENT_SCHEMA, max_files_per_trigger=1)
    rates = spark.read.parquet(f"{base}/freight_rates.parquet")
    J.start_shipment_rate_lookup(stream, rates, str(tmp_path / "o"), str(tmp_path / "ck")).awaitTermination()
    from mapwright.plans.rate_jobs import shipment_rate_lookup
    got = J.read_shipment_rate_lookup(spark, str(tmp_path / "o"))
    assert got.count() == got.select("carrier", "origin", "destination", "shipped_at").distinct().count()
    assert same(got, shipment_rate_lookup(spark, base))


def test_a_file_that_arrives_late_keeps_its_lines(spark, tmp_path):
    feed, out, checkpoint = (str(tmp_path / n) for n in ("feed", "out", "checkpoint"))
    names = [c.split()[0] for c in J.INVOICE_SCHEMA.split(", ")]
    for name, day in (("new.csv", "2024-05-20"), ("newer.csv", "2024-05-25"), ("old.csv", "2023-01-01"), ("old.csv", "2023-01-01")):
        rows = spark.range(1, 4).selectExpr(f"'{name}' file_name", "cast(id AS int) line_no",
                                            f"timestamp_ntz'{day} 10:00:00' loaded_at",
                                            *[f"'x' {n}" for n in names[3:]])
        rows.write.mode("append").parquet(feed)
        J.start_dedupe_lines(J.read_stream(spark, feed, J.INVOICE_SCHEMA), out, checkpoint).awaitTermination()
    found = spark.read.parquet(out).select("file_name", "line_no").collect()
    assert len(found) == len(set(found)) == 9


def test_lines_seen_are_kept_on_disk_whatever_the_session_sets(spark, tmp_path):
    session = spark.newSession()
    for key in J.STATE_CONF:
        session.conf.unset(key)
    feed = str(tmp_path / "feed")
    session.range(9).selectExpr("'a.csv' file_name", "cast(id % 3 AS int) line_no").write.parquet(feed)
    stream = J.read_stream(session, feed, "file_name string, line_no int")
    query = J.start_dedupe_lines(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    metrics = next(p for p in query.recentProgress if p["numInputRows"])["stateOperators"][0]["customMetrics"]
    assert any(name.startswith("rocksdb") for name in metrics)
    assert session.read.parquet(str(tmp_path / "out")).count() == 3
    assert all(session.conf.get(key, None) is None for key in J.STATE_CONF)


def test_a_replayed_batch_does_not_meet_its_own_lines(spark, tmp_path):
    lines = spark.range(6).selectExpr("'a.csv' file_name", "cast(id % 3 AS int) line_no")
    for batch, new in ((0, 3), (0, 3), (1, 0)):
        assert J.new_lines(lines, str(tmp_path / "seen"), batch).count() == new
