"""Streaming jobs over landed invoice lines and shipments."""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mapwright.functions import checks, numbers
from mapwright.operators.lines import split_copied_lines
from mapwright.operators.lookup import SHIPMENT_GROUP, price_shipments, rate_pieces
from mapwright.operators.rules import Rule, rule_column
from mapwright.plans import route_and_map as RM
from mapwright.session import stage
from mapwright.sources import store
from mapwright.sources.tables import INVOICE_COLUMNS, LINE_KEY, SHIPMENT_COLUMNS

INVOICE_SCHEMA = ("file_name string, line_no int, loaded_at timestamp_ntz, accounting_date string, "
                  "quantity string, invoice_id string, invoice_line_number string, "
                  "erp_commodity_id string, amount string, city string, ship_mode string")
SHIPMENT_SCHEMA = ("shipment_id bigint, source_file string, carrier string, origin string, "
                   "destination string, shipped_at string, received_at timestamp_ntz")

# De-duplication keeps a key for every line seen, which in the default store fill the
# executors' heaps.  RocksDB keeps them on disk, within one memory limit per executor.
_STATE = "spark.sql.streaming.stateStore."
STATE_CONF = {
    f"{_STATE}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}rocksdb.changelogCheckpointing.enabled": "true",
}


def _start(spark: SparkSession, writer: DataStreamWriter, trigger_once: bool,
           conf: dict[str, str] | None = None) -> StreamingQuery:
    """Start a query with ``conf`` and with :data:`STATE_CONF` where the session sets nothing else.

    A query copies the session's settings when it starts, so they are put back at once.
    """
    before = {key: spark.conf.get(key, None) for key in [*STATE_CONF, *(conf or {})]}
    changed = {key: value for key, value in STATE_CONF.items() if before[key] is None} | (conf or {})
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        return (writer.trigger(availableNow=True) if trigger_once else writer).start()
    finally:
        for key in changed:
            spark.conf.unset(key) if before[key] is None else spark.conf.set(key, before[key])


def read_stream(spark: SparkSession, path: str, schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of rows from Parquet files arriving in ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def dedupe_lines(stream: DataFrame) -> DataFrame:
    """Drop repeated arrivals of a line, keeping the first.

    A file may arrive however late, so there is no watermark: its lines count as
    long as they have not been seen.  The state holds one key per line and lives in
    the state store, not on the heap.
    """
    return stream.dropDuplicates(LINE_KEY)


SEEN_SCHEMA = "file_name string, block long, seen binary"
# Stands for a missing line number, beyond all that a line can have.
_NO_NUMBER = 1 << 40
# Bitmaps of 4 KB that a task may hold before it sorts its lines to make them.
BITMAPS_CONF = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"}


def new_lines(batch: DataFrame, seen_dir: str, batch_id: int) -> DataFrame:
    """Each line of ``batch`` once, without those that an earlier batch had.

    The table at ``seen_dir`` remembers a bit for each line, in bitmaps per file and
    block of line numbers.  Lines are compared with the bitmaps of their own file only
    and stay where they are, unless they may have copies in the batch.
    """
    spark, place = batch.sparkSession, ["file_name", "block"]
    number = F.coalesce(F.col("line_no").cast("long"), F.lit(_NO_NUMBER))
    block, bit = F.bitmap_bucket_number(number), F.bitmap_bit_position(number).cast("int")
    here = stage(spark, batch.groupBy("file_name", block.alias("block"))
                 .agg(F.bitmap_construct_agg(bit.cast("long")).alias("seen")), "lines-here")
    store.write_batch(here, seen_dir, batch_id)
    # A batch that is replayed must not meet its own lines.
    before = store.read_batches(spark, seen_dir, SEEN_SCHEMA, before=batch_id).alias("b")
    same = lambda left, right: F.col(f"{left}.file_name").eqNullSafe(F.col(f"{right}.file_name"))
    met = stage(spark, before.join(here.alias("h"), same("b", "h") & (F.col("b.block") == F.col("h.block")), "left_semi")
                .groupBy(*place).agg(F.bitmap_or_agg("seen").alias("seen")), "lines-met")
    octet = F.conv(F.hex(F.substring(F.col("m.seen"), F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    was_seen = F.getbit(octet, bit.bitwiseAND(F.lit(7))) == 1

    split = split_copied_lines(batch)
    once = batch.dropDuplicates(LINE_KEY) if split is None else split[0].unionByName(split[1].dropDuplicates(LINE_KEY))
    return once.alias("l").join(met.alias("m"), same("l", "m") & (block == F.col("m.block")) & was_seen, "left_anti")


def start_dedupe_lines(stream: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True
                       ) -> StreamingQuery:
    """Append each invoice line once to the Parquet table at ``out_dir``."""
    writer = (dedupe_lines(stream).writeStream.format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return _start(stream.sparkSession, writer, trigger_once)


MONTH_STATE_PARTITIONS = 4
MONTH_RULE = Rule(output_column="month", dependent_column="accounting_date", command="Substring",
                  logic="accounting_date|6|2")


def start_monthly_quantity(stream: DataFrame, results: str, checkpoint: str,
                           trigger_once: bool = True) -> StreamingQuery:
    """Running quantity totals per month, kept in streaming state.

    No watermark: a line accounted long before it is loaded still counts.
    The state holds one running total per month value, so it stays small;
    after each batch the complete, current totals are committed as the next
    version of the results table at ``results``.
    """
    spark = stream.sparkSession
    totals = (stream.select(rule_column(MONTH_RULE).alias("month"),
                            numbers.cast_int("quantity").alias("qty"))
              .groupBy("month").agg(F.sum(F.col("qty").cast("bigint")).alias("quantity_sum")))

    def commit(batch: DataFrame, batch_id: int) -> None:
        store.commit_new_version(spark, results, batch)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(commit)
              .option("checkpointLocation", checkpoint))
    # Partial aggregation leaves one row per month and task before the
    # shuffle, whatever the input size, so a few state partitions suffice.
    # The count is fixed in the checkpoint when the query first starts.
    return _start(spark, writer, trigger_once, {"spark.sql.shuffle.partitions": str(MONTH_STATE_PARTITIONS)})


def read_monthly_quantity(spark: SparkSession, results: str) -> DataFrame:
    current = store.read_current(spark, results)
    return current if current is not None else spark.createDataFrame(
        [], "month string, quantity_sum bigint")


def hourly_file_counts(lines: DataFrame) -> DataFrame:
    """Lines per (hour window start, file) of a batch of invoice lines."""
    return (lines.groupBy(F.window("loaded_at", "1 hour").start.alias("window_start"), "file_name")
            .agg(F.count(F.lit(1)).alias("lines")))


def start_hourly_arrivals(stream: DataFrame, out_dir: str, checkpoint: str,
                          trigger_once: bool = True) -> StreamingQuery:
    """Lines per (hour, file) as they are loaded.

    Each batch writes its own per-(hour, file) counts to a replay-safe folder;
    hours are summed when read (:func:`read_hourly_arrivals`).  No state is
    kept across batches, so nothing waits for a watermark to be emitted.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(hourly_file_counts(batch), out_dir, batch_id)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(stream.sparkSession, writer, trigger_once)


def read_hourly_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = store.read_batches(spark, out_dir, "window_start timestamp_ntz, file_name string, lines bigint")
    return parts.groupBy("window_start").agg(F.sum("lines").alias("lines"),
                                             F.count_distinct("file_name").alias("files"))


def start_quarantine_lines(stream: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True
                           ) -> StreamingQuery:
    """Validate each distinct line once and append it to the clean or the
    quarantine table (``<out_dir>/clean``, ``<out_dir>/quarantine``).  Which lines
    were seen is kept in ``<out_dir>/seen`` (:func:`new_lines`)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = (new_lines(batch, os.path.join(out_dir, "seen"), batch_id)
                 .withColumn("reasons", checks.line_check_failures()).persist())
        valid = F.size("reasons") == 0
        store.write_batch(batch.where(valid), os.path.join(out_dir, "clean"), batch_id)
        store.write_batch(batch.where(~valid), os.path.join(out_dir, "quarantine"), batch_id)
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(stream.sparkSession, writer, trigger_once, BITMAPS_CONF)


def read_quarantine_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = INVOICE_SCHEMA + ", reasons array<string>"
    rows = (store.read_batches(spark, os.path.join(out_dir, "clean"), schema)
            .unionByName(store.read_batches(spark, os.path.join(out_dir, "quarantine"), schema)))
    return rows.select(*LINE_KEY, (F.size("reasons") == 0).alias("valid"), "reasons")


def start_route_and_map(stream: DataFrame, plan: RM.RoutingPlan, out_dir: str, checkpoint: str, trigger_once: bool = True
                        ) -> StreamingQuery:
    """Map invoice lines as they arrive, with routes and rules resolved once.

    Each distinct line is tagged with its rule set and status and mapped to
    long form; mapped rows go to ``<out_dir>/mapped`` and unmappable lines
    to ``<out_dir>/quarantine``, one replay-safe folder per batch.  Which lines
    were seen is kept in ``<out_dir>/seen`` (:func:`new_lines`).
    """
    plan = replace(plan, routes=stage(stream.sparkSession, plan.routes, "routes"))

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = RM.tag_lines(new_lines(batch, os.path.join(out_dir, "seen"), batch_id), plan)
        store.write_batch(RM.map_routed(tagged, plan, INVOICE_COLUMNS), os.path.join(out_dir, "mapped"), batch_id)
        store.write_batch(RM.quarantined(tagged), os.path.join(out_dir, "quarantine"), batch_id)

    writer = stream.select(*INVOICE_COLUMNS).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(stream.sparkSession, writer, trigger_once, BITMAPS_CONF)


def read_route_and_map(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = ("file_name string, line_no int, ruleset string, output_column string, "
              "value string, status string")
    return (store.read_batches(spark, os.path.join(out_dir, "mapped"), schema)
            .unionByName(store.read_batches(spark, os.path.join(out_dir, "quarantine"), schema))
            .select(*RM.OUTPUT_COLUMNS))


def start_shipment_rate_lookup(stream: DataFrame, rates: DataFrame, out_dir: str, checkpoint: str,
                               trigger_once: bool = True) -> StreamingQuery:
    """Price each distinct shipment group once, as shipments arrive.

    A group's price depends only on its key and the static rate table, so
    the stream keeps just the set of groups already priced (streaming
    de-duplication state).  What holds on each lane from when is worked out of the
    rates once, when the query starts, and each batch looks its new groups up there.
    """
    groups = stream.select(*SHIPMENT_GROUP).dropDuplicates(SHIPMENT_GROUP)
    pieces = stage(stream.sparkSession, rate_pieces(rates), "rate-pieces")

    def write(batch: DataFrame, batch_id: int) -> None:
        # The lookup reads its groups more than once, and each time the state with them.
        batch = batch.persist()
        priced = price_shipments(batch, pieces).select(*SHIPMENT_GROUP, "n_rates", "picked_rate")
        store.write_batch(priced, out_dir, batch_id)
        batch.unpersist()

    writer = groups.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(stream.sparkSession, writer, trigger_once)


def read_shipment_rate_lookup(spark: SparkSession, out_dir: str) -> DataFrame:
    return store.read_batches(spark, out_dir, "carrier string, origin string, destination string, "
                                        "shipped_at string, n_rates bigint, picked_rate double")


__all__ = [
    "INVOICE_COLUMNS", "SHIPMENT_COLUMNS", "read_stream", "dedupe_lines", "start_dedupe_lines",
    "start_monthly_quantity", "read_monthly_quantity", "hourly_file_counts", "start_hourly_arrivals",
    "read_hourly_arrivals", "start_quarantine_lines", "read_quarantine_lines",
    "start_route_and_map", "read_route_and_map", "start_shipment_rate_lookup",
    "read_shipment_rate_lookup",
]
