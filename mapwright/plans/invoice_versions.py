"""Invoice lines over time: the typed current table, the history of every line
and what each past month looked like as deliveries came in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mapwright.functions import checks, numbers, text
from mapwright.functions.dates import is_iso_date
from mapwright.operators.lines import distinct_lines, latest_per_key
from mapwright.plans.delivery_jobs import (
    CURATED_KEY, CURATED_ORDER, RESENT_FILE_DETECTION_SQL, curated_invoice_updates, resent_files,
)
from mapwright.plans.sql_fragments import WS, WS_CHARS, amount, iso_date_ok, line_reasons, qty
from mapwright.session import job_dir, stage
from mapwright.sources.tables import INVOICE_COLUMNS, invoice_lines

# What a sender can change about a line; the rest says which line it is.
VERSION_CONTENT = ["accounting_date", "quantity", "erp_commodity_id", "amount", "city", "ship_mode"]


def typed_invoice_line() -> list:
    """The columns of the invoice fact, read from a valid raw line."""
    mode = F.upper(F.regexp_replace("ship_mode", r"^\s+|\s+$", ""))
    return [F.col("invoice_id"), F.col("invoice_line_number").cast("int").alias("invoice_line_number"),
            F.col("accounting_date").cast("date").alias("accounting_date"),
            numbers.cast_int("quantity").alias("quantity"),
            numbers.parse_amount(F.coalesce("amount", F.lit("0.00"))).alias("amount"), F.col("erp_commodity_id"),
            text.squeeze_whitespace("city").alias("city"), F.nullif(mode, F.lit("")).alias("ship_mode"),
            F.col("file_name"), F.col("line_no")]


def build_invoice_fact(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the typed invoice table that reports read: one clean current row per line.

    Re-sent files are left out, invalid lines go to ``<out_dir>/quarantine`` with
    their reasons, and of the rest the latest delivery of each invoice line is
    written, typed, to ``<out_dir>/invoice_lines``.  Lines are checked before the
    latest is chosen, so a newer invalid line never replaces an older valid one.
    """
    out_dir = out_dir or job_dir(spark, "build_invoice_fact")
    lines = invoice_lines(spark, base_dir)
    resent = stage(spark, resent_files(lines).select("file_name"), "invoice-fact-resent")
    checked = lines.join(resent, "file_name", "left_anti").withColumn("reasons", checks.line_check_failures())
    distinct_lines(checked.where(F.size("reasons") > 0), [*INVOICE_COLUMNS, "reasons"]) \
        .write.parquet(os.path.join(out_dir, "quarantine"))
    valid = checked.where(F.size("reasons") == 0).drop("reasons")
    facts = os.path.join(out_dir, "invoice_lines")
    latest_per_key(valid, CURATED_KEY, CURATED_ORDER).select(*typed_invoice_line()).write.parquet(facts)
    return spark.read.parquet(facts)


BUILD_INVOICE_FACT_SQL = f"""
WITH resent AS ({RESENT_FILE_DETECTION_SQL}),
v AS (SELECT *, row_number() OVER (PARTITION BY invoice_id, invoice_line_number
                                   ORDER BY loaded_at DESC, file_name COLLATE "C" DESC, line_no DESC) AS k
      FROM (SELECT DISTINCT * FROM invoice_lines)
      WHERE file_name NOT IN (SELECT file_name FROM resent) AND len({line_reasons()}) = 0)
SELECT invoice_id, CAST(invoice_line_number AS INT) AS invoice_line_number,
       CAST(accounting_date AS DATE) AS accounting_date, {qty("quantity")} AS quantity,
       CASE WHEN amount IS NULL THEN 0.00 ELSE {amount("amount")} END AS amount, erp_commodity_id,
       regexp_replace(city, '{WS}+', ' ', 'g') AS city,
       nullif(upper(trim(ship_mode, {WS_CHARS})), '') AS ship_mode, file_name, line_no
FROM v WHERE k = 1
"""


def invoice_line_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each invoice line with the period in which it was current.

    The rows of each line are shuffled and put in order once; all steps follow that
    order.  The last row of a load counts for it, and a load that repeats the
    current content adds no version.
    """
    in_order = Window.partitionBy(*CURATED_KEY).orderBy(*CURATED_ORDER)
    in_time = Window.partitionBy(*CURATED_KEY).orderBy("loaded_at")
    rows = curated_invoice_updates(invoice_lines(spark, base_dir))
    ends_load = F.lead(F.lit(1)).over(in_order).isNull() | ~F.col("loaded_at").eqNullSafe(
        F.lead("loaded_at").over(in_order))
    loads = rows.withColumn("__last", ends_load).where("__last")
    new = F.lag(F.lit(1)).over(in_time).isNull()
    for c in VERSION_CONTENT:
        new = new | ~F.col(c).eqNullSafe(F.lag(c).over(in_time))
    changed = loads.withColumn("__new", new).where("__new")
    return changed.select(*CURATED_KEY, F.row_number().over(in_time).alias("version"),
                          F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(in_time).alias("valid_to"),
                          *VERSION_CONTENT)


INVOICE_LINE_HISTORY_SQL = f"""
WITH l AS (
  SELECT *, row({", ".join(VERSION_CONTENT)})::VARCHAR AS content FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id, invoice_line_number, loaded_at
                                 ORDER BY file_name COLLATE "C" DESC, line_no DESC) AS k
    FROM invoice_lines WHERE invoice_id IS NOT NULL AND invoice_line_number IS NOT NULL)
  WHERE k = 1),
c AS (SELECT *, lag(content) OVER (PARTITION BY invoice_id, invoice_line_number ORDER BY loaded_at) AS before FROM l)
SELECT invoice_id, invoice_line_number, CAST(row_number() OVER w AS INT) AS version, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to, {", ".join(VERSION_CONTENT)}
FROM c WHERE content IS DISTINCT FROM before
WINDOW w AS (PARTITION BY invoice_id, invoice_line_number ORDER BY loaded_at)
"""


def restated_monthly_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accounting month's quantity as it was known at the end of every load month.

    A line's latest row per load month counts from that month until a later load
    replaces it.  Both turns are summed per accounting and load month, and
    running totals over these few sums give what was known when.
    """
    lines = invoice_lines(spark, base_dir)
    month = F.trunc("loaded_at", "month")
    known = latest_per_key(
        curated_invoice_updates(lines).select(*CURATED_KEY, *CURATED_ORDER, "accounting_date", "quantity")
        .withColumn("load_month", month), [*CURATED_KEY, "load_month"], CURATED_ORDER)
    until = F.lead("load_month").over(Window.partitionBy(*CURATED_KEY).orderBy("load_month"))
    counted = known.withColumn("until", until).where(is_iso_date("accounting_date"))
    quantity = F.coalesce(numbers.cast_int("quantity"), F.lit(0)).cast("bigint")
    turns = counted.select(
        F.substring("accounting_date", 1, 7).alias("accounting_month"), quantity.alias("quantity"),
        F.inline(F.array(F.struct(F.col("load_month"), F.lit(1).alias("turn")),
                         F.struct(F.col("until").alias("load_month"), F.lit(-1).alias("turn")))))
    sums = turns.where("load_month IS NOT NULL").groupBy("accounting_month", "load_month").agg(
        F.sum("turn").alias("lines"), F.sum(F.col("turn") * F.col("quantity")).alias("change"))
    last = lines.agg(F.max(month)).scalar()
    months = sums.groupBy("accounting_month").agg(F.min("load_month").alias("first")).select(
        "accounting_month", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("load_month"))
    so_far = Window.partitionBy("accounting_month").orderBy("load_month")
    filled = months.join(sums, ["accounting_month", "load_month"], "left").fillna(0, ["lines", "change"])
    return filled.select("accounting_month", F.date_format("load_month", "yyyy-MM").alias("load_month"),
                         F.sum("lines").over(so_far).alias("lines"), F.sum("change").over(so_far).alias("quantity"),
                         "change")


RESTATED_MONTHLY_QUANTITY_SQL = f"""
WITH months AS (SELECT unnest(generate_series(min(date_trunc('month', loaded_at)), max(date_trunc('month', loaded_at)),
                                              INTERVAL 1 MONTH)) AS l FROM invoice_lines),
s AS (SELECT l, accounting_date, quantity,
             row_number() OVER (PARTITION BY l, invoice_id, invoice_line_number
                                ORDER BY loaded_at DESC, file_name COLLATE "C" DESC, line_no DESC) AS k
      FROM invoice_lines JOIN months ON date_trunc('month', loaded_at) <= l
      WHERE invoice_id IS NOT NULL AND invoice_line_number IS NOT NULL),
q AS (SELECT substr(accounting_date, 1, 7) AS a, l, count(*) AS lines, sum(coalesce({qty("quantity")}, 0)) AS quantity
      FROM s WHERE k = 1 AND {iso_date_ok("accounting_date")} GROUP BY 1, 2),
f AS (SELECT f.a, months.l, coalesce(q.lines, 0) AS lines, coalesce(q.quantity, 0)::BIGINT AS quantity
      FROM (SELECT a, min(l) AS since FROM q GROUP BY 1) f JOIN months ON months.l >= f.since
      LEFT JOIN q ON q.a = f.a AND q.l = months.l)
SELECT a AS accounting_month, strftime(l, '%Y-%m') AS load_month, lines, quantity,
       quantity - coalesce(lag(quantity) OVER (PARTITION BY a ORDER BY l), 0) AS change
FROM f
"""
